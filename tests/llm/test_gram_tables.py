"""N-grams on their way into tables, and lookups in these."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tidemark.llm import gram_tables, kneser_ney


@pytest.mark.parametrize("order", [1, 2, 3, 4])
@pytest.mark.parametrize("size", [5, 1 << 40])
def test_merged_grams_are_whole_and_follow_their_contexts(order, size):
    rng = np.random.default_rng(order)
    words = rng.integers(0, size, 6)
    held = [(words[rng.integers(0, 6, (500, order))], rng.integers(1, 9, 500)) for _ in range(3)]
    want = Counter()
    for rows, counts in held:
        for row, n in zip(rows.tolist(), counts.tolist()):
            want[tuple(row)] += n
    rows, counts = gram_tables.merge(held)
    assert dict(zip(map(tuple, rows.tolist()), counts.tolist())) == want and len(rows) == len(want)
    assert rows.tolist() == sorted(rows.tolist(), key=lambda row: (row[-2::-1], row[-1]))


def test_lookups_of_repeated_and_unknown_keys(tmp_path):
    rng = np.random.default_rng(1)
    keys = rng.integers(-1 << 63, (1 << 63) - 1, 4000)
    values = np.column_stack([rng.integers(1, 1000, 4000), rng.integers(0, 2, 4000)])
    table = gram_tables.Table(str(tmp_path), 2)
    for part in (0, 2):  # part 1 has no file
        table.write(part, keys[part::3], values[part::3])
    asked = rng.integers(0, 4000, 9000)
    found = table.look_up(np.append(keys[asked], [1, 2]), np.append(asked % 3, [0, 2]))
    assert (found[:-2] == np.where(asked[:, None] % 3 == 1, 0, values[asked])).all() and not found[-2:].any()
    assert table.look_up(keys[:0], np.zeros(0, np.int64)).shape == (0, 2)


def test_words_end_at_ascii_white_space_only():
    texts = ["", None, " \t\n", "One  two\x0bTHREE\x0c", "\r\nÜNÏ code x \x1c y\x00z", "a" * 300_000, "one two"]
    docs = pd.DataFrame({"doc_id": [1, None, 3, 3, 5, 6, 7], "text": texts})
    plain = [[*(text or "").encode().lower().split(), b" "] for text in texts]
    (ids, found, words), = kneser_ney._batches(iter([docs[:0], docs[:2], docs[2:]]))
    hashes = np.array([kneser_ney.xxh64_intdigest(word) for text in plain for word in text], np.uint64).view(np.int64)
    assert [*map(len, found)] == [*map(len, plain)] and len(ids) == 7
    assert (words[np.concatenate(found) - kneser_ney.FIRST] == hashes).all() and len(words) == len({*hashes})
    assert (np.concatenate([kneser_ney.WordHashes().tokens(text) for text in texts]) == hashes).all()
