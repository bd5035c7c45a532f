"""The NumPy parts of the text operators against plain Python, on values made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import fuzzy_lines, packing, simhash


def test_most_documents_stay_whole_and_no_sequence_is_padded():
    rng = np.random.default_rng(0)
    sizes = [*(rng.lognormal(5.8, 0.9, 3000).astype(int) + 1).tolist(), 1, 1024, 1025, 50_000]
    bins = packing.Bins(1024, 0)
    for doc, size in enumerate(sizes):
        bins.add(packing.Piece(doc, 0, np.arange(size, dtype=np.uint32), size))
    bins.finish()
    ids, lengths, pieces = {}, Counter(), Counter()
    for doc, start, length, data, _, sequence, offset in bins.done:
        ids.setdefault(doc, []).append((start, np.frombuffer(data, np.uint32)))
        assert offset == lengths[sequence]
        lengths[sequence] += length
        pieces[doc] += 1
    for doc, size in enumerate(sizes):
        assert np.array_equal(np.concatenate([x for _, x in sorted(ids[doc], key=lambda p: p[0])]), np.arange(size))
    assert all(n <= 1024 and n & n - 1 == 0 for n in lengths.values())
    fitting = [doc for doc, size in enumerate(sizes) if size <= 1024]
    assert sum(pieces[doc] == 1 for doc in fitting) > 0.8 * len(fitting)


def test_fingerprints_four_bits_apart_share_an_anchor_and_others_seldom_do():
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(2000)]
    near = [x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for x in prints]
    found = []
    for values in (prints, near):
        rows, keys = simhash.anchors(np.array(values, np.uint64).view(np.int64), simhash._near_codewords())
        found.append([set() for _ in values])
        for row, key in zip(rows.tolist(), keys.tolist()):
            found[-1][row].add(key)
    assert all(a & b for a, b in zip(*found))
    assert sum(map(len, found[0])) - len(set().union(*found[0])) < 20


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(2)
    first = ["".join(rng.choices("abc é", k=rng.choice([0, 3, 6, 40, 400]))) for _ in range(60)]
    return first, [line[:-3] + "xyz" if i % 2 else line for i, line in enumerate(first)]


def grams(line: str) -> set[str]:
    return {line[i:i + 6] for i in range(len(line) - 5)}


def test_similarity_is_the_jaccard_index(lines):
    wanted = [len(grams(a) & grams(b)) / max(1, len(grams(a) | grams(b))) for a, b in zip(*lines)]
    assert np.allclose(fuzzy_lines.similarities(*lines), wanted)


def test_shared_shingles_of_groups(lines, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "MATCHES", 50)
    a, b = lines
    group = np.arange(60, dtype=np.uint64) // np.uint64(20)
    both, size_a, size_b = fuzzy_lines.shared_shingles(a, group, b, group)
    assert size_a.tolist() == [len(grams(x)) for x in a] and size_b.tolist() == [len(grams(x)) for x in b]
    assert both.tolist() == [[len(grams(x) & grams(y)) if i // 20 == j // 20 else 0 for j, y in enumerate(b)]
                             for i, x in enumerate(a)]
