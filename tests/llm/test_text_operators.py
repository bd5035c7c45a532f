"""The text operators against brute-force versions, on small rows made up for the tests."""

import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (
    fuzzy_lines, kneser_ney, language, line_frequency, mixing, multi_index, notices, packing, simhash, token_files, tokens,
)
from tidemark.session import scratch_path

ODD = [(None, None, None), (1, "", "a"), (2, None, "a"), (3, "one two", "b"), (3, "one two", "b"), (4, "Ünï " * 3000, None)]
SCHEMA = "doc_id bigint, text string, source string"


def prose(seed: int, n: int, words: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(words, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows, and columns whose names the operators use themselves."""
    return spark.createDataFrame(ODD, SCHEMA).withColumns({"n": F.lit(1), "line": F.lit("x"), "component": F.lit(2)})


@pytest.fixture(scope="module")
def byte_tokenizer():
    return tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packing_holds_every_id_once_without_padding(spark, odd, byte_tokenizer):
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(
        [(i, prose(i, 40 * i)) for i in range(10, 30)], "doc_id bigint, text string"))
    pieces = packing.pack_documents(docs, byte_tokenizer, capacity=256).collect()
    encode = tokens.encoder(byte_tokenizer, 0)
    wanted = Counter((r["doc_id"], next(iter(encode([r["text"]]))).tobytes()) for r in docs.collect())
    assert sum(p["length"] for p in pieces) == sum(len(ids) // 4 * n for (_, ids), n in wanted.items())
    sequences = {}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        assert any(doc == p["doc_id"] and ids[4 * p["start"]:][:len(p["ids"])] == bytes(p["ids"]) for doc, ids in wanted)
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256 and end & end - 1 == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_fields_round_trip(tmp_path, bits):
    rng = np.random.default_rng(bits)
    docs = [(None if i == 3 else i, rng.integers(0, 1 << bits, n, dtype=np.uint64).astype("<u4"))
            for i, n in enumerate([0, 1, token_files.BLOCK - 1, 5, 3 * token_files.BLOCK + 7, 2])]
    token_files.write_file(str(tmp_path / "x.ids"), docs, bits)
    file = token_files.TokenFile(str(tmp_path / "x.ids"))
    found = list(file.documents())
    assert [d for d, _, _ in found] == [d for d, _ in docs]
    assert all(np.array_equal(a, b) for (_, _, a), (_, b) in zip(found, docs))
    whole = np.concatenate([ids for _, ids in docs])
    assert np.array_equal(file.ids(40_000, 70_001), whole[40_000:70_001])


def test_token_files_keep_order(odd, tmp_path, byte_tokenizer):
    files = token_files.write_documents(odd, str(tmp_path / "ids"), byte_tokenizer, 0)
    rows = sorted(token_files.read_documents(files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 3, 4]
    assert [r["start"] for r in rows] == [sum(x["n_tokens"] for x in rows[:i]) for i in range(len(rows))]


def test_notices_exact_and_edited(spark):
    docs = spark.createDataFrame([
        (1, "Some words. Released under the MIT License."),
        (2, "some words licensd under the GNU generel public license here"),  # misspelt on purpose
        (3, "the limit license is apache"), (4, None), (5, "")], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in notices.scan_licences(docs).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["labels"], found[1]["score"]) == (1, 5, "mit", 1.0)
    assert (found[2]["n_base"], found[2]["labels"]) == (0, "gpl") and 0.8 < found[2]["score"] < 1
    assert (found[2]["notices"][0]["first"], found[2]["notices"][0]["last"]) == (2, 8)
    assert all(found[i]["labels"] == "" and found[i]["score"] == 0 for i in (3, 4, 5))


def test_languages_held_out(spark, odd):
    letters = {"en": "thewandios", "de": "schungeitz", "fr": "éauxoilent", "es": "ciónñadoes"}
    rows = [(i, prose(i, 60, letters[x]), x) for i, x in enumerate(list(letters) * 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 100"))
    found = language.predict_languages(docs.where("doc_id >= 100"), model).join(docs, "doc_id")
    assert found.where("lang = lang_pred and score between 0 and 1").count() == 60
    strange = {r["doc_id"]: r["lang_pred"] for r in language.predict_languages(odd, model).collect()}
    assert strange[1] == strange[2] == strange[None] == "und" != strange[3]
    assert language.fit_languages(docs.where("false")) is None


@pytest.mark.parametrize("order", [1, 2, 3])
def test_ngram_model_sums_to_one_and_matches_counts(spark, order):
    texts = [prose(i, 30, "abc") for i in range(20)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    model = kneser_ney.fit_model(docs, order)
    words = kneser_ney.WordHashes()
    lines = [words.tokens(t) for t in texts]
    counts = Counter(int(x) for line in lines for x in line)
    assert (model.n_tokens, model.n_types) == (sum(counts.values()), len(counts))
    for context in (lines[0][:order - 1], np.full(order - 1, 7)):
        rows = np.array([[*context, w] for w in [*counts, 99]], np.int64)  # 99 stands for every unknown word
        assert math.isclose((10 ** model.log10(rows)).sum(), 1, rel_tol=1e-9)
    scored = {r["doc_id"]: r for r in kneser_ney.score_texts(docs, model).collect()}
    base = sum(math.log10((counts[int(w)] + 1) / (model.n_tokens + model.n_types + 1)) for w in lines[3])
    assert math.isclose(scored[3]["base_score"], base) and scored[20]["n_tokens"] == 1


def test_ngram_model_looks_two_words_back(spark):
    docs = spark.createDataFrame([(1, "red is hot"), (2, "blue is cold")] * 5, "doc_id bigint, text string")
    asked = spark.createDataFrame([(1, "red is hot"), (2, "red is cold")], "doc_id bigint, text string")
    score = {r["doc_id"]: r["score"] for r in kneser_ney.score_texts(asked, kneser_ney.fit_model(docs)).collect()}
    assert score[1] > score[2] + 0.3


def test_ngram_model_in_parts_is_small_on_disk(spark, monkeypatch):
    texts = [prose(i, 3000, "abc") + " the" * 300 for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    before = {*Path(scratch_path(spark, "")).rglob("*")}
    whole = kneser_ney.fit_model(docs)
    size = sum(p.stat().st_size for p in {*Path(scratch_path(spark, "")).rglob("*")} - before if p.is_file())
    words = [kneser_ney.WordHashes().tokens(t) for t in texts]
    distinct = len(np.unique(kneser_ney.mix(kneser_ney.grams(words, 3))))
    assert size < 24 * distinct  # less than the hashes of the three words of each
    monkeypatch.setattr(kneser_ney, "PART_TOKENS", 5000)
    parts = kneser_ney.fit_model(docs)
    assert parts.deal.bits == 4 and len(parts.deal.frequent) > 1
    for a, b in zip(*(kneser_ney.score_texts(docs, m).orderBy("doc_id").collect() for m in (whole, parts))):
        assert a["n_known"] == b["n_known"] == a["n_tokens"]
        assert math.isclose(a["score"], b["score"]) and math.isclose(a["base_score"], b["base_score"])


def test_multi_index_against_all_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 16))
    x[100:400] = x[0]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [1.0]), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {(r["query_id"], r["rank"]): r for r in multi_index.nearest(vectors, F.col("vec_id") % 50 == 0).collect()}
    assert len(found) == 30 * 5
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        best = np.lexsort((np.arange(1500), -scores))[:5]
        got = [found[q, r]["vec_id"] for r in range(1, 6)]
        hits += len({*best.tolist()} & {*got})
        assert all(math.isclose(found[q, r]["score"], unit[q] @ unit[found[q, r]["vec_id"]], abs_tol=1e-12) for r in range(1, 6))
    assert hits >= 0.9 * 150
    assert [found[0, r]["vec_id"] for r in range(1, 6)] == [100, 101, 102, 103, 104]
    assert multi_index.nearest(vectors.where("false"), F.lit(True)).count() == 0


def test_mixing_meets_targets(spark, odd):
    rows = [(i, prose(i, 50) + (" vile nasty" if i % 5 == 0 else "")) for i in range(300)]  # made-up insults
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id bigint, quality int, toxic int")
    found = mixing.mixing_rates(docs, labels, {"good": 1.0, "toxic": 0.0}).collect()
    assert len(found) == 300
    assert all(r["copies"] == int(r["doc_id"] % 5 != 0) for r in found)
    half = mixing.mixing_rates(docs, labels, {"good": 0.5, "toxic": 0.5}).collect()
    good, toxic = (sum(r["tokens"] * r["rate"] * r["p"][k] for r in half) for k in (0, 1))
    assert math.isclose(good, toxic, rel_tol=0.01)
    assert mixing.mix_documents(odd, labels).columns == odd.columns


def test_near_duplicates_against_all_pairs(spark, odd):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        words = prose(i // 6, 300).split()
        for _ in range(i % 6):
            words[rng.randrange(300)] = "edited"
        rows.append((i, " ".join(words)))
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    prints = {r["doc_id"]: r["fingerprint"] & (1 << 64) - 1 for r in found}
    group = {i: i for i in prints}
    for _ in range(60):
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert simhash.near_duplicates(odd).count() == len(ODD)
    assert simhash.keep_one_per_group(odd).columns == odd.columns


def test_line_dedup_keeps_one_of_like_lines(spark, odd):
    line = prose(1, 20)
    near = line.replace(line.split()[10], "zz", 1)
    docs = spark.createDataFrame([(1, f"{line}\n{prose(2, 20)}"), (2, f"{prose(3, 20)}\n{near}"), (3, line)],
                                 "doc_id bigint, text string")
    kept = {r["doc_id"]: r["text"] for r in fuzzy_lines.drop_repeated_lines(docs).collect()}
    assert kept == {1: f"{line}\n{prose(2, 20)}", 2: prose(3, 20), 3: ""}
    assert fuzzy_lines.drop_repeated_lines(odd).count() == len(ODD)


def test_line_dedup_of_short_lines_and_texts_without_spaces(spark):
    near = "今天我们在山上看见了一只很大的白色的鸟然后慢慢走回家里吃饭"  # made up for the test
    docs = spark.createDataFrame(
        [(1, f"Home News About Login\nyes\n\n{near}了"), (2, f"home news  about login\nno\n\n{near}吧"), (3, "yes\n白色的鸟"),
         (4, "白色的鸟\nyes!")], "doc_id bigint, text string")
    kept = {r["doc_id"]: r["text"] for r in fuzzy_lines.drop_repeated_lines(docs).collect()}
    assert kept == {1: f"Home News About Login\nyes\n\n{near}了", 2: "no\n", 3: "白色的鸟", 4: "yes!"}


def test_line_dedup_finds_short_lines_barely_alike(spark):
    rng = random.Random(7)

    def letters(n: int) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    def alike(a: str, b: str) -> float:
        x, y = ({s[i:i + 6] for i in range(len(s) - 5)} for s in (a, b))
        return len(x & y) / len(x | y)

    pairs = []
    for k in range(600):
        if k % 2:  # five long words, a letter changed in the third
            line = " ".join(letters(11) for _ in range(5))
            at = 24 + rng.randrange(6)
            pairs.append((line, f"{line[:at]}#{line[at + 1:]}"))
        else:  # up to 32 shingles, the last letters changed
            line = " ".join(letters(5) for _ in range(rng.randint(3, 6)))
            pairs.append((line, line[:-1] + "#" if len(line) < 30 else line[:-3] + "###"))
    true = {k for k, pair in enumerate(pairs) if alike(*pair) >= 0.8}
    assert len(true) > 500
    docs = spark.createDataFrame([(2 * k + i, x) for k, pair in enumerate(pairs) for i, x in enumerate(pair)],
                                 "doc_id bigint, text string")
    found = {r["doc_id"] // 2 for r in fuzzy_lines.repeated_lines(docs).collect()}
    assert found <= true
    assert {k for k in true if k % 2 == 0} <= found
    assert len(found) >= 0.98 * len(true)


def test_page_rules(spark, odd):
    footer = "all rights of this site stay with its makers"
    rows = [(i, f"{prose(i, 40)}\n{footer}", "host") for i in range(30)] + [(99, f"{footer}\n{footer} x", "host")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r["doc_id"]: r["text"] for r in line_frequency.keep_good_pages(docs).collect()}
    assert kept == {i: prose(i, 40) for i in range(30)}
    verdict = {r["doc_id"]: r for r in line_frequency.judge_pages(odd).collect()}
    assert verdict[2]["base_failed"] and verdict[4]["n_repeat_words"] == verdict[4]["n_words"] == 3000
    assert line_frequency.judge_pages(odd.where("false")).count() == 0


def test_pages_that_are_mostly_boilerplate(spark):
    menu = "\n".join(prose(1000 + i, 10) for i in range(30))
    copied = prose(2000, 60)
    rows = ([(i, f"{prose(i, 15)}\n{menu}", "host") for i in range(100)]
            + [(100 + i, copied, "host") for i in range(30)] + [(200, f"{prose(200, 40)}\n{menu}", "host")])
    kept = {r["doc_id"]: r["text"] for r in line_frequency.keep_good_pages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {100 + i: copied for i in range(30)} | {200: prose(200, 40)}
