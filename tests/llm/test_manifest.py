"""The manifest's digests equal those of a tree built in one piece, however the sweeps are cut."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import manifest


def H(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(digests):
    """The root, and for each leaf its siblings from left to right, level by level."""
    below, siblings = [[at] for at in range(len(digests))], [[] for _ in digests]
    while len(digests) > 1:
        runs = [range(at, min(at + 16, len(digests))) for at in range(0, len(digests), 16)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    siblings[leaf] += [digests[other] for other in run if other != node]
        below = [[leaf for node in run for leaf in below[node]] for run in runs]
        digests = [H(*(digests[node] for node in run)) for run in runs]
    return digests[0], siblings


@pytest.mark.parametrize("height", [1, 2, 3])
def test_digests_equal_a_plain_tree(spark, height):
    sources = [None] * 3 + ["", "b", "é"] + ["a"] * 300 + ["c"] * 17 + [f"s{at}" for at in range(20)]
    rows = [(at * 7 % 1000, source, None if at % 5 else "en", at, "Né\n" * (at % 4) or None) for at, source in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, root int, text string").repartition(5)
    leaves = docs.withColumn("leaf", manifest.leaf_digest(*(F.col(name) for name in ("doc_id", "source", "lang", "text"))))
    found = {row.doc_id: row for row in manifest.prove_rows(leaves, "source", "doc_id", "leaf", height).withColumns({
        "proof": manifest.proof_digest(F.col("path")),
        "folded": manifest.fold(F.col("leaf"), F.col("path")),
        "forged": manifest.fold(F.sha2(F.lit("x"), 256), F.col("path"))}).collect()}

    by_source = {}
    for doc_id, source, lang, _, text in sorted(rows, key=lambda row: row[0]):
        by_source.setdefault(source, []).append((doc_id, H(*map(field, (doc_id, source, lang, text)))))
    order = sorted(by_source, key=lambda source: (source is not None, (source or "").encode()))
    subtrees = {source: tree([leaf for _, leaf in by_source[source]]) for source in order}
    root, above = tree([subtrees[source][0] for source in order])
    assert len(found) == len(rows)
    for source, higher in zip(order, above):
        subroot, siblings = subtrees[source]
        for (doc_id, leaf), own in zip(by_source[source], siblings):
            row = found[doc_id]
            assert (row.leaf, row.subroot, row.root, row.folded) == (leaf, subroot, root, root)
            assert row.proof == H(*own, *higher) and row.forged != root


def test_repeated_rows_and_null_keys_do_not_depend_on_order(spark):
    rows = [(None, "a", "x")] * 3 + [(1, "a", "y")] * 40 + [(1, "a", "z")]
    roots = set()
    for order in (rows, rows[::-1]):
        leaves = spark.createDataFrame(order, "id long, source string, leaf string").repartition(4)
        found = manifest.prove_rows(leaves, "source", "id", "leaf").collect()
        assert len(found) == len(rows)
        roots |= {row.root for row in found}
    assert len(roots) == 1


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "a", "x")], "id long, source string, leaf string")
    row = manifest.prove_rows(one, "source", "id", "leaf").first()
    assert (row.root, row.subroot, row.path) == ("x", "x", [])
    assert manifest.prove_rows(one.where("id = 2"), "source", "id", "leaf").collect() == []
