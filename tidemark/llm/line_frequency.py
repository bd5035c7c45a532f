"""Quality rules on pages, and removal of the lines a host repeats on many pages.

A host's navigation, notices and footers stand on page after page. Normalised
lines are hashed, the distinct pages that carry each line are counted per host,
lines above the limit are removed, and a page is rejected if most of its words
went and too few are left.

Copies of one page are one page: a page is told by the hash of all its words. A
text that was copied a thousand times is therefore no boilerplate, while pages
that differ in a few words count one by one, however much they share.

Everything is built-in DataFrame functions. Texts are read once; only hashes
and counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import let, unused, words
from tidemark.llm.store import materialize

#: Words in the windows that repeats are found by.
WINDOW = 8
#: A page needs this many words; fewer are left of a depleted one, and less than half of it.
MIN_WORDS = 20
#: Largest share of a page's words that may lie in repeated windows, percent.
MAX_REPEAT_PERCENT = 30
#: A line on more pages of a host than this, and than this share of them, is boilerplate.
MAX_PAGES = 10
MAX_PAGE_SHARE = 0.02


def _repeated_words(windows: Column) -> Column:
    """Words that lie in a window found at least twice, from the windows' hashes in text order."""

    def spread(ordered: Column) -> Column:
        twins = F.filter(ordered, lambda w, i: (F.get(ordered, i - 1)["h"] == w["h"])
                         | (F.get(ordered, i + 1)["h"] == w["h"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            F.array_sort(F.transform(twins, lambda w: w["i"])), start,
            lambda acc, p: F.struct((acc["words"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("words"),
                                    p.alias("last")),
            lambda acc: acc["words"])

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(ordered, spread)).otherwise(0)


def _normal(text: Column) -> Column:
    """Lower case, single spaces, and 0 for every run of digits; line ends stay."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), r"[0-9]+", "0"), r"[\x20\x09\x0B-\x0D]+", " ")


def page_measures(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): counts, page hash and line hashes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id", F.coalesce(F.col("source"), F.lit("")).alias("host"),
        F.xxhash64("text", "source").alias("row_hash"),
        words(text).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("raw_lines"),
        F.transform(F.filter(F.transform(F.split(_normal(text), "\n"), F.trim), lambda x: x != ""),
                    lambda x: F.struct(F.xxhash64(x).alias("line"),
                                       F.size(F.split(x, " ")).alias("n"))).alias("lines"))
    hashed = split.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = hashed.select("*", F.when(
        F.size("hashes") >= WINDOW,
        F.slice(F.transform("hashes", lambda x, i: F.xxhash64(
            x, *(F.get("hashes", i + k) for k in range(1, WINDOW)))), F.lit(1), F.size("hashes") - (WINDOW - 1)),
    ).otherwise(F.array().cast("array<bigint>")).alias("windows"))
    return windows.select(
        "doc_id", "host", "row_hash",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("raw_lines") - F.size(F.array_distinct("raw_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.xxhash64("words").alias("page"),
        "lines")


def boilerplate_lines(pages: DataFrame) -> DataFrame:
    """(host, line) of lines on more distinct pages of their host than the limits allow."""
    per_host = pages.groupBy("host").agg(F.count_distinct("page").alias("host_pages"))
    per_line = (pages.select("host", "page", F.explode("lines.line").alias("line"))
                .groupBy("host", "line").agg(F.count_distinct("page").alias("pages"))
                .where(F.col("pages") > MAX_PAGES))
    return (per_line.join(per_host, "host")
            .where(F.col("pages") > F.col("host_pages") * MAX_PAGE_SHARE).select("host", "line"))


def judge_pages(docs: DataFrame) -> DataFrame:
    """The verdict on every row of ``docs``.

    Columns: doc_id, row_hash (of text and source), the counts of
    ``page_measures``, n_boilerplate_words, boilerplate (hashes of the row's
    lines to remove, or null), base_failed and kept.

    A null text counts as empty and fails the word minimum; a null source is a
    host of its own. Repeated rows each get their verdict and count as one page.
    Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    pages = materialize(page_measures(docs).withColumn("row_id", F.monotonically_increasing_id()))
    found = (pages.select("row_id", "host", F.explode("lines").alias("l"))
             .select("row_id", "host", "l.line", "l.n")
             .join(boilerplate_lines(pages), ["host", "line"])
             .groupBy("row_id").agg(F.sum("n").alias("n_boilerplate_words"),
                                    F.collect_set("line").alias("boilerplate")))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT))
    lost = F.coalesce("n_boilerplate_words", F.lit(0))
    depleted = (F.col("n_words") - lost < MIN_WORDS) & (lost * 2 > F.col("n_words"))
    return pages.join(found, "row_id", "left").select(
        "doc_id", "row_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        lost.alias("n_boilerplate_words"), "boilerplate", failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"))


def keep_good_pages(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected rows and without boilerplate lines; columns as given."""
    doc, row, lines = (unused(docs, name) for name in ("judged_id", "judged_row", "removed"))
    verdict = (judge_pages(docs).where("kept").select(
        F.col("doc_id").alias(doc), F.col("row_hash").alias(row), F.col("boilerplate").alias(lines))
        .dropDuplicates([doc, row]))
    joined = docs.join(verdict, docs["doc_id"].eqNullSafe(F.col(doc))
                       & (F.xxhash64(docs["text"], docs["source"]) == F.col(row)))
    cleaned = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda line: ~F.array_contains(
        lines, F.xxhash64(F.trim(_normal(line))))), "\n")
    text = F.when(F.col(lines).isNull(), docs["text"]).otherwise(cleaned)
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
