"""Interpolated modified Kneser-Ney language model, counted in Spark and kept as tables of hashes.

For every order the model has two tables: the (continuation) count of each
n-gram, and for each context the sum of counts and how many n-grams were counted
once, twice and more often, which gives the weight it leaves to the next lower
order. N-grams are shuffled once for each order, compressed; a task adds up one
part, writes it to both tables and passes on what the next lower order counts.
Parts lie in a folder that every worker reaches by path. They grow in number with
the corpus, and no task or driver ever holds a table whole; see ``gram_tables``.

Words are counted first. Their places in that table number them, and n-grams are
made of these numbers, which take far less room than hashes.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.gram_tables import PACKED, Deal, Table, merge, mix, pack, starts, unpack
from tidemark.llm.store import materialize
from tidemark.session import scratch_path, ship_functions

#: Numbers of words the model doesn't know and of the padding before a text; known words follow.
UNKNOWN, START, FIRST = 0, 1, 2
#: Tokens counted or scored at a time, and tokens of the corpus for each part of a table.
TOKENS, PART_TOKENS = 1 << 20, 1 << 21
#: Characters of texts split at a time.
CHARACTERS = 1 << 18
#: N-grams that a task holds before it adds up those that are the same.
HELD = 1 << 22


def split_words(texts: pd.Series) -> pa.ListArray:
    """The words of each text; an empty one stands for its end. A-Z are lower-cased; words end at ASCII white space."""
    none, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    lower = pc.ascii_lower(pc.coalesce(pa.array(texts, pa.large_string()), none))
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(lower, none, space)))


def hash_words(words: pa.Array) -> np.ndarray:
    """Signed 64-bit hashes of words from ``split_words``."""
    found = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter((xxh64_intdigest(word or b" ") for word in found), np.uint64, len(found)).view(np.int64)


class WordHashes:
    """Texts as the hashes that ``Model.log10`` takes."""

    def tokens(self, text: str | None) -> np.ndarray:
        """Hashes of the words of a text and of its end."""
        return hash_words(split_words(pd.Series([text])).flatten())


def grams(texts: list[np.ndarray], order: int) -> np.ndarray:
    """One row per token: the ``order`` - 1 words before it, and itself."""
    pad = np.full(order - 1, START, np.int64)
    line = np.concatenate([x for text in texts for x in (pad, text)])
    lengths = np.array([len(x) for x in texts])
    at = np.arange(lengths.sum()) + np.repeat(np.arange(1, len(texts) + 1) * (order - 1), lengths)
    return np.stack([line[at - k] for k in range(order - 1, -1, -1)], 1)


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[np.ndarray], np.ndarray]]:
    """Doc ids, the tokens of each, and the hashes of the distinct words among them, about ``TOKENS`` tokens at a time.

    Tokens are places among these words, counted from ``FIRST``.
    """

    def batch() -> tuple[list, list[np.ndarray], np.ndarray]:
        words = pa.chunked_array(x.flatten() for x in held).combine_chunks().dictionary_encode()
        lengths = np.concatenate([pc.list_value_length(x) for x in held])
        held.clear()
        texts = np.split(words.indices.to_numpy() + np.int64(FIRST), np.cumsum(lengths)[:-1])
        return ids, texts, hash_words(words.dictionary)

    ids, held = [], []
    for x in frames:
        ends = x["text"].str.len().fillna(0).cumsum()
        for _, some in x.groupby(ends // CHARACTERS):
            ids.extend(some["doc_id"].astype("Int64"))
            held.append(split_words(some["text"]))
            if sum(len(x.values) for x in held) >= TOKENS:
                yield batch()
                ids, held = [], []
    if ids:
        yield batch()


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): the hash of every token of the texts with its count. Tasks count before they shuffle."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, texts, words in _batches(frames):
            yield pd.DataFrame({"word": words, "n": np.bincount(np.concatenate(texts))[FIRST:]})

    ship_functions()
    return docs.select(F.lit(0).alias("doc_id"), "text").mapInPandas(run, "word bigint, n bigint").groupBy("word").agg(
        F.sum("n").alias("n"))


@dataclass
class Words:
    """Counts and numbers of the words in a table."""

    table: Table
    deal: Deal

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word was seen, and its number."""
        parts = self.deal.parts(hashes[:, None])
        counts, places = self.table.find(mix(hashes[:, None]), parts)
        return counts[:, 0], np.where(places < 0, UNKNOWN, (places << self.deal.bits | parts) + FIRST)


def pack_grams(docs: DataFrame, order: int, known: Words, deal: Deal) -> DataFrame:
    """The n-grams of the texts with their counts, packed; one may come in several rows."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, texts, words in _batches(frames):
            numbers, ranks = np.unique(np.append([UNKNOWN, START], known.look_up(words)[1]), return_inverse=True)
            rows = ranks[grams(texts, order)]  # smaller than the numbers, and in their order
            rows, counts = merge([(rows, np.ones(len(rows), np.int64))])
            yield from pack(numbers[rows], counts, deal)

    ship_functions()
    return docs.select(F.lit(0).alias("doc_id"), "text").mapInPandas(run, PACKED)


def write_tables(packed: DataFrame, order: int, deal: Deal, counted: Table, contexts: Table | None = None) -> DataFrame:
    """Add up packed n-grams and write them to ``counted``, and their contexts to ``contexts``.

    Returns the n-grams without their first word, packed, each with the number of words found before it. The tables
    are written when these rows are computed. Without ``contexts`` there are none.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, most, part = [], 0, HELD, None
        for x in frames:
            for part, *row in x.itertuples(index=False):
                held.append(unpack(*row, order))
                size += len(held[-1][1])
                if size > most:
                    held = [merge(held)]
                    size = len(held[0][1])
                    most = max(HELD, 2 * size)
        if not held:
            return
        rows, counts = merge(held)
        held.clear()
        counted.write(part, mix(rows), counts[:, None])
        if contexts is not None:
            first = starts(*rows.T[:-1])
            kinds = (counts, counts == 1, counts == 2, counts > 2)
            contexts.write(part, mix(rows[first, :-1]),
                           np.column_stack([np.add.reduceat(x, first, dtype=np.int64) for x in kinds]))
            yield from pack(*merge([(rows[:, 1:], np.ones_like(counts))]), deal)

    ship_functions()
    return packed.repartitionById(1 << deal.bits, "part").mapInPandas(run, PACKED)  # a task gets one part


def counts_of_counts(spark: SparkSession, tables: list[Table], deal: Deal) -> list[list[int]]:
    """For each table the sum of its counts, and how many are 1, 2, 3, 4 and more."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in frames:
            for part in x["id"]:
                for k, table in enumerate(tables):
                    n = table.first_values(part)
                    yield pd.DataFrame([[k, n.sum(), *np.bincount(np.minimum(n, 5), minlength=6)[1:]]])

    names = ["total", *(f"n{k}" for k in range(1, 6))]
    ship_functions()
    parts = 1 << deal.bits
    found = spark.range(0, parts, 1, parts).mapInPandas(run, ", ".join(f"{c} bigint" for c in ["k", *names]))
    return [list(r)[1:] for r in found.groupBy("k").agg(*(F.sum(c) for c in names)).orderBy("k").collect()]


def discounts(counts_of_counts: list[int]) -> list[float]:
    """Discounts of n-grams seen once, twice and more often, from how many were seen 1 to 4 times.

    Where the estimate is undefined or out of range, 0.5, 1 and 1.5 stand in.
    """
    n = counts_of_counts
    if all(n):
        y = n[0] / (n[0] + 2 * n[1])
        found = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
        if all(0 < d < k for k, d in enumerate(found, 1)):
            return found
    return [0.5, 1.0, 1.5]


@dataclass
class Model:
    """Per order: discounts, n-gram counts and contexts (single words have one, ``all_words``); and the words."""

    order: int
    discounts: list[list[float]]
    grams: list[Table]
    contexts: list[Table | None]
    all_words: list[int]
    words: Words
    deal: Deal
    n_tokens: int
    n_types: int

    def log10(self, rows: np.ndarray) -> np.ndarray:
        """The log10 probability of the last word of each row after those before it; words are hashes."""
        return self.log10_numbered(self.words.look_up(rows.ravel())[1].reshape(rows.shape))

    def log10_numbered(self, rows: np.ndarray) -> np.ndarray:
        """The same for rows of word numbers."""
        chance = np.full(len(rows), 1 / (self.n_types + 1))
        for n, (cut, gram, context) in enumerate(zip(self.discounts, self.grams, self.contexts), 1):
            own = rows[:, self.order - n:]
            parts = self.deal.parts(own)
            seen = gram.look_up(mix(own), parts)[:, 0]
            sums = np.array([self.all_words]) if context is None else context.look_up(mix(own[:, :-1]), parts)
            total, left = sums[:, 0], sums[:, 1:] @ np.array(cut)
            kept = seen - np.array([0, *cut])[np.minimum(seen, 3)]
            chance = np.where(total > 0, (kept + left * chance) / np.maximum(total, 1), chance)
        return np.log10(chance)


def fit_model(docs: DataFrame, order: int = 3) -> Model:
    """Count the texts of ``docs`` and write the model's tables below the shared checkpoint folder.

    Lower orders count the distinct words before an n-gram, as Kneser-Ney asks.
    Null texts count as empty and give an end. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, f"ngrams-{uuid.uuid4().hex}")
    words = materialize(count_words(docs))
    n_tokens, n_types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    bits = math.ceil(math.log2(max(1, n_tokens / PART_TOKENS)))
    by_word = Deal(bits, np.array([START]))

    def pack_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in frames:
            yield from pack(*merge([(x[["word"]].to_numpy(), x["n"].to_numpy())]), by_word)

    known = Words(Table(f"{folder}/words", 1), by_word)
    ship_functions()
    write_tables(words.mapInPandas(pack_words, PACKED), 1, by_word, known.table).agg(F.sum("n")).collect()
    frequent = words.where(F.col("n") > n_tokens / (4 << bits)).select("word").collect()  # fewer than 4 for each part
    numbers = known.look_up(np.array([r["word"] for r in frequent], np.int64))[1]
    deal = Deal(bits, np.sort(np.append(numbers, START)))
    counted = [Table(f"{folder}/grams-{n}", 1) for n in range(1, order + 1)]
    contexts = [None, *(Table(f"{folder}/contexts-{n}", 4) for n in range(2, order + 1))]
    rows = pack_grams(docs, order, known, deal)
    for n in range(order, 0, -1):
        rows = write_tables(rows, n, deal, counted[n - 1], contexts[n - 1])
    rows.agg(F.sum("n")).collect()
    sums = counts_of_counts(spark, counted, deal)
    total, once, twice, *more = sums[0]
    return Model(order, [discounts(x[1:5]) for x in sums], counted, contexts, [total, once, twice, sum(more)], known, deal,
                 n_tokens, n_types)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """The log10 probability of every row of ``docs`` (doc_id, text).

    Columns: doc_id, n_tokens (words and the end), n_known (those the model was
    trained on), train_tokens, base_score (add-one unigrams), score (the model)
    and perplexity. Null texts count as empty; repeated rows each get a result.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts, words in _batches(frames):
            counts, numbers = (np.append([0, k], x) for k, x in zip((0, START), model.words.look_up(words)))
            rows, count = numbers[grams(texts, model.order)], counts[np.concatenate(texts)]
            first = np.cumsum([0, *map(len, texts)])[:-1]
            base = np.log10((count + 1) / (model.n_tokens + model.n_types + 1))
            score, sizes = np.add.reduceat(model.log10_numbered(rows), first), np.array([len(x) for x in texts])
            yield pd.DataFrame({
                "doc_id": pd.array(ids, "Int64"),
                "n_tokens": sizes, "n_known": np.add.reduceat((count > 0).astype(int), first),
                "train_tokens": model.n_tokens, "base_score": np.add.reduceat(base, first), "score": score,
                "perplexity": 10 ** np.minimum(-score / sizes, 300)})

    ship_functions()
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        run, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, "
             "base_score double, score double, perplexity double")
