"""Near-duplicate lines across documents: MinHash bands, exact verification, one line kept per component.

A line is told by its character 6-grams. All are hashed; the hash range is cut
into bins, and a band is the group of the smallest ``ROWS`` hashes from a bin's
start on (one-permutation MinHash). Lines that share a band are candidates, and
are linked if the Jaccard similarity of their 6-grams reaches the threshold.

Shingles are hashed and compared in NumPy, many lines at a time; they never
leave a task. Between tasks go bands, and the text of candidate lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.columns import unused
from tidemark.llm.components import link_members, shared_groups
from tidemark.llm.store import materialize
from tidemark.session import ship_functions

#: Characters in a shingle.
SHINGLE = 6
#: Lines of fewer characters are too short to tell a near copy from chance; they are compared for equality only.
MIN_CHARS = 9
#: With 8 bands of 4 hashes, lines 0.8 alike meet with probability 0.98, lines 0.9 alike with 0.9998.
BINS, ROWS = 8, 4
#: In a line of so few shingles a band starts at every hash. Two such lines that are 0.8 alike always
#: meet: they share at least 4 hashes for each one they don't, so somewhere 4 shared ones are in a row.
FEW = 32
#: So many line hashes (8 bytes each), or characters of candidate lines, may be broadcast; beyond that the join shuffles.
BROADCAST_LINES, BROADCAST_CHARS = 2_000_000, 10_000_000
#: Lines of a large group are compared in blocks of about so many, and its blocks are dealt to
#: one task for every ``SPREAD`` lines.
BLOCK, SPREAD = 128, 1024
#: Characters shingled at a time, so few that the arrays stay in a processor's cache; a longer line is shingled alone.
CHARS = 1 << 14
#: Shared shingles of a block's lines counted at a time.
MATCHES = 1 << 18
#: Odd multipliers that mix the bits of a hash.
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _normal_lines(text: str | None) -> list[str]:
    """The lines of a text in lower case, with single spaces between words."""
    return [" ".join(line.split()) for line in (text or "").lower().split("\n")]


def shingles(lines: list[str]) -> np.ndarray:
    """The distinct shingles of each line, sorted: its number in the upper 32 bits, a hash in the lower."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    if len(codes) < SHINGLE:
        return np.empty(0, np.uint64)
    pairs = codes[:-1] + codes[1:] * STEP
    fours = pairs[2:-2] + pairs[4:] * STEP * STEP
    value = pairs[:-4] + fours * STEP * STEP
    value = (value ^ value >> np.uint64(32)) * MIX >> np.uint64(32)
    row = np.repeat(np.arange(len(lines), dtype=np.uint64), sizes)
    inside = row[:1 - SHINGLE] == row[SHINGLE - 1:]
    found = np.sort((row[:1 - SHINGLE] << np.uint64(32) | value)[inside])
    return found[np.diff(found, prepend=~found[:1]) != 0]


def _bands(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bands of all lines, and how many each has; lines without shingles have none."""
    found = shingles(lines)
    number = np.arange(len(lines), dtype=np.uint64) << np.uint64(32)
    first = np.searchsorted(found, number)
    size = np.diff(first, append=len(found))
    many = np.where(size > FEW, BINS, size)
    line = np.repeat(np.arange(len(lines)), many)
    band = np.arange(len(line)) - np.repeat(np.cumsum(many) - many, many)
    edge = np.searchsorted(found, number[line] | band.astype(np.uint64) << np.uint64(32 - BINS.bit_length() + 1))
    start = np.where(size[line] > FEW, edge - first[line], band)
    value = np.zeros(len(line), np.uint64)
    for k in range(ROWS):
        value = (value ^ value >> np.uint64(29)) * STEP + (found[first[line] + (start + k) % size[line]] & np.uint64(0xFFFFFFFF))
        value = (value ^ value >> np.uint64(32)) * MIX
    return value.view(np.int64), many


def _in_runs(lines: list[str]) -> Iterator[list[str]]:
    """``lines`` in runs of about ``CHARS`` characters."""
    run, held = [], 0
    for line in lines:
        if run and held + len(line) > CHARS:
            yield run
            run, held = [], 0
        run.append(line)
        held += len(line)
    if run:
        yield run


def _line_hash(line: str) -> int:
    value = xxh64_intdigest(line.encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


def _with_bands(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, pos, node, bands): every line that isn't blank; ``node`` is its hash.

    Of equal lines in one batch the first has the bands, the others have none.
    """
    schema = "doc_id bigint, text_hash bigint, pos int, node bigint, bands array<bigint>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, pos, node, new, at = [], [], [], {}, []
            for i, text in enumerate(batch["text"].to_pylist()):
                for k, line in enumerate(_normal_lines(text)):
                    if line:
                        row.append(i)
                        pos.append(k)
                        node.append(_line_hash(line))
                        if node[-1] not in new:
                            new[node[-1]] = line if len(line) >= MIN_CHARS else ""
                            at.append(len(row) - 1)
            parts = [_bands(lines) for lines in _in_runs(list(new.values()))]
            many = np.zeros(len(row) + 1, np.int32)
            if parts:
                many[np.array(at) + 1] = np.concatenate([sizes for _, sizes in parts])
            bands = np.concatenate([values for values, _ in parts]) if parts else np.empty(0, np.int64)
            ids = batch.select(["doc_id", "text_hash"]).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, pa.array(pos, pa.int32()), pa.array(node, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(many, dtype=np.int32)), pa.array(bands))],
                names=["doc_id", "text_hash", "pos", "node", "bands"])

    ship_functions()
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       "text").mapInArrow(run, schema)


def _texts(docs: DataFrame) -> DataFrame:
    """(node, line): the distinct lines of each batch that are long enough to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = {line for text in batch["text"].to_pylist() for line in _normal_lines(text) if len(line) >= MIN_CHARS}
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_line_hash, lines), pa.int64()), pa.array(lines, pa.string())], names=["node", "line"])

    ship_functions()
    return docs.select("text").mapInArrow(run, "node bigint, line string")


def similarities(a: list[str], b: list[str]) -> np.ndarray:
    """The Jaccard similarity of the shingles of each line of ``a`` with its partner in ``b``."""
    x, y = shingles(a), shingles(b)
    sizes = [np.bincount((z >> np.uint64(32)).astype(np.int64), minlength=len(a))
             for z in (x, y, np.intersect1d(x, y, assume_unique=True))]
    return sizes[2] / np.maximum(sizes[0] + sizes[1] - sizes[2], 1)


def shared_shingles(a: list[str], group_a: np.ndarray, b: list[str], group_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """How many shingles each line of ``a`` shares with each of ``b`` in its own group, and how many each line has."""
    low, bits = np.uint64(0xFFFFFFFF), np.uint64(32)
    xs, ys = shingles(a), shingles(b)
    x, y = (xs >> bits).astype(np.int64), (ys >> bits).astype(np.int64)
    keys_x, keys_y = group_a[x] << bits | xs & low, group_b[y] << bits | ys & low
    order = np.argsort(keys_y)
    keys_y, other = keys_y[order], y[order]
    first = np.searchsorted(keys_y, keys_x)
    many = np.searchsorted(keys_y, keys_x, "right") - first
    met = np.flatnonzero(many)
    x_met, first, many = x[met], first[met], many[met]
    both = np.zeros(len(a) * len(b), np.int64)
    ends = np.cumsum(many)
    cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, MATCHES))
    for i, j in zip(cuts, [*cuts[1:], len(many)]):
        n = many[i:j]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        both += np.bincount(np.repeat(x_met[i:j] * len(b), n) + other[np.repeat(first[i:j], n) + within], minlength=len(both))
    return both.reshape(len(a), len(b)), np.bincount(x, minlength=len(a)), np.bincount(y, minlength=len(b))


def _links_of_blocks(blocks: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between the lines of ``xs`` and ``ys`` in each row that are alike and of different parts."""

    def links(rows: list[tuple]) -> pd.DataFrame:
        x, part_x, lines_x, y, part_y, lines_y = (np.concatenate(column) for column in zip(*rows))
        groups = [np.repeat(np.arange(len(rows), dtype=np.uint64), [len(row[k]) for row in rows]) for k in (0, 3)]
        both, size_x, size_y = shared_shingles(lines_x.tolist(), groups[0], lines_y.tolist(), groups[1])
        i, j = np.nonzero(both)
        shared = both[i, j]
        alike = (shared >= threshold * (size_x[i] + size_y[j] - shared)) & (part_x[i] != part_y[j])
        return pd.DataFrame({"a": x[i[alike]], "b": y[j[alike]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                rows.append(row)
                held += len(row[0]) + len(row[3])
                if held >= 2 * BLOCK:
                    yield links(rows)
                    rows, held = [], 0
        if rows:
            yield links(rows)

    ship_functions()
    return blocks.select(*(f"{side}.{field}" for side in ("xs", "ys") for field in ("node", "part", "line"))).toDF(
        "x", "part_x", "lines_x", "y", "part_y", "lines_y").mapInPandas(run, "a bigint, b bigint").distinct()


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The lines of ``docs`` (doc_id, text) that repeat an earlier line, exactly or nearly.

    Returns (doc_id, text_hash, pos, component): ``pos`` counts the lines of a
    text from 0 and ``component`` names the group of like lines, of which the
    one with the smallest (doc_id, text_hash, pos) is not listed.

    Lines under ``MIN_CHARS`` characters are only listed if they repeat one
    exactly, up to case and white space. Blank lines are never listed. Null and
    empty texts have no lines; a null doc_id sorts first. Rows that repeat both
    doc_id and text count as one document. Other columns are ignored.
    """
    lines = materialize(_with_bands(docs))
    members = shared_groups(lines.select(F.explode("bands").alias("key"), "node"))
    nodes = materialize(members.select("node").distinct())
    few = nodes.count() <= BROADCAST_LINES
    texts = materialize(_texts(docs).join(F.broadcast(nodes) if few else nodes, "node").dropDuplicates(["node"]))
    if (texts.agg(F.sum(F.length("line"))).first()[0] or 0) <= BROADCAST_CHARS:
        texts = F.broadcast(texts)

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(similarities(a.tolist(), b.tolist()) >= threshold)

    def verify(pairs: DataFrame) -> DataFrame:
        ship_functions()
        return (pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
                .where(alike("line_a", "line_b")).select("a", "b"))

    slots = F.ceil(F.col("size") / SPREAD)

    def blocks(nodes: DataFrame, slot: Column, name: str) -> DataFrame:
        return (nodes.join(texts, "node")
                .withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK)))
                .withColumn("slot", slot).groupBy("key", "slot", "block")
                .agg(F.collect_list(F.struct("node", "part", "line")).alias(name)).drop("block"))

    def compare(loose: DataFrame, others: DataFrame) -> DataFrame:
        xs = blocks(loose, F.pmod("block", slots), "xs")
        others = others.join(loose.select("key").distinct(), "key", "left_semi")  # before texts are attached
        ys = blocks(others, F.explode(F.sequence(F.lit(0).cast("bigint"), slots - 1)), "ys")
        return _links_of_blocks(xs.join(ys, ["key", "slot"]), threshold)

    named = (lines.drop("bands").join(link_members(members, verify, compare), "node", "left")
             .select("doc_id", "text_hash", "pos", F.coalesce("component", "node").alias("component")))
    several = named.groupBy("component").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    copies = materialize(named.join(several, "component"))
    first = copies.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash", "pos")).alias("first"))
    return (copies.join(first, "component")
            .where(~F.struct("doc_id", "text_hash", "pos").eqNullSafe(F.col("first")))
            .select("doc_id", "text_hash", "pos", "component").distinct())


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with its columns, its texts without the lines that ``repeated_lines`` lists.

    Every row stays; a text whose lines all stand elsewhere becomes empty.
    """
    doc, row, removed = (unused(docs, name) for name in ("listed_id", "listed_text", "removed"))
    gone = (repeated_lines(docs, threshold).groupBy(F.col("doc_id").alias(doc), F.col("text_hash").alias(row))
            .agg(F.collect_set("pos").alias(removed)))
    joined = docs.join(gone, docs["doc_id"].cast("bigint").eqNullSafe(F.col(doc))
                       & (F.xxhash64(docs["text"]) == F.col(row)), "left")
    left = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda line, i: ~F.array_contains(removed, i)), "\n")
    text = F.when(F.col(removed).isNull(), docs["text"]).otherwise(left)
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
