"""SimHash fingerprints, and the documents whose fingerprints nearly agree.

Fingerprints of 64 bits are linked if at most ``max_bits`` differ. Candidates
come from anchor points: the code words of a covering code. A fingerprint is cut
into three parts, and each time one part is left out. Of two fingerprints at
most 4 bits apart, at most 2 of those bits remain if the part with most of them
is left out. On 23 of the 42 or 43 bits that stay the anchors are the words of
the binary Golay code, which lie within 3 bits of every point; on the others
every value is an anchor. Some point lies within 1 bit of both fingerprints, and
the anchor covering it is within radius 3 + 1 of both. Each fingerprint is
replicated to every anchor that near (75 on average), and only fingerprints at
one anchor are compared. There are over 10 billion anchors, so unrelated
documents hardly ever meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.columns import unused
from tidemark.llm.components import link_members, shared_groups, shuffled
from tidemark.llm.store import materialize
from tidemark.session import ship_functions

#: First bit and number of bits of what stays when a part is left out; it goes on at bit 0 after bit 63.
WINDOWS = (0, 43), (21, 43), (43, 42)
#: Bits of a window that the Golay code covers, and its generator polynomial.
GOLAY_BITS, GOLAY_CHECKS, GOLAY_POLYNOMIAL = 23, 11, 0b101011100011
#: Shingles hashed at a time, so that memory doesn't grow with a text.
BLOCK = 1 << 18
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of the ``shingle``-word shingles of ``text`` as a signed 64-bit integer.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it
    is set in over half of the shingles' XXH64 (seed 42), repeats included.
    Texts shorter than a shingle count whole; texts without words get 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    last = min(shingle, len(words)) - 1
    starts, ends = (ends - sizes)[:len(words) - last], ends[last:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.fromiter((xxh64_intdigest(joined[i:j], SEED) for i, j in spans), np.uint64)
        counts += np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    bits = counts * 2 > len(starts)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every row; null texts get 0."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            yield pd.DataFrame({"doc_id": x["doc_id"].astype("Int64"),
                                "fingerprint": [fingerprint(t, shingle) for t in x["text"]]})

    ship_functions()
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(run, "doc_id bigint, fingerprint bigint")


def _syndromes(points: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit points by the generator polynomial; code words have 0."""
    left = points.astype(np.int64)
    for bit in range(GOLAY_BITS - 1, GOLAY_CHECKS - 1, -1):
        left = np.where(left >> bit & 1, left ^ (GOLAY_POLYNOMIAL << (bit - GOLAY_CHECKS)), left)
    return left


def _near_codewords() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Error patterns by syndrome: the one within the covering radius, then those one bit beyond (ends, patterns)."""
    patterns = {n: np.array([sum(1 << b for b in bits) for bits in combinations(range(GOLAY_BITS), n)])
                for n in range(5)}
    inside = np.concatenate([patterns[n] for n in range(4)])
    nearest = np.zeros(1 << GOLAY_CHECKS, np.int64)
    nearest[_syndromes(inside)] = inside
    found = _syndromes(patterns[4])
    order = np.argsort(found, kind="stable")
    return nearest, np.searchsorted(found[order], np.arange((1 << GOLAY_CHECKS) + 1)), patterns[4][order]


def anchors(fingerprints: np.ndarray, codewords: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor within the radius of each fingerprint: positions in the input and anchor keys."""
    nearest, first, beyond = codewords
    rows, keys = [], []
    prints = fingerprints.view(np.uint64)
    for window, (start, width) in enumerate(WINDOWS):
        turned = prints >> np.uint64(start) | prints << np.uint64(64 - start) if start else prints
        part = (turned & np.uint64((1 << width) - 1)).astype(np.int64)
        point, exact = part & (1 << GOLAY_BITS) - 1, part >> GOLAY_BITS
        syndrome = _syndromes(point)
        word = point ^ nearest[syndrome]
        for flip in (0, *(1 << b for b in range(width - GOLAY_BITS))):
            rows.append(np.arange(len(part)))
            keys.append(window << 43 | (exact ^ flip) << GOLAY_BITS | word)
        many = first[syndrome + 1] - first[syndrome]
        row = np.repeat(np.arange(len(part)), many)
        within = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
        rows.append(row)
        keys.append(window << 43 | exact[row] << GOLAY_BITS | (point[row] ^ beyond[first[syndrome][row] + within]))
    return np.concatenate(rows), np.concatenate(keys)


def at_anchors(prints: DataFrame) -> DataFrame:
    """(key, node): each fingerprint of ``prints`` (node) at every anchor near it."""
    codewords = _near_codewords()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            points = x["node"].to_numpy(np.int64)
            rows, keys = anchors(points, codewords)
            yield pd.DataFrame({"key": keys, "node": points[rows]})

    ship_functions()
    return prints.mapInPandas(run, "key bigint, node bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    Documents are linked if at most ``max_bits`` (0 to 4) bits of their
    fingerprints differ; ``component_id`` is the smallest doc_id reachable over
    such links. Equal fingerprints are compared once, however many documents
    have them. Null and empty texts share fingerprint 0. Rows with a null or
    repeated doc_id get a result each; a component without any doc_id has a null
    ``component_id``. Other columns are ignored.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")
    prints = materialize(with_fingerprints(docs, shingle))
    nodes = prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("first"))
    found = link_members(shared_groups(at_anchors(nodes.select("node"))), lambda pairs: pairs.where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    named = nodes.join(shuffled(found), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = named.join(shuffled(least), "component").select(F.col("node").alias("fingerprint"), "component_id")
    return prints.join(shuffled(groups), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that of the smallest doc_id.

    Rows without a doc_id can't be told apart and stay; of rows that repeat a doc_id one stays.
    """
    chosen_id = unused(docs, "chosen_id")
    first = (near_duplicates(docs, shingle, max_bits).where("doc_id = component_id")
             .select(F.col("doc_id").alias(chosen_id)).distinct())
    chosen = docs.join(shuffled(first), docs["doc_id"] == F.col(chosen_id)).drop(chosen_id).dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.where("doc_id is null"))
