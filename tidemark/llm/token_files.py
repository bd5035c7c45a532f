"""Token ids in files of fixed-width bit fields, with random access.

An id takes the fewest bits that hold every id of the vocabulary. A file holds,
little-endian:

    blocks      ``BLOCK`` ids each (the last fewer), every block from a whole byte on
    offsets     where each block begins, and where the last ends (64 bits each)
    documents   doc_id (64 bits), then the first id of each document and the end (64 bits), then
                a byte that is 0 where the doc_id is null
    tail        bits per id, number of blocks, documents and ids (64 bits each), ``MAGIC``

Files lie in a folder that all workers reach by path. Names sort in the order of
the documents.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import materialize
from tidemark.llm.tokens import kept_encoder, vocabulary_size
from tidemark.session import ship_functions

BLOCK = 1 << 15
MAGIC = b"bitids01"
TAIL = 4 * 8 + len(MAGIC)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    fields = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(fields[:, :bits], bitorder="little").tobytes()


def unpack_bits(packed: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a block."""
    fields = np.zeros((count, 32), np.uint8)
    fields[:, :bits] = np.unpackbits(packed, bitorder="little", count=count * bits).reshape(count, bits)
    return np.packbits(fields, bitorder="little").view("<u4")


def write_file(path: str, docs: Iterable[tuple[int | None, np.ndarray]], bits: int) -> int:
    """Write documents (doc_id, ids) in order, a block at a time; the number of ids."""
    offsets, names, known, starts, waiting, held = [0], [], [], [0], [], 0
    with open(path, "xb") as file:

        def flush(least: int) -> tuple[list[np.ndarray], int]:
            ids = np.concatenate([*waiting, np.zeros(0, "<u4")])
            at = 0
            while len(ids) - at >= least:
                file.write(packed := pack_bits(ids[at:at + BLOCK], bits))
                offsets.append(offsets[-1] + len(packed))
                at += BLOCK
            return [ids[at:]], max(0, len(ids) - at)

        for doc, ids in docs:
            names.append(0 if doc is None else doc)
            known.append(doc is not None)
            starts.append(starts[-1] + len(ids))
            waiting.append(ids)
            held += len(ids)
            if held >= BLOCK:
                waiting, held = flush(BLOCK)
        if held:
            flush(1)
        for values, kind in ((offsets, "<i8"), (names, "<i8"), (starts, "<i8"), (known, "u1")):
            file.write(np.array(values, kind).tobytes())
        file.write(np.array([bits, len(offsets) - 1, len(names), starts[-1]], "<i8").tobytes() + MAGIC)
    return starts[-1]


class TokenFile:
    """A file of ids, mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        if data[-len(MAGIC):].tobytes() != MAGIC:
            raise ValueError(f"{path} holds no token ids")
        self.data = data
        self.bits, blocks, docs, self.size = data[-TAIL:-len(MAGIC)].view("<i8").tolist()
        at = len(data) - TAIL - docs - 8 * (blocks + 1 + docs + docs + 1)
        index = np.frombuffer(data[at:len(data) - TAIL - docs].tobytes(), "<i8")
        self.offsets, self.doc_ids, self.starts = np.split(index, [blocks + 1, blocks + 1 + docs])
        self.known = data[len(data) - TAIL - docs:len(data) - TAIL].astype(bool)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end``; only the blocks that hold them are read."""
        first = start // BLOCK
        parts = [np.zeros(0, "<u4")]
        for block in range(first, -(-end // BLOCK)):
            count = min(BLOCK, self.size - block * BLOCK)
            parts.append(unpack_bits(self.data[self.offsets[block]:self.offsets[block + 1]], self.bits, count))
        return np.concatenate(parts)[start - first * BLOCK:end - first * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Every document: doc_id, start and ids. Runs of short ones are unpacked together."""
        at = 0
        while at < len(self.doc_ids):
            to = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + 8 * BLOCK, "right")) - 1)
            to = min(to, len(self.doc_ids))
            base = int(self.starts[at])
            ids = self.ids(base, int(self.starts[to]))
            for i in range(at, to):
                yield (int(self.doc_ids[i]) if self.known[i] else None, int(self.starts[i]),
                       ids[self.starts[i] - base:self.starts[i + 1] - base])
            at = to


def write_documents(docs: DataFrame, folder: str, tokenizer: str, end: int) -> DataFrame:
    """Write the ids of every row of ``docs`` (doc_id, text) to files in ``folder``, in ascending doc_id order.

    Returns the files: path, first (the number of ids in the files before it)
    and n_ids. Null texts count as empty and give the end id alone. A null
    doc_id sorts first; rows that repeat a doc_id are all written, in the order
    of their texts' hashes. Other columns are ignored. A task that runs again
    writes a file of its own, and only the files returned count.
    """
    bits = max(1, int(max(vocabulary_size(tokenizer) - 1, end)).bit_length())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = kept_encoder(tokenizer, end)

        def rows() -> Iterator[tuple[int | None, np.ndarray]]:
            for x in batches:
                ids = x["doc_id"].astype("Int64")
                yield from zip((None if pd.isna(i) else int(i) for i in ids), encode(x["text"].tolist()))

        os.makedirs(folder, exist_ok=True)
        part = TaskContext.get().partitionId()
        path = os.path.join(folder, f"{part:06d}-{uuid.uuid4().hex}.ids")
        yield pd.DataFrame({"part": [part], "path": [path], "n_ids": [write_file(path, rows(), bits)]})

    ship_functions()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("h"))
               .repartitionByRange(parts, "doc_id", "h").sortWithinPartitions("doc_id", "h").drop("h"))
    files = materialize(ordered.mapInPandas(run, "part int, path string, n_ids bigint"))
    # One row per file, however many documents it holds.
    rows = sorted(tuple(x) for x in files.collect())
    first = accumulate((n for _, _, n in rows), initial=0)
    return docs.sparkSession.createDataFrame(
        [(path, at, n) for (_, path, n), at in zip(rows, first)], "path string, first bigint, n_ids bigint")


def read_documents(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in ``files``, as ``write_documents`` returns them.

    ``start`` counts the ids of all documents before; ``ids`` has 32 bits per id, little-endian.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            for path, first in zip(x["path"], x["first"]):
                rows, held = [], 0
                for doc, start, ids in TokenFile(path).documents():
                    rows.append((doc, first + start, len(ids), ids.tobytes()))
                    held += len(ids)
                    if held > 1 << 21:
                        yield table(rows)
                        rows, held = [], 0
                yield table(rows)

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"]).astype({"doc_id": "Int64"})

    ship_functions()
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "path").mapInPandas(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
