"""Harmonic packing: documents of like length share training sequences, and cut ones fill the gaps.

A document whose length is at most capacity / k, but over capacity / (k + 1),
belongs to class k, and k documents of that class go into a sequence whole. The
gap they leave is filled with pieces of documents that are cut: those longer
than a sequence, or the next to come if none is at hand. Each task fills the
sequences of its classes on its own, so nothing is shuffled. What is open at a
task's end is laid end to end; its last sequences have lengths that are powers
of two, so no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import kept_encoder
from tidemark.session import ship_functions

SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
#: Sequence ids hold the number of the partition above so many bits, and a count below.
COUNT_BITS = 40


class Piece(NamedTuple):
    """A run of a document's ids, from ``start`` on."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])


class Bins:
    """The open sequence of every class, and the cut documents that fill gaps.

    Either no sequence waits for its gap to be filled or no cut document is at
    hand. At most a sequence for each class, one that waits, and two sequences'
    worth of cut documents are held.
    """

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[Piece]] = {}
        self.waiting: list[Piece] = []
        self.gap = 0
        self.spare: list[Piece] = []
        self.done: list[tuple] = []

    def _close(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((piece.doc_id, piece.start, len(piece.ids), piece.ids.tobytes(), piece.doc_tokens,
                              self.next_id, offset))
            offset += len(piece.ids)
        self.next_id += 1

    def _fill(self) -> None:
        """Put cut documents into the gap of the sequence that waits."""
        while self.gap and self.spare:
            piece, rest = self.spare.pop().cut(self.gap)
            self.waiting.append(piece)
            self.gap -= len(piece.ids)
            if len(rest.ids):
                self.spare.append(rest)
        if self.waiting and not self.gap:
            self._close(self.waiting)
            self.waiting = []

    def add(self, piece: Piece) -> None:
        """Place a whole document."""
        if self.gap:
            self.spare.append(piece)
            self._fill()
            if not self.spare:
                return
            piece = self.spare.pop()
        while len(piece.ids) > self.capacity:
            full, piece = piece.cut(self.capacity)
            self._close([full])
        if piece.start and sum(len(x.ids) for x in self.spare) < self.capacity:
            self.spare.append(piece)
            return
        many = self.capacity // len(piece.ids)
        pieces = self.open.setdefault(many, [])
        pieces.append(piece)
        if len(pieces) == many:
            self.waiting = self.open.pop(many)
            self.gap = self.capacity - sum(len(x.ids) for x in self.waiting)
            self._fill()

    def finish(self) -> None:
        """Lay everything still open end to end."""
        self.spare += [*self.waiting, *(piece for pieces in self.open.values() for piece in pieces)]
        self.waiting, self.open = [], {}
        left = sum(len(piece.ids) for piece in self.spare)
        while left:
            self.gap = min(self.capacity, 1 << left.bit_length() - 1)
            left -= self.gap
            self._fill()


def pack_documents(docs: DataFrame, tokenizer: str, end: int = 0, capacity: int = 1024) -> DataFrame:
    """One row per piece of every row of ``docs`` (doc_id, text).

    ``tokenizer`` is the text of a tokenizer file and ``end`` the id put after
    each document. A piece has its ``ids`` (little-endian, 32 bits each), the
    ``start`` in its document, that document's ``doc_tokens``, and its place:
    ``sequence_id`` and ``offset``. Null and empty texts give one piece, the end
    id. Rows with a null or repeated doc_id are packed like any other; other
    columns are ignored.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError("capacity must be a power of two")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = kept_encoder(tokenizer, end)
        bins = Bins(capacity, TaskContext.get().partitionId() << COUNT_BITS)

        def table() -> pd.DataFrame:
            out = pd.DataFrame(bins.done, columns=[c.split()[0] for c in SCHEMA.split(", ")])
            bins.done = []
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc, ids in zip(batch["doc_id"].astype("Int64"), encode(batch["text"].tolist())):
                bins.add(Piece(doc, 0, ids, len(ids)))
                if len(bins.done) > 10_000:
                    yield table()
        bins.finish()
        yield table()

    ship_functions()
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(run, SCHEMA)
