"""Licence notices in texts, found with a bounded number of edits.

A notice with at most k edits, cut into k + 1 pieces, keeps one of them
unchanged. So the pieces are searched as exact seeds, which is fast, and only the
surroundings of a seed go to the ``regex`` library's matching with bounded
errors, which decides and gives the span.

Texts are compared as bytes: A-Z lower-cased, and words (ASCII letters, digits
and everything beyond ASCII) joined by single spaces.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_functions

#: Phrases that name a licence by themselves; they count only where they stand exactly.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Short notices and their labels; they may be edited.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: One edit is allowed for so many bytes of a notice.
BYTES_PER_EDIT = 10

SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
NORMAL = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b" " * len(SEPARATORS) + bytes(range(97, 123)))


class Found(NamedTuple):
    """A notice in a text: words ``first`` to ``last`` (from 0), and the edits it took."""

    label: str
    first: int
    last: int
    edits: int
    length: int


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


def places(joined: bytes, phrase: str) -> list[int]:
    """Where the words of ``phrase`` begin in ``joined``, which has a space at both ends."""
    sought, found, at = f" {phrase} ".encode(), [], -1
    while (at := joined.find(sought, at + 1)) >= 0:
        found.append(at + 1)
    return found


def seeds(notice: bytes, edits: int) -> list[tuple[int, bytes]]:
    """``notice`` in ``edits`` + 1 pieces, each with its place."""
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


class Scanner:
    """Finds every notice with up to its number of edits."""

    def __init__(self, notices: Mapping[str, str]):
        import regex

        self.notices = []
        for notice, label in notices.items():
            raw = notice.encode()
            edits = len(raw) // BYTES_PER_EDIT
            pattern = regex.compile(b"(?:" + regex.escape(raw, literal_spaces=True) + b"){e<=%d}" % edits, regex.BESTMATCH)
            self.notices.append((label, raw, edits, seeds(raw, edits), pattern))

    def scan(self, joined: bytes) -> list[Found]:
        out = []
        for label, raw, edits, pieces, pattern in self.notices:
            windows = []
            for offset, piece in pieces:
                at = -1
                while (at := joined.find(piece, at + 1)) >= 0:
                    start = at - offset - edits
                    windows.append((max(0, start), start + len(raw) + 2 * edits))
            reach = 0
            for start, end in sorted(windows):
                start = max(start, reach)
                while start < end and (match := pattern.search(joined, start, end)):
                    first = joined.count(b" ", 0, match.start() + 1) - 1
                    words = len(joined[match.start():match.end()].split())
                    out.append(Found(label, max(0, first), max(0, first) + words - 1, sum(match.fuzzy_counts), len(raw)))
                    start = reach = match.end()
        return out


SCHEMA = """doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string,
labels string, score double, notices array<struct<label: string, first: bigint, last: bigint, edits: bigint>>"""


def scan_licences(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """The licences named in every row of ``docs`` (doc_id, text).

    n_base counts the places of ``phrases``, first_word and last_word are the
    smallest and largest word they start at, base_labels their labels. labels
    adds those of the ``notices`` found with edits, listed with their word spans.
    score is 1 for an exact phrase, else the largest share of a notice left
    unedited, or 0 where nothing was found.

    Null and empty texts have no words and no labels. Repeated rows each get
    their result; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(notices)
        for x in batches:
            rows = []
            for doc, text in zip(x["doc_id"].astype("Int64"), x["text"]):
                words = normal_words(text)
                joined = b" " + b" ".join(words) + b" "
                base = [(at, label) for phrase, label in phrases.items() for at in places(joined, phrase)]
                near = scanner.scan(joined)
                starts = [at for at, _ in base]
                named = {label for _, label in base}
                rows.append((
                    doc, len(words), len(base),
                    joined.count(b" ", 0, min(starts)) - 1 if base else None,
                    joined.count(b" ", 0, max(starts)) - 1 if base else None,
                    ",".join(sorted(named)), ",".join(sorted(named | {f.label for f in near})),
                    1.0 if base else max((1 - f.edits / f.length for f in near), default=0.0),
                    [{"label": f.label, "first": f.first, "last": f.last, "edits": f.edits} for f in near]))
            out = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_base", "first_word", "last_word",
                                              "base_labels", "labels", "score", "notices"])
            yield out.astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    ship_functions()
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(run, SCHEMA)
