"""N-grams on disk: compressed rows on their way between tasks, and tables of hashes that workers map into memory.

An n-gram is a row of word numbers, and is told by a 64-bit hash of them.
``Deal`` says which part of a table it lies in. A table keeps 32 bits of each
hash beside an index by about as many further bits as the part has room for, so
that a lookup takes an unknown n-gram for a known one about once in a billion
times. Its values take a byte each; the few larger ones are listed apart.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

#: Columns of packed n-grams: their part, how many they are, the numbers they take unpacked, and these.
PACKED = "part int, n bigint, numbers bigint, data binary"


def mix(columns: np.ndarray) -> np.ndarray:
    """One hash for each row of whole numbers."""
    value = columns[:, 0].astype(np.uint64)
    for k in range(1, columns.shape[1]):
        value = (value ^ value >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + columns[:, k].astype(np.uint64)
        value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (value ^ value >> np.uint64(32)).astype(np.int64)


@dataclass
class Deal:
    """Deals n-grams to 2 ** ``bits`` parts so that those with one context (all words but the last) lie together.

    Of longer n-grams, those that agree in all words but the first and last lie together too, which leaves little
    to add up for the next lower order. ``frequent`` (sorted) are words too common for that.
    """

    bits: int
    frequent: np.ndarray

    def parts(self, rows: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(rows), np.int64)
        value = mix(rows[:, :-1] if rows.shape[1] > 1 else rows)
        if rows.shape[1] > 2:
            last = rows[:, -2]
            at = np.minimum(np.searchsorted(self.frequent, last), len(self.frequent) - 1)
            value = np.where(self.frequent[at] == last, value, mix(rows[:, 1:-1]))
        return (value.astype(np.uint64) >> np.uint64(64 - self.bits)).astype(np.int64)


def by_part(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every part that occurs, with the places of its rows in their order."""
    order = np.argsort(parts.astype(np.min_scalar_type(parts.max(initial=0))), kind="stable")  # small types sort faster
    cuts = np.flatnonzero(np.diff(parts[order], prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(parts)]):
        yield int(parts[order[a]]), order[a:b]


def pack(rows: np.ndarray, counts: np.ndarray, deal: Deal) -> Iterator[pd.DataFrame]:
    """The n-grams and their counts as one compressed row for each part. Sorted as by ``merge``, they take least room."""
    found = []
    for part, own in by_part(deal.parts(rows)):
        words, codes = np.unique(rows[own].T, return_inverse=True)
        numbers = np.concatenate([np.diff(words, prepend=0), codes.ravel(), counts[own]]).astype(np.int64)
        octets = numbers.view(np.uint8)
        planes = np.stack([octets[k::8] for k in range(8)]).tobytes()  # most bytes of small numbers are 0
        found.append((part, len(own), len(numbers), pa.compress(planes, codec="zstd", asbytes=True)))
    yield pd.DataFrame(found, columns=["part", "n", "numbers", "data"])


def unpack(n: int, numbers: int, data: bytes, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams and counts of one packed row."""
    planes = np.frombuffer(pa.decompress(data, numbers * 8, codec="zstd", asbytes=True), np.uint8)
    found = np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel()
    words, codes, counts = np.split(found, [numbers - n * (order + 1), numbers - n])
    return np.cumsum(words)[codes.reshape(order, n)].T, counts


def starts(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def merge(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram once, with the sum of its counts.

    They are sorted by the last word but one, then by those before it, and by the last word at the end, so that
    n-grams with one context follow each other.
    """
    rows, counts = held[0] if len(held) == 1 else map(np.concatenate, zip(*held))
    key, *rest = rows.T[[*range(rows.shape[1] - 2, -1, -1), -1]]
    size = int(rows.max(initial=0)) + 1
    for column in rest:  # one number tells all words up to this column
        if (int(key.max(initial=0)) + 1) * size >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * size + column
    order = np.argsort(key)
    first = starts(key[order])
    del key
    return rows[order[first]], np.add.reduceat(counts[order], first) if len(first) else counts


@dataclass
class Table:
    """``width`` whole numbers for each hash, the first of them the largest, in ``<folder>/<part>-<name>.npy``."""

    folder: str
    width: int

    def write(self, part: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write one part; a task that runs again writes the same."""
        bits = max(0, len(keys).bit_length() - 3)
        keys = keys & (1 << 32 + bits) - 1
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        buckets = np.searchsorted(keys >> 32, np.arange((1 << bits) + 1))
        large = np.flatnonzero(values[:, 0] >= 255)
        os.makedirs(self.folder, exist_ok=True)
        for name, data in (
                ("keys", np.concatenate([[bits], buckets, keys & 0xFFFFFFFF]).astype(np.uint32)),
                ("values", np.minimum(values, 255).astype(np.uint8)),
                ("large", np.column_stack([large, values[large]]).astype(np.int64))):
            own = os.path.join(self.folder, f"{uuid.uuid4().hex}.npy")
            np.save(own, data)
            os.replace(own, os.path.join(self.folder, f"{part}-{name}.npy"))

    def _read(self, part: int, *names: str) -> list[np.ndarray] | None:
        paths = [os.path.join(self.folder, f"{part}-{name}.npy") for name in names]
        return [np.asarray(np.load(x, mmap_mode="r")) for x in paths] if os.path.exists(paths[0]) else None

    def first_values(self, part: int) -> np.ndarray:
        """The first number of every hash in a part."""
        found = self._read(part, "values", "large")
        if found is None:
            return np.zeros(0, np.int64)
        values = found[0][:, 0].astype(np.int64)
        values[found[1][:, 0]] = found[1][:, 1]
        return values

    def look_up(self, keys: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """The numbers of each key, 0 for those unknown."""
        return self.find(keys, parts)[0]

    def find(self, keys: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of each key and its place in its part, 0 and -1 for those unknown.

        Only the pages that hold them are read, one after another, and a repeated key is sought once.
        """
        out, places = np.zeros((len(keys), self.width), np.int64), np.full(len(keys), -1)
        for part, own in by_part(parts):
            found = self._read(part, "keys", "values", "large")
            if found is None:
                continue
            known, values, large = found
            bits = int(known[0])
            buckets, known = known[1:(1 << bits) + 2], known[(1 << bits) + 2:]
            sought, back = np.unique(keys[own] & (1 << 32 + bits) - 1, return_inverse=True)
            sought, bucket = sought & 0xFFFFFFFF, sought >> 32
            low, end = buckets[bucket].astype(np.int64), buckets[bucket + 1].astype(np.int64)
            high = end
            for _ in range(int((end - low).max()).bit_length()):  # bisects all buckets at once
                middle = low + high >> 1
                less = (low < high) & (known[np.minimum(middle, len(known) - 1)] < sought)
                low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
            at = np.minimum(low, len(known) - 1)
            hit = (low < end) & (known[at] == sought)
            numbers = np.where(hit[:, None], values[at], 0).astype(np.int64)
            big = numbers[:, 0] == 255
            numbers[big] = large[np.searchsorted(large[:, 0], at[big]), 1:]
            out[own], places[own] = numbers[back], np.where(hit, at, -1)[back]
        return out, places
