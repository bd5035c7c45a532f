"""Language of texts, told in two steps: the family, then the language within it.

Both steps are one-versus-one linear support vector machines on hashed character
1- to 3-grams, so closely related languages are only ever told from each other.
The machines are fitted on a bounded sample of labelled rows; every text is then
scored where it lies, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_functions

#: Languages of one family by ISO 639-1 code; any other label is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
#: Hashed features, and labelled rows used for each language (about so many are drawn by hash).
FEATURES = 1 << 12
ROWS_PER_LANGUAGE = 500
#: Characters counted at a time, so that memory doesn't grow with a text.
BLOCK = 1 << 20


def features(text: str | None) -> np.ndarray:
    """Square roots of the hashed 1- to 3-gram counts of the letters and spaces of a text, at length 1."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    counts = np.zeros(FEATURES)
    for at in range(0, len(points), BLOCK):
        x = points[at:at + BLOCK].astype(np.uint32)
        x = np.where((x >= 97) & (x <= 122) | (x >= 0xAA), x, np.uint32(32))
        x = x[np.concatenate([[True], (x[1:] != 32) | (x[:-1] != 32)])]
        mixed = np.zeros(len(x), np.uint32)
        for n in range(min(3, len(x))):
            mixed = mixed[:len(x) - n] * np.uint32(0x01000193) + x[n:]
            counts += np.bincount((mixed + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(20), minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-12)).astype(np.float32)


def fit_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights, the last one constant, of a linear machine with squared hinge loss, by accelerated descent."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(float)
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    rate = 1 / (2 * 2 + penalty)
    old = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * y * short))
        old, ahead = new, new + k / (k + 3) * (new - old)
    return old


class Vote:
    """One-versus-one machines over ``names``; the name with most votes wins, then the larger margins."""

    def __init__(self, names: list[str], x: np.ndarray, labels: np.ndarray):
        self.names, self.pairs = names, list(combinations(range(len(names)), 2))
        fits = []
        for a, b in self.pairs:
            rows = np.isin(labels, [names[a], names[b]])
            fits.append(fit_machine(x[rows], labels[rows] == names[a]))
        self.weights = np.array(fits).reshape(len(self.pairs), -1)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the name for each row, and the smallest of its confidences (0 to 1)."""
        if not self.pairs:
            return np.zeros(len(x), int), np.ones(len(x))
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        votes, sure = np.zeros((len(x), len(self.names))), np.ones((len(x), len(self.names)))
        for (a, b), margin in zip(self.pairs, margins.T):
            chance = 1 / (1 + np.exp(-np.clip(3 * margin, -50, 50)))
            for name, p in ((a, chance), (b, 1 - chance)):
                votes[:, name] += (p > 0.5) + p / (len(self.pairs) + 1)
                sure[:, name] = np.minimum(sure[:, name], p)
        best = votes.argmax(1)
        return best, sure[np.arange(len(x)), best]


class LanguageModel:
    """The family vote and one vote within each family."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        family = {code: name for name, codes in FAMILIES.items() for code in codes}
        families = np.array([family.get(code, code) for code in labels], object)
        self.families = Vote(sorted(set(families)), x, families)
        self.languages = [Vote(sorted(set(labels[families == name])), x[families == name], labels[families == name])
                          for name in self.families.names]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.predict(x)
        names = np.full(len(x), UNKNOWN, object)
        for k, vote in enumerate(self.languages):
            if len(rows := np.flatnonzero(family == k)):
                best, sure = vote.predict(x[rows])
                names[rows] = np.array(vote.names, object)[best]
                score[rows] *= sure
        return names, score


def fit_languages(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """A model from rows with text and lang, of which about ``rows_per_language`` are used for each language.

    Rows are drawn by a hash of their text. Rows without text, letters or label are left out; None if none is left.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    drawn = known.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 30)) * F.col("n") < rows_per_language * (1 << 30))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            yield pd.DataFrame({"lang": x["lang"], "x": [features(t).tobytes() for t in x["text"]]})

    ship_functions()
    rows = drawn.select("lang", "text").mapInPandas(run, "lang string, x binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], bytes(r["x"])))
    return LanguageModel(np.array([np.frombuffer(r["x"], np.float32) for r in rows]),
                         np.array([r["lang"] for r in rows], object))


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text); other columns are ignored.

    Texts that are null or have no letter get ``und`` and score 0, and so does everything without a model.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            names, scores = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
            lettered = np.flatnonzero(x["lettered"].to_numpy(bool))
            if model and len(lettered):
                texts = x["text"].to_numpy()
                for rows in np.array_split(lettered, -(-len(lettered) // 1000)):
                    names[rows], scores[rows] = model.predict(np.array([features(t) for t in texts[rows]]))
            yield pd.DataFrame({"doc_id": x["doc_id"].astype("Int64"), "lang_pred": names, "score": scores})

    ship_functions()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col("doc_id").cast("bigint"), "text", lettered).mapInPandas(
        run, "doc_id bigint, lang_pred string, score double")
