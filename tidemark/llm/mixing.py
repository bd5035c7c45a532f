"""Mixing documents to target weights of domains that are only known by a classifier.

A naive Bayes classifier, fitted on a table of labelled documents, gives each
document a posterior over the domains. Each document then gets a rate, how often
it goes into the mix, so that the expected tokens of every domain match its
target. The rates solve a nonnegative least-squares problem by projected
gradient steps. Only one sum per domain leaves the executors in each step, and a
document's rate follows from those sums alone, so rates are never stored between
steps. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import unused
from tidemark.llm.store import materialize

#: Domains of the labelled documents, and the share of all tokens that each shall have.
WEIGHTS = {"good": 0.97, "poor": 0.03, "toxic": 0.0}
#: The classifier is fitted on about so many labelled documents, drawn by hash.
MAX_LABELLED = 20_000
#: A term takes part if so many labelled documents of a domain have it, and its share there is
#: so many standard errors above, and so many times, that in the rest. Each domain gives its
#: most telling terms.
MIN_DOCS, MIN_Z, MIN_LIFT, MAX_TERMS = 4, 4.0, 5.0, 2000
#: Steps end when every domain is this near its target (as a share of the targets' sum), or after so many.
TOLERANCE, MAX_STEPS = 1e-3, 40
#: Rates this near a whole number are rounded to it; others are rounded up or down by hash.
SLACK = 0.05


def terms(text: Column) -> Column:
    """The distinct terms of a text: lower-case words of letters, and single symbols."""
    return F.array_distinct(F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+|[^\p{L}\p{N}\s.,]"), F.lit(0)))


def label_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, domain) of about ``MAX_LABELLED`` documents with a row in ``labels`` (doc_id, quality, toxic)."""
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good")
              .when(F.col("quality") == 0, "poor"))
    named = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(domain).alias("domain")).where("domain is not null")
    share = MAX_LABELLED / max(1, named.count())
    drawn = named.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "domain")


def fit_terms(labelled: DataFrame, domains: list[str]) -> DataFrame:
    """(term, weights) from ``labelled`` (text, domain): what the presence of each telling term adds by domain.

    The empty term, which every document has, carries the logarithms of the
    domains' shares and what the absence of all other terms means. The most
    frequent domain has no terms of its own: it is what shows no sign of another.
    """
    known = materialize(labelled.where(F.col("domain").isin(domains)).select("domain", terms(F.col("text")).alias("terms")))
    found = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}  # one row per domain
    sizes, total = [found.get(d, 0) for d in domains], sum(found.values())
    counts = materialize(known.select("domain", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), *(F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)))
        .where(F.col("n") >= MIN_DOCS))
    usual = sizes.index(max(sizes))
    telling = []
    for i, size in enumerate(sizes):
        inside = (F.col(f"n{i}") + 0.5) / (size + 1)
        outside = (F.col("n") - F.col(f"n{i}") + 0.5) / (total - size + 1)
        both = (F.col("n") + 0.5) / (total + 1)
        z = (inside - outside) / F.sqrt(both * (1 - both) * (1 / (size + 1) + 1 / (total - size + 1)))
        absent = F.log((1 - F.least(inside, F.lit(0.999))) / (1 - F.least(outside, F.lit(0.999))))
        telling.append(counts.where(F.lit(i != usual) & (F.col(f"n{i}") >= MIN_DOCS) & (inside >= MIN_LIFT * outside)
                                    & (z >= MIN_Z)).orderBy(F.desc(z), "term").limit(MAX_TERMS)
                       .select("term", F.lit(i).alias("i"), (F.log(inside / outside) - absent).alias("w"), absent.alias("absent")))
    chosen = materialize(reduce(DataFrame.union, telling))

    def by_domain(value: str) -> list[Column]:
        return [F.coalesce(F.sum(F.when(F.col("i") == i, F.col(value))), F.lit(0.0)) for i in range(len(domains))]

    priors = [math.log((size + 0.5) / (total + 0.5 * len(domains))) for size in sizes]
    every = chosen.agg(F.array(*(x + prior for x, prior in zip(by_domain("absent"), priors))).alias("weights"))
    return materialize(chosen.groupBy("term").agg(F.array(*by_domain("w")).alias("weights"))
                       .union(every.select(F.lit("").alias("term"), "weights")))


def posteriors(docs: DataFrame, model: DataFrame, domains: list[str]) -> DataFrame:
    """(doc_id, text_hash, tokens, p) of every row of ``docs``: its words, and one probability per domain."""
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("bigint").alias("tokens"),
        F.concat(terms(F.col("text")), F.array(F.lit(""))).alias("terms"))
    rows = rows.select("row", "doc_id", "text_hash", "tokens", F.explode("terms").alias("term"))
    # The model has MAX_TERMS rows per domain at most. All terms of a row are in one task, so sums form before the shuffle.
    sums = (rows.join(F.broadcast(model), "term").groupBy("row", "doc_id", "text_hash", "tokens")
            .agg(F.array(*(F.sum(F.col("weights")[i]) for i in range(len(domains)))).alias("logs")))
    raised = sums.withColumn("e", F.transform("logs", lambda x: F.exp(x - F.array_max("logs"))))
    whole = F.aggregate("e", F.lit(0.0), lambda a, b: a + b)
    return raised.withColumn("whole", whole).select(
        "doc_id", "text_hash", "tokens", F.transform("e", lambda x: x / F.col("whole")).alias("p"))


def _rate(steps: list[list[float]]) -> Column:
    """A document's rate after ``steps``, each one number per domain: it starts at 1 and never falls below 0."""
    if not steps:
        return F.lit(1.0)
    # One SQL literal: a column object for each number would take the driver longer than the step itself.
    given = F.expr(f"array({', '.join('array(' + ', '.join(f'{x!r}D' for x in step) + ')' for step in steps)})")
    return F.aggregate(given, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate + F.aggregate(
        F.zip_with(step, F.col("p"), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)))


def fit_rates(told: DataFrame, weights: Mapping[str, float]) -> Column:
    """The rate of each row of ``told`` (tokens, p), as an expression over ``p``.

    The domain of the largest weight keeps its expected tokens, which sets the
    other targets. Errors are measured by the inverse of the domains' overlap and
    rates by their tokens, for which a step of 1 always descends.
    """
    domains = sorted(weights)
    n, p = len(domains), [F.col("p")[i] for i in range(len(domains))]

    def sums(rate: Column, *columns: Column) -> np.ndarray:
        rated = told.select("p", (F.col("tokens") * rate).alias("t"))
        return np.array([x or 0.0 for x in rated.agg(*(F.sum(F.col("t") * c) for c in columns)).first()])

    overlap = sums(F.lit(1.0), *(a * b for a in p for b in p)).reshape(n, n)
    inverse = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True)
    shares = np.array([weights[d] for d in domains])
    main = int(shares.argmax())
    target = shares / shares[main] * overlap.sum(1)[main]
    steps: list[list[float]] = []
    while len(steps) < MAX_STEPS:
        short = target - sums(_rate(steps), *p)
        if np.abs(short).max() <= TOLERANCE * target.sum():
            break
        steps.append((inverse @ short).tolist())
    return _rate(steps)


def mixing_rates(docs: DataFrame, labels: DataFrame, weights: Mapping[str, float] = WEIGHTS) -> DataFrame:
    """(doc_id, text_hash, tokens, domain, p, rate, copies) of every row of ``docs`` (doc_id, text).

    ``p`` has a probability for each domain of ``weights`` in sorted order, and
    ``domain`` the likeliest. ``copies`` is the rate as a whole number. Null and
    empty texts have no tokens and the domains' shares as ``p``. Repeated rows
    each get their result. Without labelled documents every domain is as likely.
    Other columns are ignored.
    """
    domains = sorted(weights)
    model = fit_terms(label_domains(docs, labels), domains)
    told = materialize(posteriors(docs, model, domains))
    chance = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(1 << 30)) / (1 << 30)
    near = F.abs(F.col("rate") - F.round("rate")) <= SLACK
    return told.withColumn("rate", fit_rates(told, weights)).select(
        "doc_id", "text_hash", "tokens",
        F.element_at(F.lit(domains), F.array_position("p", F.array_max("p")).cast("int")).alias("domain"), "p", "rate",
        F.when(near, F.round("rate")).otherwise(F.floor(F.col("rate") + chance)).cast("int").alias("copies"))


def mix_documents(docs: DataFrame, labels: DataFrame, weights: Mapping[str, float] = WEIGHTS) -> DataFrame:
    """``docs`` with its columns, each row as often as its rate says."""
    doc, row, copies = (unused(docs, name) for name in ("rated_id", "rated_text", "copies"))
    rates = (mixing_rates(docs, labels, weights).where("copies > 0")
             .select(F.col("doc_id").alias(doc), F.col("text_hash").alias(row), F.col("copies").alias(copies))
             .dropDuplicates([doc, row]))
    joined = docs.join(rates, docs["doc_id"].cast("bigint").eqNullSafe(F.col(doc))
                       & (F.xxhash64(docs["text"]) == F.col(row)))
    return joined.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
