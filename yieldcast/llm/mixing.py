"""Mix documents to target token weights per domain, with soft membership.

A classifier fitted on labelled documents gives each document its probability of
belonging to each domain. Projected-gradient least squares then finds how often
to take each document, so that the expected tokens of every domain match their
targets. Everything runs as DataFrame expressions and aggregates; only a few
numbers per pair of domains and step reach the Spark driver.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_words() -> Column:
    """The lower-case words of ``text``; null counts as empty."""
    return F.split(F.lower(F.coalesce("text", F.lit(""))), r"[ \t-\r]+")


def fit_domains(sample: DataFrame, slots: int = 1 << 14) -> PipelineModel:
    """Naive Bayes over hashed words, from columns ``text`` and ``domain`` of a bounded sample."""
    stages = [
        StringIndexer(inputCol="domain", outputCol="label", handleInvalid="skip", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="_words", outputCol="features", numFeatures=slots, binary=True),
        NaiveBayes(),
    ]
    return Pipeline(stages=stages).fit(sample.where("domain is not null").select(text_words().alias("_words"), "domain"))


def add_domains(docs: DataFrame, model: PipelineModel, output: str = "domains") -> DataFrame:
    """Add each document's probabilities by domain as an array, in the order of :func:`domain_names`."""
    names = docs.drop(output).columns
    # only the words go through the model, so other columns can't clash with its own
    scored = PipelineModel(model.stages[1:]).transform(docs.drop(output).select(F.struct(*names).alias("_row"), text_words().alias("_words")))
    return scored.select("_row.*", vector_to_array("probability").alias(output))


def domain_names(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labels)


def fit_rates(docs: DataFrame, weights: list[float], least: float = 0.0) -> Column:
    """The rate at which to take each document, as an expression over its columns.

    ``docs`` has ``n_tokens`` and ``domains``; it is read once a step, so store it
    first. ``weights`` are the domains' target shares of tokens. The total is the
    smallest for which no domain has to shrink, so on average nothing is dropped.
    Rates start at 1 and never fall below ``least``. Each step moves them against
    the gradient of the squared misses, divided by its curvature over the documents
    above ``least``, so rare domains arrive as fast as common ones. Steps go on
    until every domain is within 0.01% of its target. If ``least`` keeps them from
    it, they end at the smallest misses within reach, with a warning. A domain
    without tokens can't reach its target and is left out.
    """
    share = lambda d: F.col("domains")[d]
    present = [float(x or 0) for x in docs.agg(*[F.sum(F.col("n_tokens") * share(d)) for d in range(len(weights))]).first()]
    reachable = [d for d, weight in enumerate(weights) if weight > 0 and present[d] > 0]
    if not reachable:
        return F.lit(1.0)
    n = len(reachable)
    tokens = np.array([present[d] for d in reachable])
    wanted = np.array([weights[d] for d in reachable])
    targets = max(tokens / wanted) * wanted
    slack = 1e-5 * tokens  # a slight pull towards rates of 1 settles which of many solutions to take

    def free(moves: np.ndarray) -> Column:
        return F.lit(1.0) - sum((share(d) * F.lit(float(x)) for d, x in zip(reachable, moves)), F.lit(0.0))

    def measure(moves: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """What the steps minimize, the expected tokens and the curvature."""
        rows = docs.select("domains", F.col("n_tokens").alias("_n"), free(moves).alias("_free"))
        rows = rows.withColumn("_rate", F.greatest(F.lit(float(least)), "_free"))
        open_tokens = F.when(F.col("_free") >= least, F.col("_n")).otherwise(0)
        pairs = [(i, j) for i in range(n) for j in range(i + 1)]
        sums = [F.sum(F.col("_n") * (F.col("_rate") * F.col("_rate") / 2 + least * (F.col("_free") - F.col("_rate"))))]
        sums += [F.sum(F.col("_n") * F.col("_rate") * share(d)) for d in reachable]
        sums += [F.sum(open_tokens * share(reachable[i]) * share(reachable[j])) for i, j in pairs]
        found = np.array(rows.agg(*[x.alias(f"s{k}") for k, x in enumerate(sums)]).first(), float)
        curvature = np.diag(slack)
        for (i, j), x in zip(pairs, found[1 + n :]):
            curvature[i, j] += x
            curvature[j, i] = curvature[i, j]
        return found[0] + targets @ moves + slack @ moves**2 / 2, found[1 : 1 + n], curvature

    moves = np.zeros(n)
    height, now, curvature = measure(moves)
    while (worst := max(abs(now / targets - 1))) >= 1e-4:
        slope = targets - now + slack * moves
        step, pace = np.linalg.solve(curvature, -slope), 1.0
        if max(abs(slope) / targets) >= 1e-6:
            # a step that changes which documents are at the bound can go too far
            while (found := measure(moves + pace * step))[0] > height + 1e-4 * pace * (slope @ step) and pace > 1e-9:
                pace /= 2
        if max(abs(slope) / targets) < 1e-6 or pace <= 1e-9:
            warnings.warn(f"Rates of at least {least:g} leave a domain {worst:.2%} off its target", stacklevel=2)
            break
        moves = moves + pace * step
        height, now, curvature = found
    return F.greatest(F.lit(float(least)), free(moves))


def whole_copies(rate: Column, key: str) -> Column:
    """How often to take a document: its rate rounded up or down by a hash of ``key``, right on average."""
    return F.floor(rate + F.pmod(F.xxhash64(F.lit("copies"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))).cast("int")
