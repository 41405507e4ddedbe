"""Quality classifier: a linear hinge-loss model on n-gram indicators scaled by
naive Bayes log-count ratios, fitted by dual coordinate descent.

A text's features say which n-grams it holds: one and two words in a row, and
one to three word *shapes* in a row (letters, capitals, digits and the
punctuation itself, with runs collapsed, and a mark for a word that repeats the
one before it). Features are hashed into a fixed number of slots, so a model has
the same size whatever the corpus. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from yieldcast.llm.tables import stored
from yieldcast.llm.words import hash_spans, ngrams, read_words, slices

SLOTS = 1 << 20

LOWER, UPPER, DIGIT, REPEATED = 1, 2, 3, 4
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[128:] = LOWER
SHAPE[97:123] = LOWER
SHAPE[65:91] = UPPER
SHAPE[48:58] = DIGIT


class QualityModel(NamedTuple):
    """``weights`` apply to indicators after scaling by ``ratios``; a text's
    margin becomes a probability by ``slope`` and ``intercept``."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def margin(self, features: np.ndarray) -> float:
        scaled = self.ratios[features]
        length = np.sqrt(scaled @ scaled)
        return float(scaled @ self.weights[features] / length) if length else 0.0

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.intercept, -30, 30)))


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct feature slots of each text."""
    words = read_words(texts)
    shapes = word_shapes(words)
    found = [ngrams(words.hashes, words.offsets, n) for n in (1, 2)]
    found += [ngrams(shapes, words.offsets, n) for n in (1, 2, 3)]
    for i in range(len(texts)):
        own = np.concatenate([grams[at[i] : at[i + 1]] for grams, at in found])
        yield np.unique((own % np.uint64(SLOTS)).astype(np.uint32))


def word_shapes(words) -> np.ndarray:
    """One hash per word of its collapsed shape."""
    shape = SHAPE[words.data]
    kept = np.ones(len(shape), bool)
    kept[1:] = shape[1:] != shape[:-1]
    kept[words.starts] = True
    rank = np.concatenate([[0], np.cumsum(kept)])
    hashes = hash_spans(shape[kept], rank[words.starts], rank[words.ends])
    again = np.zeros(len(hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    hashes[again] = REPEATED
    return hashes


class Sample(NamedTuple):
    """The features of all texts in one array; those of text i are from ``bounds[i]`` to ``bounds[i + 1]``."""

    features: np.ndarray
    bounds: np.ndarray
    sign: np.ndarray

    def row(self, i: int) -> np.ndarray:
        return self.features[self.bounds[i] : self.bounds[i + 1]]


def read_sample(rows: DataFrame) -> tuple[Sample, np.ndarray]:
    """Features of a stored, bounded sample, and an order of its rows that depends on their content alone.

    Rows come one file part at a time and are appended to one buffer, so that the Spark
    driver holds little more than four bytes a feature.
    """
    found, sizes, signs, keys = bytearray(), [0], [], []
    for row in rows.toLocalIterator():
        found += row.features
        sizes.append(len(row.features) // 4)
        signs.append(1.0 if row.label else -1.0)
        keys.append(hashlib.blake2b(row.features, digest_size=8).digest() + bytes([row.label > 0]))
    order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
    return Sample(np.frombuffer(found, np.uint32), np.cumsum(sizes), np.array(signs)), order


def fit_quality(sample: DataFrame, seed: int = 1) -> QualityModel:
    """Fit on columns ``text`` and ``label`` (0 or 1) of a bounded sample.

    Features are extracted on the executors; the descent runs on the Spark
    driver over the sample. Margins for the probability scale come from two
    half-sample models, each applied to the half it has not seen. Without rows
    every score is 0.5, with one class it is close to that class.
    """

    def extract(batches):
        for part in slices(batches):
            found = [x.tobytes() for x in features(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(found, pa.binary())], ["label", "features"])

    texts, order = read_sample(stored(sample.mapInArrow(extract, "label int, features binary"), "labelled-features"))
    half = np.random.default_rng(seed).random(len(order)) < 0.5
    margins = np.zeros(len(order))
    for side in (half, ~half):
        model = _fit(texts, order[side], seed)
        margins[order[~side]] = [model.margin(texts.row(i)) for i in order[~side]]
    slope, intercept = fit_probability(margins, texts.sign > 0)
    return _fit(texts, order, seed)._replace(slope=slope, intercept=intercept)


def _fit(texts: Sample, chosen: np.ndarray, seed: int) -> QualityModel:
    counts = {1: np.ones(SLOTS), -1: np.ones(SLOTS)}
    for i in chosen:
        counts[int(texts.sign[i])][texts.row(i)] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[-1] / counts[-1].sum())
    ratios = ratios.astype(np.float32)
    return QualityModel(ratios, coordinate_descent(texts, chosen, ratios, seed), 1.0, 0.0)


def coordinate_descent(texts: Sample, chosen: np.ndarray, ratios: np.ndarray, seed: int, cost: float = 1.0, passes: int = 8) -> np.ndarray:
    """Weights that minimise |w|^2 / 2 + cost * sum of squared hinge losses.

    One dual variable per row is solved exactly at a time while the weights are
    kept up to date. Rows are scaled to unit length when they are used.
    """
    weights = np.zeros(len(ratios), np.float32)
    dual = np.zeros(len(chosen))
    ridge = 1 / (2 * cost)
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for k in order.permutation(len(chosen)):
            x, sign = texts.row(chosen[k]), texts.sign[chosen[k]]
            scaled = ratios[x]
            length = np.sqrt(scaled @ scaled)
            if not length:
                continue
            scaled /= length
            gradient = sign * float(weights[x] @ scaled) - 1 + ridge * dual[k]
            new = max(dual[k] - gradient / (1 + ridge), 0.0)
            if new != dual[k]:
                weights[x] += np.float32((new - dual[k]) * sign) * scaled
                dual[k] = new
    return weights


def fit_probability(margins: np.ndarray, positive: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve from margins to label 1, by Newton steps."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # one made-up row of either class keeps the curve finite when classes are separable or missing
    inputs = np.vstack([inputs, [0, 1], [0, 1]])
    target = np.concatenate([positive, [0, 1]]).astype(float)
    curve = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        ridge = 1e-3 * np.array([1, 0])
        slope = inputs.T @ (p - target) + ridge * curve
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag([1e-3, 1e-9])
        step = np.linalg.solve(bend, slope)
        curve -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(curve[0]), float(curve[1])


def score_quality(docs: DataFrame, model: QualityModel, output: str = "quality_score") -> DataFrame:
    """Add to each row the probability that its ``text`` has label 1.

    A null or empty text has no features and gets the curve's value at margin
    0. An existing column named like ``output`` is replaced.
    """
    docs = docs.drop(output)
    schema = T.StructType([*docs.schema.fields, T.StructField(output, T.DoubleType())])

    def score(batches):
        for part in slices(batches):
            margins = np.array([model.margin(x) for x in features(part.column("text"))])
            columns = [*part.columns, pa.array(model.probability(margins), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, output])

    return docs.mapInArrow(score, schema)
