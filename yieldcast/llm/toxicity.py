"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are first read as symbols: an insult, a threat, a target (someone
addressed or spoken of), a negation, a reporting verb, or nothing. Three small
transducers are composed into one: the first joins insults and threats to a
target in the same clause, the second marks what stands shortly after a
negation, the third what is only reported. One pass over a clause with a match
gives its matches and how they are framed; a text's score comes from these sums
alone, so an isolated word elsewhere counts for nothing.

Insults are learned as word stems from labelled texts, in any language; the
other word lists are short and fixed. How much each framing counts is fitted too.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yieldcast.llm.words import Words, hash_spans, mix, read_words, slices

NOTHING, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

# English, German, French and Spanish
WORD_LISTS = {
    THREAT: "kill hurt beat shoot stab burn töten schlagen verletzen tuer frapper brûler matar golpear quemar",
    TARGET: "you your he she they him her them du dich dir ihr sie er tu toi vous il elle ils usted ustedes ellos ella él tú",
    NEGATION: "not no never don't isn't aren't nicht kein keine nie pas jamais aucun nunca jamás ningún",
    REPORT: "said says wrote claimed quoted reported sagte schrieb behauptete berichtete disait écrivit prétend dijo escribió afirmó",
}
STEM_BYTES = (4, 5, 6)
FRAMES = ("matched", "aimed", "threat", "negated", "reported")

PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[list(b".,;:!?\"'()[]{}*-_")] = True
CLAUSE_END = np.zeros(256, bool)
CLAUSE_END[list(b".;:!?\n")] = True


class Transducer(NamedTuple):
    """``step(state, symbols)`` gives the next state and the symbols passed on.

    Symbols are sets, such as {insult} or {insult, aimed}; state 0 starts a clause.
    """

    step: Callable[[object, frozenset], tuple[object, frozenset]]
    start: object = 0

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one passes on."""

        def step(state, symbols):
            first, passed = self.step(state[0], symbols)
            second, passed = other.step(state[1], passed)
            return (first, second), passed

        return Transducer(step, (self.start, other.start))


def _aim(state, symbols):
    """An insult is aimed once a target was named; a threat counts only with a target, before or after it."""
    target, threat = state if state else (False, False)
    target = target or TARGET in symbols
    if INSULT in symbols and target:
        symbols |= {"matched", "aimed"}
    elif INSULT in symbols:
        symbols |= {"matched"}
    threat = threat or THREAT in symbols
    if threat and target:
        symbols |= {"threat"}
        threat = False
    return (target, threat), symbols


def _negate(left, symbols):
    """A match among the three words after a negation is negated."""
    if NEGATION in symbols:
        return 3, symbols
    if left and symbols & {"matched", "threat"}:
        symbols |= {"negated"}
    return max(left - 1, 0), symbols


def _report(reported, symbols):
    """A match after a reporting verb is reported speech."""
    if reported and symbols & {"matched", "threat"}:
        symbols |= {"reported"}
    return reported or REPORT in symbols, symbols


GRAMMAR = Transducer(_aim).then(Transducer(_negate)).then(Transducer(_report))


class ToxicityModel(NamedTuple):
    """``stems`` are sorted hashes of insults with their log odds ``strength``."""

    stems: np.ndarray
    strength: np.ndarray
    weights: np.ndarray
    intercept: float

    def probability(self, frames: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.log1p(frames) @ self.weights + self.intercept, -30, 30)))


def stem_hashes(words: Words) -> list[np.ndarray]:
    """Per word the hash of the word without closing punctuation, then of its first 6 to 4 bytes."""
    starts, ends = words.starts, words.ends.copy()
    for _ in range(3):
        trim = PUNCTUATION[words.data[ends - 1]] & (ends - starts > 1)
        ends[trim] -= 1
    whole = hash_spans(words.data, starts, ends)
    return [whole, *(hash_spans(words.data, starts, np.minimum(starts + n, ends)) for n in reversed(STEM_BYTES))]


def _listed() -> tuple[np.ndarray, np.ndarray]:
    pairs = [(word, symbol) for symbol, listed in WORD_LISTS.items() for word in listed.split()]
    hashes = stem_hashes(read_words(pa.array([word for word, _ in pairs])))[0]
    order = np.argsort(hashes)
    return hashes[order], np.array([symbol for _, symbol in pairs])[order]


def _find(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the hashes that stand in a sorted table, and where there."""
    if not len(table):
        return np.zeros(0, int), np.zeros(0, int)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    found = np.flatnonzero(table[at] == hashes)
    return found, at[found]


def read_frames(texts: pa.Array, stems: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """One row per text: summed strength of its matches by frame (see ``FRAMES``)."""
    words = read_words(texts)
    hashes = stem_hashes(words)
    symbols = np.zeros(len(words.hashes), np.int64)
    power = np.ones(len(symbols))
    listed, meaning = _listed()
    found, at = _find(listed, hashes[0])
    symbols[found] = meaning[at]
    for stem in reversed(hashes):  # the longest known stem decides
        found, at = _find(stems, stem)
        symbols[found] = INSULT
        power[found] = strength[at]

    frames = np.zeros((len(texts), len(FRAMES)))
    hits = np.flatnonzero((symbols == INSULT) | (symbols == THREAT))
    if not len(hits):
        return frames
    following = np.minimum(words.ends, len(words.data) - 1)
    closes = CLAUSE_END[words.data[words.ends - 1]] | CLAUSE_END[words.data[following]]
    closes[words.offsets[1:][words.offsets[1:] > 0] - 1] = True
    clause_ends = np.flatnonzero(closes) + 1
    for clause in np.unique(np.searchsorted(clause_ends, hits, "right")):
        first, last = clause_ends[clause - 1] if clause else 0, clause_ends[clause]
        text = np.searchsorted(words.offsets, first, "right") - 1
        state = GRAMMAR.start
        for symbol, value in zip(symbols[first:last].tolist(), power[first:last].tolist(), strict=True):
            state, passed = GRAMMAR.step(state, frozenset((symbol,)))
            for k, frame in enumerate(FRAMES):
                if frame in passed:
                    frames[text, k] += value
    return frames


def fit_toxicity(sample: DataFrame, evidence: float = 20.0, min_contexts: int = 5) -> ToxicityModel:
    """Fit on columns ``text`` and ``label`` (1: toxic) of a bounded sample.

    A stem is a candidate when it is more frequent in toxic texts and the
    likelihood-ratio statistic of that excess is at least ``evidence``. Copies of
    one toxic text would make all of its words look toxic, so a candidate is an
    insult only if it stands before ``min_contexts`` different words in toxic texts
    and before fewer in clean ones. Stems are counted on the executors. Without
    labelled rows every score is 0.5.
    """
    totals = dict(sample.groupBy("label").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    share = toxic / max(toxic + clean, 1)

    counts = sample.mapInArrow(_count_stems, "stem long, a long, b long").groupBy("stem").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    a, b = F.col("a"), F.col("b")
    against = F.when(b > 0, b * F.log(b / ((a + b) * (1 - share)))).otherwise(0.0) if clean else F.lit(0.0)
    excess = 2 * (a * F.log(a / ((a + b) * share)) + against) if toxic else F.lit(0.0)
    likely = counts.where((a > (a + b) * share) & (excess >= evidence)).select("stem").collect() if clean else []
    likely = np.sort(np.array([r.stem % (1 << 64) for r in likely], np.uint64))

    def contexts(batches):
        for part in slices(batches):
            words = read_words(part.column("text"))
            label = np.repeat(np.array(part.column("label")), np.diff(words.offsets))
            following = np.append(words.hashes[1:], np.uint64(0))
            for stems in stem_hashes(words):
                at, _ = _find(likely, stems)
                columns = [pa.array(x[at].astype(np.int64)) for x in (stems, label, following)]
                yield pa.RecordBatch.from_arrays(columns, ["stem", "label", "following"])

    seen = sample.mapInArrow(contexts, "stem long, label long, following long").distinct()
    seen = seen.groupBy("stem").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b"))
    found = seen.where((a >= min_contexts) & (a > b)).collect()
    found = sorted((r.stem % (1 << 64), np.log((r.a + 0.5) / (r.b + 0.5))) for r in found)
    stems = np.array([x for x, _ in found], np.uint64)
    strength = np.array([x for _, x in found])

    def frame(batches):
        for part in slices(batches):
            frames = read_frames(part.column("text"), stems, strength)
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(list(frames), pa.list_(pa.float64()))], ["label", "frames"])

    rows = sample.mapInArrow(frame, "label int, frames array<double>").collect()
    weights = fit_weights(np.array([r.frames for r in rows]).reshape(-1, len(FRAMES)), np.array([r.label for r in rows]))
    return ToxicityModel(stems, strength, weights[:-1], float(weights[-1]))


def _count_stems(batches):
    """Per stem the number of toxic and of clean texts of a batch that hold it."""
    for part in slices(batches):
        words = read_words(part.column("text"))
        stems = np.concatenate(stem_hashes(words))
        text = np.tile(np.repeat(np.arange(part.num_rows), np.diff(words.offsets)), 1 + len(STEM_BYTES))
        _, first = np.unique(mix(stems + text.astype(np.uint64)), return_index=True)
        toxic = np.array(part.column("label"))[text[first]]
        stems, own = np.unique(stems[first], return_inverse=True)
        a, b = (np.bincount(own, x, len(stems)).astype(np.int64) for x in (toxic, 1 - toxic))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (stems.view(np.int64), a, b)], ["stem", "a", "b"])


def fit_weights(frames: np.ndarray, label: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Logistic regression of the label on the logarithms of the frame sums; the intercept comes last."""
    inputs = np.column_stack([np.log1p(frames), np.ones(len(frames))])
    penalty = np.array([ridge] * frames.shape[1] + [1e-6])
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - label) + penalty * weights
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag(penalty), slope)
        weights -= np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel, output: str = "toxicity") -> DataFrame:
    """Add to each row the probability that its ``text`` is toxic.

    A null or empty text has no matches and gets the lowest score. An existing
    column named like ``output`` is replaced.
    """
    docs = docs.drop(output)
    schema = T.StructType([*docs.schema.fields, T.StructField(output, T.DoubleType())])

    def score(batches):
        for part in slices(batches):
            frames = read_frames(part.column("text"), model.stems, model.strength)
            columns = [*part.columns, pa.array(model.probability(frames), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, output])

    return docs.mapInArrow(score, schema)
