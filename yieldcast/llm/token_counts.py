"""Exact token counts at every prefix of a text, for a byte-pair vocabulary.

A token sequence is what the tokenizer gives exactly when every two neighbours
in it are: the greedy merges inside two tokens don't depend on what stands
around them. So the last token of each prefix, and with it the prefix's count,
follow from those of shorter prefixes. One such pass over a text answers how
many tokens any truncation has and where a token budget ends, without encoding
again. No token spans the start of a word, so counts are found word by word and
kept for words that come again.
"""

from __future__ import annotations

import re
import string
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from yieldcast.llm.words import slices

SPACE = "▁"  # stands for a space inside the vocabulary's tokens
SPLIT = "\0"


class PrefixCounter:
    """Counts for one vocabulary: ``scores`` maps each token to its merge priority."""

    def __init__(self, scores: dict[str, float], keep: int = 400_000):
        self.scores = scores
        self.keep = keep
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("the vocabulary has tokens that span words")
        # nor does a token span a line break, or a letter and the mark after it, unless one in the vocabulary does
        spanned = {b for piece in scores for a, b in zip(piece, piece[1:]) if a.isalnum()}
        line = "" if any("\n" in piece for piece in scores) else "\n"
        marks = re.escape("".join(sorted(set(string.punctuation) - spanned - {"_"}))) or line
        word = f"[^\\W_]+(?=[{marks}])" if marks else "(?!)"
        self.words = re.compile(f"{SPACE}*(?:{word}|[^{SPACE}{line}]+)|{SPACE}+" + (f"|{line}" if line else "")).findall
        self.known = _Known(self)
        self.pairs: dict[str, bool] = {}
        self.tokens = ahocorasick.Automaton()
        for piece in scores:
            self.tokens.add_word(piece, (piece, len(piece)))
        self.tokens.make_automaton()
        self.rank = {piece: i for i, piece in enumerate(sorted(scores, key=lambda piece: -scores[piece]))}
        self.halves = {piece: halves for piece in scores if len(piece) > 1 and (halves := last_merge(piece, self.rank))}
        if any(self.rank.get(half, -1) > self.rank[piece] for piece, pair in self.halves.items() for half in pair if len(half) > 1):
            raise ValueError("the vocabulary has a token that ranks above its own parts")

    @classmethod
    def load(cls, model_file: str) -> PrefixCounter:
        """From a sentencepiece BPE model with byte fallback and no text normalisation."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        return cls({model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not special(i)})

    def __reduce__(self):
        return type(self), (self.scores, self.keep)

    def counts(self, text: str) -> np.ndarray:
        """Token count of ``text[:k]`` at position k, for every k from 0 to the text's length."""
        if not text:
            return np.zeros(1, np.int32)
        words = self.words(SPACE + text.replace(" ", SPACE))
        inner = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        totals = np.cumsum(inner[np.cumsum(lengths) - 1], dtype=np.int32)
        counts = inner.copy()
        counts[lengths[0] :] += np.repeat(totals[:-1], lengths[1:])
        counts[0] = 0  # the tokenizer puts a space before a text, but not before an empty one
        return counts

    def count_word(self, word: str) -> bytes:
        """Counts at the word's prefixes of 1, 2, ... characters, as 32-bit integers."""
        last, counts, pairs, settled = [""], [0], self.pairs, 0
        for end, (token, length) in self.tokens.iter(word):
            if end < settled:
                continue
            if end > settled:
                self._unknown(word[settled:end], last, counts)
                settled = end
            left = last[end + 1 - length]
            fits = pairs.get(left + SPLIT + token)
            if fits is None:
                fits = self.adjacent(left, token)
            if fits:
                last.append(token)
                counts.append(counts[end + 1 - length] + 1)
                settled += 1
        self._unknown(word[settled:], last, counts)
        return array("i", counts[1:]).tobytes()

    def _unknown(self, chars: str, last: list[str], counts: list[int]) -> None:
        """Characters that no token ends with count as their bytes."""
        for char in chars:
            last.append(char)
            counts.append(counts[-1] + len(char.encode("utf-8", "surrogatepass")))

    def adjacent(self, left: str, right: str) -> bool:
        """Whether the tokenizer splits the two joined tokens just there; ``left`` may be empty.

        The merges that made the two tokens are undone from the last. If the
        pieces that then meet could have been merged before the undone merge
        took place, the tokenizer would have merged them.
        """
        if len(self.pairs) > self.keep:
            self.pairs.clear()
        rank, a, b, before = self.rank, left, right, len(self.rank)
        fits = right not in rank or len(right) == 1 or right in self.halves
        while fits and a:
            if rank.get(a + b, before) < before:
                fits = False
            elif len(a) > 1 and (len(b) == 1 or rank[a] > rank[b]):
                before, a = rank[a], self.halves[a][1]
            elif len(b) > 1:  # of equal merges the left one comes first
                before, b = rank[b] + 1, self.halves[b][0]
            else:
                break
        self.pairs[left + SPLIT + right] = fits
        return fits

def last_merge(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The two parts from which the tokenizer makes a token; None if it never does.

    Neighbours whose union ranks first are merged, the left pair of equals, until none are a token.
    """
    parts, halves = list(piece), None
    while len(parts) > 1:
        best, at = min((rank.get(a + b, len(rank)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if best == len(rank):
            return None
        halves = (parts[at], parts[at + 1])
        parts[at : at + 2] = ["".join(halves)]
    return halves


class _Known(dict):
    """Counts of the words met so far; emptied when full."""

    def __init__(self, counter: PrefixCounter):
        self.counter = counter

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.counter.keep:
            self.clear()
        counts = self.counter.count_word(word)
        if len(word) < 100:
            self[word] = counts
        return counts


def add_prefix_counts(docs: DataFrame, counter: PrefixCounter, output: str = "prefix_tokens") -> DataFrame:
    """Add the token count at every prefix of ``text`` as an array, to be stored with it.

    Element k + 1 is the count of the first k characters. A null text has the
    counts of an empty one. An existing column named like ``output`` is replaced.
    """
    return _add(docs, [T.StructField(output, T.ArrayType(T.IntegerType()))], lambda text: (counter.counts(text),))


def count_tokens(docs: DataFrame, counter: PrefixCounter, budget: int) -> DataFrame:
    """Add ``n_tokens`` of the whole ``text`` and ``budget_chars``, the length of
    its longest prefix with at most ``budget`` tokens.

    A null text counts as empty. Existing columns of these names are replaced.
    """

    def answer(text):
        counts = counter.counts(text)
        fits = len(counts) - 1 if counts[-1] <= budget else int(np.flatnonzero(counts <= budget)[-1])
        return int(counts[-1]), fits

    return _add(docs, [T.StructField("n_tokens", T.LongType()), T.StructField("budget_chars", T.LongType())], answer)


def _add(docs: DataFrame, fields: list[T.StructField], answer) -> DataFrame:
    names = [x.name for x in fields]
    docs = docs.drop(*names)
    schema = T.StructType([*docs.schema.fields, *fields])
    kinds = [pa.list_(pa.int32()) if isinstance(x.dataType, T.ArrayType) else pa.int64() for x in fields]

    def add(batches):
        for part in slices(batches):
            found = [answer(text or "") for text in part.column("text").to_pylist()]
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *names])

    return docs.mapInArrow(add, schema)
