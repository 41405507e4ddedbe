"""Property tests: the lenient casts agree with a plain-Python statement of
the same rules on generated text, and results do not depend on how the
input is partitioned."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from yieldcast.functions.columns import lenient_double, lenient_int
from yieldcast.plans import catalog, jobs

# Characters that matter to the rules, plus a few that must never parse.
ALPHABET = "0123456789+-.eE ,\tNAx"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=200)

DIGITS = set("0123456789")


def _digits(s: str) -> bool:
    return len(s) > 0 and set(s) <= DIGITS


def python_double(text):
    """A plain decimal number after trimming spaces: optional sign, digits
    with an optional fraction (or a bare fraction), optional exponent."""
    if text is None:
        return None
    s = text.strip(" ")
    unsigned = s[1:] if s[:1] in "+-" else s
    cut = min((i for i, ch in enumerate(unsigned) if ch in "eE"), default=None)
    mantissa = unsigned if cut is None else unsigned[:cut]
    if cut is not None:
        exponent = unsigned[cut + 1:]
        if not _digits(exponent[1:] if exponent[:1] in "+-" else exponent):
            return None
    whole, dot, frac = mantissa.partition(".")
    if not ((_digits(whole) and (frac == "" or _digits(frac))) or (whole == "" and dot and _digits(frac))):
        return None
    return float(s)


def python_int(text):
    """Trim spaces, drop one trailing '.digits', then a signed decimal in int range."""
    if text is None:
        return None
    s = text.strip(" ")
    head, dot, tail = s.rpartition(".")
    if dot and _digits(tail):
        s = head
    body = s[1:] if s[:1] in "+-" else s
    if not _digits(body):
        return None
    value = int(s)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=25, deadline=None)
@given(texts)
def test_lenient_double_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(lenient_double("t")).collect()]
    want = [python_double(v) for v in values]
    assert got == want


@settings(max_examples=25, deadline=None)
@given(texts)
def test_lenient_int_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(lenient_int("t")).collect()]
    want = [python_int(v) for v in values]
    assert got == want


def _bag(df):
    return Counter(repr(tuple(r)) for r in df.collect())


def test_partitioning_changes_no_result(spark, sf0001):
    wide = catalog.table(spark, sf0001, "crop_stats")
    msgs = catalog.table(spark, sf0001, "crop_topic")
    assert _bag(jobs.crop_long_from_wide(wide)) == _bag(jobs.crop_long_from_wide(wide.repartition(5)))
    assert _bag(jobs.crop_long_from_messages(msgs)) == _bag(jobs.crop_long_from_messages(msgs.repartition(7)))
