"""Message payloads: bytes to text, text to keys or typed records.

A payload counts only if it is UTF-8 text of exactly one JSON object."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yieldcast.operators.partitioning import spread

# The fixed schema of a field reading (an observation message).
READING_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("crop", T.StringType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("production", T.DoubleType()),
        T.StructField("annual_rainfall", T.DoubleType()),
        T.StructField("kharif_rainfall", T.DoubleType()),
        T.StructField("soil_moisture_index", T.DoubleType()),
        T.StructField("soil_quality_index", T.DoubleType()),
    ]
)
READING_FIELDS = [f.name for f in READING_SCHEMA.fields]
# Fields a reading must carry as numbers for it to be scored.
READING_MEASURES = [f.name for f in READING_SCHEMA.fields if f.name != "crop"]

# Ends every payload before it is parsed, so that text after an object can't pass unseen.
LAST_PART = "end of payload"
STRICT_JSON = {"allowSingleQuotes": "false"}


def decode_payload(df: DataFrame, col: str = "value", alias: str = "json") -> DataFrame:
    """Replaces the message bytes in ``col`` by their UTF-8 text as ``alias``."""
    others = [F.col(c) for c in df.columns if c != col]
    return df.select(*others, F.col(col).cast("string").alias(alias))


def parse_objects(df: DataFrame, text: Column, fields: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns and ``_d``, a struct of the given top-level fields.

    ``_d`` is null unless ``text`` is valid UTF-8 and exactly one JSON object. Spark's
    parser stops at the end of the first object, so the text is parsed as the first
    of two elements of an array: anything after the object then breaks the array.
    Keys match in exact case; a value of the wrong type is null.
    """
    part = T.StructType([*fields.fields, T.StructField(LAST_PART, T.BooleanType())])
    whole = F.concat(F.lit("["), F.try_validate_utf8(text), F.lit(f',{{"{LAST_PART}":true}}]'))
    parsed = df.select(*keep, F.from_json(whole, T.ArrayType(part), STRICT_JSON).alias("_parts"))
    alone = (F.size("_parts") == 2) & F.get("_parts", F.lit(1))[LAST_PART]
    return parsed.select(*keep, F.when(alone, F.get("_parts", F.lit(0))).alias("_d"))


def parse_text_fields(df: DataFrame, text: Column, names: Sequence[str], keep: Sequence[str] = (),
                      columns: Sequence[str] | None = None) -> DataFrame:
    """The ``keep`` columns and the named fields of each object as text.

    ``columns`` renames the fields by position, for names that differ only in case.
    A payload that is not one object gives nulls.
    """
    fields = T.StructType([T.StructField(n, T.StringType()) for n in names])
    parsed = parse_objects(df, text, fields, keep).select(*keep, "_d.*")
    return parsed.toDF(*keep, *(columns or names), LAST_PART).drop(LAST_PART)


def keep_parsed(parsed: DataFrame, condition: Column, columns: Sequence[str], otherwise: Column | None = None) -> DataFrame:
    """The given columns of the rows that meet ``condition``, without parsing again.

    Each row passes through an outer generator as a one-element array (none when
    dropped), and the filter tests a marker the generator emits. Spark would push a
    plain filter below the parse and parse the payload once more per tested field.
    ``otherwise`` is evaluated for the other rows, to stop the query there.
    """
    row = F.array(F.struct(F.lit(True).alias("_kept"), *[F.col(f"`{c}`") for c in columns]))
    chosen = F.when(condition, row)
    if otherwise is not None:
        chosen = chosen.otherwise(otherwise)
    return parsed.select(F.inline_outer(chosen)).filter(F.col("_kept").isNotNull()).drop("_kept")


def key_inventory(df: DataFrame, col: str = "json") -> DataFrame:
    """Every distinct top-level key among the JSON objects in ``col``.

    Keys are read without building the values. Each partition reduces its
    keys before the shuffle, so the exchange moves at most one row per key
    and partition however many messages there are.
    """
    checked = parse_objects(df, F.col(col), T.StructType(), [col])
    keys = F.explode(F.when(F.col("_d").isNotNull(), F.json_object_keys(F.col(col)))).alias("key")
    return checked.select(keys).distinct()


def column_names(keys: Sequence[str]) -> dict[str, str]:
    """A column name for each key, different from the others even when case is ignored.

    A stored table can't hold columns that differ only in case. Of such keys the last in
    sorted order (the one in lower case) keeps its name; the others get a number.
    """
    taken = {k.lower() for k in keys}
    names: dict[str, str] = {}
    kept = set()
    for key in sorted(keys, reverse=True):
        name, number = key, 2
        while key.lower() in kept and name.lower() in taken:
            name, number = f"{key}_{number}", number + 1
        kept.add(key.lower())
        taken.add(name.lower())
        names[key] = name
    return names


def parse_json_inferred(df: DataFrame, col: str = "json") -> DataFrame:
    """One text column per key seen in any message, sorted by name.

    The key names are gathered first (one small aggregate whose result is
    the schema); then each message is parsed once against a struct of those
    names as text, with null for a key it lacks. Keys match in exact case,
    so keys that differ only in case stay separate columns, named by :func:`column_names`.
    """
    names = column_names([r["key"] for r in key_inventory(df, col).collect()])
    keys = sorted(names, key=names.get)
    return parse_text_fields(df, F.col(col), keys, columns=[names[k] for k in keys])


def parse_json_typed(
    df: DataFrame, schema: T.StructType = READING_SCHEMA, col: str = "json", keep: list[str] | None = None
) -> DataFrame:
    """Parses ``col`` against a fixed schema and flattens it.

    Keys match in exact case and extra keys are ignored. A missing field,
    JSON null or a value of the wrong JSON type (a quoted number, a fraction
    for an int) is null while the other fields keep their values; broken
    JSON, a non-object or a null payload give all fields null.
    """
    keep = keep or []
    parsed = parse_objects(df, F.col(col), schema, list(dict.fromkeys([*keep, col])))
    numbers = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    if numbers:
        # the parser reads "NaN" in quotes as a number; such rare messages are looked at again
        nan = reduce(lambda a, b: a | b, [F.isnan(F.col("_d")[n]) for n in numbers])
        parsed = parsed.withColumn("_kinds", F.when(nan, value_kinds(F.col(col), numbers)))
    columns = []
    for f in schema.fields:
        value = F.col("_d")[f.name]
        if f.name in numbers:
            quoted = F.isnan(value) & (F.col("_kinds")[f.name] == "STRING")
            value = F.when(~quoted | quoted.isNull(), finite(value))
        columns.append(value.alias(f.name))
    return parsed.select(*keep, *columns)


def value_kinds(text: Column, names: Sequence[str]) -> Column:
    """A struct with the JSON type of each named field: null if the key is missing,
    'VOID' for JSON null, 'STRING' for text, else another SQL type name."""
    raw = F.from_json(text, T.StructType([T.StructField(n, T.VariantType()) for n in names]), STRICT_JSON)
    return F.struct(*[F.schema_of_variant(raw[n]).alias(n) for n in names])


def finite(value: Column) -> Column:
    """A parsed double; an infinite number, which JSON doesn't have, is null."""
    return F.when(~value.isin(float("inf"), float("-inf")), value)


def is_number(field: str) -> Column:
    """Whether a parsed field is there and not NaN."""
    present = F.col(field).isNotNull()
    return present if field == "year" else present & ~F.isnan(field)


def reading_is_valid(measures: list[str] = READING_MEASURES) -> Column:
    """A parsed reading can be scored: year and every measure present, none NaN."""
    return reduce(lambda a, b: a & b, [is_number(m) for m in measures])


def parse_readings(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Field-reading messages to typed columns, plus ``valid`` (see above) and
    ``is_object``, whether the payload was one JSON object."""
    keep = keep or []
    needed = messages.select(*dict.fromkeys([*keep, "value"]))
    if not messages.isStreaming:
        needed = spread(needed)
    parsed = parse_objects(needed, F.col("value").cast("string"), READING_SCHEMA, keep)
    value = lambda f: F.col("_d")[f.name]
    fields = [(finite(value(f)) if isinstance(f.dataType, T.DoubleType) else value(f)).alias(f.name) for f in READING_SCHEMA.fields]
    typed = parsed.select(*keep, *fields, F.col("_d").isNotNull().alias("is_object"))
    return typed.withColumn("valid", reading_is_valid())
