"""Wide crop records to long rows, lenient casts and row cleaning.

A wide record holds, per crop, three measures named
``<crop>_area_1000_ha``, ``<crop>_production_1000_tons`` and
``<crop>_yield_kg_per_ha``. A crop is used only when all three names exist;
the area-only columns and families spelled otherwise are ignored. The long
form has one row per record and used crop.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.functions.columns import lenient_double, lenient_int

# Header suffixes of the three measures of a crop family (case-sensitive).
AREA_SUFFIX = "_area_1000_ha"
PRODUCTION_SUFFIX = "_production_1000_tons"
YIELD_SUFFIX = "_yield_kg_per_ha"

# Source names of the identifying fields and the long names they take.
ID_FIELDS = (("state_name", "state"), ("dist_name", "district"), ("year", "year"))

LONG_COLUMNS = ["state", "district", "year", "crop", "area", "production", "yield"]
MEASURES = ["area", "production", "yield"]


def crop_name(prefix: str) -> str:
    """'kharif_sorghum' -> 'KHARIF SORGHUM'."""
    return prefix.upper().replace("_", " ")


@dataclass(frozen=True)
class Family:
    """One crop's columns in the wide header."""

    area_column: str
    prefix: str
    usable: bool

    @property
    def crop(self) -> str:
        return crop_name(self.prefix)

    @property
    def production_column(self) -> str:
        return self.prefix + PRODUCTION_SUFFIX

    @property
    def yield_column(self) -> str:
        return self.prefix + YIELD_SUFFIX


@dataclass(frozen=True)
class CropColumns:
    """One crop and the columns that hold its measures, whatever their names."""

    crop: str
    area_column: str
    production_column: str
    yield_column: str


def header_families(columns: Sequence[str]) -> list[Family]:
    """Every ``*_area_1000_ha`` column, and whether its family is complete."""
    names = set(columns)
    found = []
    for c in columns:
        if c.endswith(AREA_SUFFIX):
            prefix = c[: -len(AREA_SUFFIX)]
            usable = prefix + PRODUCTION_SUFFIX in names and prefix + YIELD_SUFFIX in names
            found.append(Family(c, prefix, usable))
    return found


def usable_families(columns: Sequence[str]) -> list[Family]:
    """The complete families; raises when the header has none."""
    fams = [f for f in header_families(columns) if f.usable]
    if not fams:
        raise ValueError(
            "no crop family has all of "
            f"'*{AREA_SUFFIX}', '*{PRODUCTION_SUFFIX}' and '*{YIELD_SUFFIX}' columns"
        )
    return fams


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _measure(c: Column, typed: bool) -> Column:
    return lenient_double(c) if typed else c


def _year(c: Column, typed: bool) -> Column:
    return lenient_int(c) if typed else c


def unpivot_families(
    wide: DataFrame, families: Sequence[Family | CropColumns] | None = None, typed: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per wide row and usable family: text, or with ``typed`` the
    lenient casts of :func:`cast_crop_long` already applied.

    A single generator over an array of per-crop structs: the wide input is
    scanned once, whatever the number of crops. Casting inside the structs
    evaluates each cell's cast once, even when a later filter tests it.
    ``keep`` names further columns of the wide row to put before the others.
    """
    fams = list(families) if families is not None else usable_families(wide.columns)
    measures = [c for f in fams for c in (f.area_column, f.production_column, f.yield_column)]
    # identifying fields once per wide row, before the explode multiplies rows
    base = wide.select(
        *[_q(c) for c in keep],
        _q("state_name").alias("state"),
        _q("dist_name").alias("district"),
        _year(_q("year"), typed).alias("year"),
        *[_q(c) for c in dict.fromkeys(measures)],
    )
    entries = [
        F.struct(
            F.lit(f.crop).alias("crop"),
            _measure(_q(f.area_column), typed).alias("area"),
            _measure(_q(f.production_column), typed).alias("production"),
            _measure(_q(f.yield_column), typed).alias("yield"),
        )
        for f in fams
    ]
    return base.select(*[_q(c) for c in keep], "state", "district", "year", F.inline(F.array(*entries)))


def cast_crop_long(text_rows: DataFrame) -> DataFrame:
    """Lenient casts of unpivoted text; bad text becomes null, no row dropped."""
    return text_rows.select(
        "state",
        "district",
        lenient_int("year").alias("year"),
        "crop",
        *[lenient_double(c).alias(c) for c in MEASURES],
    )


def cast_lenient(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Casts the named text columns to ``"int"`` or ``"double"`` leniently:
    unparsable text becomes null instead of failing the query."""
    casts = {"int": lenient_int, "double": lenient_double}
    unknown = set(types.values()) - set(casts)
    if unknown:
        raise ValueError(f"lenient casts exist for int and double, not {sorted(unknown)}")
    return df.select(*[
        casts[types[c]](_q(c)).alias(c) if c in types else _q(c) for c in df.columns
    ])


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drops rows with a null, or a NaN in a numeric column, in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def keep_positive(df: DataFrame, col: str = "yield") -> DataFrame:
    """Rows whose ``col`` is strictly above zero (run after dropping NaN)."""
    return df.filter(F.col(col) > 0)


def yield_inconsistencies(long_rows: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Long rows whose yield disagrees with 1000 x production / area by more
    than a factor of ``tolerance`` either way (only rows with positive area
    and production have an expected yield). Adds ``expected_yield`` and
    ``ratio`` = yield / expected_yield."""
    expected = F.lit(1000.0) * F.col("production") / F.col("area")
    checked = long_rows.filter((F.col("area") > 0) & (F.col("production") > 0)).withColumn(
        "expected_yield", expected
    ).withColumn("ratio", F.col("yield") / F.col("expected_yield"))
    return checked.filter((F.col("ratio") < F.lit(1.0 / tolerance)) | (F.col("ratio") > F.lit(tolerance)))


def preview(df: DataFrame, n: int = 10, cols: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows, in no order (a bounded peek, not a sample)."""
    out = df.select(*cols) if cols else df
    return out.limit(n)
