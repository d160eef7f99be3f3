"""Profiling and cleaning of a raw table (the video game sales list).

Missing values are NULL, NaN, or one of the texts that spreadsheet and
pandas exports write for "no value".  Profiles are computed in one
aggregate pass over the table, whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts read as a missing value (exact, case-sensitive, not trimmed).
MISSING_TEXTS = ("", "N/A", "n/a", "NA", "#N/A", "#NA", "NULL", "null", "NaN", "nan", "-NaN", "None", "<NA>")


def is_missing(df: DataFrame, column: str) -> Column:
    """True when the value is NULL, NaN (floating columns) or a missing-value text."""
    c = F.col(column)
    dtype = df.schema[column].dataType
    cond = c.isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        cond = cond | F.isnan(c)
    elif isinstance(dtype, T.StringType):
        cond = cond | c.isin(*MISSING_TEXTS)
    return cond


def _one_row_per_column(df: DataFrame, measures: dict[str, list[Column]], names: Sequence[str]) -> DataFrame:
    """Aggregate once, then turn the single wide row into one row per column."""
    aggs = []
    for name in df.columns:
        for i, m in enumerate(measures[name]):
            aggs.append(m.alias(f"{name}__{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[F.col(f"{name}__{i}").alias(n) for i, n in enumerate(names)],
        )
        for name in df.columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def table_profile(df: DataFrame) -> DataFrame:
    """Shape, stored types and non-missing counts: one row per column."""
    types = dict(df.dtypes)
    measures = {c: [F.count_if(~is_missing(df, c)), F.count(F.lit(1))] for c in df.columns}
    out = _one_row_per_column(df, measures, ["non_null", "row_count"])
    type_of = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    return out.select(
        "column_name",
        type_of[F.col("column_name")].alias("data_type"),
        F.col("non_null").cast("long"),
        F.col("row_count").cast("long"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, including columns with none."""
    measures = {c: [F.count_if(is_missing(df, c))] for c in df.columns}
    return _one_row_per_column(df, measures, ["missing"]).select(
        "column_name", F.col("missing").cast("long")
    )


def missing_from_profile(profile: DataFrame) -> DataFrame:
    """``missing_counts`` from a stored ``table_profile``: rows minus
    non-missing values, with no second pass over the table."""
    return profile.select("column_name", (F.col("row_count") - F.col("non_null")).cast("long").alias("missing"))


def drop_missing(df: DataFrame, subset: Iterable[str]) -> DataFrame:
    """Rows with no missing value in any of ``subset``."""
    keep = F.lit(True)
    for c in subset:
        keep = keep & ~is_missing(df, c)
    return df.where(keep)


def whole_number(c: Column) -> Column:
    """Text or number read as a number and truncated toward zero; NULL when
    it is not a number ('2006' and '2006.0' both give 2006)."""
    return c.cast("string").try_cast("double").try_cast("int")


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Retype columns; ``int`` columns go through :func:`whole_number`, other
    types through ``try_cast``.  Column order is kept."""
    cols = []
    for name in df.columns:
        if name in types:
            target = types[name]
            expr = whole_number(F.col(name)) if target == "int" else F.col(name).try_cast(target)
            cols.append(expr.alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-NULL values of one column."""
    return df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)


def value_counts(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """How many rows hold each of ``values`` (0 when absent): one pass, one
    row per value."""
    c = F.col(column)
    wide = df.agg(*[F.count_if(c == F.lit(v)).alias(f"_v{i}") for i, v in enumerate(values)])
    rows = [F.struct(F.lit(v).alias("value"), F.col(f"_v{i}").cast("long").alias("row_count")) for i, v in enumerate(values)]
    return wide.select(F.inline(F.array(*rows)))


def exclude_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose ``column`` is not one of ``values``; NULLs stay."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(*values))


# Columns that must be known for a game row to be kept, and the years
# removed from the list as out of range.
GAME_REQUIRED = ("year", "publisher")
GAME_EXCLUDED_YEARS = (2017, 2020)


def clean_sales(
    raw: DataFrame,
    required: Sequence[str] = GAME_REQUIRED,
    excluded_years: Sequence[int] = GAME_EXCLUDED_YEARS,
) -> DataFrame:
    """Game rows with known year and publisher, year as a whole number, and
    the excluded years removed; columns in their raw order."""
    return (
        raw.transform(lambda d: drop_missing(d, required))
        .transform(lambda d: cast_columns(d, {"year": "int"}))
        .transform(lambda d: exclude_values(d, "year", list(excluded_years)))
    )
