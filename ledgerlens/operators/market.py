"""Video game market dashboard tables over cleaned game sales.

Sales are per region columns (NA, EU, JP, Other) plus a global column.  A
selection is a region (or none: global sales) and a year (or none: all
years).  Top-k tables break ties by name so their rows are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import float_percent

# Region label and the sales column that holds it.
REGIONS = (("NA", "na_sales"), ("EU", "eu_sales"), ("JP", "jp_sales"), ("Other", "other_sales"))
GAME_DIMENSIONS = ("rank", "name", "platform", "year", "genre", "publisher")
DECADES = (1980, 1990, 2000, 2010)


def _region_column(region: str | None) -> Column:
    if region is None:
        return F.col("global_sales")
    for label, column in REGIONS:
        if label == region:
            return F.col(column)
    raise ValueError(f"unknown region {region!r}; known: {[r for r, _ in REGIONS]}")


def regional_sales(games: DataFrame, region: str | None = None, year: int | None = None) -> DataFrame:
    """One row per game and region (``region``, ``sales``), optionally
    restricted to one region and one year."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(label).alias("region"), F.col(col).alias("sales")) for label, col in REGIONS])
    )
    out = games.select(*GAME_DIMENSIONS, pairs.alias("_r")).select(*GAME_DIMENSIONS, "_r.region", "_r.sales")
    if region is not None:
        out = out.where(F.col("region") == F.lit(region))
    if year is not None:
        out = out.where(F.col("year") == F.lit(year))
    return out


def _selection(games: DataFrame, region: str | None, year: int | None) -> DataFrame:
    sel = games.select("*", _region_column(region).alias("_sales"))
    if year is not None:
        sel = sel.where(F.col("year") == F.lit(year))
    return sel


def top_by(games: DataFrame, dimension: str, region: str | None = None, year: int | None = None, k: int = 5) -> DataFrame:
    """The ``k`` values of ``dimension`` with the most sales in the selection;
    ties by value ascending."""
    return (
        _selection(games, region, year)
        .groupBy(dimension)
        .agg(F.sum("_sales").alias("sales"))
        .orderBy(F.col("sales").desc(), F.col(dimension).asc_nulls_last())
        .limit(k)
    )


def top_platforms(games: DataFrame, region: str | None = None, year: int | None = None, k: int = 5) -> DataFrame:
    return top_by(games, "platform", region, year, k)


def top_genres(games: DataFrame, region: str | None = None, year: int | None = None, k: int = 5) -> DataFrame:
    return top_by(games, "genre", region, year, k)


def top_publishers(games: DataFrame, region: str | None = None, year: int | None = None, k: int = 5) -> DataFrame:
    return top_by(games, "publisher", region, year, k)


def sales_total_and_share(games: DataFrame, region: str | None = None, year: int | None = None) -> DataFrame:
    """Total sales of the selection and its percent of the same rows' global sales."""
    sel = _selection(games, region, year)
    return sel.agg(F.sum("_sales").alias("sales"), F.sum("global_sales").alias("_global")).select(
        "sales", float_percent(F.col("sales"), F.col("_global")).alias("percent_of_global")
    )


def yearly_sales_by_region(games: DataFrame) -> DataFrame:
    """Sales per year and region; NULL years form their own group."""
    return regional_sales(games).groupBy("year", "region").agg(F.sum("sales").alias("sales"))


def region_share(games: DataFrame) -> DataFrame:
    """Each region's sales and percent of the four-region total (four rows)."""
    wide = games.agg(*[F.sum(col).alias(label) for label, col in REGIONS])
    total = sum((F.coalesce(F.col(label), F.lit(0.0)) for label, _ in REGIONS), F.lit(0.0))
    rows = [
        F.struct(
            F.lit(label).alias("region"),
            F.col(label).alias("sales"),
            float_percent(F.col(label), total).alias("percent"),
        )
        for label, _ in REGIONS
    ]
    return wide.select(F.inline(F.array(*rows)))


def genre_share_by_decade(games: DataFrame, decades: Sequence[int] = DECADES) -> DataFrame:
    """Genre by decade grid: percent of each decade's global sales, NULL where
    a genre sold nothing in that decade."""
    dated = games.where(F.col("year").isNotNull()).select(
        "genre", (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"), "global_sales"
    )
    per_genre = dated.groupBy("genre", "decade").agg(F.sum("global_sales").alias("_g"))
    per_decade = dated.groupBy("decade").agg(F.sum("global_sales").alias("_d"))
    shares = per_genre.join(per_decade, "decade").select(
        "genre", "decade", float_percent(F.col("_g"), F.col("_d")).alias("_pct")
    )
    grid = shares.groupBy("genre").pivot("decade", list(decades)).agg(F.first("_pct"))
    return grid.select("genre", *[F.col(str(d)).cast("double").alias(f"d{d}") for d in decades])
