"""Game sales cleaning and market dashboard tables over a data directory.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The
dashboard tables read the cleaned rows; their default selections are the
ones the dashboard opens with.  ``*_SQL`` constants state the same results
in SQL for an independent check on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import cleaning, market
from ledgerlens.sources.schemas import GAME_SALES
from ledgerlens.sources.tables import read_table


def raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_sales")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.table_profile(raw_games(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.missing_counts(raw_games(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_missing(raw_games(spark, data_dir), cleaning.GAME_REQUIRED)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_columns(drop_missing(spark, data_dir), {"year": "int"})


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.distinct_values(cast_columns(spark, data_dir), "year")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.value_counts(cast_columns(spark, data_dir), "year", list(cleaning.GAME_EXCLUDED_YEARS))


def exclude_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.exclude_values(cast_columns(spark, data_dir), "year", list(cleaning.GAME_EXCLUDED_YEARS))


def cleaned_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_sales(raw_games(spark, data_dir))


def regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.regional_sales(cleaned_games(spark, data_dir))


def top_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_platforms(cleaned_games(spark, data_dir), region=None, year=None, k=5)


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_genres(cleaned_games(spark, data_dir), region="EU", year=2008, k=5)


def top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_publishers(cleaned_games(spark, data_dir), region="JP", year=None, k=5)


def sales_total_and_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.sales_total_and_share(cleaned_games(spark, data_dir), region="EU", year=2008)


def yearly_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.yearly_sales_by_region(cleaned_games(spark, data_dir))


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.region_share(cleaned_games(spark, data_dir))


def genre_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.genre_share_by_decade(cleaned_games(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in SQL.

_MISSING_TEXTS = ", ".join("'" + t + "'" for t in cleaning.MISSING_TEXTS)


def _missing_sql(column: str, dtype: str) -> str:
    if dtype == "string":
        return f"({column} IS NULL OR {column} IN ({_MISSING_TEXTS}))"
    if dtype == "double":
        return f"({column} IS NULL OR isnan({column}))"
    return f"({column} IS NULL)"


_GAME_TYPES = [(f.name, f.dataType.simpleString()) for f in GAME_SALES.fields]

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, "
    f"COUNT(*) FILTER (WHERE NOT {_missing_sql(c, t)}) AS non_null, COUNT(*) AS row_count, "
    f"{len(_GAME_TYPES)} AS column_count FROM game_sales"
    for c, t in _GAME_TYPES
)

MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {_missing_sql(c, t)}) AS missing FROM game_sales"
    for c, t in _GAME_TYPES
)

DROP_MISSING_SQL = f"""
SELECT * FROM game_sales WHERE NOT {_missing_sql('year', 'string')} AND NOT {_missing_sql('publisher', 'string')}
"""

CAST_COLUMNS_SQL = f"""
SELECT rank, name, platform, CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, genre, publisher,
       na_sales, eu_sales, jp_sales, other_sales, global_sales
FROM ({DROP_MISSING_SQL})
"""

DISTINCT_VALUES_SQL = f"SELECT DISTINCT year FROM ({CAST_COLUMNS_SQL}) WHERE year IS NOT NULL"

VALUE_COUNTS_SQL = f"""
SELECT v.value, COUNT(c.year) AS row_count
FROM (VALUES (2017), (2020)) v(value) LEFT JOIN ({CAST_COLUMNS_SQL}) c ON c.year = v.value
GROUP BY v.value
"""

EXCLUDE_VALUES_SQL = f"SELECT * FROM ({CAST_COLUMNS_SQL}) WHERE year IS NULL OR year NOT IN (2017, 2020)"

_CLEAN = EXCLUDE_VALUES_SQL

REGIONAL_SALES_SQL = f"""
WITH c AS ({_CLEAN})
SELECT rank, name, platform, year, genre, publisher, 'NA' AS region, na_sales AS sales FROM c
UNION ALL SELECT rank, name, platform, year, genre, publisher, 'EU', eu_sales FROM c
UNION ALL SELECT rank, name, platform, year, genre, publisher, 'JP', jp_sales FROM c
UNION ALL SELECT rank, name, platform, year, genre, publisher, 'Other', other_sales FROM c
"""

TOP_PLATFORMS_SQL = f"""
SELECT platform, SUM(global_sales) AS sales FROM ({_CLEAN})
GROUP BY platform ORDER BY sales DESC, platform LIMIT 5
"""

TOP_GENRES_SQL = f"""
SELECT genre, SUM(eu_sales) AS sales FROM ({_CLEAN}) WHERE year = 2008
GROUP BY genre ORDER BY sales DESC, genre LIMIT 5
"""

TOP_PUBLISHERS_SQL = f"""
SELECT publisher, SUM(jp_sales) AS sales FROM ({_CLEAN})
GROUP BY publisher ORDER BY sales DESC, publisher LIMIT 5
"""

SALES_TOTAL_AND_SHARE_SQL = f"""
SELECT SUM(eu_sales) AS sales,
       ROUND(100 * SUM(eu_sales) / NULLIF(SUM(global_sales), 0), 2) AS percent_of_global
FROM ({_CLEAN}) WHERE year = 2008
"""

YEARLY_SALES_BY_REGION_SQL = f"""
SELECT year, region, SUM(sales) AS sales FROM ({REGIONAL_SALES_SQL}) GROUP BY year, region
"""

REGION_SHARE_SQL = f"""
WITH s AS (SELECT region, SUM(sales) AS sales FROM ({REGIONAL_SALES_SQL}) GROUP BY region),
t AS (SELECT SUM(sales) AS total FROM s)
SELECT r.region, s.sales, ROUND(100 * s.sales / NULLIF(t.total, 0), 2) AS percent
FROM (VALUES ('NA'), ('EU'), ('JP'), ('Other')) r(region) LEFT JOIN s ON s.region = r.region, t
"""

GENRE_SHARE_BY_DECADE_SQL = f"""
WITH c AS (SELECT genre, CAST(floor(year / 10) * 10 AS INTEGER) AS decade, global_sales
           FROM ({_CLEAN}) WHERE year IS NOT NULL),
g AS (SELECT genre, decade, SUM(global_sales) AS s FROM c GROUP BY genre, decade),
d AS (SELECT decade, SUM(global_sales) AS s FROM c GROUP BY decade),
p AS (SELECT g.genre, g.decade, ROUND(100 * g.s / NULLIF(d.s, 0), 2) AS pct FROM g JOIN d USING (decade))
SELECT genre,
       MAX(pct) FILTER (WHERE decade = 1980) AS d1980,
       MAX(pct) FILTER (WHERE decade = 1990) AS d1990,
       MAX(pct) FILTER (WHERE decade = 2000) AS d2000,
       MAX(pct) FILTER (WHERE decade = 2010) AS d2010
FROM p GROUP BY genre
"""
