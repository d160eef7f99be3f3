"""Integrity audits and search over a data directory.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
``*_SQL`` constants state the same results in SQL for an independent check
on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import integrity, search
from ledgerlens.sources.tables import read_table

# Words searched for in film titles and descriptions by default.
SEARCH_TERMS = ("saga", "epic", "tale")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key audit of the web event log: ids held by several rows."""
    return integrity.duplicate_keys(read_table(spark, data_dir, "shop_web_events"), ["id"])


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key audit: order items naming a product that does not exist."""
    return integrity.orphan_rows(
        read_table(spark, data_dir, "shop_order_items"),
        read_table(spark, data_dir, "shop_products"),
        {"product_id": "id"},
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film rows breaking each declared column rule."""
    return integrity.domain_violations(read_table(spark, data_dir, "film"), integrity.film_rules())


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose title or description holds one of the default terms."""
    return search.keyword_search(search.film_text(read_table(spark, data_dir, "film")), SEARCH_TERMS)


# ---------------------------------------------------------------------------
# The same results in SQL.

DUPLICATE_KEYS_SQL = """
SELECT id, COUNT(*) AS row_count FROM shop_web_events GROUP BY id HAVING COUNT(*) > 1
"""

ORPHAN_ROWS_SQL = """
SELECT i.* FROM shop_order_items i
WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = i.product_id)
"""

DOMAIN_VIOLATIONS_SQL = """
SELECT 'title_not_null' AS rule, COUNT(*) FILTER (WHERE title IS NULL) AS violations FROM film
UNION ALL SELECT 'language_not_null', COUNT(*) FILTER (WHERE language_id IS NULL) FROM film
UNION ALL SELECT 'rental_duration_unsigned', COUNT(*) FILTER (WHERE rental_duration < 0) FROM film
UNION ALL SELECT 'length_unsigned', COUNT(*) FILTER (WHERE length < 0) FROM film
UNION ALL SELECT 'release_year_range', COUNT(*) FILTER (WHERE release_year < 1901 OR release_year > 2155) FROM film
UNION ALL SELECT 'rating_domain',
  COUNT(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')) FROM film
UNION ALL SELECT 'special_features_domain',
  COUNT(*) FILTER (WHERE special_features IS NOT NULL AND len(list_filter(special_features,
    lambda x: x IS NULL OR x NOT IN ('Trailers', 'Commentaries', 'Deleted Scenes', 'Behind the Scenes'))) > 0) FROM film
"""

KEYWORD_SEARCH_SQL = """
WITH t AS (
  SELECT film_id, title,
         list_concat(coalesce(regexp_extract_all(lower(title), '\\p{L}+'), []),
                     coalesce(regexp_extract_all(lower(description), '\\p{L}+'), [])) AS toks
  FROM film),
h AS (SELECT film_id, title, list_filter(toks, lambda x: x IN ('saga', 'epic', 'tale')) AS hits FROM t)
SELECT film_id, title, list_sort(list_distinct(hits)) AS matched_terms, CAST(len(hits) AS BIGINT) AS hits
FROM h WHERE len(hits) > 0
"""
