"""Film rental reports over a data directory of rental tables.

Each function takes ``(spark, data_dir)`` and returns the report as a lazy
DataFrame with its default parameters.  The ``*_SQL`` constants state the
same reports in SQL for an independent check on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import catalog, ledger, recommend
from ledgerlens.sources.tables import read_table

BALANCE_AS_OF = "2023-12-31 00:00:00"
REWARDS_AS_OF = "2023-07-15"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def rental_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.rental_facts(
        _t(spark, data_dir, "rental"), _t(spark, data_dir, "inventory"), _t(spark, data_dir, "film")
    )


def customer_category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.customer_category_rank(rental_facts(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.top_categories(customer_category_rank(spark, data_dir), k=2)


def first_category_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.first_category_insights(customer_category_rank(spark, data_dir))


def second_category_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.second_category_insights(customer_category_rank(spark, data_dir))


def film_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.film_popularity(rental_facts(spark, data_dir))


def watched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.watched_films(rental_facts(spark, data_dir))


def film_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = rental_facts(spark, data_dir)
    ranked = recommend.customer_category_rank(facts)
    return recommend.film_recommendations(
        recommend.top_categories(ranked, 2), recommend.film_popularity(facts), recommend.watched_films(facts), k=3
    )


def campaign_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = rental_facts(spark, data_dir)
    ranked = recommend.customer_category_rank(facts)
    recs = recommend.film_recommendations(
        recommend.top_categories(ranked, 2), recommend.film_popularity(facts), recommend.watched_films(facts), k=3
    )
    return recommend.campaign_rows(
        recommend.first_category_insights(ranked),
        recommend.second_category_insights(ranked),
        recs,
        _t(spark, data_dir, "renter"),
    )


def customer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.customer_list(_t(spark, data_dir, "renter"), _t(spark, data_dir, "contact"))


def staff_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.staff_list(_t(spark, data_dir, "contact"))


def film_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.film_list(*(_t(spark, data_dir, t) for t in ("film", "film_actor", "actor")))


def film_list_capitalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.film_list_capitalized(*(_t(spark, data_dir, t) for t in ("film", "film_actor", "actor")))


def actor_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.actor_info(*(_t(spark, data_dir, t) for t in ("actor", "film_actor", "film")))


def monthly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.monthly_store_sales(
        _t(spark, data_dir, "payment"), _t(spark, data_dir, "rental"), _t(spark, data_dir, "inventory")
    )


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.sales_by_store(
        _t(spark, data_dir, "payment"), _t(spark, data_dir, "rental"), _t(spark, data_dir, "inventory")
    )


def sales_by_film_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.sales_by_film_category(
        _t(spark, data_dir, "payment"), _t(spark, data_dir, "rental"),
        _t(spark, data_dir, "inventory"), _t(spark, data_dir, "film"),
    )


def rewards_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.rewards_report(
        _t(spark, data_dir, "payment"), _t(spark, data_dir, "renter"), 1, 5.00, REWARDS_AS_OF
    )


def customer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.customer_balance(
        _t(spark, data_dir, "renter"), _t(spark, data_dir, "rental"), _t(spark, data_dir, "inventory"),
        _t(spark, data_dir, "film"), _t(spark, data_dir, "payment"), BALANCE_AS_OF,
    )


def film_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.film_in_stock(_t(spark, data_dir, "inventory"), _t(spark, data_dir, "rental"))


def film_not_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.film_not_in_stock(_t(spark, data_dir, "inventory"), _t(spark, data_dir, "rental"))


def inventory_held_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.inventory_held_by_customer(_t(spark, data_dir, "inventory"), _t(spark, data_dir, "rental"))


def inventory_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.inventory_in_stock(_t(spark, data_dir, "inventory"), _t(spark, data_dir, "rental"))


def late_returns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.late_returns_by_category(
        _t(spark, data_dir, "rental"), _t(spark, data_dir, "inventory"), _t(spark, data_dir, "film")
    )


# ---------------------------------------------------------------------------
# The same reports in SQL.

RENTAL_FACTS_SQL = """
SELECT r.rental_id, r.rental_date, r.return_date, r.customer_id, r.inventory_id, f.film_id,
       f.title, f.release_year, f.rental_duration, f.rental_rate, f.length, f.replacement_cost,
       f.rating, f.category_id, f.category_name AS name
FROM rental r
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
WHERE f.category_id IS NOT NULL
"""

CUSTOMER_CATEGORY_RANK_SQL = f"""
SELECT customer_id, name, COUNT(*) AS rental_count,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, name) AS INTEGER)
         AS category_rank
FROM ({RENTAL_FACTS_SQL}) GROUP BY customer_id, name
"""

TOP_CATEGORIES_SQL = f"SELECT * FROM ({CUSTOMER_CATEGORY_RANK_SQL}) WHERE category_rank <= 2"

FIRST_CATEGORY_INSIGHTS_SQL = f"""
WITH r AS ({CUSTOMER_CATEGORY_RANK_SQL}),
s AS (
  SELECT *,
         CAST(SUM(rental_count) OVER (PARTITION BY customer_id) AS HUGEINT) AS total,
         CAST(COUNT(*) OVER (PARTITION BY customer_id) AS HUGEINT) AS cats,
         PERCENT_RANK() OVER (PARTITION BY name ORDER BY rental_count DESC) AS p
  FROM r)
SELECT customer_id, name, rental_count,
       ((2 * total * 10000 + cats) // (2 * cats)) / 10000.0 AS avg_rental_count,
       ((2 * rental_count * cats * 10 + total) // (2 * total)) / 10.0 AS average_comparison,
       CAST(CEIL(100 * p) AS BIGINT) AS percentile
FROM s WHERE category_rank = 1
"""

SECOND_CATEGORY_INSIGHTS_SQL = f"""
WITH r AS ({CUSTOMER_CATEGORY_RANK_SQL}),
s AS (SELECT *, CAST(SUM(rental_count) OVER (PARTITION BY customer_id) AS HUGEINT) AS total FROM r)
SELECT customer_id, name, rental_count, total AS total_rental_count,
       ((2 * rental_count * 10000 + total) // (2 * total)) / 100.0 AS entire_view_percentage
FROM s WHERE category_rank = 2
"""

FILM_POPULARITY_SQL = f"""
SELECT film_id, title, name, COUNT(*) AS total_rental_count
FROM ({RENTAL_FACTS_SQL}) GROUP BY film_id, title, name
"""

WATCHED_FILMS_SQL = f"SELECT DISTINCT customer_id, film_id FROM ({RENTAL_FACTS_SQL})"

FILM_RECOMMENDATIONS_SQL = f"""
WITH t AS ({TOP_CATEGORIES_SQL}),
p AS ({FILM_POPULARITY_SQL}),
w AS ({WATCHED_FILMS_SQL}),
c AS (
  SELECT t.customer_id, t.name, t.category_rank, p.film_id, p.title, p.total_rental_count,
         CAST(DENSE_RANK() OVER (PARTITION BY t.customer_id, t.name
                                 ORDER BY p.total_rental_count DESC, p.title) AS INTEGER)
           AS recommendation_rank
  FROM t JOIN p ON p.name = t.name
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.customer_id = t.customer_id AND w.film_id = p.film_id))
SELECT * FROM c WHERE recommendation_rank <= 3
"""

CAMPAIGN_ROWS_SQL = f"""
WITH f AS ({FIRST_CATEGORY_INSIGHTS_SQL}),
s AS ({SECOND_CATEGORY_INSIGHTS_SQL}),
rec AS ({FILM_RECOMMENDATIONS_SQL}),
l AS (
  SELECT customer_id,
         list(title ORDER BY recommendation_rank, title, film_id) FILTER (WHERE category_rank = 1) AS t1,
         list(title ORDER BY recommendation_rank, title, film_id) FILTER (WHERE category_rank = 2) AS t2
  FROM rec GROUP BY customer_id)
SELECT f.customer_id, rn.first_name || ' ' || rn.last_name AS customer_name, rn.email,
       f.name AS first_category, f.rental_count AS first_count, f.average_comparison, f.percentile,
       coalesce(l.t1, []) AS first_titles,
       s.name AS second_category, s.entire_view_percentage,
       coalesce(l.t2, []) AS second_titles
FROM f
LEFT JOIN renter rn ON rn.customer_id = f.customer_id
LEFT JOIN s ON s.customer_id = f.customer_id
LEFT JOIN l ON l.customer_id = f.customer_id
"""

SALES_BY_STORE_SQL = """
SELECT i.store_id, SUM(p.amount) AS total_sales
FROM payment p JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY i.store_id
"""

SALES_BY_FILM_CATEGORY_SQL = """
SELECT f.category_name AS category, SUM(p.amount) AS total_sales
FROM payment p JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
WHERE f.category_id IS NOT NULL AND f.category_name IS NOT NULL
GROUP BY f.category_name
"""

REWARDS_REPORT_SQL = """
WITH q AS (
  SELECT customer_id FROM payment
  WHERE CAST(payment_date AS DATE) BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'
  GROUP BY customer_id HAVING COUNT(*) > 1 AND SUM(amount) > 5.00)
SELECT r.customer_id, r.store_id, r.first_name, r.last_name, r.email, r.active, r.create_date,
       r.last_update, COUNT(*) OVER () AS count_rewardees
FROM renter r WHERE r.customer_id IN (SELECT customer_id FROM q)
"""

CUSTOMER_BALANCE_SQL = """
WITH c AS (
  SELECT r.customer_id, SUM(f.rental_rate) AS fees,
         SUM(CASE WHEN r.return_date IS NULL THEN 0
                  ELSE greatest(date_diff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE))
                                - f.rental_duration, 0) END) AS late
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE r.rental_date <= TIMESTAMP '2023-12-31 00:00:00'
  GROUP BY r.customer_id),
p AS (SELECT customer_id, SUM(amount) AS paid FROM payment
      WHERE payment_date <= TIMESTAMP '2023-12-31 00:00:00' GROUP BY customer_id)
SELECT rn.customer_id,
       CAST(coalesce(c.fees, 0) + coalesce(c.late, 0) - coalesce(p.paid, 0) AS DECIMAL(20, 2)) AS balance
FROM renter rn LEFT JOIN c ON c.customer_id = rn.customer_id LEFT JOIN p ON p.customer_id = rn.customer_id
"""

_OUT = "SELECT DISTINCT inventory_id FROM rental WHERE return_date IS NULL"

FILM_IN_STOCK_SQL = f"""
SELECT film_id, store_id, inventory_id, COUNT(*) OVER (PARTITION BY film_id, store_id) AS film_count
FROM inventory WHERE inventory_id NOT IN ({_OUT})
"""

FILM_NOT_IN_STOCK_SQL = f"""
SELECT film_id, store_id, inventory_id, COUNT(*) OVER (PARTITION BY film_id, store_id) AS film_count
FROM inventory WHERE inventory_id IN ({_OUT})
"""

INVENTORY_HELD_BY_CUSTOMER_SQL = """
WITH o AS (
  SELECT inventory_id, COUNT(*) AS open_rentals,
         arg_max(customer_id, (rental_date, rental_id)) AS customer_id
  FROM rental WHERE return_date IS NULL GROUP BY inventory_id)
SELECT i.inventory_id, o.customer_id, coalesce(o.open_rentals, 0) AS open_rentals
FROM inventory i LEFT JOIN o ON o.inventory_id = i.inventory_id
"""

INVENTORY_IN_STOCK_SQL = f"""
SELECT inventory_id, inventory_id NOT IN ({_OUT}) AS in_stock FROM inventory
"""

LATE_RETURNS_BY_CATEGORY_SQL = """
WITH r AS (
  SELECT f.category_name AS category,
         date_diff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) - f.rental_duration AS overdue
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE r.return_date IS NOT NULL AND f.category_name IS NOT NULL),
g AS (SELECT category, CAST(COUNT(*) AS HUGEINT) AS returned,
             CAST(COUNT(*) FILTER (WHERE overdue > 0) AS HUGEINT) AS late,
             CAST(SUM(overdue) FILTER (WHERE overdue > 0) AS HUGEINT) AS days
      FROM r GROUP BY category)
SELECT category, returned, late,
       ((2 * late * 10000 + returned) // (2 * returned)) / 100.0 AS late_percentage,
       CASE WHEN late > 0 THEN ((2 * days * 100 + late) // (2 * late)) / 100.0 END AS avg_days_overdue
FROM g
"""

CUSTOMER_LIST_SQL = """
SELECT r.customer_id AS id, r.first_name || ' ' || r.last_name AS name,
       c.address, c.postal_code AS zip_code, c.phone, c.city, c.country,
       CASE WHEN active THEN 'active' ELSE '' END AS notes, r.store_id AS sid
FROM renter r LEFT JOIN (
  SELECT * FROM contact WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY contact_id DESC) = 1) c ON c.customer_id = r.customer_id
"""

STAFF_LIST_SQL = """
SELECT staff_id AS id, first_name || ' ' || last_name AS name, address, postal_code AS zip_code, phone, city, country, store_id AS sid
FROM contact WHERE staff_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY contact_id DESC) = 1
"""

_FILM_LIST_SQL = """
SELECT f.film_id AS fid, title, description, category_name AS category, rental_rate AS price, length, rating, actors
FROM film f JOIN (
  SELECT film_id, string_agg(name, ', ' ORDER BY name) AS actors
  FROM (SELECT DISTINCT film_id, actor_id FROM film_actor) JOIN (SELECT actor_id, {first} || ' ' || {last} AS name FROM actor) USING (actor_id)
  GROUP BY film_id) c ON c.film_id = f.film_id
WHERE category_name IS NOT NULL
"""

FILM_LIST_SQL = _FILM_LIST_SQL.format(first="first_name", last="last_name")

FILM_LIST_CAPITALIZED_SQL = _FILM_LIST_SQL.format(
    first="upper(first_name[1]) || lower(first_name[2:])", last="upper(last_name[1]) || lower(last_name[2:])"
)

ACTOR_INFO_SQL = """
WITH played AS (
  SELECT actor_id, category_name, string_agg(title, ', ' ORDER BY title) AS titles
  FROM (SELECT DISTINCT actor_id, film_id FROM film_actor) JOIN film USING (film_id)
  WHERE category_name IS NOT NULL GROUP BY ALL)
SELECT actor_id, first_name, last_name, film_info
FROM actor LEFT JOIN (
  SELECT actor_id, string_agg(category_name || ': ' || titles, '; ' ORDER BY category_name) AS film_info FROM played GROUP BY actor_id
) USING (actor_id)
"""

MONTHLY_STORE_SALES_SQL = """
SELECT i.store_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
       SUM(p.amount) AS total_sales, COUNT(DISTINCT p.rental_id) AS paid_rentals
FROM payment p JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1, 2
"""
