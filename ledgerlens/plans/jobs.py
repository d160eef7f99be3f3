"""Whole jobs: read the raw tables with declared schemas, compute a family of
reports, write each as a table and hand back the main one.

Every job writes into one output folder (by default a fresh folder under the
session's shared output root).  The main table is returned as read back from
its written files: downstream work starts from stored data instead of
re-running the job's lineage, and a lost executor only costs the tasks of
the current stage.  Shared intermediates (rental facts, category ranks) are
written once and read by every report built on them.
"""

from __future__ import annotations

import datetime as dt
import os
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import ntz_literal
from ledgerlens.operators import calls as call_ops
from ledgerlens.operators import (
    buyers, catalog, cleaning, cohorts, dunning, forecast, growth, keys, ledger, market, recommend, replay, restatement, sales, satisfaction,
    similarity, stock,
)
from ledgerlens.session import new_run_dir
from ledgerlens.plans import calls as call_plans
from ledgerlens.plans import games as game_plans
from ledgerlens.plans import rental as rental_plans
from ledgerlens.plans import shop as shop_plans
from ledgerlens.sources.files import read_csv_table, write_csv_table
from ledgerlens.sources.tables import read_table, store_table


def _store(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` under ``out_dir`` and read it back."""
    return store_table(df, os.path.join(out_dir, name))


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, job)


def shop_sales_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly sales, cart abandonment, monthly top-5 product profit and
    revenue by buyer age band, country and traffic source.  Returns monthly
    sales."""
    out = _out(spark, "shop_sales_report", out_dir)
    orders, items, products, users, events = (
        read_table(spark, data_dir, t)
        for t in ("shop_orders", "shop_order_items", "shop_products", "shop_users", "shop_web_events")
    )
    monthly = _store(sales.monthly_sales(orders, items), out, "monthly_sales")
    _store(sales.cart_abandonment(events), out, "cart_abandonment")
    _store(sales.top_products_per_month(sales.product_profit(items, products)), out, "top_products_per_month")
    # The three buyer breakdowns share one pass over the items.
    per_user = _store(sales.revenue_per_buyer(items), out, "revenue_per_buyer")
    _store(sales.revenue_by_age_range(users, None, per_user=per_user), out, "revenue_by_age_range")
    _store(sales.revenue_by_country(users, None, per_user=per_user), out, "revenue_by_country")
    _store(sales.revenue_by_traffic_source(users, None, per_user=per_user), out, "revenue_by_traffic_source")
    return monthly


def category_growth_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly completed sales per category, their month-over-month growth and
    the mean growth per category.  Returns the growth table."""
    out = _out(spark, "category_growth", out_dir)
    items, products = read_table(spark, data_dir, "shop_order_items"), read_table(spark, data_dir, "shop_products")
    monthly = _store(growth.category_monthly_sales(items, products), out, "category_monthly_sales")
    grown = _store(growth.category_growth(monthly), out, "category_growth")
    _store(growth.average_category_growth(grown), out, "average_category_growth")
    return grown


def cohort_retention_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cohort retention table and its heat-map grid.  Returns the table."""
    out = _out(spark, "cohort_retention", out_dir)
    orders = read_table(spark, data_dir, "shop_orders")
    retention = _store(cohorts.cohort_retention(cohorts.cohort_months(orders)), out, "cohort_retention")
    _store(cohorts.cohort_matrix(retention), out, "cohort_matrix")
    return retention


def retention_from_summaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, first: str = "2021-09-01", last: str = "2022-09-01"
) -> DataFrame:
    """Summarise the buyers of every month once, then answer from the summaries
    how many users of each cohort came back in the months ``first`` to ``last``."""
    out = _out(spark, "retention_from_summaries", out_dir)
    summaries = _store(cohorts.buyer_summaries(read_table(spark, data_dir, "shop_orders")), out, "buyer_summaries")
    return cohorts.retention_from_summaries(summaries, first, last)


def clean_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile and clean the raw game list, write it as a headed CSV and
    return the cleaned rows as read back from that file.

    Side tables: the profile, missing counts per column and counts of the
    excluded years.
    """
    out = _out(spark, "clean_sales", out_dir)
    raw = read_table(spark, data_dir, "game_sales")
    profile = _store(cleaning.table_profile(raw), out, "profile")
    _store(cleaning.missing_from_profile(profile), out, "missing_counts")
    typed = cleaning.cast_columns(cleaning.drop_missing(raw, cleaning.GAME_REQUIRED), {"year": "int"})
    _store(cleaning.value_counts(typed, "year", list(cleaning.GAME_EXCLUDED_YEARS)), out, "excluded_year_counts")
    cleaned = cleaning.exclude_values(typed, "year", list(cleaning.GAME_EXCLUDED_YEARS))
    csv_path = os.path.join(out, "clean_sales_csv")
    write_csv_table(cleaned, csv_path)
    return read_csv_table(spark, csv_path, cleaned.schema)


def game_market_dashboard_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the game list, then write every dashboard table for the default
    selection.  Returns the region share table."""
    out = _out(spark, "game_market_dashboard", out_dir)
    games = _store(cleaning.clean_sales(read_table(spark, data_dir, "game_sales")), out, "clean_sales")
    _store(market.top_platforms(games, None, None, 5), out, "top_platforms")
    _store(market.top_genres(games, "EU", 2008, 5), out, "top_genres")
    _store(market.top_publishers(games, "JP", None, 5), out, "top_publishers")
    _store(market.sales_total_and_share(games, "EU", 2008), out, "sales_total_and_share")
    _store(market.yearly_sales_by_region(games), out, "yearly_sales_by_region")
    _store(market.genre_share_by_decade(games), out, "genre_share_by_decade")
    return _store(market.region_share(games), out, "region_share")


def rental_campaign_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rental facts, per customer and film counts and category ranks (kept
    as reusable tables), both category insights, film recommendations and
    the campaign rows.  Returns the campaign rows."""
    out = _out(spark, "rental_campaign", out_dir)
    rental, inventory, film, renter = (read_table(spark, data_dir, t) for t in ("rental", "inventory", "film", "renter"))
    facts = _store(recommend.rental_facts(rental, inventory, film), out, "rental_facts")
    # Ranks, popularity and watched films all derive from the per customer
    # and film counts, stored once and far smaller than the facts.
    counts = _store(recommend.customer_film_counts(facts), out, "customer_film_counts")
    ranked = _store(recommend.category_rank_from_counts(counts), out, "customer_category_rank")
    first = _store(recommend.first_category_insights(ranked), out, "first_category_insights")
    second = _store(recommend.second_category_insights(ranked), out, "second_category_insights")
    recs = _store(
        recommend.film_recommendations(
            recommend.top_categories(ranked, 2),
            recommend.popularity_from_counts(counts),
            recommend.watched_from_counts(counts),
            3,
        ),
        out,
        "film_recommendations",
    )
    return _store(recommend.campaign_rows(first, second, recs, renter), out, "campaign_rows")


def rental_ledger_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = "2023-12-31 00:00:00"
) -> DataFrame:
    """Balances of all customers at ``as_of`` with the copies each holds, and
    the shelf status of every copy.  Returns balances with ``copies_held``."""
    out = _out(spark, "rental_ledger", out_dir)
    renter, rental, inventory, film, payment = (
        read_table(spark, data_dir, t) for t in ("renter", "rental", "inventory", "film", "payment")
    )
    # The three stock tables only look at rentals not yet returned: read the
    # rental table once for them and keep that small slice.
    open_rentals = _store(
        ledger.open_rentals(rental).select("rental_id", "rental_date", "inventory_id", "customer_id", "return_date"),
        out,
        "open_rentals",
    )
    held = _store(ledger.inventory_held_by_customer(inventory, open_rentals), out, "inventory_held_by_customer")
    _store(ledger.film_in_stock(inventory, open_rentals), out, "film_in_stock")
    _store(ledger.film_not_in_stock(inventory, open_rentals), out, "film_not_in_stock")
    balances = ledger.customer_balance(renter, rental, inventory, film, payment, as_of)
    snapshot = balances.join(ledger.copies_held(held), "customer_id", "left").select(
        "customer_id", "balance", F.coalesce(F.col("copies_held"), F.lit(0)).cast("long").alias("copies_held")
    )
    return _store(snapshot, out, "customer_balance")


def overdue_balances_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = "2023-12-31 00:00:00"
) -> DataFrame:
    """For sending reminders: which rental customers owe money at ``as_of``, how
    much of it for how long, and since when.  Returns the overdue balances."""
    out = _out(spark, "overdue_balances", out_dir)
    renter, rental, inventory, film, payment = (
        read_table(spark, data_dir, t) for t in ("renter", "rental", "inventory", "film", "payment")
    )
    charges = _store(dunning.customer_charges(rental, inventory, film, payment, as_of), out, "charges")
    return _store(dunning.overdue_balances(renter, charges, payment, as_of), out, "overdue_balances")


def revenue_restatement_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, first: str = "2019-01-01", last: str = "2022-09-30"
) -> DataFrame:
    """How the revenue of each month shrank as its orders were cancelled or
    returned in later months.  Returns every month as known at the end of each
    month from then on."""
    out = _out(spark, "revenue_restatement", out_dir)
    orders, items, changes = (read_table(spark, data_dir, t) for t in ("shop_orders", "shop_order_items", "change_log"))
    revenue = _store(restatement.order_revenue(orders, items, first, last), out, "order_revenue")
    flips = restatement.order_flips(revenue, changes, last)
    return _store(restatement.restated_revenue(revenue, flips, last), out, "restated_revenue")


def identifying_columns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For matching the call log, which has no declared key, with other exports:
    all smallest sets of columns that identify a call."""
    out = _out(spark, "identifying_columns", out_dir)
    return keys.smallest_keys(read_table(spark, data_dir, "call_log"), lambda df, name: _store(df, out, name))


def stock_planning_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    start: str = "2021-03-01 00:00:00", end: str = "2024-03-01 00:00:00",
) -> DataFrame:
    """For deciding which copies to buy or sell: copies, rentals, most copies out
    at once and sold-out time per film and store.  Returns that table."""
    out = _out(spark, "stock_planning", out_dir)
    return _store(stock.stock_plan(read_table(spark, data_dir, "inventory"), read_table(spark, data_dir, "rental"), start, end), out, "stock_plan")


def buyer_value_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, until: str = "2022-10-01") -> DataFrame:
    """For targeted campaigns: recency, orders and revenue of every buyer before
    the day ``until``, each scored against all buyers.  Returns the scores."""
    out = _out(spark, "buyer_value", out_dir)
    measures = _store(buyers.buyer_measures(read_table(spark, data_dir, "shop_order_items"), until), out, "buyer_measures")
    return _store(buyers.buyer_scores(measures, lambda df, name: _store(df, out, name)), out, "buyer_scores")


def recommendation_backtest_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, split: str = "2023-09-01 00:00:00"
) -> DataFrame:
    """Would the film recommendations have worked?  Recommends from the rentals
    before ``split``, marks what the customers rented from then on, and returns
    the share of hits per category rank and place."""
    out = _out(spark, "recommendation_backtest", out_dir)
    facts = recommend.rental_facts(*(read_table(spark, data_dir, t) for t in ("rental", "inventory", "film")))
    earlier = F.col("rental_date") < ntz_literal(split)
    counts = _store(recommend.customer_film_counts(facts.where(earlier)), out, "customer_film_counts")
    later = _store(facts.where(~earlier).select("customer_id", "film_id").distinct(), out, "rented_later")
    recs = recommend.film_recommendations(
        recommend.top_categories(recommend.category_rank_from_counts(counts), 2),
        recommend.popularity_from_counts(counts), recommend.watched_from_counts(counts), 3,
    )
    marked = _store(recommend.mark_hits(recs, later), out, "recommendations")
    return _store(recommend.backtest(counts, later, marked), out, "backtest")


def csat_estimates_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimate the satisfaction of every call from the scored ones, and write how
    far off the estimates are on calls their model did not know.  Returns the
    estimates."""
    out = _out(spark, "csat_estimates", out_dir)
    estimated = satisfaction.estimate_scores(read_table(spark, data_dir, "call_log"))
    stored = _store(estimated.select("id", "call_center", "sentiment", "csat_score", "estimated_score"), out, "estimates")
    _store(satisfaction.estimate_error(stored), out, "errors")
    return stored


def similar_films(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """The ``k`` films with the most similar title and description for every film,
    so that films nobody has rented yet can be recommended too."""
    out = _out(spark, "similar_films", out_dir)
    vectors = _store(similarity.word_vectors(read_table(spark, data_dir, "film")), out, "word_vectors")
    found = _store(similarity.most_similar(similarity.likely_pairs(vectors), vectors, k), out, "first_found")
    return _store(similarity.most_similar(similarity.possible_pairs(vectors, found, k), vectors, k), out, "similar_films")


def sales_forecast_job(
    spark: SparkSession, data_dir: str, start: str = "2022-07-01", next_start: str = "2022-10-01", out_dir: str | None = None
) -> DataFrame:
    """Forecast the revenue of every product category for the three months from
    ``start`` on, which are known by now, and write how far off it was.  Also write
    the forecast from ``next_start`` on.  Returns the checked forecast."""
    out = _out(spark, "sales_forecast", out_dir)
    day = dt.date.fromisoformat(start)
    items, products = (read_table(spark, data_dir, t) for t in ("shop_order_items", "shop_products"))
    monthly = _store(forecast.monthly_revenue(items, products), out, "monthly_revenue")
    checked = _store(forecast.forecast(monthly, day).select("category", "month", "forecast", "revenue"), out, "checked_forecast")
    _store(forecast.forecast_error(checked, monthly, day), out, "errors")
    _store(forecast.forecast(monthly, dt.date.fromisoformat(next_start)).select("category", "month", "forecast"), out, "next_forecast")
    return checked


def film_change_replay_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the log of film changes to films, copies and casts, and write the
    changed tables and the refused changes with their reason.  Returns every film
    with its copies and the size of its cast."""
    out = _out(spark, "film_change_replay", out_dir)
    film, inventory, film_actor, log = (read_table(spark, data_dir, t) for t in ("film", "inventory", "film_actor", "change_log"))
    outcome, keys = _replayed(film, inventory, film_actor, log, out)
    films = _store(replay.apply_replay(film, outcome, keys), out, "film")
    copies = _store(replay.follow_keys(inventory, outcome), out, "inventory").groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    cast = _store(replay.follow_keys(film_actor, outcome), out, "film_actor").groupBy("film_id").agg(F.count_distinct("actor_id").alias("cast_size"))
    _store(outcome.where("kind = 'refused'").select("change_id", "film_id", "reason"), out, "refused_changes")
    sizes = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("copies", "cast_size")]
    return _store(films.join(copies, "film_id", "left").join(cast, "film_id", "left").select("film_id", "title", "category_name", *sizes), out, "film_sizes")


def _replayed(film: DataFrame, inventory: DataFrame, film_actor: DataFrame, log: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    steps = count()
    references = inventory.select("film_id").unionByName(film_actor.select("film_id"))
    return replay.replay_changes(film, references, log.where("subject = 'film'"), lambda df: _store(df, out, f"replay/{next(steps)}"))


def category_sales_refresh_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the sales per film category, then correct them for edited films
    without adding up all payments again.  Returns old and new totals.  The new
    ones follow from the tables as they were, so a second run gives the same."""
    out = _out(spark, "category_sales_refresh", out_dir)
    payment, rental, inventory, film, film_actor, log = (
        read_table(spark, data_dir, t) for t in ("payment", "rental", "inventory", "film", "film_actor", "change_log")
    )
    totals = _store(catalog.sales_by_film_category(payment, rental, inventory, film), out, "sales_by_film_category")
    outcome, keys = _replayed(film, inventory, film_actor, log, out)
    category = F.when(F.col("category_id").isNotNull(), F.col("category_name")).alias("category")
    touched = keys.withColumnRenamed("key", "film_id")
    before = film.join(touched, "film_id", "left_semi").select("film_id", category)
    # The films that copies belong to now, under the keys that copies had.
    now = replay.follow_keys(touched.withColumn("held", F.col("film_id")), outcome)
    after = now.join(outcome.where("kind = 'film'").select("film_id", category), "film_id").select(F.col("held").alias("film_id"), "category")
    return _store(catalog.refreshed_category_sales(totals, payment, rental, inventory, before, after), out, "refreshed_sales")


def call_center_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, center: str | None = None
) -> DataFrame:
    """Type the call log, then write every breakdown and the KPI row for one
    centre (blank or ``None``: all centres).  Returns all breakdowns as
    (dimension, value, number_of_calls) rows."""
    out = _out(spark, "call_center_report", out_dir)
    typed = _store(call_ops.typed_calls(read_table(spark, data_dir, "call_log")), out, "typed_calls")
    _store(call_ops.call_kpis(typed, center), out, "call_kpis")
    breakdowns = _store(call_ops.call_center_report(typed, center), out, "call_breakdowns")
    for dimension in ("sentiment", "state", "reason", "channel"):  # from the counts, not from the calls again
        _store(call_ops.breakdown(breakdowns, dimension), out, f"calls_by_{dimension}")
    _store(call_ops.weekday_breakdown(breakdowns), out, "calls_by_weekday")
    return breakdowns


def order_item_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check raw order items before reporting: accepted items go to a clean
    table, the rest to a quarantine table with their reason.  Returns the
    count of items per outcome, with how many name an unknown product."""
    out = _out(spark, "order_item_validation", out_dir)
    items = read_table(spark, data_dir, "shop_order_items")
    orders = read_table(spark, data_dir, "shop_orders")
    products = read_table(spark, data_dir, "shop_products")
    checked = sales.validate_order_items(items, orders, products)
    checked = _store(checked, out, "checked_items")
    _store(checked.where(F.col("outcome") == "accepted").drop("outcome", "unknown_product"), out, "accepted_items")
    _store(checked.where(F.col("outcome") != "accepted").drop("unknown_product"), out, "quarantined_items")
    return checked.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("unknown_product")).cast("long").alias("unknown_product")
    )


# ---------------------------------------------------------------------------
# What each job returns, in SQL.

SHOP_SALES_REPORT_JOB_SQL = shop_plans.MONTHLY_SALES_SQL
CATEGORY_GROWTH_JOB_SQL = shop_plans.CATEGORY_GROWTH_SQL
COHORT_RETENTION_JOB_SQL = shop_plans.COHORT_RETENTION_SQL
CLEAN_SALES_SQL = game_plans.EXCLUDE_VALUES_SQL
GAME_MARKET_DASHBOARD_JOB_SQL = game_plans.REGION_SHARE_SQL
RENTAL_CAMPAIGN_JOB_SQL = rental_plans.CAMPAIGN_ROWS_SQL
CALL_CENTER_REPORT_SQL = call_plans.CALL_BREAKDOWNS_SQL

RENTAL_LEDGER_JOB_SQL = f"""
WITH b AS ({rental_plans.CUSTOMER_BALANCE_SQL}),
h AS ({rental_plans.INVENTORY_HELD_BY_CUSTOMER_SQL}),
c AS (SELECT customer_id, COUNT(*) AS n FROM h WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT b.customer_id, b.balance, coalesce(c.n, 0) AS copies_held
FROM b LEFT JOIN c ON c.customer_id = b.customer_id
"""

ORDER_ITEM_VALIDATION_SQL = """
SELECT outcome, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE unknown) AS unknown_product
FROM (
  SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) THEN 'unknown_order'
              WHEN i.status IS NULL THEN 'missing_status'
              ELSE 'accepted' END AS outcome,
         (i.product_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = i.product_id)) AS unknown
  FROM shop_order_items i)
GROUP BY outcome
"""

# Copies out at every moment at which any rental starts or ends, counted one by one.
STOCK_PLANNING_JOB_SQL = """
WITH spans AS (
  SELECT i.film_id, i.store_id, i.inventory_id,
         greatest(r.rental_date, TIMESTAMP '2021-03-01') AS lo,
         least(coalesce(r.return_date, TIMESTAMP '2024-03-01'), TIMESTAMP '2024-03-01') AS hi
  FROM rental r JOIN inventory i USING (inventory_id)
  WHERE r.return_date IS NULL OR r.return_date > r.rental_date),
moments AS (SELECT film_id, store_id, lo AS t FROM spans WHERE lo < hi UNION SELECT film_id, store_id, hi FROM spans WHERE lo < hi),
steps AS (SELECT *, lead(t) OVER (PARTITION BY film_id, store_id ORDER BY t) AS next FROM moments),
levels AS (
  SELECT m.film_id, m.store_id, m.t, m.next, COUNT(DISTINCT s.inventory_id) AS out
  FROM steps m JOIN spans s ON s.film_id = m.film_id AND s.store_id = m.store_id AND s.lo <= m.t AND s.hi > m.t
  GROUP BY ALL),
copies AS (SELECT film_id, store_id, COUNT(*) AS copies FROM inventory GROUP BY ALL),
used AS (
  SELECT film_id, store_id, MAX(out) AS peak_out,
         SUM(CASE WHEN out = copies THEN epoch_us(next) - epoch_us(t) ELSE 0 END) AS micros
  FROM levels JOIN copies USING (film_id, store_id) GROUP BY ALL),
begun AS (
  SELECT film_id, store_id, COUNT(*) AS rentals FROM rental JOIN inventory USING (inventory_id)
  WHERE rental_date >= TIMESTAMP '2021-03-01' AND rental_date < TIMESTAMP '2024-03-01' GROUP BY ALL)
SELECT film_id, store_id, copies, coalesce(rentals, 0) AS rentals, coalesce(peak_out, 0) AS peak_out,
       CAST(coalesce(micros, 0) // 1000000 AS BIGINT) AS sold_out_seconds
FROM copies LEFT JOIN begun USING (film_id, store_id) LEFT JOIN used USING (film_id, store_id)
"""

BUYER_VALUE_JOB_SQL = """
WITH b AS (
  SELECT user_id, DATE '2022-10-01' - CAST(timezone('UTC', MAX(created_at)) AS DATE) AS recency_days,
         COUNT(DISTINCT order_id) AS order_count, SUM(sale_price) AS revenue
  FROM shop_order_items
  WHERE created_at < TIMESTAMPTZ '2022-10-01 00:00:00+00' AND status NOT IN ('Cancelled', 'Returned')
  GROUP BY user_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // COUNT(*) OVER () AS order_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () AS revenue_score
FROM b
"""

# Every candidate listed and ranked.
SIMILAR_FILMS_SQL = r"""
WITH words AS (
  SELECT film_id, unnest(regexp_extract_all(lower(concat_ws(' ', title, description)), '\p{L}+')) AS word FROM film
), uses AS (
  SELECT film_id, word, count(*) AS n FROM words GROUP BY ALL
), weights AS (
  SELECT film_id, word, n * ln((SELECT count(*) FROM film) / count(*) OVER (PARTITION BY word)) AS weight FROM uses
), norms AS (
  SELECT film_id, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY film_id
), pairs AS (
  SELECT a.film_id, b.film_id AS similar_film_id, round(sum(a.weight * b.weight) / any_value(na.norm * nb.norm), 6) AS similarity
  FROM weights a JOIN weights b ON a.word = b.word AND a.film_id <> b.film_id
  JOIN norms na ON na.film_id = a.film_id JOIN norms nb ON nb.film_id = b.film_id
  WHERE a.weight > 0 AND b.weight > 0
  GROUP BY ALL
)
SELECT film_id, CAST(row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC, similar_film_id) AS INTEGER) AS place,
  similar_film_id, similarity
FROM pairs WHERE similarity > 0
QUALIFY place <= 5
"""

RECOMMENDATION_BACKTEST_JOB_SQL = f"""
WITH facts AS ({rental_plans.RENTAL_FACTS_SQL}),
old AS (SELECT * FROM facts WHERE rental_date < TIMESTAMP '2023-09-01'),
per_category AS (
  SELECT customer_id, name, row_number() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, name NULLS LAST) AS category_rank
  FROM old GROUP BY customer_id, name),
films AS (SELECT film_id, title, name, COUNT(*) AS n FROM old GROUP BY ALL),
ranked AS (
  SELECT t.customer_id, t.category_rank, f.film_id,
         dense_rank() OVER (PARTITION BY t.customer_id, t.name ORDER BY f.n DESC, f.title) AS place
  FROM per_category t JOIN films f USING (name)
  WHERE t.category_rank <= 2
    AND NOT EXISTS (SELECT 1 FROM old o WHERE o.customer_id = t.customer_id AND o.film_id = f.film_id)),
marked AS (
  SELECT *, EXISTS (SELECT 1 FROM facts o WHERE o.customer_id = r.customer_id AND o.film_id = r.film_id
                    AND o.rental_date >= TIMESTAMP '2023-09-01') AS hit
  FROM ranked r)
SELECT category_rank, CASE WHEN place <= 3 THEN CAST(place AS VARCHAR) ELSE 'rest' END AS place,
       COUNT(*) AS candidates, COUNT(*) FILTER (WHERE hit) AS hits, 100.0 * COUNT(*) FILTER (WHERE hit) / COUNT(*) AS hit_percent
FROM marked GROUP BY 1, 2
"""

# Every charge with the running sum of its customer's charges.
OVERDUE_BALANCES_JOB_SQL = """
WITH charges AS (
  SELECT r.customer_id, r.rental_date AS t, r.rental_id AS id,
         coalesce(f.rental_rate, 0) + CASE WHEN r.return_date IS NULL THEN 0 ELSE
           greatest(CAST(r.return_date AS DATE) - CAST(r.rental_date AS DATE) - f.rental_duration, 0) END AS amount
  FROM rental r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
  WHERE r.rental_date <= TIMESTAMP '2023-12-31'
  UNION ALL
  SELECT customer_id, payment_date, payment_id, -amount FROM payment WHERE amount < 0 AND payment_date <= TIMESTAMP '2023-12-31'),
paid AS (
  SELECT customer_id, SUM(amount) AS paid FROM payment
  WHERE amount > 0 AND payment_date <= TIMESTAMP '2023-12-31' GROUP BY customer_id),
running AS (
  SELECT *, SUM(amount) OVER (PARTITION BY customer_id ORDER BY t, id ROWS UNBOUNDED PRECEDING) AS until FROM charges),
unpaid AS (
  SELECT customer_id, t, DATE '2023-12-31' - CAST(t AS DATE) AS age,
         greatest(least(amount, until - coalesce(paid, 0)), 0) AS due
  FROM running LEFT JOIN paid USING (customer_id))
SELECT customer_id, SUM(due) AS balance,
       coalesce(SUM(due) FILTER (WHERE age <= 30), 0) AS days_0_30,
       coalesce(SUM(due) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(SUM(due) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS days_61_90,
       coalesce(SUM(due) FILTER (WHERE age > 90), 0) AS days_over_90,
       MIN(t) FILTER (WHERE due > 0) AS oldest_unpaid
FROM unpaid WHERE customer_id IN (SELECT customer_id FROM renter)
GROUP BY customer_id HAVING SUM(due) > 0
"""

# The status of every order at the end of every month.
REVENUE_RESTATEMENT_JOB_SQL = """
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2022-09-01', INTERVAL 1 MONTH)) AS DATE) AS m),
paid AS (
  SELECT o.order_id, CAST(date_trunc('month', timezone('UTC', o.created_at)) AS DATE) AS made, SUM(i.sale_price) AS paid
  FROM shop_orders o JOIN shop_order_items i USING (order_id) GROUP BY ALL),
known AS (
  SELECT p.order_id, p.made, p.paid, m, coalesce(c.status, 'Processing') AS status
  FROM paid p JOIN months ON m >= p.made AND p.made >= DATE '2019-01-01'
  LEFT JOIN change_log c ON c.subject = 'order' AND c.status IS NOT NULL AND c.order_id = p.order_id
       AND timezone('UTC', c.changed_at) < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY p.order_id, m ORDER BY c.changed_at DESC NULLS LAST, c.change_id DESC) = 1)
SELECT strftime(made, '%Y-%m') AS order_month, strftime(m, '%Y-%m') AS known_month,
       coalesce(SUM(paid) FILTER (WHERE status NOT IN ('Cancelled', 'Returned')), 0) AS revenue,
       COUNT(*) FILTER (WHERE status NOT IN ('Cancelled', 'Returned')) AS order_count
FROM known GROUP BY 1, 2
"""
