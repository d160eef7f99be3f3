"""Shop reports over a data directory of shop tables.

Each function takes ``(spark, data_dir)``, scans the tables it needs with
their declared schemas and returns the report as a lazy DataFrame, using the
default parameters of the reports (orders of 2019-01-01 to 2022-09-30,
cancelled and returned orders excluded).  The ``*_SQL`` constants state the
same reports in plain SQL over tables named like the files; the tests run
them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_month
from ledgerlens.operators import cohorts, growth, journeys, sales
from ledgerlens.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_order_items"))


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_overview(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_order_items"))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cart_abandonment(_t(spark, data_dir, "shop_web_events"))


def cart_abandonment_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cart_abandonment_by_period(_t(spark, data_dir, "shop_web_events"), "month")


def product_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_profit(_t(spark, data_dir, "shop_order_items"), _t(spark, data_dir, "shop_products"))


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products_per_month(product_profit(spark, data_dir), k=5)


def category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_profit(product_profit(spark, data_dir))


def category_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_return_rate(_t(spark, data_dir, "shop_order_items"), _t(spark, data_dir, "shop_products"))


def revenue_by_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_by_age_range(_t(spark, data_dir, "shop_users"), _t(spark, data_dir, "shop_order_items"))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_by_country(_t(spark, data_dir, "shop_users"), _t(spark, data_dir, "shop_order_items"))


def revenue_by_traffic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_by_traffic_source(
        _t(spark, data_dir, "shop_users"), _t(spark, data_dir, "shop_order_items")
    )


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.category_monthly_sales(
        _t(spark, data_dir, "shop_order_items"), _t(spark, data_dir, "shop_products")
    )


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.category_growth(category_monthly_sales(spark, data_dir))


def average_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.average_category_growth(category_growth(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_activity(_t(spark, data_dir, "shop_orders"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(cohorts.cohort_months(_t(spark, data_dir, "shop_orders")))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_matrix(cohort_retention(spark, data_dir))


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_fulfilment_times(_t(spark, data_dir, "shop_orders"))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.session_funnel(_t(spark, data_dir, "shop_web_events"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.products_bought_together(_t(spark, data_dir, "shop_order_items"))


def purchase_source_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.purchase_source_paths(_t(spark, data_dir, "shop_web_events"))


# ---------------------------------------------------------------------------
# The same reports in SQL.  Instants are read in UTC; exact half-up rounding
# of a ratio n/d is ((2*|n|*10^p + d) // (2*d)) / 10^p with a sign.

_KEPT_ITEMS = """
  FROM shop_orders o JOIN shop_order_items i ON i.order_id = o.order_id
  WHERE CAST(timezone('UTC', o.created_at) AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2022-09-30'
    AND o.status NOT IN ('Cancelled', 'Returned')
"""

_AVG_PRICE = """
  ((2 * CAST(SUM(i.sale_price) * 100 AS HUGEINT) + COUNT(i.sale_price))
     // (2 * COUNT(i.sale_price))) / 100.0
"""

MONTHLY_SALES_SQL = f"""
SELECT strftime(timezone('UTC', o.created_at), '%Y-%m') AS order_month,
       SUM(i.sale_price) AS revenue,
       {_AVG_PRICE} AS average_sales,
       COUNT(DISTINCT i.order_id) AS order_count
{_KEPT_ITEMS}
GROUP BY 1
"""

SALES_OVERVIEW_SQL = f"""
SELECT SUM(i.sale_price) AS revenue,
       CASE WHEN COUNT(i.sale_price) > 0 THEN {_AVG_PRICE} END AS average_sales,
       COUNT(DISTINCT i.order_id) AS order_count
{_KEPT_ITEMS}
"""

_RATE = """
  CASE WHEN carts > 0 THEN
    sign(carts - purchases) * ((2 * abs(carts - purchases) * 10000 + carts) // (2 * carts)) / 100.0
  END
"""

CART_ABANDONMENT_SQL = f"""
SELECT {_RATE} AS cart_abandonment_rate
FROM (SELECT CAST(COUNT(*) FILTER (WHERE event_type = 'cart') AS HUGEINT) AS carts,
             CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS HUGEINT) AS purchases
      FROM shop_web_events)
"""

CART_ABANDONMENT_BY_PERIOD_SQL = f"""
SELECT period, {_RATE} AS cart_abandonment_rate
FROM (SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS period,
             CAST(COUNT(*) FILTER (WHERE event_type = 'cart') AS HUGEINT) AS carts,
             CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS HUGEINT) AS purchases
      FROM shop_web_events GROUP BY 1)
"""

PRODUCT_PROFIT_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', i.created_at)) AS DATE) AS month,
       i.product_id, p.name, p.category,
       SUM(i.sale_price) AS sum_sales,
       SUM(p.cost) AS sum_cost,
       ROUND(SUM(i.sale_price) - SUM(p.cost), 2) AS profit
FROM shop_order_items i LEFT JOIN shop_products p ON i.product_id = p.id
WHERE CAST(timezone('UTC', i.created_at) AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2022-09-30'
  AND i.status NOT IN ('Cancelled', 'Returned')
GROUP BY 1, 2, 3, 4
"""

TOP_PRODUCTS_PER_MONTH_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(RANK() OVER (PARTITION BY month ORDER BY profit DESC NULLS LAST) AS INTEGER)
           AS profit_rank_per_month
  FROM ({PRODUCT_PROFIT_SQL}))
WHERE profit_rank_per_month <= 5
"""

CATEGORY_PROFIT_SQL = f"""
SELECT category, SUM(sum_sales) AS sum_sales, SUM(profit) AS profit
FROM ({PRODUCT_PROFIT_SQL}) GROUP BY category
"""

_USER_REVENUE = """
  FROM shop_order_items i JOIN shop_users u ON i.user_id = u.id
"""

REVENUE_BY_AGE_RANGE_SQL = f"""
SELECT CASE WHEN u.age >= 12 AND u.age < 18 THEN '12-18'
            WHEN u.age >= 18 AND u.age < 25 THEN '18-24'
            WHEN u.age >= 25 AND u.age < 32 THEN '25-31'
            WHEN u.age >= 32 AND u.age < 39 THEN '32-38'
            WHEN u.age >= 39 AND u.age < 46 THEN '39-45'
            WHEN u.age >= 46 AND u.age < 53 THEN '46-52'
            WHEN u.age >= 53 AND u.age < 60 THEN '53-59'
            ELSE '60+' END AS age_range,
       SUM(i.sale_price) AS revenue
{_USER_REVENUE}
GROUP BY 1
"""

REVENUE_BY_COUNTRY_SQL = f"SELECT u.country, SUM(i.sale_price) AS revenue {_USER_REVENUE} GROUP BY 1"

REVENUE_BY_TRAFFIC_SOURCE_SQL = f"SELECT u.traffic_source, SUM(i.sale_price) AS revenue {_USER_REVENUE} GROUP BY 1"

CATEGORY_MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', i.created_at)) AS DATE) AS month,
       p.category,
       COUNT(DISTINCT i.order_id) AS completed_order,
       ROUND(SUM(i.sale_price), 0) AS revenue
FROM shop_order_items i JOIN shop_products p ON i.product_id = p.id
WHERE i.status = 'Complete'
  AND CAST(timezone('UTC', i.created_at) AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2022-08-31'
GROUP BY 1, 2
"""

_GROWTH = """
  CASE WHEN prev <> 0 THEN
    sign((cur - prev) * prev) * ((2 * abs(cur - prev) * 10000 + abs(prev)) // (2 * abs(prev))) / 100.0
  END
"""

CATEGORY_GROWTH_SQL = f"""
WITH m AS ({CATEGORY_MONTHLY_SALES_SQL}),
l AS (
  SELECT month, category,
         CAST(completed_order AS HUGEINT) AS o_cur,
         CAST(LAG(completed_order) OVER (PARTITION BY category ORDER BY month) AS HUGEINT) AS o_prev,
         CAST(revenue AS HUGEINT) AS r_cur,
         CAST(LAG(revenue) OVER (PARTITION BY category ORDER BY month) AS HUGEINT) AS r_prev
  FROM m)
SELECT month, category,
       {_GROWTH.replace('cur', 'o_cur').replace('prev', 'o_prev')} AS completed_order_growth_percentage,
       {_GROWTH.replace('cur', 'r_cur').replace('prev', 'r_prev')} AS revenue_growth_percentage
FROM l
"""

AVERAGE_CATEGORY_GROWTH_SQL = f"""
WITH g AS ({CATEGORY_GROWTH_SQL}),
s AS (
  SELECT category,
         CAST(SUM(CAST(completed_order_growth_percentage AS DECIMAL(20, 2))) * 100 AS HUGEINT) AS o_n,
         CAST(COUNT(completed_order_growth_percentage) AS HUGEINT) AS o_d,
         CAST(SUM(CAST(revenue_growth_percentage AS DECIMAL(20, 2))) * 100 AS HUGEINT) AS r_n,
         CAST(COUNT(revenue_growth_percentage) AS HUGEINT) AS r_d
  FROM g GROUP BY category)
SELECT category,
       CASE WHEN o_d > 0 THEN sign(o_n) * ((2 * abs(o_n) + o_d) // (2 * o_d)) / 100.0 END
         AS avg_order_growth,
       CASE WHEN r_d > 0 THEN sign(r_n) * ((2 * abs(r_n) + r_d) // (2 * r_d)) / 100.0 END
         AS avg_revenue_growth
FROM s
"""

COHORT_ACTIVITY_SQL = """
WITH o AS (
  SELECT order_id, user_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS m
  FROM shop_orders
  WHERE CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2022-09-30')
SELECT order_id, user_id, MIN(m) OVER (PARTITION BY user_id) AS cohort,
       CAST(12 * (year(m) - year(MIN(m) OVER (PARTITION BY user_id)))
            + month(m) - month(MIN(m) OVER (PARTITION BY user_id)) AS INTEGER) AS month_since_first_order
FROM o
"""

COHORT_RETENTION_SQL = f"""
WITH a AS ({COHORT_ACTIVITY_SQL}),
n AS (SELECT cohort, month_since_first_order, COUNT(DISTINCT user_id) AS new_user
      FROM a GROUP BY 1, 2)
SELECT n.cohort, n.month_since_first_order, n.new_user, z.new_user AS cohort_user,
       n.new_user / z.new_user AS cohort_users_percentage
FROM n LEFT JOIN n z ON z.cohort = n.cohort AND z.month_since_first_order = 0
"""

COHORT_MATRIX_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL})
SELECT cohort,
{', '.join(f"MAX(CASE WHEN month_since_first_order = {k} THEN cohort_users_percentage END) AS m{k}" for k in range(13))}
FROM r GROUP BY cohort
"""


def returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.returning_buyers(_t(spark, data_dir, "shop_orders"))


def approx_monthly_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_active_buyers(_t(spark, data_dir, "shop_orders"))


def exact_monthly_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct buyers per month, the yardstick of the approximate count."""
    orders = _t(spark, data_dir, "shop_orders")
    return orders.groupBy(utc_month(F.col("created_at")).alias("month")).agg(
        F.count_distinct("user_id").alias("buyers")
    )

ORDER_FULFILMENT_TIMES_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
       COUNT(*) AS orders, COUNT(shipped_at) AS shipped, COUNT(delivered_at) AS delivered,
       CASE WHEN COUNT(shipped_at) > 0 THEN
         sign(SUM(epoch_us(shipped_at) - epoch_us(created_at)))
         * ((2 * abs(CAST(SUM(epoch_us(shipped_at) - epoch_us(created_at)) AS HUGEINT)) * 100
             + CAST(COUNT(shipped_at) AS HUGEINT) * 3600000000)
            // (2 * CAST(COUNT(shipped_at) AS HUGEINT) * 3600000000)) / 100.0 END AS avg_hours_to_ship,
       CASE WHEN COUNT(delivered_at) > 0 THEN
         sign(SUM(epoch_us(delivered_at) - epoch_us(created_at)))
         * ((2 * abs(CAST(SUM(epoch_us(delivered_at) - epoch_us(created_at)) AS HUGEINT)) * 100
             + CAST(COUNT(delivered_at) AS HUGEINT) * 3600000000)
            // (2 * CAST(COUNT(delivered_at) AS HUGEINT) * 3600000000)) / 100.0 END AS avg_hours_to_deliver
FROM shop_orders GROUP BY 1
"""

SESSION_FUNNEL_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, session_id,
         MAX(CASE WHEN event_type = 'product' THEN 1 ELSE 0 END) AS p,
         MAX(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS c,
         MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS b
  FROM shop_web_events GROUP BY 1, 2),
m AS (SELECT month, CAST(COUNT(*) AS HUGEINT) AS sessions, SUM(p) AS product_sessions,
             SUM(c) AS cart_sessions, CAST(SUM(b) AS HUGEINT) AS purchase_sessions FROM s GROUP BY month)
SELECT month, sessions, product_sessions, cart_sessions, purchase_sessions,
       ((2 * purchase_sessions * 10000 + sessions) // (2 * sessions)) / 100.0 AS purchase_rate
FROM m
"""

RETURNING_BUYERS_SQL = """
WITH m AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month
  FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT user_id, MIN(month) AS first_month FROM m GROUP BY 1),
c AS (
  SELECT m.month, CAST(COUNT(*) AS HUGEINT) AS buyers,
         CAST(COUNT(*) FILTER (WHERE m.month > f.first_month) AS HUGEINT) AS returning_buyers
  FROM m JOIN f ON f.user_id = m.user_id GROUP BY 1)
SELECT month, CAST(buyers AS BIGINT) AS buyers, CAST(returning_buyers AS BIGINT) AS returning_buyers,
       ((2 * returning_buyers * 10000 + buyers) // (2 * buyers)) / 100.0 AS returning_percentage
FROM c
"""

CATEGORY_RETURN_RATE_SQL = """
WITH c AS (
  SELECT p.category, CAST(COUNT(*) AS HUGEINT) AS items,
         CAST(COUNT(*) FILTER (WHERE i.status = 'Returned') AS HUGEINT) AS returned_items
  FROM shop_order_items i LEFT JOIN shop_products p ON p.id = i.product_id
  GROUP BY 1)
SELECT category, CAST(items AS BIGINT) AS items, CAST(returned_items AS BIGINT) AS returned_items,
       ((2 * returned_items * 10000 + items) // (2 * items)) / 100.0 AS return_percentage
FROM c
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH c AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
p AS (SELECT product_id, COUNT(*) AS orders FROM c GROUP BY 1),
t AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
      FROM c a JOIN c b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM shop_order_items)
         / (x.orders * y.orders) AS lift
FROM t JOIN p x ON x.product_id = product_a JOIN p y ON y.product_id = product_b
"""

PURCHASE_SOURCE_PATHS_SQL = """
WITH e AS (SELECT DISTINCT * FROM shop_web_events WHERE user_id IS NOT NULL),
p AS (SELECT row_number() OVER () AS n, * FROM e WHERE event_type = 'purchase'),
o AS (SELECT p.n, p.traffic_source AS closing_source,
             first(e.traffic_source ORDER BY e.created_at, e.id, e.traffic_source) AS opening_source
      FROM p JOIN e ON e.user_id = p.user_id
        AND e.created_at BETWEEN p.created_at - INTERVAL 720 HOUR AND p.created_at
      GROUP BY 1, 2)
SELECT opening_source, closing_source, COUNT(*) AS purchases FROM o GROUP BY 1, 2
"""
