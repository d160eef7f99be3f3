"""Shop sales reporting: monthly sales, cart abandonment, product profit and
revenue by buyer attributes.

Every operator takes DataFrames with the shop schemas and returns a lazy
DataFrame.  Aggregates are computed on the fact table first and dimension
attributes are joined after, so the wide shuffles carry only keys and
measures.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_date, utc_day_range, utc_month
from ledgerlens.functions.numeric import percent, rounded_ratio
from ledgerlens.functions.ranking import top_k_per_group

DEFAULT_START = "2019-01-01"
DEFAULT_END = "2022-09-30"
# Order and item statuses that do not count as a sale.
EXCLUDED_STATUSES = ("Cancelled", "Returned")


def _kept_status(status: Column, excluded: Sequence[str]) -> Column:
    """``status NOT IN excluded``; a NULL status is not kept either."""
    return status.isNotNull() & ~status.isin(*excluded)


def _sales_measures() -> list[Column]:
    """Measures over ``kept_order_totals`` rows: revenue, mean item price and
    distinct orders."""
    return [
        F.sum("_revenue").alias("revenue"),
        rounded_ratio(F.sum("_revenue"), F.sum("_priced_items"), 2, scale=2).alias("average_sales"),
        F.count_distinct("order_id").alias("order_count"),
    ]


def kept_order_items(
    orders: DataFrame,
    items: DataFrame,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    excluded: Sequence[str] = EXCLUDED_STATUSES,
) -> DataFrame:
    """Items of orders created in ``[start, end]`` (whole UTC days) whose *order*
    status is kept.  Item status is ignored; items of unknown orders drop."""
    kept = orders.where(
        utc_day_range(F.col("created_at"), start, end) & _kept_status(F.col("status"), excluded)
    ).select("order_id", F.col("created_at").alias("order_created_at"))
    return items.select("order_id", "sale_price").join(kept, "order_id")


def kept_order_totals(
    orders: DataFrame,
    items: DataFrame,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    excluded: Sequence[str] = EXCLUDED_STATUSES,
) -> DataFrame:
    """``kept_order_items`` summed per order before the join: item revenue
    (``_revenue``) and priced items (``_priced_items``) per kept order row.

    The items are reduced to one row per order on the map side, so the join
    shuffles orders, not items, and an order with a huge number of items is
    absorbed by partial aggregation instead of skewing the join.  Sums over
    these rows equal sums over the items.
    """
    kept = orders.where(
        utc_day_range(F.col("created_at"), start, end) & _kept_status(F.col("status"), excluded)
    ).select("order_id", F.col("created_at").alias("order_created_at"))
    per_order = items.groupBy("order_id").agg(
        F.sum("sale_price").alias("_revenue"), F.count("sale_price").alias("_priced_items")
    )
    return per_order.join(kept, "order_id")


def monthly_sales(
    orders: DataFrame,
    items: DataFrame,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    excluded: Sequence[str] = EXCLUDED_STATUSES,
) -> DataFrame:
    """Revenue, mean item price and distinct orders per ``yyyy-MM`` of the order.

    ``average_sales`` is the mean per item, not per order, rounded to 2 places.
    """
    rows = kept_order_totals(orders, items, start, end, excluded)
    return (
        rows.groupBy(F.date_format(utc_date(F.col("order_created_at")), "yyyy-MM").alias("order_month"))
        .agg(*_sales_measures())
        .select(
            "order_month",
            F.col("revenue").cast("decimal(22,2)").alias("revenue"),
            "average_sales",
            F.col("order_count").cast("long"),
        )
    )


def sales_overview(
    orders: DataFrame,
    items: DataFrame,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    excluded: Sequence[str] = EXCLUDED_STATUSES,
) -> DataFrame:
    """``monthly_sales`` measures over the whole range: exactly one row."""
    rows = kept_order_totals(orders, items, start, end, excluded)
    return rows.agg(*_sales_measures()).select(
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        "average_sales",
        F.col("order_count").cast("long"),
    )


def _abandonment_rate(carts: Column, purchases: Column) -> Column:
    """``(1 - purchases / carts) * 100`` = ``100 * (carts - purchases) / carts``."""
    return percent(carts - purchases, carts, 2)


def cart_abandonment(events: DataFrame, entry: str = "cart", goal: str = "purchase") -> DataFrame:
    """Share of ``entry`` events not matched by ``goal`` events, in percent.

    Counts events (not users or sessions) over the whole log; one row.  A log
    without cart events gives NULL.  The rate may be negative.
    """
    counts = events.agg(
        F.count_if(F.col("event_type") == entry).alias("carts"),
        F.count_if(F.col("event_type") == goal).alias("purchases"),
    )
    return counts.select(_abandonment_rate(F.col("carts"), F.col("purchases")).alias("cart_abandonment_rate"))


def cart_abandonment_by_period(
    events: DataFrame, grain: str = "month", entry: str = "cart", goal: str = "purchase"
) -> DataFrame:
    """``cart_abandonment`` per calendar ``grain`` (``month`` or ``day``) of the
    UTC event time; one row per period holding any event."""
    day = utc_date(F.col("created_at"))
    period = F.trunc(day, "month") if grain == "month" else day
    return (
        events.groupBy(period.alias("period"))
        .agg(
            F.count_if(F.col("event_type") == entry).alias("carts"),
            F.count_if(F.col("event_type") == goal).alias("purchases"),
        )
        .select("period", _abandonment_rate(F.col("carts"), F.col("purchases")).alias("cart_abandonment_rate"))
    )


def product_profit(
    items: DataFrame,
    products: DataFrame,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    excluded: Sequence[str] = EXCLUDED_STATUSES,
) -> DataFrame:
    """Sales, cost and profit per UTC month and product of kept *items*.

    Item cost is counted once per item, so the item count per product and
    month is aggregated first and multiplied by the product cost after the
    (small) join.  Unknown products keep their sales with NULL cost, name,
    category and profit.
    """
    per_product = (
        items.where(utc_day_range(F.col("created_at"), start, end) & _kept_status(F.col("status"), excluded))
        .groupBy(utc_month(F.col("created_at")).alias("month"), "product_id")
        .agg(F.sum("sale_price").alias("sum_sales"), F.count(F.lit(1)).alias("_items"))
    )
    dims = products.select(F.col("id").alias("product_id"), "name", "category", "cost")
    joined = per_product.join(dims, "product_id", "left")
    sum_cost = (F.col("cost") * F.col("_items")).cast("decimal(22,2)")
    return joined.select(
        "month",
        "product_id",
        "name",
        "category",
        F.col("sum_sales").cast("decimal(22,2)").alias("sum_sales"),
        sum_cost.alias("sum_cost"),
        F.round(F.col("sum_sales") - sum_cost, 2).cast("decimal(23,2)").alias("profit"),
    )


def top_products_per_month(profit: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most profitable products of each month; ties share a rank
    (1, 1, 3) and are all kept; NULL profit ranks last."""
    return top_k_per_group(
        profit, ["month"], [F.col("profit").desc_nulls_last()], k,
        rank_col="profit_rank_per_month", method="rank",
    ).withColumn("profit_rank_per_month", F.col("profit_rank_per_month").cast("int"))


def category_profit(profit: DataFrame) -> DataFrame:
    """Total sales and profit per category over ``product_profit`` rows."""
    return profit.groupBy("category").agg(
        F.sum("sum_sales").cast("decimal(32,2)").alias("sum_sales"),
        F.sum("profit").cast("decimal(33,2)").alias("profit"),
    )


def category_return_rate(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: items sold (any status, any date), items with
    status ``Returned`` and their percent (2 places).  Items of unknown
    products count under a NULL category.

    Items are counted per product on the map side before meeting the
    product dimension, so a best-selling product is absorbed by partial
    aggregation and the join carries one row per product.
    """
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_items"), F.count_if(F.col("status") == "Returned").alias("_returned")
    )
    dims = products.select(F.col("id").alias("product_id"), "category")
    return (
        per_product.join(dims, "product_id", "left")
        .groupBy("category")
        .agg(F.sum("_items").alias("items"), F.sum("_returned").alias("returned_items"))
        .select(
            "category",
            "items",
            "returned_items",
            percent(F.col("returned_items"), F.col("items"), 2).alias("return_percentage"),
        )
    )


# Buyer age bands: (label, lowest age, first age past the band).  Ages outside
# every band, NULL ages and ages under 12 fall into the catch-all label.
AGE_BANDS = (
    ("12-18", 12, 18),
    ("18-24", 18, 25),
    ("25-31", 25, 32),
    ("32-38", 32, 39),
    ("39-45", 39, 46),
    ("46-52", 46, 53),
    ("53-59", 53, 60),
)
AGE_CATCH_ALL = "60+"


def age_band(age: Column, bands=AGE_BANDS, catch_all: str = AGE_CATCH_ALL) -> Column:
    expr = None
    for label, lo, hi in bands:
        cond = (age >= lo) & (age < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(catch_all)


def revenue_per_buyer(items: DataFrame) -> DataFrame:
    """Item revenue summed per user, all statuses and dates.

    One row per buyer, so a job that reports revenue by several buyer
    attributes can store it once and read the items once."""
    return items.groupBy("user_id").agg(F.sum("sale_price").alias("_rev"))


def _revenue_by_user_attribute(
    users: DataFrame, items: DataFrame | None, attribute: Column, name: str, per_user: DataFrame | None = None
) -> DataFrame:
    """Item revenue by a buyer attribute.

    Revenue is first summed per user (partial aggregation absorbs heavy
    buyers), then joined to the user dimension and summed per attribute.
    Items of unknown users drop.  ``per_user`` is ``revenue_per_buyer`` of
    the items when already computed.
    """
    if per_user is None:
        per_user = revenue_per_buyer(items)
    dims = users.select(F.col("id").alias("user_id"), attribute.alias(name))
    return (
        per_user.join(dims, "user_id")
        .groupBy(name)
        .agg(F.sum("_rev").cast("decimal(22,2)").alias("revenue"))
    )


def revenue_by_age_range(
    users: DataFrame, items: DataFrame | None, bands=AGE_BANDS, per_user: DataFrame | None = None
) -> DataFrame:
    """Item revenue per buyer age band, all statuses and dates, unrounded."""
    return _revenue_by_user_attribute(users, items, age_band(F.col("age"), bands), "age_range", per_user)


def revenue_by_country(
    users: DataFrame, items: DataFrame | None, k: int | None = None, per_user: DataFrame | None = None
) -> DataFrame:
    """Item revenue per buyer country as stored; optionally only the top ``k``."""
    out = _revenue_by_user_attribute(users, items, F.col("country"), "country", per_user)
    if k is not None:
        out = out.orderBy(F.col("revenue").desc(), F.col("country")).limit(k)
    return out


def revenue_by_traffic_source(users: DataFrame, items: DataFrame | None, per_user: DataFrame | None = None) -> DataFrame:
    """Item revenue per buyer acquisition channel."""
    return _revenue_by_user_attribute(users, items, F.col("traffic_source"), "traffic_source", per_user)


def monthly_active_buyers(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct ordering users per UTC month (orders of any status).

    Uses HyperLogLog sketches (``hll_sketch_agg``): each task keeps one
    bounded sketch per month instead of the set of user ids, so the shuffle
    carries kilobytes per month whatever the number of buyers.  The sketch
    has ``2 ** lg_config_k`` buckets; 14 gives a relative standard error of
    about 0.8 %.  Small months stay in the sketch's list mode, where the
    count is exact, so a month with a dozen buyers is not off by one.
    """
    return orders.groupBy(utc_month(F.col("created_at")).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("long").alias("buyers")
    )


def validate_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each item with one ``outcome``, first match wins: ``unknown_order`` (no
    order has its order_id), ``missing_status`` (NULL status) or
    ``accepted``; and ``unknown_product`` when its non-NULL product_id
    matches no product.  Unknown products are still accepted, as reports
    keep their sales.

    Only the keys of orders and products, which must be unique, meet the
    items, as two left joins; the planner broadcasts them when their size
    allows, and splits keys with very many items when it does not.
    """
    order_keys = orders.select("order_id").withColumn("_order_known", F.lit(True))
    product_keys = products.select(F.col("id").alias("product_id")).withColumn("_product_known", F.lit(True))
    checked = items.join(order_keys, "order_id", "left").join(product_keys, "product_id", "left")
    outcome = (
        F.when(F.col("_order_known").isNull(), F.lit("unknown_order"))
        .when(F.col("status").isNull(), F.lit("missing_status"))
        .otherwise(F.lit("accepted"))
    )
    unknown_product = F.col("product_id").isNotNull() & F.col("_product_known").isNull()
    return checked.select(*items.columns, outcome.alias("outcome"), unknown_product.alias("unknown_product"))


_MICROS_PER_HOUR = 3_600_000_000


def order_fulfilment_times(orders: DataFrame) -> DataFrame:
    """Per UTC month of order creation: orders placed, orders shipped and
    delivered so far, and the mean hours from creation to shipping and to
    delivery (2 places, over the orders that reached that step).

    Durations are summed as whole microseconds and divided once, so the
    means are exact.
    """
    created = F.unix_micros("created_at")
    to_ship = F.unix_micros("shipped_at") - created
    to_deliver = F.unix_micros("delivered_at") - created
    return (
        orders.groupBy(utc_month(F.col("created_at")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("shipped_at").alias("shipped"),
            F.count("delivered_at").alias("delivered"),
            F.sum(to_ship).alias("_ship"),
            F.sum(to_deliver).alias("_deliver"),
        )
        .select(
            "month",
            "orders",
            "shipped",
            "delivered",
            rounded_ratio(F.col("_ship"), F.col("shipped") * F.lit(_MICROS_PER_HOUR), 2).alias("avg_hours_to_ship"),
            rounded_ratio(F.col("_deliver"), F.col("delivered") * F.lit(_MICROS_PER_HOUR), 2).alias(
                "avg_hours_to_deliver"
            ),
        )
    )


def session_funnel(events: DataFrame) -> DataFrame:
    """Per UTC month: sessions with any event, sessions that viewed a
    product, added to cart and purchased, and the percent of sessions that
    purchased.  A session spanning two months counts in both.

    Each session is first reduced to one row of step flags per month
    (partial aggregation absorbs very long sessions), then flags are summed
    per month, so no distinct aggregate fans the rows out.
    """
    def step(name: str) -> Column:
        return F.max((F.col("event_type") == name).cast("int"))

    per_session = events.groupBy(utc_month(F.col("created_at")).alias("month"), "session_id").agg(
        step("product").alias("_product"), step("cart").alias("_cart"), step("purchase").alias("_purchase")
    )
    return (
        per_session.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("_product").cast("long").alias("product_sessions"),
            F.sum("_cart").cast("long").alias("cart_sessions"),
            F.sum("_purchase").cast("long").alias("purchase_sessions"),
        )
        .withColumn("purchase_rate", percent(F.col("purchase_sessions"), F.col("sessions"), 2))
    )
