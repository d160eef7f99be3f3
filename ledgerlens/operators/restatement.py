"""Revenue of past months as it was known at the end of each later month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_day_range, utc_month

# Orders in these states bring no revenue.
LOST = ("Cancelled", "Returned")


def order_revenue(orders: DataFrame, items: DataFrame, first: str, last: str) -> DataFrame:
    """``order_id``, ``order_month`` and ``revenue`` of the orders with an item that were made from the day ``first`` to ``last``."""
    per_order = items.groupBy("order_id").agg(F.sum("sale_price").alias("revenue"))
    return (
        orders.where(utc_day_range(F.col("created_at"), first, last))
        .select("order_id", utc_month(F.col("created_at")).alias("order_month"))
        .join(per_order, "order_id")
    )


def order_flips(revenue: DataFrame, changes: DataFrame, last: str) -> DataFrame:
    """Months at whose end an order counts differently from the month before:
    ``order_month``, ``known_month``, ``revenue`` and ``change`` (1 or -1).

    Only the last status of an order in a month matters, so an order with very
    many changes is reduced to one row per month before it is sorted.
    """
    end = dt.datetime.combine(dt.date.fromisoformat(last) + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    newest = F.max(F.struct("changed_at", "change_id", "status"))
    monthly = (
        changes.where((F.col("subject") == "order") & F.col("status").isNotNull() & (F.col("changed_at") < F.lit(end)))
        .groupBy("order_id", utc_month(F.col("changed_at")).alias("month")).agg(newest.alias("newest"))
    )
    known = F.greatest("month", "order_month")  # a change before the order's own month counts from that month on
    states = (
        revenue.join(monthly, "order_id")
        .groupBy("order_id", "order_month", "revenue", known.alias("known_month")).agg(F.max("newest").alias("newest"))
        .withColumn("counts", (~F.col("newest.status").isin(*LOST)).cast("int"))
    )
    before = F.lag("counts", 1, 1).over(Window.partitionBy("order_id").orderBy("known_month"))
    return states.select("order_month", "known_month", "revenue", (F.col("counts") - before).alias("change")).where("change <> 0")


def restated_revenue(revenue: DataFrame, flips: DataFrame, last: str) -> DataFrame:
    """Revenue and number of orders of every ``order_month``, as known at the end
    of each ``known_month`` up to the day ``last``."""
    made = revenue.groupBy("order_month").agg(F.sum("revenue").alias("made"), F.count(F.lit(1)).alias("made_orders"))
    until = F.trunc(F.lit(last).cast("date"), "month")
    grid = made.withColumn("known_month", F.explode(F.sequence("order_month", until, F.expr("interval 1 month"))))
    changed = flips.groupBy("order_month", "known_month").agg(
        F.sum(F.col("revenue") * F.col("change")).alias("revenue"), F.sum("change").alias("orders")
    )
    so_far = Window.partitionBy("order_month").orderBy("known_month")
    return grid.join(changed, ["order_month", "known_month"], "left").select(
        F.date_format("order_month", "yyyy-MM").alias("order_month"), F.date_format("known_month", "yyyy-MM").alias("known_month"),
        (F.col("made") + F.coalesce(F.sum("revenue").over(so_far), F.lit(0))).cast("decimal(22,2)").alias("revenue"),
        (F.col("made_orders") + F.coalesce(F.sum("orders").over(so_far), F.lit(0))).cast("long").alias("order_count"),
    )
