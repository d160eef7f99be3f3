"""What buyers put together and where they came from: products that share
orders, and the traffic sources that open and close a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that occur in one order (``product_a < product_b``):
    in how many orders both occur, in how many each does, and the lift, which is
    above 1 if they meet more often than by chance.

    Repeated products of an order count once.  Pairs are counted before the
    shuffle, so a popular pair costs one row per task.
    """
    contents = items.select("order_id", "product_id").distinct()
    per_product = contents.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    first = contents.select("order_id", F.col("product_id").alias("product_a"))
    second = contents.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        first.join(second, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    orders = items.select(F.count_distinct("order_id")).scalar()
    together, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return (
        pairs.join(per_product.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(per_product.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", (together * orders / (a * b)).alias("lift"))
    )


def purchase_source_paths(events: DataFrame, days: int = 30, goal: str = "purchase") -> DataFrame:
    """Purchases per pair of traffic sources: the one of the buyer's earliest
    event in the ``days`` up to the purchase, and the purchase's own.

    Events without a user are left out and repeated rows count once.  A user's
    events are split by day: the earliest event lies on the first day of the
    span, where it is searched for among that day's events, or else is the first
    event of a later day.  So no task holds all events of a busy user.
    """
    at = F.unix_micros("created_at")
    visits = events.where(F.col("user_id").isNotNull()).distinct().select(
        "user_id", "event_type", F.floor(at / _MICROS_PER_DAY).alias("day"),
        F.struct(at.alias("at"), "id", "traffic_source").alias("visit"),
    )
    later_days = Window.partitionBy("user_id").orderBy("day").rangeBetween(1 - days, 0)
    recent = (
        visits.groupBy("user_id", "day").agg(F.min("visit").alias("first"))
        .select("user_id", "day", F.first("first").over(later_days).alias("recent"))
    )
    starts = visits.where(F.col("event_type") == goal).select(
        "user_id", (F.col("day") - days).alias("day"), (F.col("visit.at") - days * _MICROS_PER_DAY).alias("at"),
        F.lit(True).alias("start"), F.lit(None).cast(visits.schema["visit"].dataType).alias("visit"),
        F.col("visit.traffic_source").alias("closing_source"),
    )
    seen = visits.select(
        "user_id", "day", "visit.at", F.lit(False).alias("start"), "visit", F.lit(None).cast("string").alias("closing_source")
    )
    # Backwards in time, the last event met is the earliest one after the start.
    backwards = Window.partitionBy("user_id", "day").orderBy(F.desc("at"), "start", F.desc("visit"))
    first_day = F.last("visit", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    return (
        starts.unionByName(seen).withColumn("oldest", first_day).where("start")
        .select("user_id", (F.col("day") + days).alias("day"), "closing_source", "oldest")
        .join(recent, ["user_id", "day"])
        .groupBy(F.coalesce("oldest", "recent")["traffic_source"].alias("opening_source"), "closing_source")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
