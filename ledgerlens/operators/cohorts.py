"""Cohort retention: users grouped by the month of their first order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import calendar_months_between, utc_day_range, utc_month
from ledgerlens.functions.numeric import percent

COHORT_START = "2019-01-01"
COHORT_END = "2022-09-30"


def cohort_activity(
    orders: DataFrame, start: str | dt.date = COHORT_START, end: str | dt.date = COHORT_END
) -> DataFrame:
    """Each order in ``[start, end]`` (any status) with its user's cohort month
    (month of the first order *within the range*) and months elapsed since.

    The first order per user is a grouped ``min`` (partial aggregation keeps
    heavy repeat buyers cheap) joined back, instead of a window that would
    pull all of one user's orders into one task.
    """
    in_range = orders.where(utc_day_range(F.col("created_at"), start, end)).select(
        "order_id", "user_id", utc_month(F.col("created_at")).alias("_month")
    )
    firsts = in_range.groupBy("user_id").agg(F.min("_month").alias("cohort"))
    return in_range.join(firsts, "user_id").select(
        "order_id",
        "user_id",
        "cohort",
        calendar_months_between(F.col("_month"), F.col("cohort")).alias("month_since_first_order"),
    )


def cohort_months(
    orders: DataFrame, start: str | dt.date = COHORT_START, end: str | dt.date = COHORT_END
) -> DataFrame:
    """``cohort_activity`` with one row per user and month instead of one per
    order, which is all that retention needs: a user with very many orders meets
    the join below with one row per month."""
    monthly = (
        orders.where(utc_day_range(F.col("created_at"), start, end))
        .select("user_id", utc_month(F.col("created_at")).alias("_month"))
        .distinct()
    )
    firsts = monthly.groupBy("user_id").agg(F.min("_month").alias("cohort"))
    return monthly.join(firsts, "user_id").select(
        "user_id", "cohort", calendar_months_between(F.col("_month"), F.col("cohort")).alias("month_since_first_order")
    )


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Active users per cohort and month offset over the cohort's size, from
    ``cohort_months`` or ``cohort_activity``.

    The cohort size is the count at offset 0, joined from the small
    per-cohort table rather than taken with a window over all offsets.
    """
    active = activity.groupBy("cohort", "month_since_first_order").agg(
        F.count_distinct("user_id").alias("new_user")
    )
    sizes = active.where(F.col("month_since_first_order") == 0).select(
        "cohort", F.col("new_user").alias("cohort_user")
    )
    return active.join(sizes, "cohort", "left").select(
        "cohort",
        F.col("month_since_first_order").cast("int"),
        F.col("new_user").cast("long"),
        F.col("cohort_user").cast("long"),
        (F.col("new_user").cast("double") / F.col("cohort_user").cast("double")).alias("cohort_users_percentage"),
    )


def cohort_matrix(retention: DataFrame, max_offset: int = 12) -> DataFrame:
    """Cohort-by-offset grid: column ``mK`` holds the retention fraction at
    offset K for K = 0..max_offset; NULL where that offset has no row.

    The pivot values are given, so Spark does not run a job to find them.
    """
    offsets = list(range(max_offset + 1))
    grid = (
        retention.where(F.col("month_since_first_order") <= max_offset)
        .groupBy("cohort")
        .pivot("month_since_first_order", offsets)
        .agg(F.first("cohort_users_percentage"))
    )
    return grid.select("cohort", *[F.col(str(k)).cast("double").alias(f"m{k}") for k in offsets])


def returning_buyers(orders: DataFrame) -> DataFrame:
    """Per UTC month: distinct buyers (orders of any status), how many of
    them had ordered in an earlier month, and their percent of the month's
    buyers (2 places).  Orders without a user or a time are left out.

    Orders are first reduced to distinct (user, month) pairs with partial
    aggregation, so a user with a huge number of orders contributes one row
    per month; the first month per user is a grouped ``min`` joined back.
    """
    monthly = (
        orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .select("user_id", utc_month(F.col("created_at")).alias("month"))
        .distinct()
    )
    firsts = monthly.groupBy("user_id").agg(F.min("month").alias("_first"))
    return (
        monthly.join(firsts, "user_id")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("month") > F.col("_first")).alias("returning_buyers"),
        )
        .select(
            "month",
            "buyers",
            "returning_buyers",
            percent(F.col("returning_buyers"), F.col("buyers"), 2).alias("returning_percentage"),
        )
    )


def buyer_summaries(orders: DataFrame, precision: int = 16) -> DataFrame:
    """One small sketch of the buyers of each UTC month.  A sketch keeps up to
    2 to the ``precision`` users as they are and a sample of that size beyond."""
    return (
        orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(utc_month(F.col("created_at")).alias("month"))
        .agg(F.theta_sketch_agg("user_id", F.lit(precision)).alias("buyers"))
    )


def retention_from_summaries(summaries: DataFrame, first: str | dt.date, last: str | dt.date, precision: int = 16) -> DataFrame:
    """Estimated retention for the months from ``first`` to ``last`` from
    ``buyer_summaries`` alone: ``cohort``, ``month_since_first_order`` and
    ``active_users``, also where nobody was active.

    A cohort is what a month's sketch holds beyond those of the months before it in
    the range.  The summaries have one row per month, however many orders there are.
    """
    bounds = F.sequence(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"), F.expr("interval 1 month"))
    months = summaries.sparkSession.range(1).select(F.explode(bounds).alias("month")).join(summaries, "month", "left")
    listed = months.agg(F.array_sort(F.collect_list(F.struct("month", "buyers"))).alias("all"))
    size = F.lit(precision)

    def seen(all_months: Column, count: Column) -> Column:
        """Buyers of the first ``count`` months, NULL if there are none."""
        return F.aggregate(F.slice(all_months, 1, count), F.lit(None).cast("binary"),
                           lambda before, month: F.coalesce(F.theta_union(before, month["buyers"], size), before, month["buyers"]))

    cohorts = listed.select("all", F.posexplode("all").alias("place", "row")).select(
        "all", "place", F.col("row.month").alias("cohort"), F.col("row.buyers").alias("buyers"), seen(F.col("all"), F.col("place")).alias("before")
    ).withColumn("members", F.coalesce(F.theta_difference("buyers", "before"), "buyers"))
    later = cohorts.select("cohort", "members", F.posexplode(F.slice("all", F.col("place") + 1, F.size("all"))).alias("month_since_first_order", "row"))
    active = F.theta_sketch_estimate(F.theta_intersection("members", "row.buyers"))
    return later.select("cohort", "month_since_first_order", F.coalesce(active, F.lit(0)).cast("long").alias("active_users"))
