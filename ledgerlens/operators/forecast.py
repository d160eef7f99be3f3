"""Expected revenue per product category for coming months.

All categories share one trend, since a single one sells too little to show its
own: total revenue grows by the same amount every month, and each category keeps
its usual share.  Medians over the last year keep one odd month from bending the
trend.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_month
from ledgerlens.operators.restatement import LOST

MONTHS_LEARNED = 12


def monthly_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """``revenue`` per ``category`` and ``month`` (UTC) of items neither cancelled nor returned."""
    return (
        items.where(~F.col("status").isin(*LOST))
        .join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
        .groupBy("category", utc_month(F.col("created_at")).alias("month"))
        .agg(F.sum("sale_price").cast("decimal(22,2)").alias("revenue"))
    )


def trend(totals: dict[int, float]) -> tuple[float, float]:
    """Revenue expected in month 0, and what each month adds, from the totals of
    months before (-1, -2, ...)."""
    slopes = [(totals[b] - totals[a]) / (b - a) for a, b in combinations(sorted(totals), 2)]
    growth = median(slopes or [0.0])
    return median(total - growth * month for month, total in totals.items()), growth


def forecast(monthly: DataFrame, start: dt.date, months: int = 3) -> DataFrame:
    """``category``, ``month``, ``forecast`` and the ``revenue`` known so far, for
    ``months`` months from ``start`` on and every category that sold before.

    Only months before ``start`` are learned from.  A category that sold nothing
    in the last year is expected to sell nothing.
    """
    first = F.lit(start)
    ago = F.months_between("month", first).cast("int")
    recent = monthly.where(ago.between(-MONTHS_LEARNED, -1))
    # At most MONTHS_LEARNED rows.
    totals = {r.ago: float(r.total) for r in recent.groupBy(ago.alias("ago")).agg(F.sum("revenue").alias("total")).where("total > 0").collect()}
    level, growth = trend(totals) if totals else (0.0, 0.0)
    total_of_month = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair]) if totals else F.create_map().cast("map<int,double>")
    share = F.coalesce(F.sum(F.col("revenue") / F.element_at(total_of_month, ago)), F.lit(0.0)) / max(len(totals), 1)
    coming = F.array(*[
        F.struct(
            F.add_months(first, i).alias("month"), F.lit(max(level + growth * i, 0.0)).alias("total"),
            F.coalesce(F.sum(F.when(ago == i, F.col("revenue"))), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        )
        for i in range(months)
    ])
    return (
        monthly.groupBy("category").agg(F.min("month").alias("since"), share.alias("share"), coming.alias("coming"))
        .where(F.col("since") < first)
        .select("category", "share", F.explode("coming").alias("m"))
        .select("category", "m.month", F.round(F.col("share") * F.col("m.total"), 2).alias("forecast"), "m.revenue")
    )


def forecast_error(checked: DataFrame, monthly: DataFrame, start: dt.date) -> DataFrame:
    """One row: summed absolute error of a ``checked`` forecast, and of taking each
    category's revenue of the month before ``start`` for every month."""
    last = monthly.where(F.col("month") == F.add_months(F.lit(start), -1)).select(F.col("category").alias("of"), F.col("revenue").alias("last"))
    return checked.join(last, F.col("category").eqNullSafe(F.col("of")), "left").agg(
        F.sum(F.abs(F.col("forecast") - F.col("revenue"))).alias("forecast_error"),
        F.sum(F.abs(F.coalesce("last", F.lit(0)) - F.col("revenue"))).cast("double").alias("last_month_error"),
    )
