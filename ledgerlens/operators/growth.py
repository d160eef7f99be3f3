"""Monthly category sales and their month-over-month growth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_day_range, utc_month
from ledgerlens.functions.numeric import rounded_ratio

GROWTH_START = "2019-01-01"
GROWTH_END = "2022-08-31"


def category_monthly_sales(
    items: DataFrame,
    products: DataFrame,
    start: str | dt.date = GROWTH_START,
    end: str | dt.date = GROWTH_END,
    status: str = "Complete",
) -> DataFrame:
    """Distinct orders and whole-unit revenue per UTC month and category of
    items with exactly the given item status; unknown products drop.

    Distinct orders are counted per (month, category), so items are joined
    to their category before the aggregate.  The product dimension is tiny
    next to the items, which lets the planner broadcast it.
    """
    picked = items.where(
        (F.col("status") == status) & utc_day_range(F.col("created_at"), start, end)
    ).select(utc_month(F.col("created_at")).alias("month"), "order_id", "product_id", "sale_price")
    cats = products.select(F.col("id").alias("product_id"), "category")
    return (
        picked.join(cats, "product_id")
        .groupBy("month", "category")
        .agg(
            F.count_distinct("order_id").alias("completed_order"),
            F.round(F.sum("sale_price"), 0).cast("decimal(22,0)").alias("revenue"),
        )
    )


def period_growth(current: Column, previous: Column) -> Column:
    """``(current - previous) * 100 / previous`` rounded to 2 places; NULL when
    there is no previous value or it is 0.  Inputs are exact integers."""
    return rounded_ratio((current - previous) * F.lit(100), previous, 2)


def category_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month growth per category against the previous row present
    (missing months are skipped, not filled)."""
    w = Window.partitionBy("category").orderBy("month")
    return monthly.select(
        "month",
        "category",
        period_growth(F.col("completed_order"), F.lag("completed_order").over(w)).alias(
            "completed_order_growth_percentage"
        ),
        period_growth(F.col("revenue"), F.lag("revenue").over(w)).alias("revenue_growth_percentage"),
    )


def _mean_of_percentages(c: Column) -> Column:
    """Mean of 2-place percentages rounded to 2 places, summed exactly as decimals."""
    return rounded_ratio(F.sum(c.cast("decimal(20,2)")), F.count(c), 2, scale=2)


def average_category_growth(growth: DataFrame) -> DataFrame:
    """Mean of the non-NULL growth percentages per category, 2 places."""
    return growth.groupBy("category").agg(
        _mean_of_percentages(F.col("completed_order_growth_percentage")).alias("avg_order_growth"),
        _mean_of_percentages(F.col("revenue_growth_percentage")).alias("avg_revenue_growth"),
    )
