"""How recently, how often and for how much each buyer bought, scored against
all others."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_date
from ledgerlens.functions.ranking import counts_before

LOST_STATUSES = ("Cancelled", "Returned")


def buyer_measures(items: DataFrame, until: str | dt.date) -> DataFrame:
    """Per buyer of items created before the UTC day ``until`` and neither
    cancelled nor returned: ``recency_days`` from the last one to that day,
    ``order_count`` and ``revenue``.  Items without a status are left out."""
    day = dt.date.fromisoformat(str(until))
    end = F.lit(dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc))
    return (
        items.where((F.col("created_at") < end) & ~F.col("status").isin(*LOST_STATUSES))
        .groupBy("user_id")
        .agg(F.max("created_at").alias("last"), F.count_distinct("order_id").alias("order_count"), F.sum("sale_price").cast("decimal(22,2)").alias("revenue"))
        .select("user_id", F.datediff(F.lit(day), utc_date(F.col("last"))).alias("recency_days"), "order_count", "revenue")
    )


def buyer_scores(measures: DataFrame, store: Callable[[DataFrame, str], DataFrame], classes: int = 5) -> DataFrame:
    """``measures`` with a score from 1 to ``classes`` for each measure: one more
    than ``classes`` times the share of buyers who do strictly worse, rounded
    down.  Equal values share a score.

    ``measures`` should be stored, as it is read several times.  ``store`` writes
    a table and reads it back (see ``counts_before``).
    """
    total = measures.select(F.count(F.lit(1))).scalar()
    better = {"recency": -F.col("recency_days"), "order": F.col("order_count"), "revenue": F.col("revenue")}
    scored = measures
    for name, value in better.items():
        worse = counts_before(measures.select(value.alias("value")), lambda df, name=name: store(df, f"{name}_counts"))
        score = (1 + F.floor(F.col("before") * classes / total)).cast("int").alias(f"{name}_score")
        scored = scored.join(worse.withColumnRenamed("value", "_value"), value == F.col("_value")).select(*scored.columns, score)
    return scored
