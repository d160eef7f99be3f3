"""Top-k, ordered lists and dense numbering, shared by many reports."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    method: str = "rank",
) -> DataFrame:
    """Rows whose rank within ``group`` is at most ``k``.

    ``method`` is ``rank`` (ties share, gaps follow), ``dense_rank`` or
    ``row_number``.  The filter right after the window lets Catalyst insert a
    per-group limit before the shuffle (``WindowGroupLimit``), so each task
    keeps only k candidates per group.
    """
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[method]
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, fn().over(w)).where(F.col(rank_col) <= k)


def cuts_below(value: Column, cuts: Sequence[float]) -> Column:
    """How many of the sorted ``cuts`` are smaller than ``value``.  Every n-th cut
    is compared first, then only the n cuts that follow: with 20,000 cuts, a row
    takes 282 comparisons."""
    if not cuts:
        return F.lit(0)
    step = math.isqrt(len(cuts))

    def smaller(some: Column) -> Column:
        return F.size(F.filter(some, lambda cut: cut < value))

    before = smaller(F.lit(cuts[step - 1 :: step])) * step
    return before + smaller(F.slice(F.lit(cuts), before + 1, F.lit(step)))


def number_in_order(df: DataFrame, order_col: str, out_col: str, start: int | Column = 1) -> DataFrame:
    """Consecutive numbers ``start, start+1, ...`` following ``order_col``, a
    column of unique numbers.

    A plain ``row_number()`` over the whole table would run in a single task.
    Instead approximate quantiles cut the values into ranges, each range is
    numbered on its own, and a table of range sizes (one row per range) gives
    each range its offset.  The range of a row depends on its value alone, so
    both passes agree however Spark lays out the rows.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(df.approxQuantile(order_col, [i / ranges for i in range(1, ranges)], 0.2 / ranges))) if ranges > 1 else []
    tagged = df.withColumn("_range", cuts_below(F.col(order_col).cast("double"), cuts))
    offsets = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    number = F.row_number().over(Window.partitionBy("_range").orderBy(order_col)) - 1
    return (
        tagged.withColumn("_number", number)
        .join(F.broadcast(offsets), "_range")
        .withColumn(out_col, (start_col + F.col("_offset") + F.col("_number")).cast("long"))
        .drop("_range", "_number", "_offset")
    )


def counts_before(values: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every distinct ``value`` (a column, never NULL) and how many rows lie
    strictly ``before`` it in ascending order.

    Rows are counted per distinct value first.  The counts are dealt to tasks by
    ranges of the value and summed up within each range; one row per range then
    tells what lies before it.  ``store`` writes a table and reads it back, which
    fixes the ranges: Spark draws them from a sample.
    """
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    ranged = store(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()))
    sizes = ranged.groupBy("range").agg(F.sum("rows").alias("rows"))
    offsets = sizes.select("range", (F.sum("rows").over(Window.orderBy("range")) - F.col("rows")).alias("offset"))
    inside = F.sum("rows").over(Window.partitionBy("range").orderBy("value")) - F.col("rows")
    # One row per range, as many as there are shuffle partitions.
    return ranged.withColumn("inside", inside).join(F.broadcast(offsets), "range").select("value", (F.col("inside") + F.col("offset")).alias("before"))
