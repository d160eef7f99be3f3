"""How well each film's copies meet demand: most copies out at once, and how
long a store had none left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import ntz_literal, ntz_micros

_MICROS_PER_DAY = 86_400_000_000


def times_out(rental: DataFrame, start: Column, end: Column, slice_days: int) -> DataFrame:
    """When each copy was out within the period: ``inventory_id``, ``slice``,
    ``from`` and ``until`` (microseconds), never overlapping for one copy.

    Rentals are cut where slices of ``slice_days`` meet, so that a copy rented
    all the time is handled slice by slice.
    """
    length = slice_days * _MICROS_PER_DAY
    first, last = ntz_micros(start), ntz_micros(end)
    spans = rental.select(
        "inventory_id",
        F.greatest(ntz_micros(F.col("rental_date")), first).alias("from"),
        F.least(F.coalesce(ntz_micros(F.col("return_date")), last), last).alias("until"),
    ).where(F.col("from") < F.col("until"))
    number = F.explode(F.sequence(F.floor(F.col("from") / length), F.floor((F.col("until") - 1) / length)))
    pieces = spans.withColumn("slice", number).select(
        "inventory_id", "slice",
        F.greatest("from", F.col("slice") * length).alias("from"), F.least("until", (F.col("slice") + 1) * length).alias("until"),
    )
    # What earlier rentals of the copy already cover is left out.
    earlier = Window.partitionBy("inventory_id", "slice").orderBy("from", "until").rowsBetween(Window.unboundedPreceding, -1)
    covered = pieces.withColumn("covered", F.max("until").over(earlier))
    return covered.select("inventory_id", "slice", F.greatest("from", "covered").alias("from"), "until").where(F.col("from") < F.col("until"))


def stock_plan(
    inventory: DataFrame, rental: DataFrame, start: str | dt.datetime, end: str | dt.datetime, slice_days: int = 7
) -> DataFrame:
    """Per film and store with a copy: ``copies``, ``rentals`` begun in the period
    from ``start`` up to, not including, ``end``, ``peak_out`` (most copies out at
    one moment) and ``sold_out_seconds`` (time with every copy out).

    A rental not returned lasts until the end of the period.  Rentals of one copy
    may overlap and still keep one copy out.  Running sums start anew in each
    slice of time, so a popular film and store is spread over many tasks.
    """
    start, end = ntz_literal(start), ntz_literal(end)
    title = ["film_id", "store_id"]
    copies = inventory.groupBy(*title).agg(F.count(F.lit(1)).alias("copies"))
    begun = rental.where((F.col("rental_date") >= start) & (F.col("rental_date") < end)).groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    rentals = begun.join(inventory, "inventory_id").groupBy(*title).agg(F.sum("n").alias("rentals"))
    out = times_out(rental, start, end, slice_days).join(inventory.select("inventory_id", *title), "inventory_id")
    # A copy that comes back the moment another leaves changes nothing.
    leaves = F.struct(F.col("from").alias("at"), F.lit(1).alias("by"))
    returns = F.struct(F.col("until").alias("at"), F.lit(-1).alias("by"))
    changes = (
        out.select(*title, "slice", F.explode(F.array(leaves, returns)).alias("change"))
        .groupBy(*title, "slice", F.col("change.at").alias("at")).agg(F.sum("change.by").alias("by"))
    )
    in_order = Window.partitionBy(*title, "slice").orderBy("at")
    levels = changes.select(*title, F.sum("by").over(in_order).alias("out"), (F.lead("at").over(in_order) - F.col("at")).alias("micros"))
    use = (
        levels.groupBy(*title, "out").agg(F.sum("micros").alias("micros"))  # before the join: one row per number of copies out
        .join(copies, title)
        .groupBy(*title).agg(F.max("out").alias("peak_out"), F.sum(F.when(F.col("out") == F.col("copies"), F.col("micros"))).alias("micros"))
    )
    zero = F.lit(0)
    return copies.join(rentals, title, "left").join(use, title, "left").select(
        *title, "copies", F.coalesce("rentals", zero).cast("long").alias("rentals"), F.coalesce("peak_out", zero).cast("long").alias("peak_out"),
        F.floor(F.coalesce("micros", zero) / 1_000_000).cast("long").alias("sold_out_seconds"),
    )
