"""Web event log read as a stream: deduplicated landing and daily cart
abandonment.

Events arrive out of order (most seconds late, some days late) and some are
delivered twice with every column equal.  The landed table itself is the
memory of what has been seen: it is partitioned by the UTC month of the
event, its files are sorted by event time, and each micro-batch is first
anti-joined against only the landed days that the batch touches (month
partitions are pruned, and the pushed day filter skips the row groups of other
days) and then made distinct.  So

* a repeat is dropped however late it arrives, and the result is the same
  for any arrival order;
* no streaming state grows with the stream: the cost of a batch is reading
  the days it touches;
* a replayed batch (after a failure or restart) finds its rows already
  landed and appends nothing, so the table never holds a row twice.

Daily cart and purchase counts are recomputed from the landed table for the
days a batch touched and written over those days only, which is idempotent
in the same way.  Progress is kept in the checkpoint folder of each query.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.dates import utc_date
from ledgerlens.functions.numeric import percent
from ledgerlens.sources.schemas import SHOP_WEB_EVENTS
from ledgerlens.sources.tables import path_exists

EVENT_COLUMNS = [f.name for f in SHOP_WEB_EVENTS.fields]
DAY = "event_day"
MONTH = "event_month"
LANDED_SCHEMA = T.StructType(
    [*SHOP_WEB_EVENTS.fields, T.StructField(DAY, T.DateType(), True), T.StructField(MONTH, T.DateType(), True)]
)


def read_event_stream(
    spark: SparkSession, source_dir: str, file_glob: str | None = None, max_bytes_per_trigger: int = 10 << 30
) -> DataFrame:
    """Append stream of web events from Parquet files landing in ``source_dir``
    (optionally only files matching ``file_glob``), with the declared schema.
    A micro-batch takes whole files up to ``max_bytes_per_trigger``, so a large
    backlog is landed in steps and a failure repeats only the last one."""
    reader = spark.readStream.schema(SHOP_WEB_EVENTS).option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


def _landed_days(spark: SparkSession, table_dir: str, days: list) -> DataFrame | None:
    """Landed rows of the given event days (``None`` among them: events
    without a time), or None before the first landing."""
    if not path_exists(spark, table_dir):
        return None
    landed = spark.read.schema(LANDED_SCHEMA).parquet(table_dir)
    known = sorted(d for d in days if d is not None)
    months = sorted({d.replace(day=1) for d in known})
    wanted = F.col(MONTH).isin(months) & F.col(DAY).isin(known) if known else F.lit(False)
    if None in days:
        wanted = wanted | (F.col(MONTH).isNull() & F.col(DAY).isNull())
    return landed.where(wanted)


def _different_rows(rows: DataFrame) -> DataFrame:
    """Every different row of ``rows`` once, with its event day and month.

    One shuffle serves both the removal of repeats and the layout of the
    landed table.  It deals rows by ranges of event time, so equal rows meet
    in one task, each task writes to the few months its range covers, and a
    busy day is split over several tasks; the id also splits a busy moment, or
    many events without a time.  The sort that finds repeats leaves the rows
    ordered by time within a month, as Parquet statistics need them to let
    later batches skip the row groups of other days.
    """
    first = ["created_at", "id"]
    columns = [MONTH, *first, *(c for c in EVENT_COLUMNS if c not in first)]
    return (
        rows.select(*EVENT_COLUMNS)
        .repartitionByRange(*first)
        .withColumn(MONTH, F.trunc(utc_date(F.col("created_at")), "month"))
        .withColumn("copy", F.row_number().over(Window.partitionBy(*columns).orderBy("created_at")))
        .where(F.col("copy") == 1)
        .select(*EVENT_COLUMNS, utc_date(F.col("created_at")).alias(DAY), MONTH)
    )


def land_batch(batch: DataFrame, table_dir: str) -> list:
    """Append the rows of ``batch`` not yet in the landed table; return the
    event days the batch touched.

    The days come from a scan of the event time alone; the batch itself is
    never cached.
    """
    spark = batch.sparkSession
    days = [r[0] for r in batch.select(utc_date(F.col("created_at")).alias(DAY)).distinct().collect()]
    if not days:
        return []
    landed = _landed_days(spark, table_dir, days)
    fresh = batch
    if landed is not None:
        fresh = batch.join(landed, [batch[c].eqNullSafe(landed[c]) for c in EVENT_COLUMNS], "left_anti")
    _different_rows(fresh).write.mode("append").partitionBy(MONTH).parquet(table_dir)
    return days


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def start_batches(events: DataFrame, handler, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Hand every micro-batch and its number to ``handler``; with ``available_now``
    until everything present is done, else once a minute."""
    writer = events.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.queryName(f"ledgerlens_{uuid.uuid4().hex[:8]}").start()
    if available_now:
        _run(query)
    return query


def ingest_web_events(
    events: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Land every distinct event exactly once into a day-partitioned table.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    return start_batches(events, lambda batch, _id: land_batch(batch, table_dir), checkpoint_dir, available_now)


def read_landed_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed table with the event columns only; empty before any landing."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], SHOP_WEB_EVENTS)
    return spark.read.schema(LANDED_SCHEMA).parquet(table_dir).select(*EVENT_COLUMNS)


def _daily_counts(events: DataFrame) -> DataFrame:
    return events.groupBy(utc_date(F.col("created_at")).alias("day")).agg(
        F.count_if(F.col("event_type") == "cart").cast("long").alias("carts"),
        F.count_if(F.col("event_type") == "purchase").cast("long").alias("purchases"),
    )


def refresh_daily_counts(spark: SparkSession, table_dir: str, counts_dir: str, days: list, batch_id: int) -> None:
    """Recount carts and purchases of ``days`` from the landed table and store
    them as the counts of micro-batch ``batch_id``; the newest batch holding a
    day has that day's current counts.  A replayed batch rewrites its own
    folder with the same numbers."""
    if not days:
        return
    landed = _landed_days(spark, table_dir, days)
    # The counts are aggregated in parallel; only their rows, one per day,
    # meet in the single task that writes the batch's file.
    (
        _daily_counts(landed)
        .repartition(1)
        .write.mode("overwrite")
        .parquet(os.path.join(counts_dir, f"batch_id={batch_id}"))
    )


def maintain_daily_abandonment(
    events: DataFrame, state_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Land the stream (as ``ingest_web_events``) under ``state_dir`` and keep
    per-day cart and purchase counts of the landed rows up to date."""
    table_dir = os.path.join(state_dir, "events")
    counts_dir = os.path.join(state_dir, "daily_counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = land_batch(batch, table_dir)
        refresh_daily_counts(batch.sparkSession, table_dir, counts_dir, days, batch_id)

    return start_batches(events, handle, checkpoint_dir, available_now)


def daily_abandonment(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current daily cart abandonment from the maintained counts."""
    path, schema = os.path.join(state_dir, "daily_counts"), "day date, carts bigint, purchases bigint, batch_id bigint"
    counts = spark.createDataFrame([], schema) if not path_exists(spark, path) else spark.read.schema(schema).parquet(
        path
    )
    newest = counts.groupBy("day").agg(F.max_by(F.struct("carts", "purchases"), F.col("batch_id")).alias("_c"))
    return newest.select("day", "_c.carts", "_c.purchases").select(
        "day",
        "carts",
        "purchases",
        percent(F.col("carts") - F.col("purchases"), F.col("carts"), 2).alias("cart_abandonment_rate"),
    )
