"""Reminders for web sessions that left a cart without buying, kept from the
event log read as a stream.

What a session needs is small and can be merged in any order: its last cart event
and whether it bought anything.  Each micro-batch stores this summary of its own
sessions under its number, so a batch run again after a failure replaces its own
summary, and neither repeats nor late events change the result.  Comparing the
touched sessions before and after the batch tells which reminders to send and
which to withdraw.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.tables import path_exists
from ledgerlens.streaming.web_events import start_batches

SUMMARY = "session_id string, last_cart struct<created_at: timestamp, id: bigint, user_id: bigint>, bought boolean"
CHANGES = "session_id string, user_id bigint, cart_at timestamp, action string"


def summarise(events: DataFrame) -> DataFrame:
    """Per session its last cart event (by time, id, then user; NULL lowest) and
    whether it has a purchase."""
    cart = F.when(F.col("event_type") == "cart", F.struct("created_at", "id", "user_id"))
    return (
        events.where(F.col("event_type").isin("cart", "purchase") & F.col("session_id").isNotNull())
        .groupBy("session_id").agg(F.max(cart).alias("last_cart"), F.bool_or(F.col("event_type") == "purchase").alias("bought"))
    )


def merged(summaries: DataFrame) -> DataFrame:
    """One summary per session."""
    return summaries.groupBy("session_id").agg(F.max("last_cart").alias("last_cart"), F.bool_or("bought").alias("bought"))


def abandoned(summaries: DataFrame) -> DataFrame:
    """Sessions to remind of: a cart of a known user, and no purchase."""
    return merged(summaries).where("last_cart.user_id is not null and not bought").select(
        "session_id", "last_cart.user_id", F.col("last_cart.created_at").alias("cart_at")
    )


def _summaries(spark: SparkSession, state_dir: str) -> DataFrame:
    path = os.path.join(state_dir, "sessions")
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{SUMMARY}, batch_id bigint")
    return spark.read.schema(f"{SUMMARY}, batch_id bigint").parquet(path)


def take_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Store the summary of a micro-batch, and what it changes: reminders to
    ``send`` (also again, if a later cart moves them) and to ``withdraw``."""
    spark = batch.sparkSession
    own = os.path.join(state_dir, "sessions", f"batch_id={batch_id}")
    earlier = _summaries(spark, state_dir).where(F.col("batch_id") < batch_id).drop("batch_id")
    summarise(batch).write.mode("overwrite").parquet(own)
    fresh = spark.read.schema(SUMMARY).parquet(own)
    known = earlier.join(fresh.select("session_id"), "session_id", "left_semi")
    before, after = abandoned(known).withColumn("action", F.lit("withdraw")), abandoned(known.unionByName(fresh)).withColumn("action", F.lit("send"))
    withdrawn = before.join(after, "session_id", "left_anti")
    sent = after.join(before.drop("action"), ["session_id", "user_id", "cart_at"], "left_anti")
    withdrawn.unionByName(sent).write.mode("overwrite").parquet(os.path.join(state_dir, "changes", f"batch_id={batch_id}"))


def keep_reminders(events: DataFrame, state_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Follow the event stream; ``reminders`` reads the result at any time."""
    return start_batches(events, lambda batch, batch_id: take_batch(batch, batch_id, state_dir), checkpoint_dir, available_now)


def reminders(spark: SparkSession, state_dir: str, users: DataFrame) -> DataFrame:
    """Everyone to remind now: ``session_id``, ``user_id``, ``first_name``,
    ``email`` and ``cart_at``.  Guests and unknown users are left out."""
    people = users.select(F.col("id").alias("user_id"), "first_name", "email")
    return abandoned(_summaries(spark, state_dir).drop("batch_id")).join(people, "user_id").select(
        "session_id", "user_id", "first_name", "email", "cart_at"
    )
