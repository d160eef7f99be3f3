"""Stream jobs over the web event table of a data directory.

The event file is read as an append stream, processed to the end with an
``availableNow`` trigger, and the result read back from the job's output.
Each call writes to a fresh folder under the session's shared output root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import is_folder, read_table, table_path
from ledgerlens.streaming import cart_reminders, web_events

EVENT_TABLE = "shop_web_events"


def event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table as a stream, whether it is a folder of Parquet files or
    a single file (which a stream only finds by name in its folder)."""
    path = table_path(data_dir, EVENT_TABLE)
    if is_folder(spark, path):
        return web_events.read_event_stream(spark, path)
    return web_events.read_event_stream(spark, data_dir, file_glob=os.path.basename(path))


def web_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated landing of the web event log; returns the landed table."""
    run = new_run_dir(spark, "web_event_ingest")
    events = event_stream(spark, data_dir)
    web_events.ingest_web_events(events, os.path.join(run, "events"), os.path.join(run, "_checkpoint"))
    return web_events.read_landed_events(spark, os.path.join(run, "events"))


def cart_abandonment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cart abandonment maintained from the event stream."""
    run = new_run_dir(spark, "cart_abandonment_stream")
    events = event_stream(spark, data_dir)
    web_events.maintain_daily_abandonment(events, os.path.join(run, "state"), os.path.join(run, "_checkpoint"))
    return web_events.daily_abandonment(spark, os.path.join(run, "state"))


def abandoned_cart_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who left a cart without buying, after the whole event table has streamed in."""
    run = new_run_dir(spark, "abandoned_cart_reminders")
    state = os.path.join(run, "state")
    cart_reminders.keep_reminders(event_stream(spark, data_dir), state, os.path.join(run, "_checkpoint"))
    return cart_reminders.reminders(spark, state, read_table(spark, data_dir, "shop_users"))


WEB_EVENT_INGEST_SQL = "SELECT DISTINCT * FROM shop_web_events"

CART_ABANDONMENT_STREAM_SQL = """
SELECT day, carts, purchases,
       CASE WHEN carts > 0 THEN
         sign(carts - purchases) * ((2 * abs(carts - purchases) * 10000 + carts) // (2 * carts)) / 100.0
       END AS cart_abandonment_rate
FROM (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day,
             CAST(COUNT(*) FILTER (WHERE event_type = 'cart') AS HUGEINT) AS carts,
             CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS HUGEINT) AS purchases
      FROM (SELECT DISTINCT * FROM shop_web_events) GROUP BY 1)
"""

ABANDONED_CART_REMINDERS_SQL = """
WITH last_cart AS (
  SELECT session_id, created_at AS cart_at, user_id FROM shop_web_events WHERE event_type = 'cart'
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY created_at DESC, id DESC, user_id DESC NULLS LAST) = 1)
SELECT session_id, user_id, first_name, email, cart_at
FROM last_cart c JOIN shop_users u ON u.id = c.user_id
WHERE NOT EXISTS (SELECT 1 FROM shop_web_events e WHERE e.session_id = c.session_id AND e.event_type = 'purchase')
"""
