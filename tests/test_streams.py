"""Stream jobs survive a restart and agree with the batch answer."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlens.streaming import web_events
from tests.frames import diff, spark_rows


def _write_parts(src_table: str, dest: str, bounds):
    table = pq.read_table(src_table)
    for i, (lo, hi) in enumerate(bounds):
        pq.write_table(table.slice(lo, hi - lo), os.path.join(dest, f"part-{i:03d}.parquet"))
    return table.num_rows


def test_ingest_and_daily_counts_resume_without_loss_or_repeats(spark, odd, tmp_path):
    # Events in arrival order, cut into files that land in two rounds; the
    # table holds repeated deliveries and late rows.
    src = tmp_path / "landing"
    src.mkdir()
    table = os.path.join(odd, "shop_web_events.parquet")
    n = pq.ParquetFile(table).metadata.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    _write_parts(table, str(src), list(zip(cuts[:2], cuts[1:3])))

    out, ckpt = str(tmp_path / "events"), str(tmp_path / "ckpt")
    state, ckpt2 = str(tmp_path / "state"), str(tmp_path / "ckpt2")
    stream = lambda: web_events.read_event_stream(spark, str(src), max_bytes_per_trigger=1)
    web_events.ingest_web_events(stream(), out, ckpt)
    web_events.maintain_daily_abandonment(stream(), state, ckpt2)

    # Second round: the rest lands, and the jobs restart from their checkpoints.
    full = pq.read_table(table)
    for i, (lo, hi) in enumerate(zip(cuts[2:4], cuts[3:5]), start=2):
        pq.write_table(full.slice(lo, hi - lo), os.path.join(str(src), f"part-{i:03d}.parquet"))
    web_events.ingest_web_events(stream(), out, ckpt)
    web_events.maintain_daily_abandonment(stream(), state, ckpt2)

    batch = spark.read.schema(web_events.SHOP_WEB_EVENTS).parquet(table)
    landed = web_events.read_landed_events(spark, out)
    assert diff(*spark_rows(landed), *spark_rows(batch.distinct())) is None

    expected = web_events._daily_counts(batch.distinct())
    got = web_events.daily_abandonment(spark, state).select("day", "carts", "purchases")
    assert diff(*spark_rows(got), *spark_rows(expected)) is None

    # A third run with nothing new changes nothing.
    web_events.ingest_web_events(stream(), out, ckpt)
    assert landed.count() == web_events.read_landed_events(spark, out).count()


def test_event_without_time_lands_once(spark, tmp_path):
    # Made-up events: one without a time, delivered in two batches.
    cols = web_events.SHOP_WEB_EVENTS
    rows = [
        (1, 7, 1, "s1", None, "1.1.1.1", "C", "S", "1", "Chrome", "Email", "/cart", "cart"),
        (2, 7, 2, "s1", dt.datetime(2022, 3, 1, 10), "1.1.1.1", "C", "S", "1", "Chrome", "Email", "/p", "purchase"),
    ]
    batch = spark.createDataFrame(rows, cols)
    out = str(tmp_path / "events")
    web_events.land_batch(batch, out)
    web_events.land_batch(batch.union(batch), out)
    landed = web_events.read_landed_events(spark, out)
    assert diff(*spark_rows(landed), *spark_rows(batch)) is None


def test_repeats_are_dropped_in_the_shuffle_that_lays_out_the_table(spark, tmp_path):
    # Made-up events: repeats, no time, no id, and rows that differ in one column only.
    def event(number, at, city="C", user=7):
        return (number, user, 1, "s1", at, "1.1.1.1", city, "S", "1", "Chrome", "Email", "/cart", "cart")

    noon = dt.datetime(2022, 3, 1, 12)
    different = [
        event(1, noon), event(1, noon, city="c"), event(1, noon, city=None), event(1, noon, user=None), event(2, noon),
        event(None, noon), event(1, None), event(None, None), event(3, dt.datetime(2022, 4, 1)), (None,) * 13,
    ]
    batch = spark.createDataFrame(different * 3 + different[:2], web_events.SHOP_WEB_EVENTS).repartition(3)
    rows = web_events._different_rows(batch)
    assert diff(*spark_rows(rows.select(*batch.columns)), *spark_rows(spark.createDataFrame(different, batch.schema))) is None

    plan = web_events._different_rows(spark.createDataFrame(different, batch.schema))._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange ") == 1

    out = str(tmp_path / "events")
    web_events.land_batch(batch.limit(9), out)
    web_events.land_batch(batch, out)
    assert diff(*spark_rows(web_events.read_landed_events(spark, out)), *spark_rows(batch.distinct())) is None


def test_landed_rows_are_ordered_by_time(spark, tmp_path):
    # Made-up events of one month in mixed order.
    rows = [(i, 7, 1, "s1", dt.datetime(2022, 3, 1 + i * 7 % 30), "1.1.1.1", "C", "S", "1", "Chrome", "Email", "/", "home")
            for i in range(60)]
    out = tmp_path / "events"
    web_events.land_batch(spark.createDataFrame(rows, web_events.SHOP_WEB_EVENTS), str(out))
    for file in out.rglob("*.parquet"):
        times = pq.ParquetFile(file).read(columns=["created_at"]).column(0).to_pylist()
        assert times == sorted(times)
