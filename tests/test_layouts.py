"""Results do not depend on how rows are laid out in files and partitions."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.ranking import cuts_below, number_in_order
from ledgerlens.operators import ledger, recommend
from ledgerlens.plans import streams
from ledgerlens.sources.files import read_csv_table, write_csv_table
from ledgerlens.sources.tables import register_tables
from tests.frames import diff, spark_rows


def test_numbering_keeps_every_wide_row(spark, tmp_path):
    settings = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200KB",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "100KB",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(20_000).select((F.col("id") * 7).alias("k"), F.sha2(F.col("id").cast("string"), 512).alias("wide"))
        rows.repartition(8).write.parquet(str(tmp_path / "in"))
        number_in_order(spark.read.parquet(str(tmp_path / "in")), "k", "n", start=11).write.parquet(str(tmp_path / "out"))
        out = spark.read.parquet(str(tmp_path / "out"))
        assert out.count() == 20_000
        assert out.where("n <> k / 7 + 11").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


@pytest.mark.parametrize("rows", [None, 0])
def test_streams_read_a_folder_of_event_files(spark, odd, tmp_path, rows):
    folder = tmp_path / "shop_web_events.parquet"
    folder.mkdir()
    events = pq.read_table(os.path.join(odd, "shop_web_events.parquet"))
    events = events.slice(0, rows if rows is not None else events.num_rows)
    half = events.num_rows // 2
    pq.write_table(events.slice(0, half), folder / "part-0.parquet")
    pq.write_table(events.slice(half), folder / "part-1.parquet")
    landed = streams.web_event_ingest(spark, str(tmp_path))
    batch = spark.read.schema(landed.schema).parquet(str(folder)).distinct()
    assert diff(*spark_rows(landed), *spark_rows(batch)) is None
    daily = streams.cart_abandonment_stream(spark, str(tmp_path))
    assert daily.count() == batch.select(F.to_date("created_at")).distinct().count()


def test_customers_whose_top_category_has_no_name_keep_their_insight(spark):
    ranked = spark.createDataFrame([(1, None, 3, 1), (2, "Drama", 2, 1), (2, None, 1, 2)],
                                   "customer_id long, name string, rental_count long, category_rank int")
    assert {r.customer_id for r in recommend.first_category_insights(ranked).collect()} == {1, 2}


def test_csv_keeps_large_integers_and_splits_large_files(spark, tmp_path):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("t", T.StringType())])
    rows = spark.createDataFrame([(2**53 + 1, "a"), (None, "")], schema)
    write_csv_table(rows.coalesce(1), str(tmp_path / "small"))
    assert {r.n for r in read_csv_table(spark, str(tmp_path / "small"), schema).collect()} == {2**53 + 1, None}
    write_csv_table(spark.range(0, 200_000, 1, 1).select(F.col("id").alias("n"), F.lit("x" * 40).alias("t")), str(tmp_path / "large"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        table = read_csv_table(spark, str(tmp_path / "large"), schema, multi_line=False)
        assert table.rdd.getNumPartitions() > 4 and table.count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_tables_are_registered_from_a_path_with_a_scheme(spark, odd):
    assert register_tables(spark, "file://" + odd) == register_tables(spark, odd) != []


def test_rewards_threshold_is_exact_and_the_report_lazy(spark):
    day = dt.datetime(2023, 6, 10)
    payment = spark.createDataFrame([(1, Decimal("2.50"), day), (1, Decimal("2.51"), day), (2, Decimal("2.50"), day), (2, Decimal("2.50"), day)],
                                    "customer_id long, amount decimal(10,2), payment_date timestamp_ntz")
    renter = spark.createDataFrame([(1,), (2,)], "customer_id long")
    for name in ledger.RENTER_COLUMNS[1:]:
        renter = renter.withColumn(name, F.lit("x"))
    group = "lazy report"
    spark.sparkContext.setJobGroup(group, group)
    report = ledger.rewards_report(payment, renter, 1, 5.005, "2023-07-15")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [(r.customer_id, r.count_rewardees) for r in report.collect()] == [(1, 1)]


def test_range_cuts_are_counted_like_one_by_one(spark):
    for n in (0, 1, 2, 3, 8, 9, 50, 199):
        cuts = [float(3 * i) for i in range(n)]
        rows = spark.range(-2, 3 * n + 3).select("id", cuts_below(F.col("id").cast("double"), cuts).alias("found")).collect()
        assert all(r.found == sum(cut < r.id for cut in cuts) for r in rows)
