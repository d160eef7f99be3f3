"""Operators without a SQL statement: round trips, brute-force and tolerance checks."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators import changes, integrity, sales
from ledgerlens.plans import shop
from ledgerlens.sources.files import read_csv_table, read_positional, write_csv_table
from ledgerlens.sources.schemas import GAME_SALES
from ledgerlens.sources.tables import replace_temp_table
from tests.frames import diff, spark_rows


def test_csv_round_trip_keeps_commas_quotes_and_missing(spark, tmp_path):
    # Made-up game rows with awkward text for the round trip.
    rows = [
        (1, 'Tom, "the" Cat', "PS2", "2006", "Action", "Pub, Inc.", 0.1, 0.2, 0.0, 0.01, 0.31),
        (2, "Line\nbreak", "Wii", "N/A", "Sports", "", 1.5, 0.0, 0.25, 0.0, 1.75),
        (3, None, "DS", "2010", None, "N/A", 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(rows, GAME_SALES)
    path = str(tmp_path / "games_csv")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, GAME_SALES)
    assert diff(*spark_rows(back), *spark_rows(df)) is None
    # Missing-value texts become NULL when asked for.
    nulls = read_csv_table(spark, path, GAME_SALES, missing_texts=("N/A", ""))
    by_rank = {r["rank"]: r for r in nulls.collect()}
    assert by_rank[2].year is None and by_rank[2].publisher is None and by_rank[3].publisher is None


def test_csv_round_trip_keeps_surrounding_blanks(spark, tmp_path):
    # Made-up game rows whose text starts or ends with blanks.
    rows = [
        (1, "  Padded  ", " PS2", "2006 ", "Action", "Pub ", 0.1, 0.2, 0.0, 0.01, 0.31),
        (2, " ", "Wii", None, "", "  ", 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(rows, GAME_SALES)
    path = str(tmp_path / "padded_csv")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, GAME_SALES)
    assert diff(*spark_rows(back), *spark_rows(df)) is None


def test_temp_table_replaces_and_reads_the_stored_copy(spark, tmp_path):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    replace_temp_table(first, "scratch_facts", str(tmp_path / "one"))
    assert sorted(r.id for r in spark.table("scratch_facts").collect()) == [1, 2]
    second = spark.createDataFrame([(3, "c")], "id bigint, v string")
    got = replace_temp_table(second, "scratch_facts", str(tmp_path / "two"))
    assert [r.id for r in got.collect()] == [3]
    # The name now reads the stored files, not the query that filled them.
    assert "FileScan parquet" in got._jdf.queryExecution().executedPlan().toString()
    spark.catalog.dropTempView("scratch_facts")


def test_positional_reader_renames_by_position(spark, tmp_path):
    path = str(tmp_path / "calls_csv")
    spark.createDataFrame([("a", 1), ("b", 2)], "`Call Id` string, Score int").write.option("header", True).csv(path)
    df = read_positional(spark, path, ["id", "csat_score"])
    assert df.columns == ["id", "csat_score"]
    assert sorted(r.id for r in df.collect()) == ["a", "b"]


def test_approximate_buyers_within_tolerance(spark, sf001):
    approx = {r.month: r.buyers for r in shop.approx_monthly_active_buyers(spark, sf001).collect()}
    exact = {r.month: r.buyers for r in shop.exact_monthly_active_buyers(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.06 * n, month


def test_approximate_buyers_on_a_large_month(spark):
    # Made-up orders: 200,000 distinct buyers in one month, well past the
    # sketch's exact list mode, and three buyers in the next.
    big = spark.range(200_000).select(
        F.col("id").alias("user_id"), F.lit(dt.datetime(2022, 3, 5, 12, 0)).alias("created_at")
    )
    small = spark.createDataFrame(
        [(1, dt.datetime(2022, 4, 1, 12, 0)), (2, dt.datetime(2022, 4, 2, 12, 0)), (2, dt.datetime(2022, 4, 3, 12, 0)),
         (3, dt.datetime(2022, 4, 30, 12, 0)), (None, dt.datetime(2022, 4, 9, 12, 0))],
        "user_id bigint, created_at timestamp",
    )
    got = {r.month: r.buyers for r in sales.monthly_active_buyers(big.unionByName(small)).collect()}
    assert got[dt.date(2022, 4, 1)] == 3
    assert abs(got[dt.date(2022, 3, 1)] - 200_000) <= 0.03 * 200_000


def test_key_propagation_modes(spark):
    child = spark.createDataFrame([(1, 7), (2, 8), (3, 9), (4, None)], "inventory_id bigint, film_id bigint")
    parent = spark.createDataFrame([(7, 70, False), (8, None, True)], "old_key bigint, new_key bigint, deleted boolean")
    restrict = {r.inventory_id: (r.film_id, r.blocked) for r in integrity.propagate_key_changes(child, parent, "film_id").collect()}
    assert restrict == {1: (70, False), 2: (8, True), 3: (9, False), 4: (None, False)}
    set_null = {r.inventory_id: r.film_id for r in integrity.propagate_key_changes(child, parent, "film_id", on_delete="set_null").collect()}
    assert set_null[2] is None
    cascade = {r.inventory_id for r in integrity.propagate_key_changes(child, parent, "film_id", on_delete="cascade").collect()}
    assert cascade == {1, 3, 4}


def test_changes_are_order_free(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    batch = spark.createDataFrame(
        [(3, "delete", 2, None, None), (1, "update", 1, 1, "a1"), (2, "update", 1, 5, "a2"), (1, "insert", None, 9, "n")],
        "seq bigint, op string, old_key bigint, k bigint, v string",
    )
    once = changes.apply_changes(target, batch, "k")
    shuffled = changes.apply_changes(target, batch.orderBy(F.rand(7)).repartition(3), "k")
    assert sorted(once.collect()) == sorted(shuffled.collect())
    assert {r.k: r.v for r in once.collect()} == {5: "a2", 9: "n"}


def test_prepare_rows_defaults_and_ids(spark):
    existing = spark.createDataFrame(
        [(5, True, dt.datetime(2020, 1, 1)), (9, False, dt.datetime(2020, 1, 1))],
        "customer_id bigint, active boolean, last_update timestamp_ntz",
    ).withColumn("email", F.lit(None).cast("string"))
    # A made-up address; the second row keeps an explicit NULL e-mail.
    rows = spark.createDataFrame([(30, "x@y"), (20, None)], "pos bigint, email string")
    out = changes.prepare_rows(rows, existing, "customer_id", "pos", {"active": F.lit(True)}, dt.datetime(2024, 3, 1))
    got = sorted((r.customer_id, r.email, r.active) for r in out.collect())
    assert got == [(10, None, True), (11, "x@y", True)]
