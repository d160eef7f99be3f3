"""Forecasts learn from the past only and beat last month's revenue; similar films
are the same as from comparing all of them."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import forecast, similarity
from ledgerlens.plans import jobs
from tests.frames import diff, duck, duck_rows, spark_rows

START = dt.date(2022, 7, 1)


def monthly(spark, rows):
    return spark.createDataFrame([(c, dt.date(y, m, 1), float(r)) for c, y, m, r in rows], "category string, month date, revenue double").withColumn(
        "revenue", F.col("revenue").cast("decimal(22,2)"))


def test_steady_growth_goes_on_despite_one_odd_month(spark):
    # Two made-up categories grow by the same amount every month and sell ten times as much in one month.
    rows = [(c, 2022 if m < 7 else 2021, m, base * (10 + (m - 7) % 12) * (10 if m == 3 else 1)) for c, base in (("A", 300), (None, 100)) for m in range(1, 13)]
    rows = [r for r in rows if r[1] == 2021 or r[2] < 7] + [("new", 2022, 7, 5.0), ("old", 2020, 1, 5.0)]
    got = {(r.category, r.month.month): (r.forecast, float(r.revenue)) for r in forecast.forecast(monthly(spark, rows), START).collect()}
    assert len(got) == 9 and got["old", 8] == (0, 0)  # no row for what nobody could know of
    for i in range(3):
        assert got["A", 7 + i][0] == pytest.approx(300 * (22 + i), rel=0.001)
        assert got[None, 7 + i][0] == pytest.approx(100 * (22 + i), rel=0.001)


def test_few_months_or_none(spark):
    one = forecast.forecast(monthly(spark, [("A", 2022, 6, 50.0), ("A", 2022, 8, 9.0)]), START).orderBy("month").collect()
    assert [(r.forecast, float(r.revenue)) for r in one] == [(50, 0), (50, 9), (50, 0)]
    assert [r.forecast for r in forecast.forecast(monthly(spark, [("A", 2020, 6, 50.0)]), START).collect()] == [0, 0, 0]
    assert forecast.forecast(monthly(spark, []), START).count() == 0


def test_forecast_beats_last_month_and_ignores_later_sales(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = jobs.sales_forecast_job(spark, data, out_dir=str(tmp_path / "a")).collect()
    error = spark.read.parquet(str(tmp_path / "a" / "errors")).first()
    assert error.forecast_error == pytest.approx(sum(abs(r.forecast - float(r.revenue)) for r in rows), abs=0.01)
    assert error.forecast_error <= 0.95 * error.last_month_error
    assert {r.month.month for r in spark.read.parquet(str(tmp_path / "a" / "next_forecast")).collect()} == {10, 11, 12}
    known = spark.read.parquet(str(tmp_path / "a" / "monthly_revenue")).where(F.col("month") < START)
    assert {(r.category, r.month, r.forecast) for r in forecast.forecast(known, START).collect()} == {(r.category, r.month, r.forecast) for r in rows}


def test_similar_films_equal_a_comparison_of_all(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exp = duck_rows(duck(data), jobs.SIMILAR_FILMS_SQL)
    assert diff(*spark_rows(jobs.similar_films(spark, data)), *exp) is None


def test_similar_films_on_odd_texts(spark):
    texts = [(1, "Red Fox", None), (2, "RED fox!", ""), (3, None, None), (4, "the", "the"), (5, "fox", "the den"), (6, "lonely", None), (7, "the", None)]
    vectors = similarity.word_vectors(spark.createDataFrame(texts, "film_id long, title string, description string")).cache()
    found = similarity.most_similar(similarity.likely_pairs(vectors), vectors, 2)
    rows = similarity.most_similar(similarity.possible_pairs(vectors, found, 2), vectors, 2).collect()
    best = {(r.film_id, r.place): (r.similar_film_id, r.similarity) for r in rows}
    assert best[1, 1] == (2, 1) and best[2, 1] == (1, 1) and best[4, 1] == (7, 1)
    fox, the, den, red = (math.log(7 / n) for n in (3, 3, 1, 2))
    assert best[1, 2] == (5, round(fox * fox / math.hypot(fox, red) / math.sqrt(fox**2 + the**2 + den**2), 6))
    assert not {3, 6} & {r.film_id for r in rows}
