"""Published worked examples of the analyses, rebuilt as tiny inputs."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerlens.operators import growth, recommend


def test_growth_of_accessories(spark):
    # Monthly completed orders and whole-unit revenue of one category.
    monthly = spark.createDataFrame(
        [
            (dt.date(2019, 2, 1), "Accessories", 4, D(117)),
            (dt.date(2019, 3, 1), "Accessories", 3, D(195)),
            (dt.date(2019, 4, 1), "Accessories", 3, D(144)),
            (dt.date(2019, 5, 1), "Accessories", 5, D(111)),
            (dt.date(2019, 6, 1), "Accessories", 8, D(364)),
        ],
        "month date, category string, completed_order bigint, revenue decimal(22,0)",
    )
    rows = growth.category_growth(monthly).orderBy("month").collect()
    got = [(r.completed_order_growth_percentage, r.revenue_growth_percentage) for r in rows]
    assert got == [(None, None), (-25.0, 66.67), (0.0, -26.15), (66.67, -22.92), (60.0, 227.93)]


def _ranked(spark, rows):
    counts = spark.createDataFrame(rows, "customer_id bigint, name string, rental_count bigint")
    return recommend.customer_category_rank(
        counts.select("customer_id", "name", F.explode(F.sequence(F.lit(1), F.col("rental_count").cast("int"))).alias("_"))
        .drop("_")
    )


def test_first_category_insight_of_customer_one(spark):
    # 16 rentals over 7 categories, 6 of them Classic: mean 2.2857, ratio 2.6.
    rows = [(1, "Classic", 6), (1, "Comedy", 5), (1, "Action", 1), (1, "Drama", 1),
            (1, "Games", 1), (1, "Music", 1), (1, "Travel", 1)]
    first = recommend.first_category_insights(_ranked(spark, rows)).collect()
    assert len(first) == 1
    r = first[0]
    assert (r.name, r.rental_count, r.avg_rental_count, r.average_comparison) == ("Classic", 6, 2.2857, 2.6)
    assert r.percentile == 0


def test_second_category_share_rounds_half_up(spark):
    # 5 of 32 rentals is 15.625 %, shown as 15.63; 4 of 27 as 14.81; 3 of 26 as 11.54.
    rows = [(1, "Classic", 6), (1, "Comedy", 5)] + [(1, f"X{i}", 4) for i in range(5)] + [(1, "X5", 1)]
    rows += [(2, "Sports", 5), (2, "Classic", 4)] + [(2, f"X{i}", 3) for i in range(6)]
    rows += [(3, "Action", 5), (3, "Animation", 3)] + [(3, f"X{i}", 3) for i in range(6)]
    ranked = _ranked(spark, rows)
    got = {r.customer_id: (r.name, r.entire_view_percentage) for r in recommend.second_category_insights(ranked).collect()}
    assert got[1] == ("Comedy", 15.63)
    assert got[2] == ("Classic", 14.81)
    assert got[3] == ("Animation", 11.54)


def test_recommendations_break_equal_counts_by_title(spark):
    top = spark.createDataFrame([(1, "Classics", 4, 1)], "customer_id bigint, name string, rental_count bigint, category_rank int")
    popularity = spark.createDataFrame(
        [(891, "TIMBERLAND SKY", "Classics", 31), (951, "VOYAGE LEGALLY", "Classics", 28),
         (358, "GILMORE BOILED", "Classics", 28), (10, "WATCHED ALREADY", "Classics", 40),
         (11, "LESS POPULAR", "Classics", 5)],
        "film_id bigint, title string, name string, total_rental_count bigint",
    )
    watched = spark.createDataFrame([(1, 10)], "customer_id bigint, film_id bigint")
    recs = recommend.film_recommendations(top, popularity, watched, k=3).orderBy("recommendation_rank").collect()
    assert [(r.title, r.recommendation_rank) for r in recs] == [
        ("TIMBERLAND SKY", 1), ("GILMORE BOILED", 2), ("VOYAGE LEGALLY", 3)
    ]
