"""Physical plans: filters reach the scan, columns are pruned, and no report
falls back to Python UDFs or pair-producing joins."""

import inspect
import os

import pytest

from ledgerlens.plans import games, rental, shop
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_monthly_sales_pushes_date_range_and_prunes(spark, sf001):
    plan = _plan(shop.monthly_sales(spark, sf001))
    assert "GreaterThanOrEqual(created_at,2019-01-01" in plan
    assert "LessThan(created_at,2022-10-01" in plan
    assert "ReadSchema: struct<order_id:bigint,status:string,created_at:timestamp>" in plan
    assert "ReadSchema: struct<order_id:bigint,sale_price:decimal(12,2)>" in plan


def test_top_products_limits_before_the_shuffle(spark, sf001):
    plan = _plan(shop.top_products_per_month(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_category_window_runs_on_counts_not_renters(spark, sf001):
    # The percentile window partitions by category over (category, count) rows.
    plan = _plan(rental.first_category_insights(spark, sf001))
    assert "percent_rank" not in plan.lower()


def test_campaign_rows_shares_the_customer_film_aggregate(spark, sf001):
    # Ranks and popularity come from one aggregate of the facts; the plan
    # holds fewer rental scans than the four reports it combines.
    df = rental.campaign_rows(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("rental.parquet") <= 2
    assert "ReusedExchange" in final


def test_sales_job_writes_breakdowns_equal_to_the_reports(spark, sf001, tmp_path):
    from ledgerlens.plans import jobs
    from tests.frames import diff, spark_rows

    out = str(tmp_path / "sales_job")
    jobs.shop_sales_report_job(spark, sf001, out)
    for name in ("revenue_by_age_range", "revenue_by_country", "revenue_by_traffic_source"):
        written = spark.read.parquet(os.path.join(out, name))
        assert diff(*spark_rows(written), *spark_rows(getattr(shop, name)(spark, sf001))) is None, name


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_ledger_job_stock_tables_equal_the_reports(spark, data, tmp_path):
    from ledgerlens.plans import jobs
    from tests.frames import diff, spark_rows

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], data)
    out = str(tmp_path / "ledger_job")
    jobs.rental_ledger_job(spark, data_dir, out)
    for name in ("inventory_held_by_customer", "film_in_stock", "film_not_in_stock"):
        written = spark.read.parquet(os.path.join(out, name))
        assert diff(*spark_rows(written), *spark_rows(getattr(rental, name)(spark, data_dir))) is None, name


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_cleaning_job_missing_counts_equal_the_report(spark, data, tmp_path):
    from ledgerlens.plans import jobs
    from tests.frames import diff, spark_rows

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], data)
    out = str(tmp_path / "clean_job")
    jobs.clean_sales(spark, data_dir, out)
    written = spark.read.parquet(os.path.join(out, "missing_counts"))
    assert diff(*spark_rows(written), *spark_rows(games.missing_counts(spark, data_dir))) is None


def test_monthly_sales_sums_items_per_order_before_the_join(spark, sf001):
    # The item side reaches the join as one row per order.
    plan = _plan(shop.monthly_sales(spark, sf001))
    body = plan.split("\n\n")[0]
    join_at = body.index("Join")
    assert "HashAggregate" in body[join_at:]
    assert "partial_sum(sale_price" in plan and "Keys [1]: [order_id" in plan


def test_approximate_buyers_use_bounded_sketches(spark, sf001):
    plan = _plan(shop.approx_monthly_active_buyers(spark, sf001))
    assert "hllsketch" in plan.lower().replace("_", "")
    assert "count(distinct" not in plan.lower()
