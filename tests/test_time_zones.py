"""Reports do not depend on the session time zone."""

import os

import pytest

from ledgerlens.plans import rental, shop
from tests.frames import diff, spark_rows

REPORTS = [
    shop.monthly_sales, shop.cohort_activity, shop.cart_abandonment_by_period, shop.product_profit,
    rental.customer_balance, rental.rewards_report,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_same_result_in_another_session_zone(spark, sf001, report):
    base = spark_rows(report(spark, sf001))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = spark_rows(report(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert diff(*other, *base) is None
