"""Overdue balances and restated revenue on small tables with known answers."""

import datetime as dt
import os
from decimal import Decimal

from ledgerlens.operators import dunning, restatement
from ledgerlens.plans import jobs, rental

AS_OF = "2023-12-31 00:00:00"


def at(text):
    return dt.datetime.fromisoformat(text)


def test_payments_settle_the_oldest_charges_first(spark):
    charges = spark.createDataFrame(
        [(1, at("2023-01-05 10:00:00"), Decimal(5)), (1, at("2023-11-20 09:00:00"), Decimal(4)), (1, at("2023-11-20 12:00:00"), Decimal(3)),
         (1, at("2023-12-30 08:00:00"), Decimal(2)), (2, at("2023-12-01 00:00:00"), Decimal(1)), (9, at("2023-12-01 00:00:00"), Decimal(1))],
        "customer_id long, charged_at timestamp_ntz, amount decimal(20,2)",
    )
    payment = spark.createDataFrame(
        [(1, Decimal(10), at("2023-01-01 00:00:00")), (2, Decimal(1), at("2023-12-31 00:00:00")), (1, Decimal(50), at("2024-01-01 00:00:00"))],
        "customer_id long, amount decimal(5,2), payment_date timestamp_ntz",
    )
    renter = spark.createDataFrame([(1,), (2,), (3,)], "customer_id long")
    got = dunning.overdue_balances(renter, charges, payment, AS_OF).collect()
    # 10 of 14 are paid: the first two charges and a third of the next one, made at noon.
    assert [tuple(r) for r in got] == [(1, Decimal(4), Decimal(2), Decimal(2), Decimal(0), Decimal(0), at("2023-11-20 12:00:00"))]


def test_balances_equal_those_of_all_customers(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    overdue = {r.customer_id: r for r in jobs.overdue_balances_job(spark, data_dir).collect()}
    balances = {r.customer_id: r.balance for r in rental.customer_balance(spark, data_dir).collect() if r.balance > 0}
    assert {i: r.balance for i, r in overdue.items()} == balances
    assert all(r.balance == r.days_0_30 + r.days_31_60 + r.days_61_90 + r.days_over_90 for r in overdue.values())


def test_an_order_that_comes_back_counts_again(spark):
    revenue = spark.createDataFrame(
        [(1, dt.date(2022, 6, 1), Decimal(10)), (2, dt.date(2022, 6, 1), Decimal(5))], "order_id long, order_month date, revenue decimal(12,2)"
    )
    utc = dt.timezone.utc
    changes = spark.createDataFrame(
        [(1, dt.datetime(2022, 7, 31, 23, 59, tzinfo=utc), "order", 1, "Cancelled"), (2, dt.datetime(2022, 8, 1, tzinfo=utc), "order", 1, "Shipped"),
         (4, dt.datetime(2022, 8, 9, tzinfo=utc), "order", 2, "Returned"), (3, dt.datetime(2022, 8, 9, tzinfo=utc), "order", 2, "Complete"),
         (5, dt.datetime(2022, 8, 10, tzinfo=utc), "order", 2, None), (6, dt.datetime(2022, 10, 1, tzinfo=utc), "order", 1, "Cancelled")],
        "change_id long, changed_at timestamp, subject string, order_id long, status string",
    )
    flips = restatement.order_flips(revenue, changes, "2022-09-30")
    got = sorted(tuple(r) for r in restatement.restated_revenue(revenue, flips, "2022-09-30").collect())
    assert got == [
        ("2022-06", "2022-06", Decimal(15), 2), ("2022-06", "2022-07", Decimal(5), 1),
        ("2022-06", "2022-08", Decimal(10), 1), ("2022-06", "2022-09", Decimal(10), 1),
    ]
