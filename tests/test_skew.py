"""Reports stay exact when one key holds a third of the rows."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from ledgerlens.plans import rental, shop
from ledgerlens.sources.schemas import (
    FILM, INVENTORY, RENTAL, RENTER, SHOP_ORDER_ITEMS, SHOP_ORDERS,
)
from tests.frames import diff, duck, duck_rows, spark_rows

N_ORDERS = 3000


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    # Made-up shop data: user 1 places a third of all orders, and order 1
    # carries a third of all items.
    out = str(tmp_path_factory.mktemp("skewed"))
    statuses = ["Complete", "Shipped", "Cancelled", "Returned", "Processing", None]
    orders = []
    for i in range(1, N_ORDERS + 1):
        user = 1 if i % 3 == 0 or i == 1 else 2 + i % 400
        created = dt.datetime(2019, 1, 1) + dt.timedelta(hours=7 * i)
        orders.append((i, user, statuses[i % 6], "F", created, None, None, None, 1))
    items = []
    item_id = 1
    for i in range(1, N_ORDERS + 1):
        for _ in range(2):
            items.append((item_id, i, orders[i - 1][1], 10 + item_id % 7, None, "Complete",
                          orders[i - 1][4], None, None, None, D(item_id % 50) + D("0.99")))
            item_id += 1
    for _ in range(len(items) // 2):
        items.append((item_id, 1, 1, 10 + item_id % 7, None, "Complete", orders[0][4], None, None, None, D("5.05")))
        item_id += 1
    spark.createDataFrame(orders, SHOP_ORDERS).write.parquet(os.path.join(out, "shop_orders.parquet"))
    spark.createDataFrame(items, SHOP_ORDER_ITEMS).write.parquet(os.path.join(out, "shop_order_items.parquet"))
    return out


@pytest.mark.parametrize("name", ["monthly_sales", "sales_overview", "cohort_retention", "returning_buyers"])
def test_hot_user_and_hot_order(spark, skewed_dir, name):
    got_cols, got = spark_rows(getattr(shop, name)(spark, skewed_dir))
    exp_cols, exp = duck_rows(duck(skewed_dir), getattr(shop, name.upper() + "_SQL"))
    assert diff(got_cols, got, exp_cols, exp) is None


def test_skewed_data_is_not_empty(spark, skewed_dir):
    assert shop.monthly_sales(spark, skewed_dir).count() > 10
    assert shop.returning_buyers(spark, skewed_dir).where("returning_buyers > 0").count() > 10


@pytest.fixture(scope="module")
def skewed_rental_dir(spark, tmp_path_factory):
    # Made-up rental chain: customer 1 makes a third of all rentals, copy 1
    # (of film 1) is rented in a third of them, and half the films are in
    # one category.
    out = str(tmp_path_factory.mktemp("skewed_rental"))
    cats = ["Drama", "Comedy", "Action", "Horror"]
    films = [
        (f, f"FILM {f:03d}", "d", 2006, 1, None, 3, D("2.99"), 90, D("19.99"), "PG", None,
         1 if f % 2 else 2 + f % 3, cats[0] if f % 2 else cats[1 + f % 3], None)
        for f in range(1, 121)
    ]
    inventory = [(i, 1 + (i - 1) % 120, 1 + i % 2, None) for i in range(1, 481)]
    renters = [(c, 1 + c % 2, f"FIRST{c}", f"LAST{c}", f"c{c}@example.com", True, None, None) for c in range(1, 61)]
    rentals = []
    start = dt.datetime(2023, 1, 1)
    for r in range(1, 3001):
        customer = 1 if r % 3 == 0 else 2 + r % 59
        copy = 1 if r % 3 == 1 else 2 + (r * 7) % 479
        rentals.append((r, start + dt.timedelta(minutes=37 * r), copy, customer, None, 1, None))
    for name, rows, schema in [("film", films, FILM), ("inventory", inventory, INVENTORY),
                               ("renter", renters, RENTER), ("rental", rentals, RENTAL)]:
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.mark.parametrize(
    "name",
    ["customer_category_rank", "first_category_insights", "film_popularity", "film_recommendations", "campaign_rows"],
)
def test_hot_customer_and_hot_copy(spark, skewed_rental_dir, name):
    got_cols, got = spark_rows(getattr(rental, name)(spark, skewed_rental_dir))
    exp_cols, exp = duck_rows(duck(skewed_rental_dir), getattr(rental, name.upper() + "_SQL"))
    assert got, name
    assert diff(got_cols, got, exp_cols, exp) is None
