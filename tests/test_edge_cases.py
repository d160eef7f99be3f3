"""Small hand-built inputs for the rules that are easy to get wrong."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import percent, rounded_ratio
from ledgerlens.functions.ranking import number_in_order
from ledgerlens.operators import  changes, cleaning, cohorts, ledger, recommend, sales

UTC = dt.timezone.utc
ORDERS = ("order_id bigint, user_id bigint, status string, gender string, created_at timestamp, "
          "returned_at timestamp, shipped_at timestamp, delivered_at timestamp, num_of_item int")
ITEMS = ("id bigint, order_id bigint, user_id bigint, product_id bigint, inventory_item_id bigint, "
         "status string, created_at timestamp, shipped_at timestamp, delivered_at timestamp, "
         "returned_at timestamp, sale_price decimal(12,2)")


def _order(order_id, status, ts):
    return (order_id, 1, status, "F", ts, None, None, None, 1)


def _item(item_id, order_id, price, status="Complete", product_id=1, ts=None):
    ts = ts or dt.datetime(2020, 1, 5, tzinfo=UTC)
    return (item_id, order_id, 1, product_id, item_id, status, ts, None, None, None, price)


def test_rounded_ratio_is_exact_half_up(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (5, 32), (1, 0), (None, 3)], "n bigint, d bigint")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.01, -1.01, 0.16, None, None]
    got = [r[0] for r in df.select(percent(F.col("n"), F.col("d"), 2)).collect()]
    assert got[2] == 15.63


def test_monthly_sales_counts_items_and_whole_last_day(spark):
    orders = spark.createDataFrame(
        [
            _order(1, "Complete", dt.datetime(2022, 9, 30, 23, 59, 59, tzinfo=UTC)),
            _order(2, "Shipped", dt.datetime(2022, 10, 1, 0, 0, 0, tzinfo=UTC)),
            _order(3, "Cancelled", dt.datetime(2022, 9, 1, tzinfo=UTC)),
            _order(4, None, dt.datetime(2022, 9, 1, tzinfo=UTC)),
            _order(5, "Processing", dt.datetime(2022, 9, 2, tzinfo=UTC)),
        ],
        ORDERS,
    )
    items = spark.createDataFrame(
        [_item(1, 1, D("10.00")), _item(2, 1, D("20.01"), status="Cancelled"), _item(3, 2, D("5.00")),
         _item(4, 3, D("7.00")), _item(5, 4, D("8.00")), _item(6, 99, D("9.00"))],
        ITEMS,
    )
    rows = sales.monthly_sales(orders, items).collect()
    assert len(rows) == 1
    r = rows[0]
    # Two items of order 1 (item status ignored); order 5 has no items.
    assert (r.order_month, r.revenue, r.average_sales, r.order_count) == ("2022-09", D("30.01"), 15.01, 1)


def test_cart_abandonment_without_carts_is_null_and_can_be_negative(spark):
    schema = "created_at timestamp, event_type string"
    t = dt.datetime(2021, 1, 1, tzinfo=UTC)
    none = spark.createDataFrame([(t, "home")], schema)
    assert sales.cart_abandonment(none).first()[0] is None
    more_purchases = spark.createDataFrame([(t, "cart"), (t, "purchase"), (t, "purchase")], schema)
    assert sales.cart_abandonment(more_purchases).first()[0] == -100.0


def test_unknown_product_keeps_sales_and_ranks_last(spark):
    items = spark.createDataFrame(
        [_item(i, i, D("10.00"), product_id=1) for i in range(1, 4)] + [_item(9, 9, D("99.00"), product_id=404)],
        ITEMS,
    )
    products = spark.createDataFrame(
        [(1, D("4.00"), "Tops", "shirt", "b", D("10.00"), "Women", "s", 1)],
        "id bigint, cost decimal(12,2), category string, name string, brand string, "
        "retail_price decimal(12,2), department string, sku string, distribution_center_id int",
    )
    profit = sales.product_profit(items, products)
    top = {r.product_id: r for r in sales.top_products_per_month(profit).collect()}
    assert top[1].sum_cost == D("12.00") and top[1].profit == D("18.00") and top[1].profit_rank_per_month == 1
    assert top[404].profit is None and top[404].sum_sales == D("99.00") and top[404].profit_rank_per_month == 2


def test_age_bands(spark):
    ages = spark.createDataFrame([(a,) for a in (11, 12, 17, 18, 59, 60, None)], "age int")
    got = [r[0] for r in ages.select(sales.age_band(F.col("age"))).collect()]
    assert got == ["60+", "12-18", "12-18", "18-24", "53-59", "60+", "60+"]


def test_cohort_ignores_orders_before_the_range(spark):
    orders = spark.createDataFrame(
        [
            _order(1, "Complete", dt.datetime(2018, 12, 31, tzinfo=UTC)),
            _order(2, "Cancelled", dt.datetime(2019, 1, 31, 23, 0, tzinfo=UTC)),
            _order(3, "Complete", dt.datetime(2019, 2, 1, tzinfo=UTC)),
        ],
        ORDERS,
    )
    rows = {r.order_id: r for r in cohorts.cohort_activity(orders).collect()}
    assert set(rows) == {2, 3}
    assert rows[3].cohort == dt.date(2019, 1, 1) and rows[3].month_since_first_order == 1
    retention = cohorts.cohort_retention(cohorts.cohort_activity(orders)).orderBy("month_since_first_order").collect()
    assert [r.cohort_users_percentage for r in retention] == [1.0, 1.0]


def test_category_rank_ties_by_name_and_lone_renter_percentile(spark):
    facts = spark.createDataFrame(
        [(1, "Drama"), (1, "Action"), (2, "Horror")], "customer_id bigint, name string"
    )
    ranked = {(r.customer_id, r.name): r.category_rank for r in recommend.customer_category_rank(facts).collect()}
    assert ranked == {(1, "Action"): 1, (1, "Drama"): 2, (2, "Horror"): 1}
    pct = {r.customer_id: r.percentile for r in recommend.first_category_insights(recommend.customer_category_rank(facts)).collect()}
    assert pct == {1: 0, 2: 0}


def test_percentiles_match_percent_rank(spark):
    from pyspark.sql import Window

    rows = [(c, "Action", n) for c, n in enumerate([7, 7, 5, 3, 3, 3, 1, 9, 2, 2, 8], start=1)]
    ranked = spark.createDataFrame(rows, "customer_id bigint, name string, rental_count bigint")
    ours = ranked.join(recommend.category_percentiles(ranked), ["name", "rental_count"])
    w = Window.partitionBy("name").orderBy(F.col("rental_count").desc())
    plain = ranked.select("customer_id", F.ceil(F.lit(100.0) * F.percent_rank().over(w)).alias("p"))
    a = {r.customer_id: r.percentile for r in ours.collect()}
    b = {r.customer_id: r.p for r in plain.collect()}
    assert a == b


def test_rewards_thresholds_must_be_positive(spark):
    empty = spark.createDataFrame([], "customer_id bigint")
    with pytest.raises(ValueError):
        ledger.rewards_report(empty, empty, 0, 5.0, "2023-07-15")


def test_balance_counts_late_days_of_returns_after_as_of(spark):
    renter = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    rental = spark.createDataFrame(
        [
            (1, dt.datetime(2023, 12, 1), 10, 1, dt.datetime(2024, 1, 10)),  # 40 days out, 3 allowed
            (2, dt.datetime(2023, 12, 2), 10, 1, None),  # still out: no late fee
            (3, dt.datetime(2024, 1, 2), 10, 1, None),  # after as_of: ignored
        ],
        "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, return_date timestamp_ntz",
    )
    inventory = spark.createDataFrame([(10, 100)], "inventory_id bigint, film_id bigint")
    film = spark.createDataFrame([(100, D("2.99"), 3)], "film_id bigint, rental_rate decimal(4,2), rental_duration int")
    payment = spark.createDataFrame(
        [(1, D("1.00"), dt.datetime(2023, 12, 1)), (1, D("5.00"), dt.datetime(2024, 1, 1))],
        "customer_id bigint, amount decimal(5,2), payment_date timestamp_ntz",
    )
    got = {r.customer_id: r.balance for r in ledger.customer_balance(renter, rental, inventory, film, payment, "2023-12-31 00:00:00").collect()}
    assert got == {1: D("2.99") * 2 + 37 - D("1.00"), 2: D("0.00")}


def test_stock_splits_inventory_and_holder_is_latest(spark):
    inventory = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 8, 2)], "inventory_id bigint, film_id bigint, store_id bigint")
    rental = spark.createDataFrame(
        [
            (1, 1, 11, dt.datetime(2023, 1, 1), None),
            (2, 1, 12, dt.datetime(2023, 1, 1), None),
            (3, 2, 13, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 3)),
            (4, 99, 14, dt.datetime(2023, 1, 1), None),
        ],
        "rental_id bigint, inventory_id bigint, customer_id bigint, rental_date timestamp_ntz, return_date timestamp_ntz",
    )
    ins = {r.inventory_id: r.film_count for r in ledger.film_in_stock(inventory, rental).collect()}
    outs = {r.inventory_id: r.film_count for r in ledger.film_not_in_stock(inventory, rental).collect()}
    assert ins == {2: 1, 3: 1} and outs == {1: 1}
    held = {r.inventory_id: (r.customer_id, r.open_rentals) for r in ledger.inventory_held_by_customer(inventory, rental).collect()}
    assert held == {1: (12, 2), 2: (None, 0), 3: (None, 0)}
    flags = {r.inventory_id: r.in_stock for r in ledger.inventory_in_stock(inventory, rental).collect()}
    assert flags == {1: False, 2: True, 3: True}


def test_update_to_null_counts_only_when_null_safe(spark):
    target = spark.createDataFrame([(1, "A", "x")], "film_id bigint, title string, description string")
    updates = spark.createDataFrame(
        [(1, "A", "x", 1, "A", None)],
        "old_film_id bigint, old_title string, old_description string, new_film_id bigint, new_title string, new_description string",
    )
    assert changes.sync_updates(target, updates, "film_id").first().description is None
    assert changes.sync_updates(target, updates, "film_id", null_safe=False).first().description == "x"


def test_year_text_and_missing_tokens(spark):
    raw = spark.createDataFrame(
        [(1, "2006"), (2, "2006.0"), (3, "N/A"), (4, "abc"), (5, "2017"), (6, None)], "rank bigint, year string"
    )
    kept = cleaning.drop_missing(raw, ["year"])
    typed = cleaning.cast_columns(kept, {"year": "int"})
    assert {r["rank"]: r.year for r in typed.collect()} == {1: 2006, 2: 2006, 4: None, 5: 2017}
    counts = {r.value: r.row_count for r in cleaning.value_counts(typed, "year", [2017, 2020]).collect()}
    assert counts == {2017: 1, 2020: 0}
    assert sorted(r["rank"] for r in cleaning.exclude_values(typed, "year", [2017, 2020]).collect()) == [1, 2, 4]


def test_number_in_order_is_consecutive_across_partitions(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 3 + 11).alias("k")).repartition(5)
    out = number_in_order(df, "k", "n", start=101).collect()
    pairs = sorted((r.k, r.n) for r in out)
    assert [n for _, n in pairs] == list(range(101, 101 + 5000))


def test_category_return_rate_counts_unknown_products_under_null(spark):
    items = spark.createDataFrame(
        [_item(1, 1, D("1.00"), "Returned", 1), _item(2, 1, D("1.00"), "Complete", 1),
         _item(3, 2, D("1.00"), "Complete", 1), _item(4, 3, D("1.00"), "Returned", 7)],
        ITEMS,
    )
    products = spark.createDataFrame([(1, "Jeans")], "id bigint, category string")
    got = {r.category: (r.items, r.returned_items, r.return_percentage)
           for r in sales.category_return_rate(items, products).collect()}
    assert got == {"Jeans": (3, 1, 33.33), None: (1, 1, 100.0)}
