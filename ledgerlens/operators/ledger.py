"""Rental ledger and stock: rewards, balances and the shelf status of copies.

Questions that a rental database answers one id at a time (is this copy in
stock, who holds it, what does this customer owe) are answered here for all
ids at once with joins and grouped aggregates; callers filter the result.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import local_day_range, ntz_literal, previous_month_bounds
from ledgerlens.functions.numeric import percent, rounded_ratio

RENTER_COLUMNS = (
    "customer_id", "store_id", "first_name", "last_name", "email", "active", "create_date", "last_update",
)


def rewards_report(
    payment: DataFrame,
    renter: DataFrame,
    min_monthly_purchases: int = 1,
    min_dollar_amount_purchased: float = 5.00,
    as_of: str | dt.date | None = None,
) -> DataFrame:
    """Customers who, in the calendar month before ``as_of`` (default today), made more than
    ``min_monthly_purchases`` payments totalling more than
    ``min_dollar_amount_purchased`` (both strict).  Rows carry the renter
    columns and ``count_rewardees``, the number of rows returned.

    The count is a scalar subquery, so building the report starts no job and its
    rows are never gathered into one task.
    """
    if min_monthly_purchases <= 0:
        raise ValueError("min_monthly_purchases must be greater than 0")
    if min_dollar_amount_purchased <= 0:
        raise ValueError("min_dollar_amount_purchased must be greater than 0")
    first, last = previous_month_bounds(as_of or dt.date.today())
    qualified = (
        payment.where(local_day_range(F.col("payment_date"), first, last))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount"))
        .where(
            (F.col("_n") > min_monthly_purchases)
            & (F.col("_amount") > F.lit(Decimal(str(min_dollar_amount_purchased))))
        )
        .select("customer_id")
    )
    rewardees = renter.select(*RENTER_COLUMNS).join(qualified, "customer_id", "left_semi")
    return rewardees.withColumn("count_rewardees", rewardees.select(F.count(F.lit(1))).scalar())


def rental_charges(rental: DataFrame, inventory: DataFrame, film: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """``customer_id``, ``rental_date``, ``rental_rate`` and ``late_days`` (days
    returned past the allowed ones) of every rental made up to ``as_of``."""
    terms = inventory.select("inventory_id", "film_id").join(
        film.select("film_id", "rental_rate", "rental_duration"), "film_id"
    )
    days = F.datediff(F.to_date("return_date"), F.to_date("rental_date"))
    late_days = F.when(F.col("return_date").isNull(), F.lit(0)).otherwise(
        F.greatest(days - F.col("rental_duration"), F.lit(0))
    )
    return (
        rental.where(F.col("rental_date") <= ntz_literal(as_of))
        .select("customer_id", "inventory_id", "rental_date", "return_date")
        .join(terms, "inventory_id")
        .select("customer_id", "rental_date", "rental_rate", late_days.alias("late_days"))
    )


def customer_balance(
    renter: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    payment: DataFrame,
    as_of: str | dt.datetime | None = None,
) -> DataFrame:
    """What each customer owes at ``as_of`` (default now): the rental rate of every rental
    made up to then, plus one unit per day returned past the allowed days,
    minus payments made up to then.  An unreturned rental adds no late fee;
    a return after ``as_of`` counts in full.  Missing parts are 0."""
    as_of = as_of or dt.datetime.now().replace(microsecond=0)
    cutoff = ntz_literal(as_of)
    charges = (
        rental_charges(rental, inventory, film, as_of)
        .groupBy("customer_id")
        .agg(F.sum("rental_rate").alias("_fees"), F.sum("late_days").alias("_late"))
    )
    paid = (
        payment.where(F.col("payment_date") <= cutoff)
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("_paid"))
    )
    zero = F.lit(0).cast("decimal(20,2)")
    balance = (
        F.coalesce(F.col("_fees"), zero)
        + F.coalesce(F.col("_late"), F.lit(0)).cast("decimal(20,2)")
        - F.coalesce(F.col("_paid"), zero)
    )
    return (
        renter.select("customer_id")
        .join(charges, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select("customer_id", balance.cast("decimal(20,2)").alias("balance"))
    )


def open_rentals(rental: DataFrame) -> DataFrame:
    """Rentals not yet returned."""
    return rental.where(F.col("return_date").isNull())


def _copies_out(rental: DataFrame) -> DataFrame:
    return open_rentals(rental).select("inventory_id").distinct()


def _with_film_count(copies: DataFrame) -> DataFrame:
    counts = copies.groupBy("film_id", "store_id").agg(F.count(F.lit(1)).alias("film_count"))
    return copies.join(counts, ["film_id", "store_id"]).select(
        "film_id", "store_id", "inventory_id", "film_count"
    )


def film_in_stock(inventory: DataFrame, rental: DataFrame, film_id=None, store_id=None) -> DataFrame:
    """Copies on the shelf (no open rental), with their count per film and
    store; optionally for one film and store."""
    copies = inventory.select("inventory_id", "film_id", "store_id")
    if film_id is not None:
        copies = copies.where(F.col("film_id") == F.lit(film_id))
    if store_id is not None:
        copies = copies.where(F.col("store_id") == F.lit(store_id))
    return _with_film_count(copies.join(_copies_out(rental), "inventory_id", "left_anti"))


def film_not_in_stock(inventory: DataFrame, rental: DataFrame, film_id=None, store_id=None) -> DataFrame:
    """Copies currently out (an open rental), with their count per film and store."""
    copies = inventory.select("inventory_id", "film_id", "store_id")
    if film_id is not None:
        copies = copies.where(F.col("film_id") == F.lit(film_id))
    if store_id is not None:
        copies = copies.where(F.col("store_id") == F.lit(store_id))
    return _with_film_count(copies.join(_copies_out(rental), "inventory_id", "left_semi"))


def inventory_held_by_customer(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Who holds each copy: the customer of its latest open rental (by
    rental date, then rental id), with the number of open rentals; NULL
    customer and 0 when the copy is on the shelf."""
    holders = (
        open_rentals(rental)
        .groupBy("inventory_id")
        .agg(
            F.count(F.lit(1)).alias("open_rentals"),
            F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id"),
        )
    )
    return inventory.select("inventory_id").join(holders, "inventory_id", "left").select(
        "inventory_id", "customer_id", F.coalesce(F.col("open_rentals"), F.lit(0)).cast("long").alias("open_rentals")
    )


def inventory_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """True when a copy was never rented or every rental of it is returned."""
    out = _copies_out(rental).withColumn("_out", F.lit(True))
    return inventory.select("inventory_id").join(out, "inventory_id", "left").select(
        "inventory_id", F.col("_out").isNull().alias("in_stock")
    )


def copies_held(held: DataFrame) -> DataFrame:
    """Number of copies each customer currently holds (from
    ``inventory_held_by_customer``)."""
    return (
        held.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("copies_held"))
    )


def late_returns_by_category(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per film category: returned rentals, those returned after the allowed
    days, their percent of returns (2 places) and the mean days overdue of
    the late ones (2 places).  Open rentals are not counted."""
    terms = inventory.select("inventory_id", "film_id").join(
        film.where(F.col("category_name").isNotNull()).select(
            "film_id", F.col("category_name").alias("category"), "rental_duration"
        ),
        "film_id",
    )
    overdue = F.datediff(F.to_date("return_date"), F.to_date("rental_date")) - F.col("rental_duration")
    returned = (
        rental.where(F.col("return_date").isNotNull())
        .select("inventory_id", "rental_date", "return_date")
        .join(terms, "inventory_id")
        .select("category", overdue.alias("_overdue"))
    )
    return (
        returned.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("returned"),
            F.count_if(F.col("_overdue") > 0).alias("late"),
            F.sum(F.when(F.col("_overdue") > 0, F.col("_overdue"))).alias("_days"),
        )
        .select(
            "category",
            "returned",
            "late",
            percent(F.col("late"), F.col("returned"), 2).alias("late_percentage"),
            rounded_ratio(F.col("_days"), F.col("late"), 2).alias("avg_days_overdue"),
        )
    )
