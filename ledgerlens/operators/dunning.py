"""What rental customers owe and since when.

Payments settle a customer's charges from the oldest on.  What is open of the
charges older than some day is therefore their sum less all payments, so the
parts by age need sums only and no ordered list of a customer's charges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import ntz_literal
from ledgerlens.operators.ledger import rental_charges

MONEY = "decimal(20,2)"


def customer_charges(rental: DataFrame, inventory: DataFrame, film: DataFrame, payment: DataFrame, as_of: str) -> DataFrame:
    """``customer_id``, ``charged_at`` and ``amount`` of every charge up to ``as_of``:
    a rental's fee with its late charge, and money paid back to the customer."""
    fees = rental_charges(rental, inventory, film, as_of).select(
        "customer_id", F.col("rental_date").alias("charged_at"),
        (F.coalesce("rental_rate", F.lit(0)) + F.coalesce("late_days", F.lit(0))).cast(MONEY).alias("amount"),
    )
    returned = payment.where((F.col("amount") < 0) & (F.col("payment_date") <= ntz_literal(as_of))).select(
        "customer_id", F.col("payment_date").alias("charged_at"), (-F.col("amount")).cast(MONEY).alias("amount")
    )
    return fees.unionByName(returned)


def overdue_balances(renter: DataFrame, charges: DataFrame, payment: DataFrame, as_of: str) -> DataFrame:
    """One row per renter who owes money at ``as_of``: the balance, its parts by
    age of the charge in calendar days, and the time of the oldest charge that is
    not fully settled.  ``charges`` come from ``customer_charges``."""
    paid = (
        payment.where((F.col("amount") > 0) & (F.col("payment_date") <= ntz_literal(as_of)))
        .groupBy("customer_id").agg(F.sum("amount").cast(MONEY).alias("paid"))
    )
    age = F.datediff(F.to_date(ntz_literal(as_of)), F.col("day"))
    # At most one row per customer and day from here on, however many rentals there are.
    daily = charges.groupBy("customer_id", F.to_date("charged_at").alias("day")).agg(F.sum("amount").cast(MONEY).alias("amount"))
    until = F.sum("amount").over(Window.partitionBy("customer_id").orderBy("day")).cast(MONEY)
    running = (
        daily.withColumn("until", until).join(paid, "customer_id", "left")
        .withColumn("paid", F.coalesce("paid", F.lit(0).cast(MONEY)))
    )

    def unsettled(older_than: int) -> Column:
        """What is open of the charges older than so many days."""
        owed = F.coalesce(F.sum(F.when(age > older_than, F.col("amount"))), F.lit(0))
        return F.greatest(owed - F.max("paid"), F.lit(0)).cast(MONEY)

    sums = running.groupBy("customer_id").agg(
        unsettled(-1).alias("balance"), *(unsettled(days).alias(f"over_{days}") for days in (30, 60, 90)),
        F.min(F.when(F.col("until") > F.col("paid"), F.struct("day", (F.col("paid") - F.col("until") + F.col("amount")).alias("settled")))).alias("open"),
    ).where("balance > 0")
    # On the first day with an open charge, the payments left for that day decide which one it is.
    by_time = (
        charges.join(sums.select(F.col("customer_id"), "open"), "customer_id").where(F.to_date("charged_at") == F.col("open.day"))
        .groupBy("customer_id", "charged_at").agg(F.sum("amount").alias("amount"), F.max("open.settled").alias("settled"))
    )
    so_far = F.sum("amount").over(Window.partitionBy("customer_id").orderBy("charged_at"))
    oldest = by_time.withColumn("so_far", so_far).where("so_far > settled").groupBy("customer_id").agg(F.min("charged_at").alias("oldest_unpaid"))
    return (
        sums.join(renter.select("customer_id"), "customer_id", "left_semi").join(oldest, "customer_id")
        .select(
            "customer_id", "balance",
            (F.col("balance") - F.col("over_30")).cast(MONEY).alias("days_0_30"),
            (F.col("over_30") - F.col("over_60")).cast(MONEY).alias("days_31_60"),
            (F.col("over_60") - F.col("over_90")).cast(MONEY).alias("days_61_90"),
            F.col("over_90").alias("days_over_90"), "oldest_unpaid",
        )
    )
