"""Customer preference insights and film recommendations for a rental chain.

The chain ranks each customer's favourite categories, describes how strongly
they prefer the top one, and suggests popular films of their top categories
that they have not yet rented.  The pieces are kept as separate operators so
a job can persist the shared ones (facts, ranks) and reuse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import percent, rounded_ratio

FACT_COLUMNS = (
    "rental_id", "rental_date", "return_date", "customer_id", "inventory_id", "film_id",
    "title", "release_year", "rental_duration", "rental_rate", "length",
    "replacement_cost", "rating", "category_id", "name",
)


def rental_facts(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """One row per rental with its copy's film attributes and category name.

    Rentals whose copy or film is unknown, and films without a category, drop.
    Inventory and film are dimensions: the planner broadcasts them when their
    measured size allows, otherwise it shuffles on the join keys.
    """
    films = film.where(F.col("category_id").isNotNull()).select(
        "film_id", "title", "release_year", "rental_duration", "rental_rate", "length",
        "replacement_cost", "rating", "category_id", F.col("category_name").alias("name"),
    )
    copies = inventory.select("inventory_id", "film_id")
    return (
        rental.select("rental_id", "rental_date", "return_date", "customer_id", "inventory_id")
        .join(copies, "inventory_id")
        .join(films, "film_id")
        .select(*FACT_COLUMNS)
    )


def customer_film_counts(facts: DataFrame) -> DataFrame:
    """Rentals per customer and film, with the film's title and category.

    Category ranks, film popularity and watched films are all sums or
    projections of this one aggregate, so a plan that needs several of them
    computes it once: the identical shuffles are reused instead of scanning
    and joining the rental facts again for each.  It is also far smaller
    than the facts, and a customer with a huge share of the rentals is
    spread over the films they rented.  Facts without film columns are
    counted per customer and category only.
    """
    keys = [c for c in ("customer_id", "film_id", "title", "name") if c in facts.columns]
    return facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("rentals"))


def customer_category_rank(facts: DataFrame) -> DataFrame:
    """Rentals per customer and category, numbered 1, 2, ... from the most
    rented; equal counts go by category name ascending (a missing name
    last), so ranks are unique."""
    return category_rank_from_counts(customer_film_counts(facts))


def category_rank_from_counts(film_counts: DataFrame) -> DataFrame:
    """``customer_category_rank`` from ``customer_film_counts``."""
    counts = film_counts.groupBy("customer_id", "name").agg(F.sum("rentals").alias("rental_count"))
    w = Window.partitionBy("customer_id").orderBy(F.col("rental_count").desc(), F.col("name").asc_nulls_last())
    return counts.withColumn("category_rank", F.row_number().over(w).cast("int"))


def top_categories(ranked: DataFrame, k: int = 2) -> DataFrame:
    """Each customer's ``k`` most rented categories."""
    return ranked.where(F.col("category_rank") <= k)


def _customer_totals(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy("customer_id").agg(
        F.sum("rental_count").alias("_total"), F.count(F.lit(1)).alias("_categories")
    )


def category_percentiles(ranked: DataFrame) -> DataFrame:
    """``ceil(100 * percent_rank)`` of each customer within a category, ordered
    by rental count descending, ties sharing a rank; 0 for a lone renter.

    A window over whole categories would put every renter of a category in
    one task.  Only the number of renters per (category, count) is needed,
    so the window runs on that small table and the result is joined back.
    """
    per_count = ranked.groupBy("name", "rental_count").agg(F.count(F.lit(1)).alias("_n"))
    by_count = Window.partitionBy("name").orderBy(F.col("rental_count").desc())
    ahead = F.coalesce(
        F.sum("_n").over(by_count.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    rows = F.sum("_n").over(Window.partitionBy("name"))
    p = F.when(rows > 1, ahead.cast("double") / (rows - 1).cast("double")).otherwise(F.lit(0.0))
    return per_count.select("name", "rental_count", F.ceil(F.lit(100.0) * p).cast("long").alias("percentile"))


def first_category_insights(ranked: DataFrame) -> DataFrame:
    """For each customer's top category: the count against the customer's own
    mean count per category, and the customer's percentile among that
    category's renters (both computed over all ranks before filtering)."""
    totals = _customer_totals(ranked)
    firsts = ranked.where(F.col("category_rank") == 1)
    standing = category_percentiles(ranked).select(
        F.col("name").alias("_name"), F.col("rental_count").alias("_count"), "percentile"
    )
    # A category without a name is a category like any other.
    same = F.col("name").eqNullSafe(F.col("_name")) & (F.col("rental_count") == F.col("_count"))
    return (
        firsts.join(totals, "customer_id")
        .join(standing, same)
        .select(
            "customer_id",
            "name",
            "rental_count",
            rounded_ratio(F.col("_total"), F.col("_categories"), 4).alias("avg_rental_count"),
            # count / (total / categories) = count * categories / total
            rounded_ratio(F.col("rental_count") * F.col("_categories"), F.col("_total"), 1).alias(
                "average_comparison"
            ),
            "percentile",
        )
    )


def second_category_insights(ranked: DataFrame) -> DataFrame:
    """For each customer's second category: its percent of all their rentals."""
    totals = _customer_totals(ranked).select("customer_id", F.col("_total").alias("total_rental_count"))
    return (
        ranked.where(F.col("category_rank") == 2)
        .join(totals, "customer_id")
        .select(
            "customer_id",
            "name",
            "rental_count",
            "total_rental_count",
            percent(F.col("rental_count"), F.col("total_rental_count"), 2).alias("entire_view_percentage"),
        )
    )


def film_popularity(facts: DataFrame) -> DataFrame:
    """Rental rows per film within its category.  Films never rented have no row."""
    return popularity_from_counts(customer_film_counts(facts))


def popularity_from_counts(film_counts: DataFrame) -> DataFrame:
    """``film_popularity`` from ``customer_film_counts``."""
    return film_counts.groupBy("film_id", "title", "name").agg(F.sum("rentals").alias("total_rental_count"))


def watched_films(facts: DataFrame) -> DataFrame:
    """Distinct (customer, film) pairs already rented."""
    return watched_from_counts(customer_film_counts(facts))


def watched_from_counts(film_counts: DataFrame) -> DataFrame:
    """``watched_films`` from ``customer_film_counts``."""
    return film_counts.where(F.col("rentals") > 0).select("customer_id", "film_id").distinct()


def film_recommendations(
    top: DataFrame, popularity: DataFrame, watched: DataFrame, k: int = 3
) -> DataFrame:
    """The ``k`` most popular films of each top category that the customer has
    not rented: dense ranks by rental count descending, then title, so equal
    count and title share a rank and more than ``k`` rows may return.

    Joining every customer to every film of a category would multiply the
    rows by the category size.  Instead films are dense-ranked once per
    category.  Each film the customer watched removes at most one rank, so
    only the first ``k + w`` ranks can matter, where ``w`` is bounded by the
    customer's rentals in that category and by the number of rank levels
    of the category.  Those ranks are generated per
    customer, equi-joined to the ranked films, the watched films removed,
    and the survivors ranked again.  The result equals the plain join.
    """
    order = [F.col("total_rental_count").desc(), F.col("title").asc_nulls_last()]
    ranked_films = popularity.withColumn(
        "_film_rank", F.dense_rank().over(Window.partitionBy("name").orderBy(*order))
    )
    # Never more ranks than the category has: a heavy renter is capped by the
    # film dimension, not by the number of rentals.
    levels = ranked_films.groupBy(F.col("name").alias("_name")).agg(F.max("_film_rank").alias("_levels"))
    last_rank = F.least(F.col("rental_count") + F.lit(k), F.col("_levels")).cast("int")
    # Categories without a name are left out here.  The null-safe joins keep that filter off the
    # popularity, which can then share its counts with the category ranks.
    wanted = top.where(F.col("name").isNotNull()).join(levels, F.col("name").eqNullSafe(F.col("_name"))).select(
        "customer_id",
        "name",
        "category_rank",
        F.explode(F.sequence(F.lit(1), last_rank)).alias("_rank"),
    )
    films = ranked_films.withColumnRenamed("name", "_name")
    candidates = wanted.join(
        films, F.col("name").eqNullSafe(F.col("_name")) & (F.col("_rank") == F.col("_film_rank"))
    ).join(watched, ["customer_id", "film_id"], "left_anti")
    w = Window.partitionBy("customer_id", "name").orderBy(*order)
    return (
        candidates.withColumn("recommendation_rank", F.dense_rank().over(w).cast("int"))
        .where(F.col("recommendation_rank") <= k)
        .select(
            "customer_id", "name", "category_rank", "film_id", "title", "total_rental_count",
            "recommendation_rank",
        )
    )


def mark_hits(recommendations: DataFrame, later: DataFrame) -> DataFrame:
    """``recommendations`` with ``hit``: whether the customer rented the film
    afterwards.  ``later`` has one row per customer and film."""
    rented = later.select("customer_id", "film_id", F.lit(True).alias("hit"))
    return recommendations.join(rented, ["customer_id", "film_id"], "left").withColumn("hit", F.coalesce("hit", F.lit(False)))


def backtest(counts: DataFrame, later: DataFrame, marked: DataFrame, k: int = 3) -> DataFrame:
    """How many recommended films were rented afterwards, per rank of the
    customer's category and place of the film there: '1' to ``k``, and 'rest' for
    all further films of the category that the customer did not know.

    ``counts`` are the rentals per customer and film until the recommendations
    were made, ``later`` the films each customer rented from then on, ``marked``
    the recommendations up to place ``k`` with their hits.

    The further films are counted, not listed: those of the category, less the
    ones the customer knew and the ones recommended.  So rows grow with the
    rentals, not with customers times films.
    """
    top = top_categories(category_rank_from_counts(counts), 2).select("customer_id", "name", "category_rank")
    films = popularity_from_counts(counts).select("film_id", "name")
    known = counts.groupBy("customer_id", "name").agg(F.count_distinct("film_id").alias("known"))
    per_category = films.groupBy("name").agg(F.count(F.lit(1)).alias("films"))
    candidates = (
        top.join(per_category, "name").join(known, ["customer_id", "name"])
        .groupBy("category_rank").agg(F.sum(F.col("films") - F.col("known")).alias("candidates"))
    )
    hits = (
        later.select("customer_id", "film_id").join(films, "film_id").join(top, ["customer_id", "name"])
        .join(watched_from_counts(counts), ["customer_id", "film_id"], "left_anti")
        .groupBy("category_rank").agg(F.count(F.lit(1)).alias("hits"))
    )
    placed = marked.groupBy("category_rank", F.col("recommendation_rank").cast("string").alias("place")).agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if("hit").alias("hits")
    )
    taken = placed.groupBy("category_rank").agg(F.sum("candidates").alias("placed"), F.sum("hits").alias("placed_hits"))
    rest = candidates.join(hits, "category_rank", "left").join(taken, "category_rank", "left").select(
        "category_rank", F.lit("rest").alias("place"),
        (F.col("candidates") - F.coalesce("placed", F.lit(0))).alias("candidates"),
        (F.coalesce("hits", F.lit(0)) - F.coalesce("placed_hits", F.lit(0))).alias("hits"),
    )
    return placed.unionByName(rest.where("candidates > 0")).select(
        "category_rank", "place", "candidates", "hits", (F.lit(100.0) * F.col("hits") / F.col("candidates")).alias("hit_percent")
    )


def campaign_rows(
    first: DataFrame, second: DataFrame, recommendations: DataFrame, renter: DataFrame
) -> DataFrame:
    """One mail-merge row per customer with a top category: name and e-mail,
    both category insights and the recommended titles of each category in
    recommendation order (empty lists when there are none)."""
    # One collected list per customer, split by category rank afterwards.
    titles = recommendations.groupBy("customer_id").agg(
        F.array_sort(
            F.collect_list(F.struct("category_rank", "recommendation_rank", "title", "film_id"))
        ).alias("_recs")
    )

    def pick(rank: int):
        recs = F.coalesce(F.col("_recs"), F.array())
        return F.transform(F.filter(recs, lambda r: r["category_rank"] == rank), lambda r: r["title"])

    people = renter.select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "email",
    )
    seconds = second.select(
        "customer_id", F.col("name").alias("second_category"), "entire_view_percentage"
    )
    return (
        first.select(
            "customer_id",
            F.col("name").alias("first_category"),
            F.col("rental_count").alias("first_count"),
            "average_comparison",
            "percentile",
        )
        .join(people, "customer_id", "left")
        .join(seconds, "customer_id", "left")
        .join(titles, "customer_id", "left")
        .select(
            "customer_id", "customer_name", "email", "first_category", "first_count",
            "average_comparison", "percentile",
            pick(1).cast("array<string>").alias("first_titles"),
            "second_category", "entire_view_percentage",
            pick(2).cast("array<string>").alias("second_titles"),
        )
    )
