"""Integrity audits: key, reference and domain rules checked as table jobs.

A database enforces these rules row by row at write time.  Here they are
audits over whole tables: each returns the offending keys or rows, or a
count per rule, in a single distributed pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row count.

    Rows equal in every column count separately.  The count is a partial
    aggregate, so even a key held by a third of the table costs one counter
    per task before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def orphan_rows(child: DataFrame, parent: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key.

    ``on`` maps child columns to parent columns.  A NULL reference is not an
    orphan.  Only the parent's key columns take part in the anti join, read
    straight from the table, so that Spark can split a key with very many rows.
    """
    child_cols = list(on)
    parent_keys = parent.select(*[F.col(p).alias(c) for c, p in on.items()])
    present = F.lit(True)
    for c in child_cols:
        present = present & F.col(c).isNotNull()
    return child.where(present).join(parent_keys, child_cols, "left_anti").select(*child.columns)


def domain_violations(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows breaking each rule, one row per rule (always all of them).

    Every rule is a predicate that is true on a violating row; all are
    counted in one aggregate pass.
    """
    wide = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_r{i}") for i, (_, pred) in enumerate(rules)])
    rows = [
        F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").cast("long").alias("violations"))
        for i, (name, _) in enumerate(rules)
    ]
    return wide.select(F.inline(F.array(*rows)))


# Allowed film ratings and special features, as declared for the film table.
FILM_RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
FILM_FEATURES = ("Trailers", "Commentaries", "Deleted Scenes", "Behind the Scenes")


def film_rules() -> list[tuple[str, Column]]:
    """The declared column rules of the film table, as violation predicates.

    NULL values break only the not-null rules.
    """
    features = F.col("special_features")
    bad_feature = F.exists(features, lambda x: x.isNull() | ~x.isin(*FILM_FEATURES))
    return [
        ("title_not_null", F.col("title").isNull()),
        ("language_not_null", F.col("language_id").isNull()),
        ("rental_duration_unsigned", F.col("rental_duration") < 0),
        ("length_unsigned", F.col("length") < 0),
        ("release_year_range", (F.col("release_year") < 1901) | (F.col("release_year") > 2155)),
        ("rating_domain", F.col("rating").isNotNull() & ~F.col("rating").isin(*FILM_RATINGS)),
        ("special_features_domain", features.isNotNull() & bad_feature),
    ]


def propagate_key_changes(
    child: DataFrame,
    parent_changes: DataFrame,
    on: str,
    on_update: str = "cascade",
    on_delete: str = "restrict",
) -> DataFrame:
    """Carry parent key changes into a child table.

    ``parent_changes`` has ``old_key``, ``new_key`` (NULL for a deleted
    parent) and ``deleted`` (boolean).  With ``on_update='cascade'`` child
    references follow re-keyed parents.  ``on_delete`` is ``restrict`` (the
    child keeps its reference and is flagged ``blocked``), ``set_null`` (the
    reference is cleared) or ``cascade`` (the child row is removed).
    """
    changes = parent_changes.select(
        F.col("old_key").alias(on), F.col("new_key").alias("_new_key"), F.col("deleted").alias("_deleted")
    )
    joined = child.join(changes, on, "left")
    deleted = F.coalesce(F.col("_deleted"), F.lit(False))
    rekeyed = ~deleted & F.col("_new_key").isNotNull()
    ref = F.col(on)
    if on_update == "cascade":
        ref = F.when(rekeyed, F.col("_new_key")).otherwise(ref)
    if on_delete == "set_null":
        ref = F.when(deleted, F.lit(None)).otherwise(ref)
    elif on_delete == "cascade":
        joined = joined.where(~deleted)
    blocked = deleted if on_delete == "restrict" else F.lit(False)
    out_cols = [ref.cast(child.schema[on].dataType).alias(on) if c == on else F.col(c) for c in child.columns]
    return joined.select(*out_cols, blocked.alias("blocked"))
