"""Estimates of the satisfaction score that most calls lack."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What the score depends on, from the strongest on.
FACTORS = ("sentiment", "channel", "response_time", "reason")
LOWEST, HIGHEST = 1, 10


def estimate_scores(calls: DataFrame, factors: Sequence[str] = FACTORS, folds: int = 10, weight: float = 4.0) -> DataFrame:
    """Every call with ``fold`` and ``estimated_score`` (1 to 10, never NULL).

    The estimate is a mean score refined step by step: that of all calls, of
    those with the same first factor, of those with the same first two, and so
    on.  Each step starts from ``weight`` calls with the estimate before it, so
    small groups stay close to the larger one they belong to.

    A scored call is estimated without the calls of its own fold.  Calls that are
    equal in all columns share a fold, so neither a call nor its copy is known to
    its model.  One table of sums per fold serves all models.
    """
    fold = F.pmod(F.xxhash64(*calls.columns), F.lit(folds))
    estimated = calls.withColumn("fold", F.when(F.col("csat_score").isNotNull(), fold)).withColumn("all", F.lit(0))
    scored = estimated.where("fold is not null")
    estimate: Column = F.lit((LOWEST + HIGHEST) / 2)
    for level in range(len(factors) + 1):
        keys = ["all", *factors[:level]]
        of_fold = scored.groupBy(*keys, "fold").agg(F.sum("csat_score").alias("own_sum"), F.count(F.lit(1)).alias("own"))
        of_all = of_fold.groupBy(*keys).agg(F.sum("own_sum").alias("sum"), F.sum("own").alias("n"))
        for table, on in ((of_all, keys), (of_fold, [*keys, "fold"])):
            renamed = table.withColumnsRenamed({c: f"_{c}" for c in on})
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on]
            estimated = estimated.join(renamed, same, "left").drop(*(f"_{c}" for c in on))
        left = F.coalesce("n", F.lit(0)) - F.coalesce("own", F.lit(0))
        rest = F.coalesce("sum", F.lit(0)) - F.coalesce("own_sum", F.lit(0))
        estimated = estimated.withColumn("estimated_score", (rest + weight * estimate) / (left + weight)).drop("sum", "n", "own_sum", "own")
        estimate = F.col("estimated_score")
    return estimated.drop("all")


def estimate_error(estimated: DataFrame) -> DataFrame:
    """One row: scored calls, and the mean absolute error of their estimates and of
    the plain mean score."""
    mean = estimated.select(F.avg("csat_score")).scalar()
    score = F.col("csat_score")
    return estimated.where(score.isNotNull()).agg(
        F.count(F.lit(1)).alias("scored_calls"), F.avg(F.abs(F.col("estimated_score") - score)).alias("model_error"),
        F.avg(F.abs(mean - score)).alias("mean_error"),
    )
