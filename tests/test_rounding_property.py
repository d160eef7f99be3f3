"""Exact half-up rounding agrees with decimal arithmetic on random inputs."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import rounded_ratio

pairs = st.lists(
    st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6).filter(lambda d: d != 0)),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(pairs, st.integers(0, 4))
def test_rounded_ratio_matches_decimal(spark, rows, places):
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), places)).collect()]
    q = Decimal(1).scaleb(-places)
    want = [float((Decimal(n) / Decimal(d)).quantize(q, rounding=ROUND_HALF_UP)) for n, d in rows]
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 5000)), min_size=1, max_size=30))
def test_money_mean_matches_decimal(spark, rows):
    # Cents as decimals with two places, divided by item counts.
    df = spark.createDataFrame([(Decimal(c).scaleb(-2), n) for c, n in rows], "s decimal(20,2), n bigint")
    got = [r[0] for r in df.select(rounded_ratio(F.col("s"), F.col("n"), 2, scale=2)).collect()]
    want = [float((Decimal(c).scaleb(-2) / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for c, n in rows]
    assert got == want
