"""Estimates know nothing of the calls they are tested on, reminders do not depend
on the order of events, and summaries answer like the orders."""

import datetime as dt
from itertools import permutations

from ledgerlens.operators import cohorts, satisfaction
from ledgerlens.sources.schemas import CALL_LOG, SHOP_WEB_EVENTS
from ledgerlens.streaming import cart_reminders


def calls(spark, scores):
    """Made-up calls, each twice."""
    rows = [(str(i), "N", "Negative" if i % 2 else "Positive", score, "1/2/2023", "Payments", "C", "S", "Web", "Within SLA", 5, "X/CA")
            for i, score in enumerate(scores)]
    return spark.createDataFrame(rows * 2, CALL_LOG)


def test_scored_calls_are_estimated_from_other_folds_only(spark):
    df = calls(spark, [3 if i % 2 else 8 for i in range(60)] + [None] * 10)
    rows = satisfaction.estimate_scores(df, factors=(), weight=4).collect()
    assert len({r.fold for r in rows}) > 5
    for r in rows:
        known = [o.csat_score for o in rows if o.fold is not None and o.fold != r.fold]
        assert abs(r.estimated_score - (sum(known) + 4 * 5.5) / (len(known) + 4)) < 1e-9
        assert {o.fold for o in rows if o.id == r.id} == {r.fold}  # copies share a fold
    refined = satisfaction.estimate_scores(df).collect()
    assert all(abs(r.estimated_score - (3 if r.sentiment == "Negative" else 8)) < 1 for r in refined)


def test_without_any_score_all_estimates_are_the_middle(spark):
    assert {r.estimated_score for r in satisfaction.estimate_scores(calls(spark, [None] * 3)).collect()} == {5.5}


def test_reminders_for_any_order_and_after_repeats(spark, tmp_path):
    # Made-up events: session a buys in the end, b does not, c is a guest.
    def event(i, user, session, day, kind):
        return (i, user, 1, session, dt.datetime(2022, 3, day), "1.1.1.1", "C", "S", "1", "Chrome", "Email", "/", kind)

    parts = [[event(1, 7, "a", 1, "cart"), event(2, 8, "b", 1, "cart")], [event(3, 7, "a", 6, "purchase")],
             [event(4, 9, "b", 2, "cart"), event(5, None, "c", 2, "cart")]]
    users = spark.createDataFrame([(7, "Al", "al@example.com"), (8, "Bo", "bo@example.com"), (9, "Cy", "cy@example.com")], "id long, first_name string, email string")
    for n, order in enumerate(permutations(parts)):
        state = str(tmp_path / str(n))
        for i, part in enumerate(order):
            for _ in range(2 if i == 1 else 1):  # the second batch is run again, as after a failure
                cart_reminders.take_batch(spark.createDataFrame(part + part[:1], SHOP_WEB_EVENTS), i, state)
        assert [(r.session_id, r.first_name, r.cart_at.day) for r in cart_reminders.reminders(spark, state, users).collect()] == [("b", "Cy", 2)]
        changes = spark.read.parquet(f"{state}/changes").where("session_id = 'a'").orderBy("batch_id").collect()
        assert [r.action for r in changes] == (["send", "withdraw"] if order.index(parts[0]) < order.index(parts[1]) else [])


def test_small_summaries_estimate_retention(spark):
    # 20,000 made-up buyers in March, every fourth of them again in April, and as many new ones.
    orders = spark.range(20_000).selectExpr("id as user_id", "timestamp'2022-03-05' as created_at").union(
        spark.range(40_000).where("id % 4 = 0 or id >= 20000").selectExpr("id", "timestamp'2022-04-05'"))
    rows = cohorts.retention_from_summaries(cohorts.buyer_summaries(orders, 12), "2022-03-01", "2022-05-01", 12).collect()
    got = {(r.cohort.month, r.month_since_first_order): r.active_users for r in rows}
    exact = {(3, 0): 20_000, (3, 1): 5_000, (3, 2): 0, (4, 0): 20_000, (4, 1): 0, (5, 0): 0}
    assert got.keys() == exact.keys() and all(abs(got[k] - exact[k]) <= 1_000 for k in exact)
