"""Updates of rows that a table does not hold."""

from ledgerlens.operators.changes import sync_updates


def test_an_update_of_an_absent_key_changes_nothing(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, t string")
    updates = spark.createDataFrame([(2, "b", 3, "c"), (9, "x", 9, "y")], "old_k long, old_t string, new_k long, new_t string")
    assert {tuple(r) for r in sync_updates(target, updates, "k").collect()} == {(1, "a"), (3, "c")}
