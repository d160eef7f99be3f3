"""Smallest keys against trying every set of columns."""

import itertools
import os
import random

import pytest
from ledgerlens.plans import jobs
from ledgerlens.sources.tables import read_table


def plain_keys(df):
    """Every column set without a smaller key inside that tells all rows apart."""
    rows, names, keys = {tuple(r) for r in df.collect()}, df.columns, []
    for size in range(len(names) + 1):
        for places in itertools.combinations(range(len(names)), size):
            if any(set(key) <= set(places) for key in keys):
                continue
            if len({tuple(row[i] for i in places) for row in rows}) == len(rows):
                keys.append(places)
    return {(",".join(names[i] for i in key), len(key)) for key in keys}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_keys_of_the_call_log(spark, data):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], data)
    got = {tuple(r) for r in jobs.identifying_columns(spark, data_dir).collect()}
    assert got == plain_keys(read_table(spark, data_dir, "call_log"))
