"""Every report that has a SQL statement of its result agrees with it on DuckDB."""

import importlib
import os

import pytest

from tests.frames import diff, duck, duck_rows, spark_rows

PLAN_MODULES = ["shop", "rental", "games", "calls", "integrity", "streams", "jobs", "storage"]


def _cases():
    out = []
    for mod_name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"ledgerlens.plans.{mod_name}")
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = attr[: -len("_SQL")].lower()
                if hasattr(mod, fn):
                    out.append((mod_name, fn))
    return out


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod_name,fn", _cases())
def test_matches_sql(spark, mod_name, fn, data):
    mod = importlib.import_module(f"ledgerlens.plans.{mod_name}")
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], data)
    got_cols, got = spark_rows(getattr(mod, fn)(spark, data_dir))
    exp_cols, exp = duck_rows(duck(data_dir), getattr(mod, fn.upper() + "_SQL"))
    problem = diff(got_cols, got, exp_cols, exp)
    assert problem is None, f"{fn} on {data}: {problem}"
