"""Every query that states its result in SQL matches that SQL on DuckDB.

The comparison runs on the 'odd' tables (nulls, repeated rows and repeated
keys) and on sf0.001, as multisets of rows.
"""

import importlib

import pytest
from oracle import assert_same_rows

PLAN_MODULES = ["readings", "reading_reports", "history", "levels", "workbooks", "inputs", "pipelines", "planning"]


def _cases():
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"stockwright.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower())


@pytest.mark.parametrize("query, sql", list(_cases()))
@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
def test_matches_check_sql(spark, data_root, folder_name, query, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(query(spark, folder), folder, sql)
