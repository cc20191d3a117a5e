"""Jobs with a DuckDB statement agree with it on the small tables."""

import os

import pytest

from ledgerwatch.plans import alerts, reports, store, transactions
from ledgerwatch.plans.oracle import oracle_statements

from .compare import same_rows



def _job(name):
    for module in (transactions, reports, alerts, store):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


JOBS = {name: _job(name) for name in oracle_statements()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_duckdb(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    ok, msg = same_rows(JOBS[name](spark, d), d, oracle_statements()[name])
    assert ok, msg
