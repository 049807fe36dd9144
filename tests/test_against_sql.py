"""Each query with a DuckDB statement of its result equals that statement's rows,
on the smallest generated tables and on the tables with nulls, repeats and
repeated keys."""

from __future__ import annotations

import pytest

from cobbler.plans import (
    bronze_queries,
    gold_queries,
    incremental_queries,
    monitor_queries,
    repeated_runs,
    runs,
    silver_queries,
    stream_queries,
)
from cobbler.plans.expected_sql import expected_sql
from frames import compare

MODULES = (bronze_queries, silver_queries, gold_queries, monitor_queries, stream_queries, incremental_queries, repeated_runs, runs)
STATEMENTS = expected_sql()


def query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_statement(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    df = query(name)(spark, root)
    diff = compare(df, root, STATEMENTS[name])
    assert diff is None, diff
