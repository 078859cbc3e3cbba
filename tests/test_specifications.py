"""Tests that each query with a SQL specification matches the result of running that SQL in DuckDB."""

import re

import pytest

from ledgerlake.queries import QUERIES
from ledgerlake.specification import load_specification_sql, list_specification_names
from tests.support import assert_same_rows, get_query_plan, collect_rows, run_sql

SPECIFIED_QUERIES = sorted(list_specification_names() & set(QUERIES))

# suggest_naming_rules is covered in test_instruments: the `awkward` snapshot has a rule for every name, leaving none to suggest.
# stage_bronze_rows is covered in test_loads: staged row IDs may be assigned in any order.
SPECIFIED_QUERIES_FOR_BOTH_SNAPSHOTS = [
    name
    for name in SPECIFIED_QUERIES
    if name not in ("suggest_naming_rules", "stage_bronze_rows")
]


@pytest.mark.parametrize("name", SPECIFIED_QUERIES_FOR_BOTH_SNAPSHOTS)
def test_query_matches_sql_specification(spark, snapshot, name):
    expected = run_sql(snapshot, load_specification_sql(name))
    assert expected, "the snapshot should give the query something to find"
    result = QUERIES[name](spark, snapshot)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result)
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_empty_tables(spark, empty, name):
    rows = collect_rows(QUERIES[name](spark, empty))
    if name in SPECIFIED_QUERIES:
        assert_same_rows(rows, run_sql(empty, load_specification_sql(name)))
    else:
        assert len(rows) == {"gated_runs_log": 3, "publish_dashboard_tables": 18}.get(
            name, 0
        )
