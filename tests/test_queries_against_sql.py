"""Tests that every query with reference SQL returns the same rows as that SQL run in DuckDB."""

import importlib
import importlib.util

import pytest

from shoplake.queries import Query, discover_queries
from tests.support.compare import assert_matches_sql, plan_of


def get_reference_sql(query: Query) -> str | None:
    """Return the SQL constant named after the query from its sibling `_sql` module, if any."""
    module_name = f"{query.__module__}_sql"
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}
REPLAY_QUERY_NAMES = [
    name
    for name, query in QUERIES_WITH_SQL.items()
    if query.__module__.endswith(".replays")
]
REPORT_QUERY_NAMES = [
    name for name in QUERIES_WITH_SQL if name not in REPLAY_QUERY_NAMES
]


def test_reference_sql_is_discovered():
    assert "bronze_to_silver" in REPLAY_QUERY_NAMES
    assert {"bronze_manifest", "revenue_rollup"} <= set(REPORT_QUERY_NAMES)


@pytest.mark.parametrize("name", REPLAY_QUERY_NAMES)
def test_replay_output_matches_reference_sql(spark, data_dirs, name):
    query = QUERIES_WITH_SQL[name]
    data_dir = data_dirs["odd"]
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


@pytest.mark.parametrize("export", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", REPORT_QUERY_NAMES)
def test_report_matches_reference_sql_without_python_udfs_or_nested_loop_joins(
    spark, data_dirs, name, export
):
    query = QUERIES_WITH_SQL[name]
    data_dir = data_dirs[export]
    result_df = query(spark, data_dir)
    for operator in ("Python", "MapInArrow", "CartesianProduct", "NestedLoopJoin"):
        assert operator not in plan_of(result_df)
    assert_matches_sql(result_df, get_reference_sql(query), data_dir)
