"""Helpers for comparing results as multisets: row order is ignored, but duplicates count."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = _to_multiset(collect_rows(result))
    expected_rows = _to_multiset(expected)
    assert (
        actual_rows.items() == expected_rows.items()
    ), f"surplus: {(actual_rows - expected_rows).most_common(5)}, missing: {(expected_rows - actual_rows).most_common(5)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result.columns == expected.column_names, (
        result.columns,
        expected.column_names,
    )
    assert_rows_equal(result, collect_rows(expected))


def plan_of(result: DataFrame) -> str:
    """Return the physical plan. After `collect`, this is the final adaptive (AQE) plan."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value: object) -> object:
    if type(value) is list:
        return tuple(value)
    return round(value, 9) if type(value) is float else value
