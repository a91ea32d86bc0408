"""Helpers for comparing Spark results with DuckDB and inspecting physical plans."""

import math
from collections import Counter
from functools import partial
from pathlib import Path

import duckdb

from cabcarbon.session import run_concurrently

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection.sql(sql)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    assert (
        actual.total() == expected.total()
    ), f"{actual.total()} rows, not {expected.total()}"
    for row, expected_row in zip(
        _sort_rows(actual - expected), _sort_rows(expected - actual)
    ):
        is_match = all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        )
        assert is_match, f"{row} instead of {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result."""
    expected = run_sql(sql, data_dir)
    columns = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
    expected_columns = list(zip(expected.columns, map(str, expected.types)))
    assert columns == expected_columns, f"{columns} instead of {expected_columns}"
    assert_same_rows(df.collect(), expected.fetchall())


def assert_matches_sql_on_datasets(spark, query, sql, data_dirs):
    """Run ``assert_matches_sql`` for a query on several datasets concurrently."""

    def check_dataset(data_dir):
        try:
            assert_matches_sql(query(spark, data_dir), sql, data_dir)
        except Exception as error:
            error.add_note(f"with the tables in {data_dir}")
            raise

    run_concurrently(
        spark, *(partial(check_dataset, data_dir) for data_dir in data_dirs)
    )


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def count_scanned_rows(df):
    """Execute ``df`` and return the total number of rows output by its Parquet scans."""

    def sum_scan_rows(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def _sort_rows(row_counts):
    def sort_key(row):
        exact = [
            (cell is None, cell) if not isinstance(cell, float) else (0, 0)
            for cell in row
        ]
        return exact, [round(cell, 6) for cell in row if isinstance(cell, float)]

    return sorted(row_counts.elements(), key=sort_key)


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
