"""Helpers for comparing Spark results with DuckDB or plain Python reference results."""

import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "VARCHAR": "string",
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    return connect_duckdb(data_dir).sql(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as a list of tuples."""
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for float summation error."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected_rows), key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the result of a DuckDB query."""
    relation = connect_duckdb(data_dir).sql(query)
    assert df.dtypes == [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(relation.columns, relation.types)
    ]
    assert_same_rows(df, relation.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which adaptive query execution may revise at runtime."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return physical_plan(df)


def assert_scalable(df: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    match = re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", physical_plan(df)
    )
    assert not match, f"the plan has a {match[0]}"


def count_unshuffled_bucket_scans(plan: str) -> int:
    """Count the bucketed table scans in a plan, asserting that none is shuffled before reaching a join."""
    nodes = [
        (match.start(1), match[1])
        for line in plan.splitlines()
        if (match := re.search(r"([A-Z].*)", line))
    ]
    scan_indices = [i for i, (_, node) in enumerate(nodes) if "Bucketed: true" in node]
    for i in scan_indices:
        depth = nodes[i][0]
        for parent_depth, parent in reversed(nodes[:i]):
            if parent_depth < depth:
                assert not parent.startswith("Exchange"), plan
                if "Join" in parent:
                    break
                depth = parent_depth
    return len(scan_indices)
