"""Helpers for comparing Spark results with DuckDB queries over the same landing tables."""

import math
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lanetally.sources.landing import SCHEMAS

HAZARD_PATTERNS = {
    "all pairs": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python per row": r"EvalPython|InPandas",
    "window in one task": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
    "whole groups shuffled for a ranking": (
        r"Window \[row_number.*\n(.*WindowGroupLimit.*\n)?.*Sort .*\n.*Exchange .*\n"
        r"(?!.*WindowGroupLimit)"
    ),
}


def connect(landing_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(landing_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def run_sql(landing_dir: str, query: str) -> list[tuple]:
    with connect(landing_dir) as connection:
        return connection.execute(query).fetchall()


def assert_matches_sql(df: DataFrame, landing_dir: str, query: str) -> None:
    with connect(landing_dir) as connection:
        expected = connection.execute(query).fetchall()
        columns = [column[0] for column in connection.description]
    assert sorted(df.columns) == sorted(columns)
    assert_same_rows(df.select(*columns).collect(), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"
    assert len(actual) == len(expected)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.select(*(columns or df.columns)).collect()), key=_sort_key
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output without capturing stdout, which is shared between threads."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), mode)


def find_scaling_hazards(df: DataFrame) -> list[str]:
    """List the physical plan patterns that would not scale to large tables or skewed keys."""
    plan = get_physical_plan(df)
    return [
        hazard
        for hazard, pattern in HAZARD_PATTERNS.items()
        if re.search(pattern, plan)
    ]


def edit_distance(first: str, second: str) -> int:
    """Compute the Levenshtein distance over code points using dynamic programming."""
    row = list(range(len(second) + 1))
    for i, char_a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(second):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def _sort_key(row: tuple) -> list:
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
