"""Helpers for comparing query results as multisets of rows."""

import json
import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from paxdesk.plans.catalog import named_queries
from paxdesk.plans.statements import load_sql
from paxdesk.sources.schemas import SCHEMAS_BY_TABLE


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def run_in_threads(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run ``func`` on each case in a thread pool. On small inputs, query planning dominates Spark's runtime."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def run_queries(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> dict[str, Future]:
    """Run the named queries concurrently and return futures of their rows, keyed by query name."""
    return run_in_threads(
        lambda name: records(named_queries()[name](spark, data_dir)), names
    )


def read_report(output_dir: Path, name: str = "report") -> dict | list:
    """Read a JSON report written by a job."""
    return json.loads(Path(output_dir, f"{name}.json").read_text(encoding="utf-8"))


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS_BY_TABLE:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return conn.sql(load_sql(name)).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual, expected = (
        sorted(records(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"found    {actual_row!r:.2000}\nexpected {expected_row!r:.2000}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | list | dict)
    ]
    return (
        exact_values,
        [f"{value + 1e-11:.7f}" for value in values if isinstance(value, float)],
        repr(values),
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _values_match(found[name], wanted[name]) for name in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return type(found) is type(wanted) and found == wanted
