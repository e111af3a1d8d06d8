"""Helpers for comparing job output with expected rows from DuckDB or pure Python."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tenderlens.schema import TABLES


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        cursor = connection.execute(sql)
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> dict:
    return dict(df.select(key_col, value_col).collect())


def assert_same_rows(df: DataFrame, expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order. Only floats get a tolerance."""

    def sort_key(row: dict) -> list[str]:
        return [f"{v:.8g}" if isinstance(v, float) else repr(v) for v in row.values()]

    actual = sorted(collect_rows(df), key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sorted(expected, key=sort_key)):
        assert list(actual_row) == list(expected_row)
        approx_floats = {
            k: pytest.approx(v, rel=1e-11)
            for k, v in expected_row.items()
            if isinstance(v, float)
        }
        assert actual_row == expected_row | approx_floats


def snapshot(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def stopped_at(target: str, after: bool = False):
    """Inject a failure into the target function and assert that the block raises it.

    If `after` is true, the original function runs before the failure is raised.
    """
    patcher = mock.patch(target)
    original, _ = patcher.get_original()

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with mock.patch(target, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
