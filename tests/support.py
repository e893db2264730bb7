"""Helpers for loading tables outside Spark and comparing results."""

import math
import os
from functools import cache, cached_property
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq

from brickyard.sources.tables import SCHEMAS


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


class Tables:
    """Lazily load the Parquet tables in a data directory as lists of plain Python rows."""

    def __init__(self, folder: str):
        self.folder = folder

    def __getattr__(self, name: str) -> list[SimpleNamespace]:
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        rows = [
            SimpleNamespace(**row) for row in table.to_pylist(maps_as_pydicts="strict")
        ]
        setattr(self, name, rows)
        return rows

    @cached_property
    def roots(self) -> dict[str, str]:
        return {row.site: row.root for row in self.sites}


load_tables = cache(Tables)


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def assert_same_rows(df, expected) -> None:
    """Assert rows match in any order: floats to nine significant digits, other values exactly."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        for a, b in zip(actual_row, expected_row, strict=True):
            matches = (
                math.isclose(a, b, abs_tol=1e-12)
                if type(a) is type(b) is float
                else a == b
            )
            assert matches, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql: str, folder: str) -> None:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        assert df.columns == result.columns
        assert_same_rows(df, result.fetchall())


def final_plan(df) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
