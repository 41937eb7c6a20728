"""Compare Spark results with expected rows or DuckDB results, ignoring row order but counting duplicates."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order. Duplicates count, NaN equals NaN, and floats are compared approximately."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"found {actual.dtypes}"
    assert_same_rows(actual, expected.fetchall())


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return each file's modification time, so tests can detect whether a job modified it."""
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _sort_key(row: tuple) -> tuple[str, str]:
    """Sort by float columns (including their nulls) last, so rounding cannot reorder rows that differ elsewhere."""
    exact = [None if isinstance(value, float) else value for value in row]
    rounded = [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]
    return repr(exact), repr(rounded)
