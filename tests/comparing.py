"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_rows_equal(_to_rows(actual), _to_rows(expected))


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_rows_equal(actual.collect(), expected.collect())


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, allowing for floating-point summation error."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(map(_is_close, got, wanted)), (
            got,
            wanted,
        )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _to_rows(table: pa.Table) -> list[tuple]:
    def normalize_value(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    return list(
        zip(
            *(
                [normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
