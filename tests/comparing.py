"""Helpers for comparing Spark query results against reference SQL run in DuckDB."""

import math
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently
from tillhouse.sources.tables import SCHEMAS, table_path


def connect_duckdb(dataset: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(dataset, name)
        pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
    return connection


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort normalized rows, comparing floats last so rounding error does not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns, strict=True), key=sort_key)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-13)
    return found == wanted


def assert_matches_sql(result_df: DataFrame, sql: str, dataset: str) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order."""
    actual = result_df.toArrow()
    expected = connect_duckdb(dataset).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows, dataset
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(map(_is_close, row, expected_row)), (
            dataset,
            row,
            expected_row,
        )


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, sql: str, datasets: Sequence[str]
) -> None:
    """Run `assert_matches_sql` for a query on all datasets concurrently."""

    def check_dataset(dataset: str) -> None:
        assert_matches_sql(query(spark, dataset), sql, dataset)

    run_concurrently(spark, check_dataset, datasets)
