"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trunkline.sources.warehouse import DIMENSION_KEYS, TRAFFIC_SCHEMAS


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a warehouse directory."""
    with duckdb.connect() as connection:
        for name in (*TRAFFIC_SCHEMAS, *DIMENSION_KEYS):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that floating-point error does not change the order."""
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [repr(row[i] or None) for i in column_order] + [repr(row)]
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows
