"""Test helpers for comparing results with each other and with DuckDB reference queries."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from patronage.operators.joins import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from patronage.sources.batches import BatchTable

# Force small test tables through the shuffle and skew-handling code paths used for large tables.
NO_BROADCAST_SETTINGS = {
    BROADCAST_ROWS_SETTING: "2",
    HOT_KEY_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def inject_write_failure(table_name: str, batch: int, written: bool = False):
    """Return a patch that fails one batch of a live table before it is written, or just after if `written` is true."""
    original_write = BatchTable.write

    def write_with_failure(self, df, batch_id):
        should_fail = f"/live/{table_name}" in self.path and batch_id == batch
        result = (
            original_write(self, df, batch_id) if written or not should_fail else None
        )
        if should_fail:
            raise RuntimeError("simulated crash")
        return result

    return patch.object(BatchTable, "write", write_with_failure)


def run_sql(sql: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, excluding floating-point values from the sort key."""
    unsorted_rows = [tuple(record.values()) for record in collect_records(result)]
    return sorted(
        unsorted_rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, source: str) -> None:
    assert_rows_equal(actual, run_sql(sql, source))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
