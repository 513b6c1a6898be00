"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stormstock.schemas import column_names
from stormstock.session import BROADCAST_BYTES, SLICE_ROWS
from stormstock.sources.tables import TABLE_SCHEMAS

START = datetime(2025, 9, 1, tzinfo=UTC)

# Low thresholds force small tables through the code paths for large and skewed data.
LOW_THRESHOLD_CONF = {
    BROADCAST_BYTES.key: "0",
    SLICE_ROWS.key: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Create an Arrow table from tuples in schema order or dicts; missing keys become null."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    names = column_names(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(spark, schema: str, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def collect_dicts(result) -> list[dict]:
    """Collect a DataFrame or Arrow table as dicts in row order, with timestamps in UTC."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def collect_tuples(result) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(result)]


def get_physical_plan(df, mode: str = "simple") -> str:
    """Return the ``explain`` output without capturing stdout, where threads would interleave."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str, tables=TABLE_SCHEMAS) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = tuple(
        str(value) for value in row if not isinstance(value, float)
    )
    return non_float_values, tuple(value for value in row if isinstance(value, float))


def _is_approx_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-11)
    return one == other


def assert_same_rows(result, expected) -> None:
    """Assert that the rows match in any order, allowing for floating-point rounding in sums."""
    actual_rows = sorted(collect_tuples(result), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_approx_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
