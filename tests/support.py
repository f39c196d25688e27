"""Helpers for building test input tables and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from riskloom.operators.layout import create_local_df
from riskloom.schemas import service
from riskloom.sources.inputs import INPUT_SCHEMAS, get_input_path

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
    service.BATCHES_SCHEMA["customers"]: pa.list_(
        pa.struct([(field.lower(), pa.float64()) for field in service.FIELDS])
    ),
}


def write_rows(path, name, rows):
    """Write dictionaries to a Parquet file using the named input table's schema. Missing keys become null."""
    schema = pa.schema(
        [
            (col_name, _ARROW_TYPES[data_type])
            for col_name, data_type in INPUT_SCHEMAS[name].items()
        ]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_inputs(data_dir, **tables):
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_rows(get_input_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def make_df(spark, rows, **schema):
    return create_local_df(spark, list(rows), schema)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(get_input_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def records(rows):
    """Convert a DataFrame or Arrow table to a list of dictionaries. Lists are returned unchanged."""
    if isinstance(rows, list):
        return rows
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def column(rows, name):
    return [row[name] for row in records(rows)]


def assert_same_rows(actual, expected, context=""):
    """Assert that the rows match in any order, allowing for floating-point error caused by summation order."""
    actual, expected = (
        sorted(map(_strip_timezone, records(rows)), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)} {context}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}\nwanted {expected_row}\n{context}"


def get_executed_plan(rows):
    """Execute the DataFrame and return its final physical plan as a string."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _strip_timezone(value):
    if isinstance(value, dict):
        return [[name, _strip_timezone(item)] for name, item in value.items()]
    if isinstance(value, list):
        return [_strip_timezone(item) for item in value]
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value):
    if isinstance(value, list):
        return str([_sort_key(item) for item in value])
    return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)


def _is_close(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
