"""Test helpers for building small DataFrames and comparing results against DuckDB."""

import math
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType


def make_arrow_table(rows, schema):
    """Build an Arrow table from rows. Decimal values may be passed as strings."""

    def coerce_value(field, value):
        return (
            Decimal(value)
            if isinstance(field.dataType, DecimalType) and value is not None
            else value
        )

    records = [
        {
            field.name: coerce_value(field, value)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def sort_rows(rows):
    """Return rows as sorted tuples, nulls first. Floats only break ties, so rounding errors can't reorder rows."""

    def sort_key(row):
        exact_key = [
            (value is not None, value) if not isinstance(value, float) else (True, 0)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df):
    return sort_rows(df.collect())


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame matches the DuckDB query's columns, types and rows, with a 1e-9 float tolerance."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        assert df.columns == relation.columns
        expected = _sorted_arrow_rows(relation.to_arrow_table())
        if expected:
            assert [
                connection.sqltype(data_type) for _, data_type in df.dtypes
            ] == relation.types
    actual = _sorted_arrow_rows(df.toArrow())
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def _sorted_arrow_rows(table):
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


@contextmanager
def settings(spark, overrides):
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
