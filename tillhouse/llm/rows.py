"""Shared utilities for corpus operators: size-bounded batches, column helpers, and joins that avoid shuffling text."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.functions.text import named
from tillhouse.operators.frames import WriteMetrics
from tillhouse.operators.joins import lookup_join

# Approximate number of bytes of an Arrow batch that a task converts to Python objects at a time.
TARGET_BATCH_BYTES = 1 << 20
# Broadcast threshold for tables with a few numeric columns. This many rows take about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 500_000


class CountedTable(NamedTuple):
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    n_rows: int


def counted(df: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> CountedTable:
    """Materialize `df` with `keep`, counting its rows during the write."""
    metrics = WriteMetrics(n_rows=count("*"))
    return CountedTable(keep(metrics.watch(df)), metrics["n_rows"])


def n_blocks(total: int, block_size: int) -> int:
    """Return the number of blocks of `block_size` needed to hold `total`, with a minimum of 1."""
    return max(1, math.ceil(total / block_size))


def text_or_empty(text: Column | str = "text") -> Column:
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit(""))


def utf8(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return text_or_empty(text).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it doesn't collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_as_struct(
    df: DataFrame,
    keys: Mapping[str, Column],
    lookup: CountedTable,
    name: str,
    how: str = "left",
) -> DataFrame:
    """Join `lookup` to `df`, adding the matching row as the struct column `name`.

    `keys` maps the join key columns of `lookup` to expressions on `df`. The join is null-safe.

    `lookup.n_rows` must bound the table's size, measured in small fixed-width entries. Up to `MAX_BROADCAST_ROWS`
    the table is broadcast to avoid shuffling text; above that, both sides are shuffled and hot keys are salted.
    """
    aliases = {key: unique_column_name(df, f"{name}_{key}") for key in keys}
    lookup_df = lookup.rows.select(
        *(col(key).alias(alias) for key, alias in aliases.items()),
        struct("*").alias(name),
    )
    keyed = df.withColumns({aliases[key]: value for key, value in keys.items()})
    if lookup.n_rows <= MAX_BROADCAST_ROWS:
        join_condition = [
            keyed[alias].eqNullSafe(lookup_df[alias]) for alias in aliases.values()
        ]
        joined = keyed.join(broadcast(lookup_df), join_condition, how)
    else:
        joined = lookup_join(
            keyed,
            lookup_df.hint("shuffle_hash"),
            list(aliases.values()),
            how,
            match_nulls=True,
        )
    return joined.select(*map(named, df.columns), name)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at every use."""
    return transform(array(value), lambda bound: body(bound))[0]


def slices(
    values: pa.Array | pa.RecordBatch, n_bytes: int = TARGET_BATCH_BYTES
) -> Iterator:
    """Split `values` into consecutive zero-copy slices of about `n_bytes` each."""
    step = n_blocks(len(values), n_blocks(values.nbytes, n_bytes))
    return (values.slice(start, step) for start in range(0, len(values), step))


def make_arrow_udf(
    func_factory: Callable[[], Callable[..., Any]], result_ddl: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies a function row by row. `func_factory` creates that function once per task."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()

        def map_rows(arguments: pa.StructArray) -> pa.Array:
            return pa.array(
                list(map(func, *(field.to_pylist() for field in arguments.flatten()))),
                arrow_type,
            )

        for batch in batches:
            yield pa.concat_arrays(
                [pa.array([], arrow_type), *map(map_rows, slices(batch))]
            )

    return lambda *arguments: apply(struct(*arguments))


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int]
) -> Iterator[pa.RecordBatch]:
    """Buffer tuples into record batches of about `TARGET_BATCH_BYTES`. `size` returns a row's size in bytes."""

    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                pa.array(values, field.type)
                for values, field in zip(zip(*buffer), schema)
            ],
            schema,
        )

    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += size(row) + 8 * len(row)
        if n_bytes >= TARGET_BATCH_BYTES:
            yield build_batch(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield build_batch(buffer)
