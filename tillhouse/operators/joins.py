"""Joins for very large tables with heavily skewed join keys.

No function forces a broadcast. A side is broadcast only if its size is within the session's
`spark.sql.autoBroadcastJoinThreshold`; each function has a fallback strategy for larger inputs.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    equal_null,
    explode,
    lit,
    map_from_arrays,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillhouse.functions.text import quoted
from tillhouse.schema import Table

# Hot keys are detected by sampling. The sample affects only the partitioning, never the join result.
_SKEW_SAMPLE_FRACTION = 0.01
# A key outside the top 256 has under 0.4% of the rows, which adaptive query execution can balance.
_MAX_HOT_KEYS = 256
# Maximum size of a salt bucket, as a fraction of the average shuffle partition.
_SALT_PARTITION_FRACTION = 0.25
# A stream can't be sampled in advance, so every key is salted into this many buckets.
_STREAM_SALT_BUCKETS = 32

# A batch's ids are grouped into blocks of 2**20. A bounded number of blocks is collected and merged into a few ranges.
_ID_BLOCK_BITS = 20
_MAX_ID_BLOCKS = 100_000
_MAX_ID_RANGES = 8


def size_in_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df` without running a job. For a plain scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's broadcast threshold."""
    return size_in_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join the columns of `lookup` onto `df`, handling skewed join keys in `df`.

    A small lookup table is broadcast, which avoids shuffling `df`. Otherwise both sides are shuffled and
    hot keys, including null, are salted: their rows are spread across several tasks, and the matching
    lookup rows are replicated to each.

    Args:
        how: "left" or "inner".
        match_nulls: whether to compare join keys with null-safe equality.
    """
    keys = [on] if isinstance(on, str) else list(on)
    output_cols = [
        *map(quoted, df.columns),
        *(quoted(name) for name in lookup.columns if name not in keys),
    ]
    n_buckets = None if is_broadcastable(lookup) else _salt_buckets_per_key(df, keys)
    if n_buckets is not None:
        # Salt by partition id, which unlike a random number stays the same when a task is retried.
        df = df.withColumn("_salt", spark_partition_id() % n_buckets)
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), n_buckets - 1)))
        keys.append("_salt")
    if not match_nulls:
        return df.join(lookup, keys, how).selectExpr(*output_cols)
    lookup = lookup.withColumnsRenamed({key: f"_table_{key}" for key in keys})
    return df.join(
        lookup, [equal_null(key, f"_table_{key}") for key in keys], how
    ).selectExpr(*output_cols)


def _salt_buckets_per_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salt buckets each key needs to avoid partition skew, or None if there are no hot keys."""
    if df.isStreaming:
        return lit(_STREAM_SALT_BUCKETS)
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    sample = df.select(key_hash.alias("key_hash")).sample(_SKEW_SAMPLE_FRACTION, seed=0)
    counts = dict(
        sample.rollup("key_hash").count().orderBy(desc("count")).take(_MAX_HOT_KEYS + 1)
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = counts.pop(None, 0) / n_partitions * _SALT_PARTITION_FRACTION
    hot_key_buckets = {
        hashed: math.ceil(count / bucket_size)
        for hashed, count in counts.items()
        if count > bucket_size
    }
    if not hot_key_buckets:
        return None
    bucket_map = map_from_arrays(
        lit(list(hot_key_buckets)).cast("array<long>"),
        lit(list(hot_key_buckets.values())),
    )
    return when(key_hash.isin(*hot_key_buckets), bucket_map[key_hash]).otherwise(1)


def star_join(
    sales: DataFrame, dimensions: Mapping[Table, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join the sales fact table to the given dimensions.

    With "inner", a sale is dropped only if it has no match in one of the given dimensions; "left" keeps all sales.
    """
    for dimension, dim_df in dimensions.items():
        sales = lookup_join(sales, dim_df, dimension.key, how)
    return sales


def prefilter_by_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prune a large table, without a shuffle, to a superset of the rows whose key is in `batch`.

    Ids mostly increase over time, so pushing the batch's key ranges down to the scan skips most of the history.
    For a small batch, a broadcast semi join drops the remaining non-matches. Join with the result for an exact match.
    """
    if is_broadcastable(df):
        return df
    keys = batch.select(key)
    in_range = df.filter(_key_range_predicate(keys, key))
    return in_range.join(keys, key, "left_semi") if is_broadcastable(keys) else in_range


def split_by_keys(
    df: DataFrame, batch: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split a large table, without a shuffle, into the rows whose key may be in `batch` and those whose key isn't.

    The split is exact if the batch's keys can be broadcast; otherwise it is based on their ranges.
    """
    keys = batch.select(key)
    if is_broadcastable(keys):
        return df.join(keys, key, "left_semi"), df.join(keys, key, "left_anti")
    in_range = _key_range_predicate(keys, key)
    return df.filter(in_range), df.filter(~in_range | col(key).isNull())


def anti_join_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose key is not in `batch`. Assumes keys are unique on both sides.

    If the batch is too large to broadcast, only the rows of `df` within the batch's key ranges are shuffled.
    """
    keys = batch.select(key)
    candidates, unmatched = split_by_keys(df, keys, key)
    return (
        unmatched
        if is_broadcastable(keys)
        else unmatched.unionByName(candidates.join(keys, key, "left_anti"))
    )


def _key_range_predicate(df: DataFrame, key: str) -> Column:
    """Build a predicate from a few ranges that cover all non-null keys of `df` and exclude the widest gaps.

    This prevents a single correction to a very old sale from making a load scan all history since that sale.
    """
    non_null = df.dropna(subset=key)
    bounds = (F.min(key).alias("low"), F.max(key).alias("high"))
    blocks = None
    if isinstance(df.schema[key].dataType, IntegralType):
        blocks = (
            non_null.groupBy(shiftright(key, _ID_BLOCK_BITS))
            .agg(*bounds)
            .take(_MAX_ID_BLOCKS + 1)
        )
    if blocks is None or len(blocks) > _MAX_ID_BLOCKS:
        blocks = non_null.agg(*bounds).dropna().collect()

    blocks.sort(key=operator.attrgetter("low"))
    widest_gaps_first = sorted(
        range(1, len(blocks)), key=lambda i: blocks[i - 1].high - blocks[i].low
    )
    split_points = sorted({0, *widest_gaps_first[: _MAX_ID_RANGES - 1], len(blocks)})
    key_col = col(key)
    ranges = (
        key_col.between(blocks[start].low, blocks[end - 1].high)
        for start, end in pairwise(split_points)
    )
    return reduce(operator.or_, ranges, lit(False))
