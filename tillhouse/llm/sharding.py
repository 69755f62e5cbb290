"""Split rows into contiguous shards of nearly equal byte size, using only DataFrame operations.

Range partitioning establishes a global row order. Adding the totals of all preceding partitions turns each
partition's local prefix sums into global ones, and shard boundaries are placed at evenly spaced byte offsets.
Each task processes only its own range, regardless of skew in the group key.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    split,
    struct,
    xxhash64,
)

from tillhouse.llm.rows import text_or_empty
from tillhouse.sources.scratch import materialize

_SHARD_COLUMNS = ("size", "shard", "slot", "byte_offset")


def stored_size(text: Column | str = "text") -> Column:
    """Return the text's UTF-8 byte length plus one for its terminator, or 1 for null."""
    return octet_length(text_or_empty(text)).cast("long") + 1


def text_group_key(text: Column | str = "text") -> Column:
    """Return a hash key that sorts identical texts together and distinct texts in pseudorandom order."""
    return xxhash64(text_or_empty(text))


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    group: Column | None = None,
    slack: float = 0.01,
) -> DataFrame:
    """Add each row's `size` and `shard`, plus its `slot` and `byte_offset` within the shard, contiguous from 0.

    Shards are contiguous ranges of the rows sorted by `group` and then `doc_id`, nulls first. A row is assigned to
    the shard containing its middle byte. A group that spans a shard boundary is kept together if that shifts the
    boundary by no more than half the largest row, or `slack` times the shard size. Otherwise the group is split.

    Tied and duplicate rows each get their own slot, and null text is treated as empty. Rows are never split, so few
    or very large rows can leave some shards empty, and empty input leaves all of them empty. The four output columns
    are overwritten if present and all others are preserved. To assign shards without shuffling text, pass narrow rows.

    Args:
        size: defaults to `stored_size`. Nulls and values below 1 are treated as 1.
        group: defaults to `text_group_key`. Pass the id column to shard by id range.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = docs.select(
        struct("*").dropFields(*_SHARD_COLUMNS).alias("row"),
        (text_group_key() if group is None else group).alias("group"),
        "doc_id",
        greatest((stored_size() if size is None else size).cast("long"), lit(1)).alias(
            "size"
        ),
        monotonically_increasing_id().alias("row_no"),
    )
    sort_cols = ["group", "doc_id", "row_no"]
    # Materialize both the row ids and the sampled range partitions so that they stay stable across task retries.
    partitioned = materialize(
        materialize(keyed)
        .repartitionByRange(*sort_cols)
        .withColumn("part", spark_partition_id())
    )
    with_prefix_sums, total_size, max_row_size = _add_prefix_sums(
        partitioned, sort_cols
    )

    def get_shard_id(start: Column, end: Column) -> Column:
        return call_function(
            "div",
            (start + end).cast("decimal(20,0)") * n_shards,
            lit(max(2 * total_size, 1)),
        )

    start = col("bytes_before")
    end = col("bytes_before") + col("size")
    initial_shards = with_prefix_sums.withColumn("shard", get_shard_id(start, end))
    group_bounds = initial_shards.groupBy(col("group").alias("split_group")).agg(
        F.min(start).alias("start"),
        F.max(end).alias("end"),
        F.min("shard").alias("low"),
        F.max("shard").alias("high"),
    )
    boundary = col("high") * (total_size / n_shards)
    shift = least(boundary - col("start"), col("end") - boundary)
    is_movable = (col("high") == col("low") + 1) & (
        shift <= max(max_row_size / 2, slack * total_size / n_shards)
    )
    group_shard = get_shard_id(col("start"), col("end")).alias("whole_in")
    # Both broadcasts are small: at most one row per boundary here, and one row per shard below.
    shard_overrides = broadcast(
        materialize(group_bounds.filter(is_movable).select("split_group", group_shard))
    )
    sharded = initial_shards.join(
        shard_overrides, col("group").eqNullSafe(col("split_group")), "left"
    )
    sharded = sharded.withColumn("shard", coalesce("whole_in", "shard").cast("int"))
    shard_starts = sharded.groupBy("shard").agg(
        F.min("rows_before").alias("first_row"), F.min(start).alias("first_byte")
    )
    return sharded.join(broadcast(materialize(shard_starts)), "shard").select(
        "row.*",
        "size",
        "shard",
        (col("rows_before") - col("first_row")).alias("slot"),
        (start - col("first_byte")).alias("byte_offset"),
    )


def _add_prefix_sums(
    partitioned: DataFrame, sort_cols: list[str]
) -> tuple[DataFrame, int, int]:
    """Add global `rows_before` and `bytes_before`. Return the DataFrame, the total size and the largest row size."""
    partition_stats = partitioned.groupBy("part").agg(
        count("*"), F.sum("size"), F.max("size")
    )
    # Safe to collect: one row per shuffle partition.
    partition_ids, counts, sizes, max_sizes = zip(
        *sorted(partition_stats.collect()) or [(0, 0, 0, 0)]
    )
    offsets = partitioned.sparkSession.range(1, numPartitions=1).select(
        inline(
            arrays_zip(
                _array_literal(partition_ids).alias("part"),
                _array_literal(accumulate(counts[:-1], initial=0)).alias("part_rows"),
                _array_literal(accumulate(sizes[:-1], initial=0)).alias("part_bytes"),
            )
        )
    )
    window = (
        Window.partitionBy("part")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_prefix_sums = partitioned.join(broadcast(offsets), "part").withColumns(
        {
            "rows_before": col("part_rows") + row_number().over(window) - 1,
            "bytes_before": col("part_bytes")
            + F.sum("size").over(window)
            - col("size"),
        }
    )
    return with_prefix_sums, sum(sizes), max(max_sizes)


def _array_literal(values) -> Column:
    """Build a constant array, passing all values to the JVM in one call regardless of length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order yields its rows in slot order.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
