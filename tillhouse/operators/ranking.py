"""Top-N rankings and running totals that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from tillhouse.sources.scratch import materialize


def top_n(
    df: DataFrame, n: int, order: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows by `order`, per group or overall, with a 1-based rank in `place`.

    In both cases each Spark task keeps only `n` rows per group before the shuffle.
    """
    if not by:
        df = df.orderBy(*order).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def assign_range_blocks(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition by `order` and add the partition id as `block`. Each block is about one shuffle partition.

    Range boundaries are sampled, so the result is materialized to keep them stable across later reads.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("block", spark_partition_id())
    )


def with_running_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Add a running sum of each measure per group, sorted by `order` and including the current row.

    Also add each measure's group total as `<measure>_overall`.

    The input needs a `block` column that is non-decreasing in `order`, and the caller must bound the block size.
    Running sums are computed within each block and then offset by the total of the preceding blocks, so
    windows over an entire group only process one row per block.
    """
    block_keys = [*by, "block"]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals_df = df.groupBy(*block_keys).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    offsets_df = block_totals_df.select(
        *(col(key).alias(f"_{key}") for key in block_keys),
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"_before_{name}"
            )
            for name in measures
        ),
        *(
            F.sum(name).over(Window.partitionBy(*by)).alias(f"{name}_overall")
            for name in measures
        ),
    )

    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums_df = df.withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in measures.items()}
    )
    joined_df = local_sums_df.join(
        offsets_df, [col(key).eqNullSafe(col(f"_{key}")) for key in block_keys]
    )
    return joined_df.select(
        *(name for name in df.columns if name != "block"),
        *((col(name) + col(f"_before_{name}")).alias(name) for name in measures),
        *(f"{name}_overall" for name in measures),
    )
