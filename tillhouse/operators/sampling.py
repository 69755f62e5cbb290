"""Exact-size stratified sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_sums
from tillhouse.sources.scratch import materialize

_ROWS_PER_BLOCK = 1_000_000


def stratified_sample(
    df: DataFrame, stratum: str, key: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly k = ceiling(n / one_in) rows from each stratum of n rows, with `weight` n / k.

    Null is its own stratum. Each row is scored by hashing the seed with its unique `key`, and the lowest scores are
    selected, so the sample is independent of the table's physical layout. Only rows scoring under twice the sampling
    rate are shuffled, except in small strata where the first pass finds too few of them. Candidates are ranked in
    blocks to avoid sorting an entire stratum in one task.
    """
    n, k = col("n"), col("k")
    score = shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)
    below_cutoff = score < 2 / one_in
    strata_df = df.groupBy(stratum).agg(
        count("*").alias("n"), count_if(below_cutoff).alias("n_likely")
    )
    strata_df = materialize(
        strata_df.withColumn("k", call_function("div", n + (one_in - 1), lit(one_in)))
    )

    candidates_df = lookup_join(
        df, strata_df, stratum, "inner", match_nulls=True
    ).filter(below_cutoff | (col("n_likely") < k))
    blocks_df = materialize(
        candidates_df.withColumn("block", floor(score * n / _ROWS_PER_BLOCK))
    )
    ranked_df = with_running_sums(blocks_df, [score, key], [stratum], place=lit(1))
    return ranked_df.filter(col("place") <= k).select(
        *df.columns, (n / k).alias("weight")
    )
