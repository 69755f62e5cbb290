"""Repartitioning that scales the number of partitions with the data to keep their size bounded."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# With a few numeric columns, this many rows take well under 100 MB in a hash table or a sort.
ROWS_PER_TASK = 500_000


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by `keys` into one partition per `ROWS_PER_TASK` of `n_rows`, and at least one per core.

    A later aggregation, join or window on these keys needs no further shuffle. By default, Spark would partially
    aggregate each whole input split and size partitions by compressed bytes, which greatly understates memory use.

    There is no map-side combine before this shuffle, so it suits keys with few rows each. Input that fits in one
    task is returned unchanged.
    """
    if n_rows <= ROWS_PER_TASK:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(n_rows / ROWS_PER_TASK), n_cores), *keys)
