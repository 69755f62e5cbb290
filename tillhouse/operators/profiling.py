"""Table profiling: shape, data types, null counts, duplicate rows, distinct counts and frequent values."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tillhouse.functions.text import is_placeholder, named, quoted
from tillhouse.operators.frames import union_all
from tillhouse.session import map_concurrently

# HyperLogLog sketches with 2**14 registers: at most 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14
# Hash buckets per potentially frequent value. At most 1 in 32 rare values lands in a frequent bucket and is counted.
_BUCKETS_PER_FREQUENT = 32


def profile_datasets(
    datasets: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Profile each dataset and union the results, with the dataset name in a leading `dataset` column."""
    return union_all(
        profile_fn(df).select(lit(name).alias("dataset"), "*")
        for name, df in datasets.items()
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, type, `n_null` and `n_hidden_null`, plus the table's shape, in one scan.

    `n_hidden_null` counts blank and placeholder strings. NaN counts as null.
    """
    return _profile(df, df.schema.fields, copies="1").drop("n_duplicate_rows")


def full_profile(df: DataFrame) -> DataFrame:
    """Return `column_profile` plus the duplicate count `n_duplicate_rows`. Still one scan, but requires a shuffle."""
    distinct_df = df.groupBy(*map(named, df.columns)).agg(count("*").alias("_copies"))
    return _profile(distinct_df, df.schema.fields, copies="_copies")


def _profile(df: DataFrame, fields: Sequence[StructField], copies: str) -> DataFrame:
    def count_sql(condition: str) -> str:
        return f"coalesce(sum(if({condition}, {copies}, 0)), 0)"

    def null_count_sql(field: StructField) -> str:
        column = quoted(field.name)
        may_be_nan = isinstance(field.dataType, FloatType | DoubleType)
        return count_sql(
            f"isnull({column}) OR isnan({column})"
            if may_be_nan
            else f"isnull({column})"
        )

    string_columns = {
        i: named(field.name)
        for i, field in enumerate(fields)
        if isinstance(field.dataType, StringType)
    }
    placeholder_counts = (
        count_sql(f"_hidden_{i}") if i in string_columns else "0L"
        for i in range(len(fields))
    )
    flagged_df = df.withColumns(
        {f"_hidden_{i}": is_placeholder(column) for i, column in string_columns.items()}
    )
    stats_df = flagged_df.selectExpr(
        f"array({', '.join(map(null_count_sql, fields))}) AS n_null",
        f"array({', '.join(placeholder_counts)}) AS n_hidden_null",
        f"{count_sql('true')} AS n_rows",
        f"{count_sql('true')} - count(*) AS n_duplicate_rows",
    )
    names = lit([field.name for field in fields])
    types = lit([field.dataType.simpleString() for field in fields])
    return stats_df.select("*", types.alias("types"), posexplode(names)).selectExpr(
        "col AS column_name",
        "pos + 1 AS column_no",
        "types[pos] AS data_type",
        "n_rows",
        f"{len(fields)} AS n_cols",
        "n_null[pos] AS n_null",
        "n_hidden_null[pos] AS n_hidden_null",
        "n_duplicate_rows",
    )


def approx_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count `n_filled` and HyperLogLog estimate `n_distinct`, in one scan."""

    def build_column_stats(name: str) -> Column:
        column = named(name)
        sketch = hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), SKETCH_BITS)
        return struct(
            lit(name).alias("column_name"),
            count(column).alias("n_filled"),
            least(hll_sketch_estimate(sketch), count(column)).alias("n_distinct"),
        )

    return df.agg(array(*map(build_column_stats, df.columns)).alias("columns")).select(
        inline("columns")
    )


def frequent_values(df: DataFrame, columns: Sequence[str], support: float) -> DataFrame:
    """Return the values whose share of a column's non-null rows exceeds `support`.

    The output columns are `column_name`, `id`, `n_filled` and `n_rows`. All `columns` must have the same type.

    The first scan counts rows per hash bucket. A frequent value always falls in a frequent bucket, and there are
    fewer than 1 / support of those, so the second scan computes exact counts for only the values in them.
    """
    max_frequent = math.ceil(1 / support)
    bucket = expr(f"pmod(xxhash64(id), {max_frequent * _BUCKETS_PER_FREQUENT})")

    def find_in_column(name: str) -> DataFrame:
        values_df = (
            df.select(named(name).alias("id")).dropna().withColumn("bucket", bucket)
        )
        rollup_df = (
            values_df.groupBy("bucket")
            .count()
            .rollup("bucket")
            .agg(F.sum("count").alias("n_rows"))
        )
        bucket_sizes = dict(rollup_df.orderBy(desc("n_rows")).take(max_frequent + 1))
        n_non_null = bucket_sizes.pop(None, None) or 0
        bucket_ids = ",".join(
            str(bucket_id)
            for bucket_id, n_rows in bucket_sizes.items()
            if n_rows > n_non_null * support
        )
        counts_df = (
            values_df.filter(f"bucket IN ({bucket_ids or 'NULL'})")
            .groupBy("id")
            .agg(count("*").alias("n_rows"))
        )
        return counts_df.filter(col("n_rows") > n_non_null * support).select(
            lit(name).alias("column_name"),
            "id",
            lit(n_non_null).cast("long").alias("n_filled"),
            "n_rows",
        )

    return union_all(
        map_concurrently(df.sparkSession, columns, find_in_column).values()
    )
