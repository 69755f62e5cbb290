"""Queries that find violations of the star schema's constraints, which Parquet does not enforce."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillhouse.functions.text import concat_matching_names, stored_length
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import is_broadcastable, lookup_join
from tillhouse.schema import Table

# Sentinel epoch days before and after any real date, for ids that are always or never present in a dimension.
_ALWAYS, _NEVER = -(2**31), 2**31 - 1


def length_violations(table: Table) -> dict[str, Column]:
    """Map each length-limited string column to a predicate that is true when its value exceeds the limit."""
    return {
        name: stored_length(col(name)) > limit
        for name, limit in table.text_limits.items()
    }


def too_long(table: Table, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate that is true when any string column (among `columns`, if given) exceeds its length limit."""
    checks = (
        check
        for name, check in length_violations(table).items()
        if columns is None or name in columns
    )
    return reduce(operator.or_, checks, lit(False))


def invalid_columns(table: Table, df: DataFrame) -> Column:
    """Return the names of each row's invalid columns, or null if there are none.

    Uses `bad_columns` from `conform` when present. Input that is already typed is only checked for length.
    """
    return (
        col("bad_columns")
        if "bad_columns" in df.columns
        else concat_matching_names(length_violations(table))
    )


def find_invalid_keys(
    df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the null or duplicate keys within each group, with their row count in `n_rows`."""
    counts = df.groupBy(*group_cols, key).agg(count("*").alias("n_rows"))
    return counts.filter(col(key).isNull() | (col("n_rows") > 1))


def find_invalid_key_blocks(
    df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the blocks of 64 consecutive ids that contain a duplicate, with `n_rows`. Null ids have a null `block`.

    This is a cheap way to validate a key. Each task records its ids in one 64-bit bitmap per block, so
    consecutive ids shuffle 64 times fewer rows than in `find_invalid_keys`.
    """
    blocks = df.groupBy(*group_cols, expr(f"shiftright({key}, 6) AS block")).agg(
        expr("count(*) AS n_rows"),
        expr(f"bit_count(bit_or(shiftleft(1L, int({key} & 63)))) AS n_ids"),
    )
    return blocks.filter("block IS NULL OR n_rows > n_ids")


def count_invalid_key_versions(
    df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Like `find_invalid_keys`, but also count distinct rows per key as `n_versions`. 1 means exact duplicates."""
    versions = df.groupBy(*df.columns).agg(count("*").alias("n_copies"))
    counts = versions.groupBy(*group_cols, key).agg(
        F.sum("n_copies").alias("n_rows"), count("*").alias("n_versions")
    )
    return counts.filter(col(key).isNull() | (col("n_rows") > 1))


def flag_orphans(
    sales: DataFrame,
    dimensions: Mapping[Table, DataFrame],
    materialize_fn: Callable[[DataFrame], DataFrame],
    by_day: bool = False,
) -> DataFrame:
    """Add an `orphan` flag that is true when any non-null foreign key of a sale has no matching dimension row.

    A dimension that is too large to broadcast is compared with the distinct foreign keys in the sales. Only the
    few missing or potentially late-arriving ids are joined back, which avoids shuffling the sales.

    Args:
        dimensions: dimension tables with one row per key.
        materialize_fn: persists those ids for as long as the caller needs the result.
        by_day: if true, a dimension row doesn't match a sale with an earlier `delivered` date.
    """
    joined, orphan_conditions = sales, []
    sale_day = f"coalesce({'unix_date(delivered)' if by_day else 'NULL'}, {_NEVER - 1})"
    for table, dim_df in dimensions.items():
        key, since_col = table.key, f"_{table.key}_since"
        dim_day = (
            "unix_date(delivered)"
            if by_day and "delivered" in dim_df.columns
            else "NULL"
        )
        lookup = dim_df.selectExpr(
            key, f"coalesce({dim_day}, {_ALWAYS}) AS {since_col}"
        )
        default_since = _NEVER
        if not is_broadcastable(lookup):
            referenced_ids = (
                sales.select(key)
                .distinct()
                .join(lookup, key, "left")
                .fillna(_NEVER, since_col)
            )
            lookup = materialize_fn(referenced_ids.filter(f"{since_col} > {_ALWAYS}"))
            default_since = _ALWAYS
        joined = lookup_join(joined, lookup, key)
        orphan_conditions.append(
            f"({key} IS NOT NULL AND coalesce({since_col}, {default_since}) > {sale_day})"
        )
    return joined.selectExpr(
        *sales.columns, f"{' OR '.join(orphan_conditions)} AS orphan"
    )


def find_missing_foreign_keys(
    sales: DataFrame,
    dimensions: Mapping[Table, DataFrame],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the foreign keys missing from their dimension within each group, as `column_name`, `id` and `n_rows`.

    Each foreign key column is aggregated separately before the join, so a hot key costs no more than a rare one.
    """

    def select_ids(table: Table, df: DataFrame, *extra_exprs: str) -> DataFrame:
        return df.selectExpr(
            *group_cols,
            f"'{table.key}' AS column_name",
            f"{table.key} AS id",
            *extra_exprs,
        )

    counts = {
        table: sales.groupBy(*group_cols, table.key).count() for table in dimensions
    }
    referenced_ids = union_all(
        select_ids(table, df, "count AS n_rows") for table, df in counts.items()
    )
    dim_ids = union_all(select_ids(table, df) for table, df in dimensions.items())
    return referenced_ids.filter("id IS NOT NULL").join(
        dim_ids, dim_ids.columns, "left_anti"
    )
