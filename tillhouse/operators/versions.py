"""Operators for versioned records: deduplication, new-key detection, upserts and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, struct, when

from tillhouse.functions.text import quoted
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    split_by_keys,
    anti_join_keys,
)

# Deduplication order for insert-only loads: the last row of a key's earliest delivery ranks highest.
FIRST_DELIVERY_ORDER = "struct(-unix_date(delivered), row_no)"


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str = "row_no",
    **extra_aggs: Column,
) -> DataFrame:
    """Return the row with the highest `order` for each key, including null keys.

    `order` is a SQL expression that must have no ties. `extra_aggs` adds aggregates over all of a key's rows.
    Uses an aggregation instead of a window, so a key with millions of versions is reduced before the shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    latest_values = [
        F.expr(f"max_by({name}, {order}) AS {name}") for name in value_columns
    ]
    aggregates = [expr.alias(name) for name, expr in extra_aggs.items()]
    return (
        df.groupBy(*keys)
        .agg(*latest_values, *aggregates)
        .selectExpr(*map(quoted, [*df.columns, *extra_aggs]))
    )


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key."""
    return df.filter(col(key).isNotNull())


def existing_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys as a single-column DataFrame, without collecting them to the driver."""
    return drop_null_keys(df, key).select(key).distinct()


def filter_new_rows(batch_df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose key is not in the target. Duplicates are kept, and null keys count as new."""
    target_keys_df = prefilter_by_keys(target_df.select(key), batch_df, key).withColumn(
        "_stored", lit(True)
    )
    return (
        lookup_join(batch_df, target_keys_df, key)
        .filter(col("_stored").isNull())
        .drop("_stored")
    )


def first_delivered_rows(
    feed_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Return the row an insert-only load would select for each non-null key that is not in the target."""
    first_versions_df = latest_per_key(
        drop_null_keys(feed_df, key), key, FIRST_DELIVERY_ORDER
    )
    return first_versions_df.join(
        prefilter_by_keys(target_df.select(key), feed_df, key), key, "left_anti"
    )


def apply_corrections(target_df: DataFrame, feed_df: DataFrame, key: str) -> DataFrame:
    """Return each key's current version: its latest feed row, falling back to its target row."""
    changes_df = latest_per_key(drop_null_keys(feed_df, key), key).select(
        *target_df.columns
    )
    return anti_join_keys(target_df, changes_df, key).unionByName(changes_df)


def insert_missing_keys(
    target_df: DataFrame, feed_df: DataFrame, key: str
) -> DataFrame:
    """Return the target rows unchanged, plus the latest feed row for each key missing from the target."""
    inserts_df = latest_per_key(drop_null_keys(feed_df, key), key).join(
        target_df, key, "left_anti"
    )
    return target_df.unionByName(inserts_df.select(*target_df.columns))


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    compare_columns: Sequence[str],
    sequence_column: str | None = None,
) -> DataFrame:
    """Merge `changes_df` into `target_df`. Both must have one row per key.

    Only columns present in `changes_df` are overwritten, including with nulls. The added `outcome` column is
    "inserted", "updated", "same" (no difference in `compare_columns`), or null if no change was applied.
    If `sequence_column` is given, a change applies only when its sequence value is higher than the target row's.

    Target rows that cannot match any change bypass the join and its shuffle.
    """
    candidates_df, unaffected_df = split_by_keys(target_df, changes_df, key)
    joined_df = candidates_df.selectExpr(key, "struct(*) AS old").join(
        changes_df.selectExpr(key, "struct(*) AS new"), key, "full"
    )
    old, new = col("old"), col("new")
    should_apply = new.isNotNull()
    if sequence_column:
        should_apply &= coalesce(new[sequence_column] > old[sequence_column], lit(True))

    def merge_column(name: str) -> Column:
        return (
            when(should_apply, new[name]).otherwise(old[name])
            if name in changes_df.columns
            else old[name]
        )

    before, after = (
        struct(*(side[name].alias(name) for name in compare_columns))
        for side in (old, new)
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(before == after, "same")
        .otherwise("updated")
    )
    columns = (merge_column(name).alias(name) for name in target_df.columns)
    return union_all(
        [
            joined_df.select(*columns, when(should_apply, outcome).alias("outcome")),
            unaffected_df,
        ]
    )


def build_state_history(
    initial_df: DataFrame, feed_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each key's initial state, with a null `delivered`, and its latest state in each delivery.

    A key has at most one state per delivery, which bounds the size of any window partitioned by key.
    """
    states_df = latest_per_key(
        drop_null_keys(feed_df, key).select(key, "delivered", "row_no", *columns),
        [key, "delivered"],
    )
    return union_all([states_df.drop("row_no"), initial_df.select(key, *columns)])


def as_of_join(
    events_df: DataFrame, states_df: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time. Unmatched events get nulls.

    A state with a null time is valid from the beginning. Events and states are unioned and sorted into one
    timeline per key instead of being joined pairwise. Pre-aggregate the events by key and time so that the
    length of each timeline is bounded by the number of calendar dates.
    """
    value_columns = [
        name for name in states_df.columns if name not in (key, time_column)
    ]
    timeline_df = union_all(
        [
            events_df,
            states_df.select(key, time_column, struct(*value_columns).alias("_state")),
        ]
    )
    is_event = col("_state").isNull()
    running_window = (
        Window.partitionBy(key)
        .orderBy(time_column, is_event)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled_df = timeline_df.withColumn(
        "_in_force", last("_state", ignorenulls=True).over(running_window)
    )
    return forward_filled_df.filter(is_event).select(*events_df.columns, "_in_force.*")
