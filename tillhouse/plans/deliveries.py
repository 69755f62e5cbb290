"""Batching and deduplication of pending deliveries.

Each delivery is committed separately, but several share one pass over the data. Backfilling a week therefore
compares the incoming keys with the stored history once instead of seven times.
"""

import datetime
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_position, col, count, count_if, lit

from tillhouse.operators.cleaning import clean, deduplicate_city_lookup
from tillhouse.operators.frames import PART_COLUMN
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.versions import latest_per_key
from tillhouse.schema import DATE, Table
from tillhouse.sources.extract import list_delivery_dates

MAX_DELIVERIES_PER_PASS = 16


@dataclass(frozen=True)
class Deliveries:
    """Cleaned, typed delivery data for a subset of the tables.

    Attributes:
        days: the delivery dates, in ascending order.
        tables: each table's rows, with the delivery date in `delivered`. `row_no` (any sortable type) defines their order.
    """

    days: Sequence[datetime.date | None]
    tables: Mapping[Table, DataFrame]

    @classmethod
    def one(
        cls, day: datetime.date | None, tables: Mapping[Table, DataFrame]
    ) -> "Deliveries":
        """Create a single delivery from the given tables."""
        delivery_date = lit(day).cast(DATE)
        return cls(
            [day],
            {
                table: df.withColumn("delivered", delivery_date)
                for table, df in tables.items()
            },
        )

    @classmethod
    def from_feeds(
        cls, feeds: Mapping[Table, DataFrame], cities_df: DataFrame | None = None
    ) -> "Deliveries":
        """Create cleaned deliveries from feed tables, using the last city lookup row for each spelling."""
        lookup_df = None if cities_df is None else deduplicate_city_lookup(cities_df)
        return cls(list_delivery_dates(feeds.values()), clean(feeds, lookup_df))

    def only(self, days: Sequence[datetime.date | None]) -> "Deliveries":
        if list(days) == list(self.days):
            return self
        is_selected = col("delivered").isin(*days)
        return Deliveries(
            days, {table: df.filter(is_selected) for table, df in self.tables.items()}
        )

    def passes(self) -> Iterator["Deliveries"]:
        """Yield the deliveries in order, in batches of at most `MAX_DELIVERIES_PER_PASS`."""
        for start in range(0, len(self.days), MAX_DELIVERIES_PER_PASS):
            yield self.only(self.days[start : start + MAX_DELIVERIES_PER_PASS])

    def rows(self, table: Table) -> DataFrame:
        """Return a table's rows, with the index of their delivery in `days` as `part_no`."""
        if len(self.days) == 1:
            return self.tables[table].withColumn(PART_COLUMN, lit(0))
        return self.tables[table].withColumn(
            PART_COLUMN, array_position(lit(list(self.days)), col("delivered")) - 1
        )

    def stored_ids(self, table: Table, target_df: DataFrame) -> DataFrame:
        """Return the target's key column, prefiltered to the keys that may also appear in these deliveries."""
        return prefilter_by_keys(
            target_df.select(table.key), self.tables[table], table.key
        )


def deduplicate_deliveries(
    df: DataFrame,
    target_keys_df: DataFrame,
    loads: Column | None = None,
    **extra_aggs: Column
) -> DataFrame:
    """Keep the last row per key and delivery, adding `is_new` to flag non-null keys that are not yet loaded.

    Duplicates are reduced before the shuffle, so each key's window has one row per delivery.

    Args:
        df: the output of `Deliveries.rows`.
        target_keys_df: the target's key column before the first of these deliveries.
        loads: predicate for whether a new row is loaded, after which its key is no longer new. Defaults to all rows.
        extra_aggs: additional aggregates per key and delivery.
    """
    (key,) = target_keys_df.columns
    latest_df = latest_per_key(df, [key, PART_COLUMN], **extra_aggs).join(
        target_keys_df.withColumn("_stored", lit(True)), key, "left"
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(PART_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_loaded_before = (count("*") if loads is None else count_if(loads)).over(
        preceding_window
    )
    is_new = col(key).isNotNull() & col("_stored").isNull() & (n_loaded_before == 0)
    return latest_df.withColumn("is_new", is_new).drop("_stored")
