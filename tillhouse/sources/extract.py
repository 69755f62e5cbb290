"""Read a folder of Parquet extracts: initial snapshots, incremental deliveries and partners' files as text."""

import datetime
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from tillhouse.operators.frames import union_all
from tillhouse.schema import (
    CITY_LOOKUP,
    CITY_LOOKUP_TYPES,
    DATE,
    ID,
    STAR_TABLES,
    TEXT,
    Table,
    build_schema,
)

# Every delivered row carries its arrival order (`row_no`) and delivery date.
ARRIVAL_TYPES = {"row_no": ID, "delivered": DATE}
LINE_TYPES = {"line_id": ID, "folder": TEXT, "file_name": TEXT, "line": TEXT}


def feed_types(table: Table) -> dict[str, DataType]:
    """Return the column types of a table's incremental feed."""
    return {**ARRIVAL_TYPES, **table.raw_types}


@dataclass(frozen=True)
class Extract:
    """Reads `<name>.parquet` files or folders with explicit schemas, which avoids a schema inference job."""

    spark: SparkSession
    folder: str

    def base(self, table: Table) -> DataFrame:
        """Read a table's initial snapshot. Keys are non-null and unique; values are not cleaned."""
        return self._read(f"base_{table.dataset}", table.raw_types)

    def feed(self, table: Table) -> DataFrame:
        """Read all incremental rows, unvalidated: keys may be null, duplicated or already stored."""
        return self._read(f"feed_{table.dataset}", feed_types(table))

    def bases(self, tables: Iterable[Table] = STAR_TABLES) -> dict[Table, DataFrame]:
        return {table: self.base(table) for table in tables}

    def feeds(self, tables: Iterable[Table] = STAR_TABLES) -> dict[Table, DataFrame]:
        return {table: self.feed(table) for table in tables}

    def city_lookup(self) -> DataFrame:
        """Read the lookup from city spellings to standard names. `row_no` gives the order of its entries."""
        return self._read(CITY_LOOKUP, {"row_no": ID, **CITY_LOOKUP_TYPES})

    def partner_lines(self) -> DataFrame:
        """Read partners' files, one row per line."""
        return self._read("csv_lines", LINE_TYPES)

    def _read(self, name: str, types: Mapping[str, DataType]) -> DataFrame:
        return self.spark.read.schema(build_schema(types)).parquet(
            f"{self.folder}/{name}.parquet"
        )


def list_delivery_dates(feeds: Iterable[DataFrame]) -> list[datetime.date]:
    """Return the sorted, distinct delivery dates across all feeds. Collects only one row per delivery."""
    dates_df = union_all(feed.select("delivered") for feed in feeds).distinct()
    return sorted(row.delivered for row in dates_df.collect())


def filter_by_delivery_date(
    feeds: Mapping[Table, DataFrame], delivery_date: datetime.date | None
) -> dict[Table, DataFrame]:
    """Filter each feed to the rows delivered on the given date."""
    return {
        table: feed.filter(col("delivered") == delivery_date)
        for table, feed in feeds.items()
    }
