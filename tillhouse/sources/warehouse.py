"""Star schema storage: four Parquet tables, laid out for data skipping and committed atomically."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.types import DataType, DoubleType, StructType

from tillhouse.operators.frames import PART_COLUMN, empty_dataframe
from tillhouse.operators.joins import lookup_join, prefilter_by_keys
from tillhouse.schema import DATE, ID, SALES, STAR_TABLES, TEXT, Table, build_schema
from tillhouse.session import map_concurrently
from tillhouse.sources.store import StagedWrite, TableStore

# Row lineage columns. Incremental loads and merges write these; for other rows they read as null.
LINEAGE_TYPES = {"delivered": DATE, "source_row_no": ID, "last_merge": TEXT}

QUARANTINE = "quarantine"
LEDGER = "ledger"
_DELIVERED_ROW_TYPES = {"table_name": TEXT, "delivered": DATE, "row_no": ID, "id": ID}

_MAX_PUSHED_IDS = 2000

LOAD_COUNTS = (
    "rows_read",
    "rows_null_key",
    "rows_skipped",
    "rows_repeated",
    "rows_written",
    "rows_after",
)
_LOG_TYPES = {
    "delivered": DATE,
    "table_name": TEXT,
    **dict.fromkeys(LOAD_COUNTS, ID),
    "seconds": DoubleType(),
    "n_in_pass": ID,
}


class Warehouse:
    """Reads the committed tables and stages new rows. The load plans commit them through `store`.

    Args:
        root: the warehouse's root folder.
        database: the catalog database in which loads publish views; by default, views are session-scoped.
    """

    def __init__(self, spark: SparkSession, root: object, database: str | None = None):
        self.spark = spark
        self.database = database
        self.store = TableStore(spark, root)
        # KPI views reference the table views by name, so they are defined only once across a series of commits.
        self.has_kpi_views = False

    def create(self) -> None:
        """Create any of the four star schema tables that don't exist."""
        self.store.create({table.name: table.schema for table in STAR_TABLES})

    def clear(self, tables: Iterable[Table] = STAR_TABLES) -> None:
        """Truncate tables and delete their ledger and quarantine rows. By default, resets the whole warehouse."""
        schemas = {table.name: table.schema for table in tables}
        is_other_table = ~col("table_name").isin(*schemas)
        staged_writes = [
            self.store.stage(name, df.filter(is_other_table))
            for name, df in self.records().items()
        ]
        self.store.commit(empty=schemas, replace=staged_writes)

    def records(self) -> dict[str, DataFrame]:
        """Return the ledger and quarantine tables by name, omitting any that don't exist."""
        readers = {LEDGER: self.ledger, QUARANTINE: self.quarantine}
        return {name: read() for name, read in readers.items() if self.store.has(name)}

    def no_records(self) -> dict[str, StructType]:
        """Return the schemas of the audit tables that a full reload must truncate so any delivery can be reloaded."""
        return {name: df.schema for name, df in self.records().items()}

    def adopt(self, tables: Mapping[Table, DataFrame]) -> None:
        """Overwrite tables with typed rows, without validating or shuffling. Use for data validated elsewhere."""

        def stage_table(table: Table) -> StagedWrite:
            return self.store.stage(table.name, tables[table].select(table.columns))

        self.store.commit(
            replace=map_concurrently(self.spark, tables, stage_table).values(),
            empty=self.no_records(),
        )

    def read(
        self, table: Table, lineage: bool = False, paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table as of the latest commit, or return an empty DataFrame if it was never created."""
        return self._read_or_empty(
            table.name, table.types | (LINEAGE_TYPES if lineage else {}), paths
        )

    def tables(self) -> dict[Table, DataFrame]:
        """Return a consistent snapshot of all four tables, even during a concurrent commit."""
        while True:
            version = self.store.version
            tables = {table: self.read(table) for table in STAR_TABLES}
            if version == self.store.version:
                return tables

    def sales_where(self, dimension: Table, condition: Column) -> DataFrame:
        """Return the sales whose dimension row matches a condition, such as a region or a month.

        Up to `_MAX_PUSHED_IDS` matching ids are pushed down to the fact scan to skip data; larger sets are joined.
        """
        sales = self.read(SALES)
        ids_df = self.read(dimension).filter(condition).select(dimension.key)
        collected_ids = [row[0] for row in ids_df.take(_MAX_PUSHED_IDS + 1)]
        if len(collected_ids) > _MAX_PUSHED_IDS:
            return lookup_join(
                prefilter_by_keys(sales, ids_df, dimension.key),
                ids_df,
                dimension.key,
                "inner",
            )
        return sales.filter(col(dimension.key).isin(collected_ids))

    def added(self, table: Table, since: int = 0) -> DataFrame:
        """Return the rows appended after both version `since` and the table's last rewrite, with their lineage."""
        return self.read(table, lineage=True, paths=self.added_paths(table, since))

    def added_paths(self, table: Table, since: int = 0) -> list[str]:
        """Return the paths of the `added` rows, or an empty list if there are none. Runs no Spark job."""
        if not self.store.has(table.name):
            return []
        return self.store.paths(
            table.name, max(since, self.store.rewritten_at(table.name))
        )

    def stage(
        self,
        table: Table,
        df: DataFrame,
        cluster: bool = False,
        n_files: int | None = None,
    ) -> StagedWrite:
        """Stage rows in the table's sort order, so readers can skip data using Parquet min/max statistics.

        With `cluster`, rows are also range-partitioned so that files don't overlap. A fact file then holds a range
        of days, or on a busy day a range of stores, and is sorted by store: day filters skip files, and store
        filters skip files or pages. The key is the last range column, so a skewed day and store pair is split too.
        `n_files` sets the number of ranges and defaults to the number of shuffle partitions.
        """
        df = _select_stored_columns(table, df)
        sort_columns = table.sort_by
        if cluster:
            date_columns = ("dateid",) if table is SALES else ()
            n_partitions_arg = (n_files,) if n_files else ()
            df = df.repartitionByRange(
                *n_partitions_arg, *date_columns, *sort_columns, table.key
            )
            sort_columns = (*sort_columns, *date_columns)
        return self.store.stage(table.name, df.sortWithinPartitions(*sort_columns))

    def stage_parts(
        self, table: Table, df: DataFrame, n_parts: int
    ) -> list[StagedWrite]:
        """Like `stage`, but split the rows across several commits by `part_no`."""
        if n_parts == 1:
            return [self.stage(table, df)]
        sorted_df = _select_stored_columns(table, df, PART_COLUMN).sortWithinPartitions(
            PART_COLUMN, *table.sort_by
        )
        return self.store.stage_parts(table.name, sorted_df, n_parts)

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined by loads, each with its `reason` and its values as a JSON `record`."""
        return self._read_or_empty(
            QUARANTINE, _DELIVERED_ROW_TYPES | {"reason": TEXT, "record": TEXT}
        )

    def ledger(self) -> DataFrame:
        """Return the `outcome` and value hash of every row in deliveries loaded with row-level tracking."""
        return self._read_or_empty(
            LEDGER, _DELIVERED_ROW_TYPES | {"outcome": TEXT, "row_hash": ID}
        )

    def load_log(self) -> DataFrame:
        """Return per-table row counts and durations for every committed load."""
        return self.store.read_log(build_schema(_LOG_TYPES))

    def _read_or_empty(
        self,
        name: str,
        types: Mapping[str, DataType],
        paths: Sequence[str] | None = None,
    ) -> DataFrame:
        schema = build_schema(types)
        return (
            self.store.read(name, schema, paths)
            if self.store.has(name)
            else empty_dataframe(self.spark, schema)
        )


def _select_stored_columns(
    table: Table, df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select a table's columns and any lineage. `bad_columns` is kept for pre-commit checks; readers ignore it."""
    metadata_columns = [
        name for name in (*LINEAGE_TYPES, "bad_columns") if name in df.columns
    ]
    return df.selectExpr(*table.columns, *metadata_columns, *extra_columns)


def to_quarantine_rows(table: Table, df: DataFrame, reason: Column) -> DataFrame:
    """Convert rows of any table to the quarantine schema, preserving `part_no` if present."""
    input_columns = df.columns
    return df.select(
        lit(table.name).alias("table_name"),
        *(
            name
            for name in ("delivered", "row_no", PART_COLUMN)
            if name in input_columns
        ),
        col(table.key).alias("id"),
        reason.alias("reason"),
        to_json(
            struct(*(name for name in table.columns if name in input_columns))
        ).alias("record"),
    )
