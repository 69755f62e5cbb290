"""The cleaned zone: the four cleaned datasets, stored as CSV with headers and used as input to a full load.

CSV can't be updated in place, and rewriting a whole dataset for a few rows would be wasteful. Corrections are
therefore appended to a separate dataset and merged on read, replacing older rows with the same key.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id
from pyspark.sql.types import StructType

from tillhouse.functions.numerals import to_number
from tillhouse.operators.conform import conform, conform_lines
from tillhouse.operators.versions import latest_per_key
from tillhouse.schema import ID, STAR_TABLES, TEXT, Table, build_schema
from tillhouse.sources.csv_files import CSV_FORMAT, allows_multiline
from tillhouse.sources.store import StagedWrite, TableStore


class CleanedZone:
    """Cleaned datasets, overwritten or appended to through commits to `store` so partial writes are never visible."""

    def __init__(self, spark: SparkSession, root: object):
        self.spark = spark
        self.store = TableStore(spark, root, "csv", CSV_FORMAT)
        self._lines = TableStore(spark, root, "text")
        # Cleaning warnings are committed separately so they persist even if the load is rejected.
        self.notes = TableStore(spark, self.store.root / "notes")

    def has(self, table: Table) -> bool:
        return self.store.has(table.dataset)

    def is_complete(self) -> bool:
        return all(map(self.has, STAR_TABLES))

    def stage(self, table: Table, df: DataFrame) -> StagedWrite:
        """Stage a table's columns, either typed or as strings, for a later commit."""
        return self.store.stage(table.dataset, _cast_to_strings(table, df))

    def stage_corrections(self, table: Table, df: DataFrame) -> StagedWrite:
        """Stage typed corrections, one per key. Once appended, they override existing rows with the same key."""
        versioned_df = _cast_to_strings(table, df).withColumn(
            "version", lit(str(self.store.version))
        )
        return self.store.stage(_corrections_table_name(table), versioned_df)

    def no_corrections(self, tables: Iterable[Table]) -> dict[str, StructType]:
        """Return the names and schemas of the corrections tables a commit must truncate when overwriting `tables`."""
        return {
            _corrections_table_name(table): build_schema(
                dict.fromkeys([*table.columns, "version"], TEXT)
            )
            for table in tables
        }

    def read_text(self, table: Table) -> DataFrame:
        """Read a dataset as strings, with corrections applied. Types are validated on load, not during cleaning."""
        multiline = allows_multiline(table.dataset)
        df = self.store.read(table.dataset, multiLine=multiline)
        if not self.store.count(_corrections_table_name(table)):
            return df
        corrections_df = latest_per_key(
            self.store.read(_corrections_table_name(table), multiLine=multiline),
            table.key,
            "bigint(version)",
        )
        return upsert_rows(table, df, corrections_df)

    def read(self, table: Table) -> DataFrame:
        """Read a dataset and cast it to the table's schema. Numbers that don't fit their type become null."""
        return conform(self.read_text(table), table).drop("bad_columns")

    def load(
        self, table: Table, stage_fn: Callable[[DataFrame], StagedWrite]
    ) -> StagedWrite:
        """Cast a dataset to the table's schema and stage it with `stage_fn`, including `bad_columns` from `conform`.

        An all-numeric dataset is read as text lines, which is much cheaper. Headers are then filtered out by value,
        so if the row count shows that a data row matched the header, the dataset is restaged using the CSV reader.
        """
        if not allows_multiline(table.dataset) and not self.store.count(
            _corrections_table_name(table)
        ):
            lines_df = self._lines.read(table.dataset, build_schema({"value": TEXT}))
            staged = stage_fn(
                conform_lines(
                    lines_df.filter(col("value") != ",".join(table.columns)),
                    table,
                    CSV_FORMAT,
                )
            )
            if staged.n_rows == self.store.count(table.dataset):
                return staged
            staged.discard()
        return stage_fn(conform(self.read_text(table), table))


def upsert_rows(table: Table, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert `updates_df` into `base_df` by key, returning string columns. Either input may be typed or strings."""
    base_df = _cast_to_strings(table, base_df)
    updates_df = _cast_to_strings(table, updates_df)
    key = to_number(col(table.key), ID)
    # Null or unparseable keys never match. Salt them with the partition ID to avoid skewing a single task.
    keyed_df = base_df.withColumn("_id", key).withColumn(
        "_route", coalesce("_id", spark_partition_id())
    )
    update_keys_df = updates_df.select(key.alias("_covering")).dropna()
    unmatched_df = keyed_df.join(
        update_keys_df,
        (col("_route") == col("_covering")) & col("_id").isNotNull(),
        "left_anti",
    )
    return unmatched_df.select(table.columns).unionByName(updates_df)


def _corrections_table_name(table: Table) -> str:
    return f"{table.dataset}_corrections"


def _cast_to_strings(table: Table, df: DataFrame) -> DataFrame:
    return df.selectExpr(*(f"string({name}) AS {name}" for name in table.columns))
