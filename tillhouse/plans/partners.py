"""Ingestion of partner extracts. All folders share a few Spark jobs, but each is accepted or rejected independently."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    element_at,
    lit,
    max_by,
    when,
)

from tillhouse.analytics.raw_files import build_load_status_report
from tillhouse.functions.text import first_matching_name, stored_length
from tillhouse.operators.cleaning import enrich_calendar
from tillhouse.operators.conform import conform
from tillhouse.operators.constraints import (
    find_invalid_key_blocks,
    find_missing_foreign_keys,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import latest_per_key, filter_new_rows
from tillhouse.plans.publish import refresh_view
from tillhouse.schema import (
    CITY_LOOKUP,
    DATES,
    DIMENSIONS,
    PRODUCTS,
    RAW_DATASETS,
    SALES,
    STAR_TABLES,
    STORES,
    Table,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.csv_lines import CsvLines, is_dataset_file
from tillhouse.sources.scratch import Scratch, materialize
from tillhouse.sources.store import StagedWrite, TableStore
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# In order of precedence: a folder gets the first status that applies.
STATUSES = [
    "missing_file",
    "parse_error",
    "unknown_column",
    "bad_value",
    "bad_key",
    "orphan",
    "loaded",
]


@dataclass(frozen=True)
class Bundle:
    """The raw files from all folders, with a load status `report` for each expected file."""

    files: CsvLines
    report: DataFrame

    def dataset(self, name: str) -> DataFrame:
        """Return the untyped rows of a raw dataset from the folders where its file loaded successfully."""
        loaded_df = self.report.filter(
            (col("dataset") == name) & (col("status") == "loaded")
        )
        return _filter_by_folders(
            self.files.dataset(name).select("folder", "line_id", *RAW_DATASETS[name]),
            loaded_df,
        )


def read_bundle(lines_df: DataFrame) -> Bundle:
    """Read the five raw files in each folder. Missing or malformed files are reported and skipped."""
    files = CsvLines(lines_df, materialize)
    return Bundle(files, build_load_status_report(files))


def load_partner_extracts(store: TableStore, lines_df: DataFrame) -> DataFrame:
    """Load each folder into the star schema atomically and return its `status`.

    Partners are separated by `folder`, the first key and sort column of the four tables in `store`. Partitioning
    by folder would create many small files when there are many small partners. An accepted extract replaces the
    partner's previous one; a rejected extract leaves it in place.
    """
    with Scratch(store.spark) as scratch:
        files = CsvLines(lines_df, scratch.keep)
        cities_df = files.dataset(CITY_LOOKUP)

        def parse_table(table: Table) -> DataFrame:
            raw_df = files.dataset(table.dataset).drop("file_name", "line_id", "line")
            if table is STORES:
                raw_df = _standardize_cities_by_folder(raw_df, cities_df)
            if table is DATES:
                raw_df = enrich_calendar(raw_df)
            return scratch.keep(conform(raw_df, table))

        typed_tables = map_concurrently(store.spark, STAR_TABLES, parse_table)
        file_counts_df = files.headers.groupBy("folder").agg(
            count(_expected_columns()).alias("n_files")
        )
        orphans_df = find_missing_foreign_keys(
            typed_tables[SALES],
            {table: typed_tables[table] for table in DIMENSIONS},
            ["folder"],
        )
        status_df = _resolve_folder_status(
            _assign_status(
                file_counts_df, missing_file=col("n_files") < len(RAW_DATASETS)
            ),
            _validate_headers(files),
            _assign_status(cities_df, parse_error=col("malformed")),
            *(_validate_rows(table, typed_tables[table]) for table in STAR_TABLES),
            _assign_status(typed_tables[STORES], bad_key=col("n_matches") > 1),
            _assign_status(orphans_df, orphan=lit(True)),
        )
        _replace_folders(
            store, typed_tables, status_df.filter(col("status") == "loaded")
        )
    return status_df


def replace_products(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Replace the product table by the rows of all sound products.csv files, and return each folder's `status`.

    If several files have a product, the last line wins. If no file is sound, the table stays as it is.
    """
    with Scratch(warehouse.spark) as scratch:
        files = CsvLines(
            lines_df.filter(is_dataset_file(PRODUCTS.dataset)), scratch.keep
        )
        typed_df = scratch.keep(
            conform(files.dataset(PRODUCTS.dataset).drop("line"), PRODUCTS)
        )
        status_df = _resolve_folder_status(
            _validate_headers(files), _validate_rows(PRODUCTS, typed_df)
        )
        for status, n_files, example_folder in (
            status_df.groupBy("status").agg(count("*"), F.min("folder")).collect()
        ):
            if status == "loaded":
                accepted_df = _filter_by_folders(
                    typed_df, status_df.filter(col("status") == status)
                )
                products_df = latest_per_key(
                    accepted_df.select("line_id", *PRODUCTS.columns),
                    PRODUCTS.key,
                    "line_id",
                )
                warehouse.store.commit(replace=[warehouse.stage(PRODUCTS, products_df)])
                refresh_view(warehouse, PRODUCTS)
            else:
                logger.warning(
                    "%d product files refused for %s, for example that of %s",
                    n_files,
                    status,
                    example_folder,
                )
    return status_df


def _replace_folders(
    store: TableStore, typed_tables: Mapping[Table, DataFrame], accepted_df: DataFrame
) -> None:
    """Commit the rows of the accepted folders, rewriting only files that contain their previous rows."""

    def rewrite_table(table: Table) -> tuple[StagedWrite, list[str]]:
        df = _filter_by_folders(
            typed_tables[table].select("folder", *table.columns), accepted_df
        )
        affected_paths, retained_paths = store.split_paths(
            table.name, accepted_df, "folder"
        )
        if affected_paths:
            df = df.unionByName(
                filter_new_rows(
                    store.read(table.name, paths=affected_paths), accepted_df, "folder"
                )
            )
        return (
            store.stage(table.name, df.sortWithinPartitions("folder", *table.sort_by)),
            retained_paths,
        )

    rewrites = map_concurrently(store.spark, STAR_TABLES, rewrite_table).values()
    retained_by_table = {
        staged.table: retained_paths
        for staged, retained_paths in rewrites
        if store.has(staged.table)
    }
    store.commit(append=[staged for staged, _ in rewrites], keep=retained_by_table)


def _expected_columns() -> Column:
    """Return the columns allowed in a file, or null for an unrecognized file."""
    return coalesce(
        *(
            when(is_dataset_file(name), lit(columns))
            for name, columns in RAW_DATASETS.items()
        )
    )


def _filter_by_folders(df: DataFrame, folders_df: DataFrame) -> DataFrame:
    return lookup_join(df, folders_df.select("folder"), "folder", "inner")


def _standardize_cities_by_folder(
    stores_df: DataFrame, cities_df: DataFrame
) -> DataFrame:
    """Standardize cities using each folder's lookup, adding `n_matches` instead of one row per match.

    A store with multiple matches always causes its folder to be rejected. The rejection reason depends only on
    whether any matched name is too long, so keeping the longest name is sufficient.
    """
    lookup_df = cities_df.groupBy("folder", col("rawcity").alias("city")).agg(
        max_by("standardcity", stored_length(col("standardcity"))).alias(
            "standardcity"
        ),
        count("*").alias("n_matches"),
    )
    joined_df = lookup_join(stores_df, lookup_df, ["folder", "city"], match_nulls=True)
    return joined_df.drop("city").withColumnRenamed("standardcity", "city")


def _assign_status(df: DataFrame, **conditions: Column) -> DataFrame:
    """Return `folder` and `status` for each row. The status is null if no condition matches."""
    return df.select("folder", first_matching_name(conditions).alias("status"))


def _validate_headers(files: CsvLines) -> DataFrame:
    expected = _expected_columns()
    return _assign_status(
        files.headers.filter(expected.isNotNull()),
        parse_error=col("names").isNull(),
        unknown_column=array_size(array_except("names", expected)) > 0,
        loaded=lit(True),
    )


def _validate_rows(table: Table, typed_df: DataFrame) -> DataFrame:
    row_status_df = _assign_status(
        typed_df, parse_error=col("malformed"), bad_value=col("bad_columns").isNotNull()
    )
    return row_status_df.unionByName(
        _assign_status(
            find_invalid_key_blocks(typed_df, table.key, ["folder"]), bad_key=lit(True)
        )
    )


def _resolve_folder_status(*status_dfs: DataFrame) -> DataFrame:
    statuses = lit(STATUSES)
    first_status = element_at(
        statuses, F.min(array_position(statuses, col("status"))).cast("int")
    )
    return materialize(
        union_all(status_dfs).groupBy("folder").agg(first_status.alias("status"))
    )
