"""Temporary output locations for the built-in jobs, under the cluster's shared directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import clean
from tillhouse.schema import CITY_LOOKUP, STAR_TABLES, Table
from tillhouse.sources.cleaned_zone import CleanedZone
from tillhouse.sources.csv_files import write_raw_extract
from tillhouse.sources.extract import Extract
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import create_work_folder
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse


def create_temp_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, create_work_folder(spark, "store"))


def create_temp_cleaned_zone(spark: SparkSession) -> CleanedZone:
    return CleanedZone(spark, create_work_folder(spark, "cleaned"))


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_work_folder(spark, "warehouse"))


def opening_warehouse(extract: Extract, *tables: Table) -> Warehouse:
    """Seed a temporary warehouse with the base rows of `tables` (default: all four), without validation."""
    warehouse = create_temp_warehouse(extract.spark)
    warehouse.adopt(clean(extract.bases(tables or STAR_TABLES)))
    return warehouse


def as_raw_files(
    extract: Extract, tables: Mapping[Table, DataFrame], folder: Location
) -> Location:
    """Write the tables and city lookup, with rows unchanged, as the five raw CSV datasets the load jobs read."""
    datasets = {table.dataset: df for table, df in tables.items()} | {
        CITY_LOOKUP: extract.city_lookup()
    }
    return write_raw_extract(datasets, folder)
