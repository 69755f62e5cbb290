"""Data profiling queries for the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.profiling import (
    approx_distinct,
    column_profile,
    frequent_values,
    full_profile,
    profile_datasets,
)
from tillhouse.schema import CITY_LOOKUP, DIMENSIONS, PRODUCTS, SALES, STAR_TABLES
from tillhouse.sources.extract import ARRIVAL_TYPES, Extract

# A key is frequent if it appears in more than this fraction of sales rows.
_FREQUENT_KEY_MIN_SHARE = 0.002


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, types, nulls, null placeholders and duplicate rows of the five raw datasets."""
    return profile_datasets(_read_raw_datasets(Extract(spark, data_dir)), full_profile)


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema, row count and column count of each raw dataset."""
    return _profile_columns(Extract(spark, data_dir)).drop("n_null", "n_hidden_null")


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of each raw dataset."""
    return _profile_columns(Extract(spark, data_dir)).select(
        "dataset", "column_name", "n_null"
    )


def profile_hidden_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that contain blank strings or null placeholders, with their counts."""
    hidden_nulls_df = _profile_columns(Extract(spark, data_dir)).filter(
        col("n_hidden_null") > 0
    )
    return hidden_nulls_df.select("dataset", "column_name", "n_hidden_null")


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each raw dataset."""
    dataset_profiles = profile_report(spark, data_dir).filter(col("column_no") == 1)
    return dataset_profiles.select("dataset", "n_rows", "n_duplicate_rows")


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the two large tables, sales and products."""
    extract = Extract(spark, data_dir)
    return profile_datasets(
        {f"base_{table.dataset}": extract.base(table) for table in (SALES, PRODUCTS)},
        approx_distinct,
    )


def approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product, store and date keys that appear in more than 0.2% of sales rows."""
    frequent_keys = frequent_values(
        Extract(spark, data_dir).base(SALES),
        [table.key for table in DIMENSIONS],
        _FREQUENT_KEY_MIN_SHARE,
    )
    return frequent_keys.withColumnRenamed("n_rows", "n_sales")


def _profile_columns(extract: Extract) -> DataFrame:
    return profile_datasets(_read_raw_datasets(extract), column_profile)


def _read_raw_datasets(extract: Extract) -> dict[str, DataFrame]:
    datasets = {
        f"feed_{table.dataset}": extract.feed(table) for table in STAR_TABLES
    } | {CITY_LOOKUP: extract.city_lookup()}
    return {name: df.drop(*ARRIVAL_TYPES) for name, df in datasets.items()}
