"""Read-only data quality checks on incremental deliveries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import deliveries, history
from tillhouse.operators import versions
from tillhouse.operators.frames import union_all
from tillhouse.schema import DATES, DIMENSIONS, SALES
from tillhouse.sources.extract import Extract


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and duplicate primary keys that would cause a full load to reject a delivery."""
    return deliveries.find_primary_key_violations(Extract(spark, data_dir).feeds())


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered sales that reference a product, store or date missing at delivery time."""
    extract = Extract(spark, data_dir)
    return deliveries.find_foreign_key_violations(
        extract.bases(DIMENSIONS), extract.feeds()
    )


def existing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing sale ids that an incremental load compares a delivery against."""
    return versions.existing_keys(Extract(spark, data_dir).base(SALES), SALES.key)


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered sales whose id is not in the base table."""
    extract = Extract(spark, data_dir)
    return versions.filter_new_rows(extract.feed(SALES), extract.base(SALES), SALES.key)


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current sales each type of KPI view includes or drops due to null or orphaned foreign keys."""
    extract = Extract(spark, data_dir)
    sales_df = versions.apply_corrections(
        extract.base(SALES), extract.feed(SALES), SALES.key
    )
    dimension_keys = {
        table: versions.existing_keys(
            union_all([extract.base(table), extract.feed(table)]), table.key
        )
        for table in DIMENSIONS
    }
    return deliveries.reconcile_views(sales_df, dimension_keys)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections that an insert-only load skips, with their revenue impact."""
    extract = Extract(spark, data_dir)
    return deliveries.find_ignored_corrections(extract.base(SALES), extract.feed(SALES))


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue that each delivery's new and late-arriving sales add to each month."""
    extract = Extract(spark, data_dir)
    calendar_df = versions.insert_missing_keys(
        extract.base(DATES), extract.feed(DATES), DATES.key
    )
    return deliveries.late_sales_restatement(
        extract.base(SALES), extract.feed(SALES), calendar_df
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each delivery's revenue and quantity distributions relative to the base sales."""
    extract = Extract(spark, data_dir)
    return deliveries.delivery_drift(extract.base(SALES), extract.feed(SALES))


def dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes to existing products, stores and dates per delivery and column."""
    extract = Extract(spark, data_dir)
    return history.count_dimension_changes(
        extract.bases(DIMENSIONS), extract.feeds(DIMENSIONS)
    )
