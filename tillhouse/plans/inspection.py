"""Exploratory reports on a directory of raw CSV datasets, before cleaning or loading."""

import logging
from collections.abc import Mapping

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import exploration
from tillhouse.analytics.cities import find_unknown_cities
from tillhouse.operators.cleaning import clean, unparsed_dates
from tillhouse.operators.conform import conform
from tillhouse.operators.distributions import boxplot
from tillhouse.operators.profiling import full_profile, profile_datasets
from tillhouse.schema import (
    CITY_LOOKUP,
    DATES,
    RAW_DATASETS,
    SALES,
    STAR_TABLES,
    STORES,
    Table,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.csv_files import (
    UnreadableDatasetError,
    infer_types,
    is_input_error,
    read_raw_dataset,
)
from tillhouse.sources.scratch import materialize

logger = logging.getLogger(__name__)


def inspect_raw(
    spark: SparkSession, raw_dir: object, n_preview_rows: int = 3
) -> dict[str, DataFrame]:
    """Return reports keyed by name: a profile, dataset previews, values that cleaning would lose, and chart data.

    Each file is parsed once. Missing or malformed files are logged and skipped, along with the reports that need them.
    """
    datasets = _read_valid_datasets(spark, raw_dir)
    typed_datasets = map_concurrently(
        spark, datasets, lambda name: infer_types(datasets[name].drop("row_no"))
    )
    reports = (
        {"profile": profile_datasets(typed_datasets, full_profile)} if datasets else {}
    )
    for name, df in datasets.items():
        reports[f"first_{name}"] = (
            df.orderBy("row_no").limit(n_preview_rows).drop("row_no")
        )

    raw_tables = {
        table: datasets[table.dataset]
        for table in STAR_TABLES
        if table.dataset in datasets
    }
    if STORES in raw_tables and CITY_LOOKUP in datasets:
        reports["unknown_cities"] = find_unknown_cities(
            raw_tables[STORES], datasets[CITY_LOOKUP]
        )
    if DATES in raw_tables:
        reports["unparsed_dates"] = unparsed_dates(raw_tables[DATES]).drop("row_no")
    if SALES in raw_tables:
        reports |= _build_chart_data(
            {table: conform(df, table) for table, df in clean(raw_tables).items()}
        )
    return reports


def _read_valid_datasets(spark: SparkSession, raw_dir: object) -> dict[str, DataFrame]:
    def try_read_dataset(name: str) -> DataFrame | None:
        try:
            return materialize(read_raw_dataset(spark, raw_dir, name))
        except (UnreadableDatasetError, SparkRuntimeException) as error:
            if not is_input_error(error):
                raise
            logger.error("%s.csv is left out: %s", name, error)
            return None

    return {
        name: df
        for name, df in map_concurrently(spark, RAW_DATASETS, try_read_dataset).items()
        if df is not None
    }


def _build_chart_data(tables: Mapping[Table, DataFrame]) -> dict[str, DataFrame]:
    sales_df = materialize(tables[SALES].select(SALES.columns))
    charts = {
        "top_products": exploration.top_products(sales_df),
        "revenue_histogram": exploration.revenue_histogram(sales_df).orderBy("bin"),
        "revenue_curve": exploration.revenue_curve(sales_df).orderBy("point_no"),
        "quantity_boxplot": boxplot(sales_df, "qtysold"),
    }
    if STORES in tables:
        charts["revenue_by_city"] = exploration.revenue_by_city(
            sales_df, tables[STORES]
        )
    if DATES in tables:
        charts["revenue_by_month"] = exploration.revenue_by_month(
            sales_df, tables[DATES]
        )
    return charts
