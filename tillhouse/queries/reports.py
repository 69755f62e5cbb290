"""Product and trend reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import history, products, trends
from tillhouse.operators.versions import (
    insert_missing_keys,
    latest_per_key,
    drop_null_keys,
)
from tillhouse.queries.workspace import create_temp_store
from tillhouse.schema import DATES, PRODUCTS, SALES, STORES
from tillhouse.sources.extract import Extract


def monthly_growth_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly revenue, month-over-month and year-over-year growth, and year-to-date total."""
    extract = Extract(spark, data_dir)
    return trends.monthly_growth_by_category(
        extract.base(SALES), extract.base(DATES), extract.base(PRODUCTS)
    )


def weekend_uplift_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's average daily sales on weekends and weekdays."""
    extract = Extract(spark, data_dir)
    return trends.weekend_uplift_by_store(extract.base(SALES), extract.base(DATES))


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily revenue with rolling 7-day and 28-day totals."""
    extract = Extract(spark, data_dir)
    return trends.store_rolling_revenue(extract.base(SALES), extract.base(DATES))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth by region and month, excluding the effect of store openings and closures."""
    extract = Extract(spark, data_dir)
    return trends.like_for_like_growth(
        extract.base(SALES), extract.base(DATES), extract.base(STORES)
    )


def store_trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales gaps that are unusually long for their store, indicating closures or missing data."""
    extract = Extract(spark, data_dir)
    return trends.find_trading_gaps(extract.base(SALES), extract.base(DATES))


def revenue_bridge_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly revenue change into price, volume, products gained and lost, and returns."""
    extract = Extract(spark, data_dir)
    return trends.revenue_bridge(
        extract.base(SALES), extract.base(DATES), extract.base(PRODUCTS)
    )


def top_products_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per region and month."""
    extract = Extract(spark, data_dir)
    return products.top_products_by_region_month(
        extract.base(SALES), extract.base(STORES), extract.base(DATES)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes with cutoffs at 80% and 95% of cumulative revenue."""
    return products.abc_classes(Extract(spark, data_dir).base(SALES))


def realized_margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare realized margin with list-price margin per category and subcategory."""
    extract = Extract(spark, data_dir)
    return products.realized_margin_by_category(
        extract.base(SALES), extract.base(PRODUCTS)
    )


def dormant_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that have never sold or have no sales in the last 90 days."""
    extract = Extract(spark, data_dir)
    return products.find_dormant_products(
        extract.base(PRODUCTS), extract.base(SALES), extract.base(DATES)
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 price history that overwriting the product table would otherwise lose."""
    extract = Extract(spark, data_dir)
    price_history = history.build_price_history(
        extract.base(PRODUCTS), extract.feed(PRODUCTS)
    )
    return create_temp_store(spark).overwrite("price_history", price_history)


def profit_at_cost_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross profit per product for the sales feed, using the cost price as of each sale date."""
    extract = Extract(spark, data_dir)
    sales, calendar = _get_delivered_sales_and_calendar(extract)
    return history.profit_at_historical_cost(
        sales, extract.base(PRODUCTS), extract.feed(PRODUCTS), calendar
    )


def revenue_by_region_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales feed by the store's region as of the sale date, alongside its original region."""
    extract = Extract(spark, data_dir)
    sales, calendar = _get_delivered_sales_and_calendar(extract)
    return history.revenue_by_historical_region(
        sales, extract.base(STORES), extract.feed(STORES), calendar
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per region and month and use the sketches to estimate the number of distinct products sold."""
    extract = Extract(spark, data_dir)
    sketches = products.build_distinct_product_sketches(
        extract.base(SALES), extract.base(STORES), extract.base(DATES)
    )
    return products.estimate_distinct_products(
        create_temp_store(spark).overwrite("product_range", sketches)
    )


def _get_delivered_sales_and_calendar(extract: Extract) -> tuple[DataFrame, DataFrame]:
    """Return the latest feed record for each sale and the base calendar extended with new dates from the feed."""
    sales = latest_per_key(drop_null_keys(extract.feed(SALES), SALES.key), SALES.key)
    return sales, insert_missing_keys(
        extract.base(DATES), extract.feed(DATES), DATES.key
    )
