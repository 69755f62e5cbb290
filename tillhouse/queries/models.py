"""Statistical models fitted on the base extract."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.calendar import get_valid_dates
from tillhouse.models import (
    categories,
    elasticity,
    expectations,
    forecast,
    seasonality,
    segments,
)
from tillhouse.operators.joins import star_join
from tillhouse.schema import DATES, PRODUCTS, SALES, STORES
from tillhouse.sources.extract import Extract

_FORECAST_WEEKS = 8


def store_month_expected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's monthly sales with the sales expected from store size and seasonality."""
    extract = Extract(spark, data_dir)
    return seasonality.expected_store_months(extract.base(SALES), extract.base(DATES))


def weekly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each category's weekly revenue forecast, holding out the latest eight weeks."""
    return forecast.forecast_weeks(
        _get_weekly_revenue(Extract(spark, data_dir)),
        _FORECAST_WEEKS,
        held_out=_FORECAST_WEEKS,
    )


def weekly_sales_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's revenue for the eight weeks after the latest sale."""
    return forecast.forecast_weeks(
        _get_weekly_revenue(Extract(spark, data_dir)), _FORECAST_WEEKS
    ).drop("actual")


def revenue_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sale's expected revenue to impute missing values and identify outliers."""
    extract = Extract(spark, data_dir)
    return expectations.impute_revenue(extract.base(SALES), extract.base(PRODUCTS))


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quantity and revenue anomalies given each sale's product, store and day, and join dimension attributes."""
    extract = Extract(spark, data_dir)
    scores = expectations.anomaly_scores(extract.base(SALES), extract.base(PRODUCTS))
    stores = extract.base(STORES).select("storeid", "storename", "region")
    return star_join(
        scores, {STORES: stores, DATES: get_valid_dates(extract.base(DATES))}, "left"
    )


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category to fill missing values and detect misclassified products."""
    return categories.predict_categories(Extract(spark, data_dir).base(PRODUCTS))


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by category sales mix."""
    extract = Extract(spark, data_dir)
    return segments.segment_stores(extract.base(SALES), extract.base(PRODUCTS))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity from the effect of discounts on quantity per sale."""
    extract = Extract(spark, data_dir)
    return elasticity.price_elasticity(extract.base(SALES), extract.base(PRODUCTS))


def _get_weekly_revenue(extract: Extract) -> DataFrame:
    return forecast.weekly_revenue(
        extract.base(SALES), extract.base(DATES), extract.base(PRODUCTS)
    )
