"""Charts, distributions and samples of the raw sales."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import exploration
from tillhouse.analytics.trends import with_category
from tillhouse.operators import distributions
from tillhouse.operators.joins import star_join
from tillhouse.operators.sampling import stratified_sample
from tillhouse.schema import DATES, PRODUCTS, SALES, STORES
from tillhouse.sources.extract import Extract


def sales_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the store's raw city name to each sale, or null if no store matches."""
    extract = Extract(spark, data_dir)
    return star_join(
        extract.base(SALES),
        {STORES: extract.base(STORES).select("storeid", "city")},
        "left",
    )


def sales_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join sales to the raw calendar, keeping all calendar columns."""
    extract = Extract(spark, data_dir)
    return star_join(extract.base(SALES), extract.bases([DATES]))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the store's raw city name."""
    extract = Extract(spark, data_dir)
    return exploration.revenue_by_city(extract.base(SALES), extract.base(STORES))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month of the year, across all years."""
    extract = Extract(spark, data_dir)
    return exploration.revenue_by_month(extract.base(SALES), extract.base(DATES))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return exploration.top_products(Extract(spark, data_dir).base(SALES))


def revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales in 30 equal-width revenue bins."""
    return exploration.revenue_histogram(Extract(spark, data_dir).base(SALES))


def revenue_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact kernel density estimate (KDE) to overlay on the revenue histogram."""
    return exploration.revenue_curve(Extract(spark, data_dir).base(SALES))


def approx_revenue_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a binned approximation of the revenue KDE for each category."""
    extract = Extract(spark, data_dir)
    return exploration.revenue_curves_by_category(
        with_category(extract.base(SALES), extract.base(PRODUCTS))
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's revenue quartiles and upper-tail quantiles using mergeable sketches."""
    return exploration.revenue_quantiles_by_store(Extract(spark, data_dir).base(SALES))


def quantity_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of the quantity sold."""
    return distributions.boxplot(Extract(spark, data_dir).base(SALES), "qtysold")


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose quantity falls outside the box plot's IQR fences."""
    return distributions.find_outliers(Extract(spark, data_dir).base(SALES), "qtysold")


def quantity_outliers_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose quantity is an outlier for their product."""
    quantities_df = (
        Extract(spark, data_dir).base(SALES).select("salesid", "productid", "qtysold")
    )
    return distributions.find_outliers_by_group(quantities_df, "qtysold", "productid")


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for all five exploration charts."""
    extract = Extract(spark, data_dir)
    return exploration.build_exploration_report(
        extract.base(SALES), extract.base(STORES), extract.base(DATES)
    )


def repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return possible duplicate sales and the excess revenue they account for."""
    return exploration.find_duplicate_sales(Extract(spark, data_dir).base(SALES))


def sales_stratified_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a weighted 1% stratified sample of sales that covers every store."""
    return stratified_sample(
        Extract(spark, data_dir).base(SALES), "storeid", SALES.key, seed=seed
    )
