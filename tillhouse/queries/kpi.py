"""KPI views and dashboard tables built from the base extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.analytics import dashboard, kpi
from tillhouse.functions.money import sum_money
from tillhouse.operators import joins
from tillhouse.operators.cleaning import clean
from tillhouse.operators.frames import union_all
from tillhouse.plans.deliveries import Deliveries
from tillhouse.plans.publish import publish_views
from tillhouse.plans.totals import IncrementalTotals, finalize_totals
from tillhouse.queries.workspace import create_temp_store, opening_warehouse
from tillhouse.schema import DATES, PRODUCTS, SALES
from tillhouse.sources.extract import Extract


def v_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and quantity by store region."""
    return _compute_view(Extract(spark, data_dir), "v_sales_by_region")


def v_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals, with the lowest and highest week number that had sales."""
    return _compute_view(Extract(spark, data_dir), "v_monthly_sales")


def v_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by calendar year and ISO week."""
    return _compute_view(Extract(spark, data_dir), "v_weekly_sales")


def v_weekend_sales_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday totals for each month of the year."""
    return _compute_view(Extract(spark, data_dir), "v_weekend_sales_comparison")


def v_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals and list-price margin of each product with sales."""
    return _compute_view(Extract(spark, data_dir), "v_product_performance")


def v_monthly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals by category and subcategory."""
    return _compute_view(Extract(spark, data_dir), "v_monthly_sales_by_category")


def v_top_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region with the highest revenue."""
    return _compute_view(Extract(spark, data_dir), "v_top_region")


def v_profit_margin_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list-price margin of every product."""
    return _compute_view(Extract(spark, data_dir), "v_profit_margin_by_product")


def kpi_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, publish its views and query each by name for its row count and total revenue."""
    publish_views(opening_warehouse(Extract(spark, data_dir)))

    def summarize_view(view_name: str) -> DataFrame:
        view_df = spark.table(view_name)
        revenue = sum_money(
            "total_revenue" if "total_revenue" in view_df.columns else lit(None)
        )
        return view_df.agg(
            lit(view_name).alias("view_name"),
            count("*").alias("n_rows"),
            revenue.alias("total_revenue"),
        )

    return union_all(map(summarize_view, kpi.VIEWS))


def kpi_refresh_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily store totals, then update them incrementally with each delivery's upserts."""
    extract = Extract(spark, data_dir)
    group_cols = ["dateid", "storeid"]
    totals = IncrementalTotals(
        create_temp_store(spark),
        "daily_totals",
        extract.base(SALES),
        by=group_cols,
        order=["delivered", "row_no"],
    )
    totals.apply_each(Deliveries.from_feeds(extract.feeds([SALES])))
    return finalize_totals(totals.sums(), group_cols)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to the product and date dimensions. Stores are not joined, so sales without a store are kept."""
    extract = Extract(spark, data_dir)
    return joins.star_join(extract.base(SALES), clean(extract.bases([PRODUCTS, DATES])))


def star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized table of sales with their product, store and date attributes."""
    return create_temp_store(spark).overwrite(
        "wide_sales", dashboard.denormalize_sales(Extract(spark, data_dir).bases())
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sales cube covering every dashboard filter by period, region and category, including subtotals."""
    return create_temp_store(spark).overwrite(
        "sales_cube", dashboard.build_sales_cube(Extract(spark, data_dir).bases())
    )


def _compute_view(extract: Extract, view_name: str) -> DataFrame:
    return kpi.compute_kpi(
        view_name, clean(extract.bases(kpi.get_source_tables(view_name)))
    )
