"""Aggregations for exploratory data analysis (EDA) charts of raw sales.

Unlike the KPI views, charts exclude null labels and treat null revenue as 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from tillhouse.analytics.subtotals import (
    product_ranking_order,
    product_revenue,
    aggregate_sales,
)
from tillhouse.functions.money import (
    TOTAL_TYPE,
    to_cents,
    from_cents,
    sum_money_or_zero,
)
from tillhouse.operators.distributions import (
    QUARTILES,
    Bins,
    density_curves,
    histogram,
    quartiles,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.partitions import repartition_by_keys
from tillhouse.operators.ranking import top_n
from tillhouse.operators.versions import drop_null_keys
from tillhouse.schema import SALES
from tillhouse.sources.scratch import materialize

HISTOGRAM_BINS = 30
CURVE_POINTS = 200
TOP_PRODUCTS = 10

# Keeps the binned kernel within 0.4% of the exact kernel up to nine bandwidths, beyond which the contribution
# of even 10**13 sales is negligible.
_BINS_PER_BANDWIDTH = 50


def revenue_by_city(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return total revenue per raw city name, sorted by revenue descending."""
    return _revenue_by(sales, stores, "storeid", "city").orderBy(
        desc("total_revenue"), "city"
    )


def revenue_by_month(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return total revenue per month of the year, combined across all years."""
    return _revenue_by(sales, calendar, "dateid", "month").orderBy("month")


def top_products(sales: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top `n` products by revenue, including those missing from the product dimension."""
    return top_n(product_revenue(sales), n, product_ranking_order()).select(
        "place", "productid", "total_revenue"
    )


def revenue_histogram(sales: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count sales in equal-width revenue bins."""
    return histogram(sales, "revenue", n_bins).withColumnRenamed("n_rows", "n_sales")


def revenue_curve(sales: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute the exact kernel density estimate (KDE) of revenue, scaled to overlay a histogram with `n_bins` bins."""
    curve = density_curves(
        sales.withColumn("chart", lit("revenue")), "revenue", "chart", CURVE_POINTS
    )
    height = col("density") * col("n") * col("span") / n_bins
    return curve.select(
        "point_no", "x", when(height >= 1e-9, height).otherwise(0.0).alias("height")
    )


def revenue_curves_by_category(sales: DataFrame) -> DataFrame:
    """Compute a binned KDE of revenue per `category`.

    The error is within 1% of each curve's peak, and evaluation cost is independent of the number of sales.
    """
    curves = density_curves(
        sales, "revenue", "category", CURVE_POINTS, _BINS_PER_BANDWIDTH
    )
    return curves.select("category", "point_no", "x", "density")


def revenue_quantiles_by_store(
    sales: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate revenue per non-null store and percentile `pct`, with a rank error of at most 0.1% of the store's `n`.

    Each task builds partial quantile sketches and only those are shuffled, so skewed stores are not a bottleneck.
    """
    estimates = percentile_approx(
        "revenue", [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    return (
        sales.dropna(subset=["storeid", "revenue"])
        .groupBy("storeid")
        .agg(
            lit(list(percentiles)).alias("pct"),
            count("*").alias("n"),
            estimates.alias("estimate"),
        )
        .select("storeid", "n", inline(arrays_zip("pct", "estimate")))
        .select("storeid", "pct", "n", "estimate")
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return groups of sales that are identical except for their ID, with the excess revenue from duplicates.

    The grouping key is nearly unique, so sales are repartitioned into small partitions before aggregation.
    """
    repartitioned_sales = repartition_by_keys(sales, SALES.values, sales.count())
    groups = repartitioned_sales.groupBy(*SALES.values).agg(
        F.min(SALES.key).alias("first_salesid"), count("*").alias("n_copies")
    )
    surplus_revenue = (
        (col("revenue") * (col("n_copies") - 1))
        .cast(TOTAL_TYPE)
        .alias("surplus_revenue")
    )
    return groups.filter(col("n_copies") > 1).select(
        "first_salesid", *SALES.values, "n_copies", surplus_revenue
    )


def build_exploration_report(
    sales: DataFrame, stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the data for all five charts in long format: `section`, `label` and `value`.

    Sales are scanned twice: once for the histogram bounds and once to aggregate by all chart keys.
    """
    bins = Bins(sales, "revenue", HISTOGRAM_BINS)
    keys = {
        name: col(name) for name in ("storeid", "dateid", "productid", "qtysold")
    } | {"bin": bins.number}
    exploded_sales = sales.withColumn("cents", to_cents(col("revenue"))).select(
        posexplode(array(*keys.values())).alias("key_no", "key"), "cents"
    )
    aggregations = count("*").alias("n_rows"), coalesce(F.sum("cents"), lit(0)).alias(
        "cents"
    )
    totals = materialize(
        drop_null_keys(exploded_sales, "key")
        .groupBy("key_no", "key")
        .agg(*aggregations)
    )

    def get_totals(key: str, measure: str) -> DataFrame:
        return totals.filter(col("key_no") == list(keys).index(key)).select(
            col("key").alias(key), measure
        )

    def sum_revenue_by(dimension: DataFrame, join_key: str, label: str) -> DataFrame:
        return (
            get_totals(join_key, "cents")
            .join(drop_null_keys(dimension, label), join_key)
            .groupBy(label)
            .agg(from_cents(F.sum("cents")))
        )

    top_product_totals = (
        get_totals("productid", "cents")
        .orderBy(*product_ranking_order())
        .limit(TOP_PRODUCTS)
    )
    quantity_quartiles = quartiles(
        get_totals("qtysold", "n_rows").toDF("value", "n_rows")
    )
    sections = {
        "city": sum_revenue_by(stores, "storeid", "city"),
        "month": sum_revenue_by(calendar, "dateid", "month"),
        "top_product": top_product_totals.select("productid", from_cents(col("cents"))),
        "histogram": bins.table(get_totals("bin", "n_rows")).select("bin", "n_rows"),
        "quantity": quantity_quartiles.unpivot(
            [], list(QUARTILES), "label", "value"
        ).dropna(),
    }
    return union_all(
        chart.toDF("label", "value").select(
            lit(section).alias("section"),
            col("label").cast("string"),
            col("value").cast(TOTAL_TYPE),
        )
        for section, chart in sections.items()
    )


def _revenue_by(
    sales: DataFrame, dimension: DataFrame, join_key: str, label: str
) -> DataFrame:
    joined_totals = aggregate_sales(sales, join_key).join(
        dimension.filter(col(label).isNotNull()), join_key
    )
    return joined_totals.groupBy(label).agg(
        sum_money_or_zero("revenue").alias("total_revenue")
    )
