"""Product reports: rankings, margins, dormant products and distinct product counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from tillhouse.analytics.calendar import with_sale_day
from tillhouse.analytics.subtotals import (
    product_ranking_order,
    product_revenue,
    aggregate_sales,
)
from tillhouse.functions.money import (
    TOTAL_TYPE,
    WIDE_TOTAL_TYPE,
    safe_divide,
    sum_money,
)
from tillhouse.operators.joins import star_join
from tillhouse.operators.partitions import repartition_by_keys
from tillhouse.operators.profiling import SKETCH_BITS
from tillhouse.operators.ranking import assign_range_blocks, with_running_sums, top_n
from tillhouse.operators.versions import drop_null_keys
from tillhouse.schema import DATES, STORES
from tillhouse.sources.scratch import materialize

# A product gets the first class whose limit exceeds the cumulative revenue percentage of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}

_REGION_MONTH = ("region", "year", "month")


def top_products_by_region_month(
    sales: DataFrame, stores: DataFrame, calendar: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` products by revenue for each region and month.

    There are nearly as many groups as sales, so the sales are repartitioned into small partitions before aggregation.
    """
    partitioned = repartition_by_keys(
        _with_region_month(sales, stores, calendar),
        [*_REGION_MONTH, "productid"],
        sales.count(),
    )
    revenue = product_revenue(partitioned, *_REGION_MONTH)
    top_products = top_n(revenue, n, product_ranking_order(), _REGION_MONTH)
    return top_products.select(*_REGION_MONTH, "place", "productid", "total_revenue")


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank the products with positive revenue and add their running total and ABC class."""
    revenue = col("total_revenue")
    running_total = col("running_revenue")
    blocks = assign_range_blocks(
        product_revenue(sales).filter(revenue > 0), product_ranking_order()
    )
    ranked = with_running_sums(
        blocks, product_ranking_order(), place=lit(1), running_revenue=revenue
    )
    class_exprs = (
        when(
            (running_total - revenue) * 100 < col("running_revenue_overall") * percent,
            label,
        )
        for label, percent in ABC_LIMITS.items()
    )
    abc_class = coalesce(*class_exprs, lit("C"))
    return ranked.select(
        "productid",
        revenue,
        "place",
        running_total.cast(TOTAL_TYPE),
        abc_class.alias("abc_class"),
    )


def realized_margin_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compare margins after discounts and at list price, excluding sales with a null quantity, revenue or price."""
    product_sales = aggregate_sales(
        sales.dropna(subset=["qtysold", "revenue"]), "productid"
    )
    category_totals = (
        product_sales.join(
            products.dropna(subset=["costprice", "saleprice"]), "productid"
        )
        .groupBy("category", "subcategory")
        .agg(
            sum_money("revenue").alias("total_revenue"),
            F.sum(col("qtysold") * col("saleprice"))
            .cast(WIDE_TOTAL_TYPE)
            .alias("list_revenue"),
            F.sum(col("qtysold") * col("costprice"))
            .cast(WIDE_TOTAL_TYPE)
            .alias("total_cost"),
        )
    )
    revenue_cols = {
        "realized_margin": col("total_revenue"),
        "list_margin": col("list_revenue"),
    }
    margins = {
        name: safe_divide(revenue - col("total_cost"), revenue)
        for name, revenue in revenue_cols.items()
    }
    return category_totals.withColumns(margins)


def find_dormant_products(
    products: DataFrame, sales: DataFrame, calendar: DataFrame, idle_days: int = 90
) -> DataFrame:
    """Find products that never sold or last sold at least `idle_days` before the latest sale. Returns are ignored."""
    positive_sales = with_sale_day(sales.filter(col("qtysold") > 0), calendar)
    last_sold = materialize(
        positive_sales.groupBy("productid").agg(F.max("sale_day").alias("last_sold"))
    )
    as_of_date = last_sold.agg(F.max("last_sold")).scalar()
    return (
        products.join(last_sold, "productid", "left")
        .select("productid", "productname", "category", "last_sold")
        .withColumn("idle_days", datediff(as_of_date, "last_sold"))
        .filter(col("last_sold").isNull() | (col("idle_days") >= idle_days))
    )


def build_distinct_product_sketches(
    sales: DataFrame, stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute `n_sales` and a HyperLogLog `sketch` (at most 16 KB) of the products sold per region and month."""
    return (
        _with_region_month(drop_null_keys(sales, "productid"), stores, calendar)
        .groupBy(*_REGION_MONTH)
        .agg(
            count("*").alias("n_sales"),
            hll_sketch_agg("productid", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products per region by month, by year and overall, using only the monthly sketches."""
    grain = (
        when(grouping("month") == 0, "month")
        .when(grouping("year") == 0, "year")
        .otherwise("region")
    )
    grouped = sketches.groupingSets(
        [_REGION_MONTH, ("region", "year"), ("region",)], *_REGION_MONTH
    )
    estimates = grouped.agg(
        grain.alias("grain"),
        F.sum("n_sales").alias("n_sales"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_products"),
    )
    return estimates.select("grain", *_REGION_MONTH, "n_sales", "n_products")


def _with_region_month(
    sales: DataFrame, stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    dimensions = {
        STORES: stores.select("storeid", "region"),
        DATES: calendar.select("dateid", "year", "month"),
    }
    return star_join(sales, dimensions)
