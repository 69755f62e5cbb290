"""Pre-aggregation of sales to one row per foreign key.

Reports aggregate sales before joining a dimension. The join then gets one row per key, so it is small
and free of skew, and the fact table itself is never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, lit

from tillhouse.functions.money import to_cents, from_cents, zero_if_null, sum_money
from tillhouse.operators.joins import is_broadcastable


def aggregate_sales(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute `n_sales` and the sums of `revenue` and `qtysold` per key. Spark prunes unused aggregates.

    Revenue is summed in integer cents, because a 20-digit decimal sum would allocate an object per row.
    """
    revenue = from_cents(F.sum(to_cents(col("revenue"))))
    return sales.groupBy(*keys).agg(
        count("*").alias("n_sales"),
        revenue.alias("revenue"),
        F.sum("qtysold").alias("qtysold"),
    )


def roll_up_subtotals(subtotals: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up the output of `aggregate_sales` to a coarser grain."""
    sums = (
        F.sum("n_sales").alias("n_sales"),
        sum_money("revenue").alias("revenue"),
        F.sum("qtysold").alias("qtysold"),
    )
    return subtotals.groupBy(*keys).agg(*sums)


def aggregate_sales_by_category(
    sales: DataFrame, products: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Aggregate sales by `category` and `keys`. A left join groups unmatched products under a null category.

    If the product dimension is too large to broadcast, sales are pre-aggregated by product before the join.
    """
    categories = products.select("productid", "category")
    if is_broadcastable(categories):
        return aggregate_sales(
            sales.join(categories, "productid", how), "category", *keys
        )
    return roll_up_subtotals(
        aggregate_sales(sales, "productid", *keys).join(categories, "productid", how),
        "category",
        *keys
    )


def with_sales_totals(
    dimension: DataFrame, sales: DataFrame, join_key: str
) -> DataFrame:
    """Add `n_sales` and `total_revenue` to each dimension row. Both are 0 for rows with no matching sales."""
    return dimension.join(aggregate_sales(sales, join_key), join_key, "left").select(
        *dimension.columns,
        coalesce("n_sales", lit(0)).alias("n_sales"),
        zero_if_null("revenue").alias("total_revenue")
    )


def product_revenue(sales: DataFrame, *keys: str) -> DataFrame:
    """Sum revenue as `total_revenue` and `cents` per non-null `productid` and `keys`, treating null as 0."""
    total_cents = coalesce(F.sum(to_cents(col("revenue"))), lit(0))
    totals = (
        sales.filter(col("productid").isNotNull())
        .groupBy(*keys, "productid")
        .agg(total_cents.alias("cents"))
    )
    return totals.withColumn("total_revenue", from_cents(col("cents")))


def product_ranking_order() -> list[Column]:
    """Return the sort order for all product rankings: revenue descending, with ties broken by lowest product id."""
    return [desc("cents"), asc("productid")]
