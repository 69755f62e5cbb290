"""Data quality reports for the product dimension: inconsistent category spellings and duplicate products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, min_by, when

from tillhouse.analytics.subtotals import aggregate_sales, with_sales_totals
from tillhouse.functions.money import sales_totals, sum_money
from tillhouse.functions.text import NULL_PLACEHOLDERS, normalize


def revenue_by_standard_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by category, merging the case and whitespace variants that the KPI views report separately.

    Each category is labeled with its most common spelling by product count, with ties broken by sort order.
    Blanks and null placeholders are grouped with the null category.
    """
    spellings = (
        products.join(aggregate_sales(sales, "productid"), "productid", "left")
        .groupBy("category")
        .agg(
            count("*").alias("n_products"),
            sum_money("revenue").alias("revenue"),
            F.sum("qtysold").alias("qtysold"),
        )
        .withColumn("meaning", _normalize_label(col("category")))
    )
    canonical = min_by(
        when(col("meaning").isNotNull(), col("category")),
        expr("struct(-n_products, category)"),
    )
    counts = count("category").alias("n_spellings"), F.sum("n_products").alias(
        "n_products"
    )
    return (
        spellings.groupBy("meaning")
        .agg(canonical.alias("category"), *counts, *sales_totals())
        .drop("meaning")
    )


def find_duplicate_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the normalized names shared by multiple products, with their combined sales.

    An `n_prices` of 1 suggests that the same product was added again under a new id.
    """
    normalized = products.select(
        "productid", "saleprice", _normalize_label(col("productname")).alias("name")
    )
    return (
        with_sales_totals(normalized.dropna(subset="name"), sales, "productid")
        .groupBy("name")
        .agg(
            F.min("productid").alias("first_productid"),
            count("*").alias("n_products"),
            count_distinct("saleprice").alias("n_prices"),
            F.sum("n_sales").alias("n_sales"),
            sum_money("total_revenue").alias("total_revenue"),
        )
        .filter(col("n_products") > 1)
    )


def _normalize_label(label: Column) -> Column:
    """Lowercase and trim a label, returning null if the result is blank or a null placeholder."""
    normalized = normalize(label)
    return when(~normalized.isin(*map(str.lower, NULL_PLACEHOLDERS)), normalized)
