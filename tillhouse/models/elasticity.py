"""Estimate price elasticity: how the quantity per sale responds to discounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_slope,
    var_pop,
    when,
)

from tillhouse.functions.money import safe_divide
from tillhouse.operators.joins import lookup_join

# Below this variance a category's price ratio is effectively constant, so the slope is undefined.
_MIN_VARIANCE = 1e-12
_ROUNDING_TOLERANCE = 1e-9


def price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log quantity on log(price paid / list price) for each category.

    Returned items, free items and sales above list price are excluded.
    """
    quantity = col("qtysold")
    revenue = col("revenue")
    list_revenue = quantity * col("saleprice")
    priced_sales = lookup_join(
        sales,
        products.select("productid", "category", "saleprice"),
        "productid",
        "inner",
    )
    observations = priced_sales.filter(
        (quantity > 0) & (revenue > 0) & (revenue <= list_revenue)
    ).select(
        "category",
        log(safe_divide(revenue, list_revenue)).alias("x"),
        log(quantity).alias("y"),
    )

    def clean_coefficient(estimate: Column) -> Column:
        denoised = when(F.abs(estimate) < _ROUNDING_TOLERANCE, 0.0).otherwise(estimate)
        return when(var_pop("x") >= _MIN_VARIANCE, denoised)

    return observations.groupBy("category").agg(
        count("*").alias("n_sales"),
        clean_coefficient(regr_slope("y", "x")).alias("elasticity"),
        clean_coefficient(regr_intercept("y", "x")).alias("intercept"),
    )
