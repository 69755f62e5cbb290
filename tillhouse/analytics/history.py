"""Change history of products and stores across deliveries, which the warehouse dimensions do not retain."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.analytics.calendar import with_sale_day
from tillhouse.analytics.subtotals import roll_up_subtotals, aggregate_sales
from tillhouse.functions.money import WIDE_TOTAL_TYPE, sum_money
from tillhouse.operators.frames import union_all
from tillhouse.operators.versions import as_of_join, build_state_history, drop_null_keys
from tillhouse.schema import Table

_PRICE_COLUMNS = ("costprice", "saleprice")


def build_price_history(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product. A null `valid_from` or `valid_to` means unbounded."""
    product_window = Window.partitionBy("productid").orderBy("delivered")
    prices = struct(*_PRICE_COLUMNS)
    history = build_state_history(products, feed, "productid", _PRICE_COLUMNS)
    changes = history.withColumn(
        "changed", ~prices.eqNullSafe(lag(prices).over(product_window))
    ).filter("changed")
    return changes.select(
        "productid",
        row_number().over(product_window).alias("version_no"),
        *_PRICE_COLUMNS,
        col("delivered").alias("valid_from"),
        lead("delivered").over(product_window).alias("valid_to"),
    )


def profit_at_historical_cost(
    sales: DataFrame, products: DataFrame, feed: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute gross profit per product using the cost as of each sale date, falling back to the initial cost."""
    is_complete = col("qtysold").isNotNull() & col("revenue").isNotNull()
    daily_sales = (
        with_sale_day(drop_null_keys(sales, "productid"), calendar)
        .groupBy("productid", "sale_day")
        .agg(
            count("*").alias("n_sales"),
            count_if(is_complete).alias("n_complete"),
            F.sum(when(is_complete, col("qtysold"))).alias("qtysold"),
            sum_money(when(is_complete, col("revenue"))).alias("revenue"),
        )
    )
    costs = build_state_history(
        products, feed, "productid", ["costprice"]
    ).withColumnRenamed("delivered", "sale_day")
    cost = col("costprice")
    return (
        as_of_join(daily_sales, costs, "productid", "sale_day")
        .groupBy("productid")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.sum(when(cost.isNotNull(), col("n_complete")).otherwise(0)).alias(
                "n_costed"
            ),
            F.sum(col("revenue") - col("qtysold") * cost)
            .cast(WIDE_TOTAL_TYPE)
            .alias("gross_profit"),
        )
    )


def revenue_by_historical_region(
    sales: DataFrame, stores: DataFrame, feed: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate sales by the store's `region` as of the sale date and by its `first_region`.

    Insert-only loads never update a store's region, so where the two differ the KPIs attribute sales to the wrong
    region. Sales are excluded if their store was not yet in the dimension on the sale date.
    """
    history = build_state_history(
        stores, feed, "storeid", ["region"]
    ).withColumnRenamed("delivered", "sale_day")
    first_region = first("region").over(
        Window.partitionBy("storeid").orderBy("sale_day")
    )
    regions = history.withColumns({"first_region": first_region, "listed": lit(True)})
    daily_sales = aggregate_sales(
        with_sale_day(drop_null_keys(sales, "storeid"), calendar), "storeid", "sale_day"
    )
    totals = roll_up_subtotals(
        as_of_join(daily_sales, regions, "storeid", "sale_day").filter("listed"),
        "region",
        "first_region",
    )
    return totals.withColumnsRenamed(
        {"revenue": "total_revenue", "qtysold": "total_quantity"}
    )


def count_dimension_changes(
    base_tables: Mapping[Table, DataFrame], feeds: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count existing keys whose value changed, and those that changed to null, per table, delivery and column.

    These are the updates that an insert-only load skips. A spike in `n_emptied` suggests a broken export.
    """

    def detect_changes(table: Table) -> DataFrame:
        columns = [name for name in table.raw_types if name != table.key]
        previous = lag(struct(*columns)).over(
            Window.partitionBy(table.key).orderBy("delivered")
        )
        history = build_state_history(
            base_tables[table], feeds[table], table.key, columns
        ).withColumn("before", previous)
        stack_args = ", ".join(
            f"'{name}', {name} IS DISTINCT FROM before.{name}, {name} IS NULL"
            for name in columns
        )
        return drop_null_keys(history, "before").selectExpr(
            f"'{table.name}' AS table_name",
            "delivered",
            f"stack({len(columns)}, {stack_args}) AS (column_name, changed, emptied)",
        )

    return (
        union_all(map(detect_changes, feeds))
        .filter("changed")
        .groupBy("table_name", "delivered", "column_name")
        .agg(count("*").alias("n_changed"), count_if("emptied").alias("n_emptied"))
    )
