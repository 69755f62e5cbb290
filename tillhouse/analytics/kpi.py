"""The eight dashboard KPIs, written in Spark SQL so that they can be stored as views.

They follow SQL semantics. A sale with no matching dimension row is excluded from the views that join that
dimension. Null forms its own group and sorts as the largest value. A sum over only nulls is null.

Sales are pre-aggregated by foreign key, in integer cents, before they are joined to a dimension. The join
therefore gets one row per key regardless of skew, and the fact table itself is never shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.schema import STAR_TABLES, Table

_TOTALS_SQL = "cast(sum(cents) * 0.01 AS decimal(20, 2)) AS total_revenue, sum(units) AS total_quantity"
# Profit as a fraction of the list price. The decimal cast rounds halves away from zero.
_LIST_MARGIN_SQL = (
    "cast(try_divide(saleprice - costprice, saleprice) AS decimal(14, 2))"
)


def _build_subtotals_sql(keys: str, from_clause: str = "{factsales}") -> str:
    aggregations = (
        "sum(bigint(rint(double(revenue) * 100))) AS cents, sum(qtysold) AS units"
    )
    return f"(SELECT {keys}, {aggregations} FROM {from_clause} GROUP BY {keys})"


_STORE_SALES_SQL = _build_subtotals_sql("storeid") + " JOIN {dimstore} USING (storeid)"
_DAILY_SALES_SQL = _build_subtotals_sql("dateid") + " JOIN {dimdate} USING (dateid)"
_REGION_SALES_SQL = f"SELECT region, {_TOTALS_SQL} FROM {_STORE_SALES_SQL} GROUP BY ALL"

# SQL template for each view, with table names as placeholders in braces.
VIEWS = {
    "v_sales_by_region": _REGION_SALES_SQL,
    "v_monthly_sales": f"""
        SELECT year, month, min(weeknumber) AS first_week_of_month, max(weeknumber) AS last_week_of_month, {_TOTALS_SQL}
        FROM {_DAILY_SALES_SQL} GROUP BY ALL ORDER BY year NULLS LAST, month NULLS LAST""",
    # Uses the calendar year, not the ISO week year, so a year's first and last days can share week 52.
    "v_weekly_sales": f"""
        SELECT year, weeknumber, {_TOTALS_SQL}
        FROM {_DAILY_SALES_SQL} GROUP BY ALL ORDER BY year NULLS LAST, weeknumber NULLS LAST""",
    "v_weekend_sales_comparison": f"""
        SELECT isweekend, month, {_TOTALS_SQL}
        FROM {_DAILY_SALES_SQL} GROUP BY ALL ORDER BY month NULLS LAST, isweekend DESC NULLS FIRST""",
    # The margin is the same for all sales of a product, so its average is computed once per product.
    "v_product_performance": f"""
        SELECT productid, productname, category, subcategory, cast(cents * 0.01 AS decimal(20, 2)) AS total_revenue,
               units AS total_quantity, {_LIST_MARGIN_SQL} AS avg_profit_margin
        FROM {_build_subtotals_sql("productid")} JOIN {{dimproduct}} USING (productid)""",
    # Daily grain is too fine to pre-aggregate before the large product join, so join the small date dimension first.
    "v_monthly_sales_by_category": f"""
        SELECT year, month, category, subcategory, {_TOTALS_SQL}
        FROM {_build_subtotals_sql("year, month, productid", "{factsales} JOIN {dimdate} USING (dateid)")}
        JOIN {{dimproduct}} USING (productid) GROUP BY ALL ORDER BY year NULLS LAST, month NULLS LAST""",
    "v_top_region": f"""
        SELECT region, total_revenue FROM ({_REGION_SALES_SQL})
        ORDER BY total_revenue DESC NULLS FIRST, region NULLS LAST LIMIT 1""",
    "v_profit_margin_by_product": f"SELECT productid, productname, {_LIST_MARGIN_SQL} AS profit_margin FROM {{dimproduct}}",
}


def get_source_tables(view: str) -> list[Table]:
    """Return the tables that a view reads."""
    return [table for table in STAR_TABLES if f"{{{table.name}}}" in VIEWS[view]]


def compute_kpi(view: str, tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute a KPI from any DataFrames that match the warehouse schema, whether or not they are stored."""
    source_tables = {table.name: tables[table] for table in get_source_tables(view)}
    return next(iter(source_tables.values())).sparkSession.sql(
        VIEWS[view], **source_tables
    )
