"""Denormalized and pre-aggregated tables for dashboard tools that can't join or aggregate billions of sales."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit

from tillhouse.analytics.subtotals import aggregate_sales_by_category
from tillhouse.functions.money import sales_totals
from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.joins import star_join
from tillhouse.schema import DATES, PRODUCTS, SALES, STORES, Table

_EXPORTED_COLUMNS = {
    PRODUCTS: ("productname", "category", "subcategory"),
    STORES: ("storename", "region"),
    DATES: ("year", "quarter", "month", "weekday"),
}
_GRAINS = [
    (*period, *region, *category)
    for period in (("year", "month"), ("year",), ())
    for region in (("region",), ())
    for category in (("category",), ())
]


def join_dimension_attributes(
    tables: Mapping[Table, DataFrame],
    attributes: Mapping[Table, tuple[str, ...]],
    how: str,
) -> DataFrame:
    """Join the selected dimension attributes onto the sales in `tables`."""
    dimensions = {
        table: tables[table].select(table.key, *columns)
        for table, columns in attributes.items()
    }
    return star_join(tables[SALES], dimensions, how)


def denormalize_sales(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Inner join sales to all three dimensions, replacing foreign keys with dimension attributes."""
    attributes = (
        *_EXPORTED_COLUMNS[DATES],
        *_EXPORTED_COLUMNS[STORES],
        *_EXPORTED_COLUMNS[PRODUCTS],
    )
    return join_dimension_attributes(tables, _EXPORTED_COLUMNS, "inner").select(
        "salesid", *attributes, "qtysold", "revenue"
    )


def build_sales_cube(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Aggregate all sales by period, region and category at twelve grains.

    `grain` lists the grouping columns, distinguishing subtotals from null values in the data. Sales are
    pre-aggregated at the finest grain, so only those aggregates are expanded into the twelve grouping sets.
    """
    enriched_sales = join_dimension_attributes(
        tables, {DATES: ("year", "month"), STORES: ("region",)}, "left"
    )
    base_totals = aggregate_sales_by_category(
        enriched_sales, tables[PRODUCTS], "year", "month", "region", how="left"
    )
    group_columns = _GRAINS[0]
    grain = coalesce(
        concat_matching_names({name: grouping(name) == 0 for name in group_columns}),
        lit("all"),
    )
    cube = base_totals.groupingSets(_GRAINS, *group_columns).agg(
        grain.alias("grain"), F.sum("n_sales").alias("n_sales"), *sales_totals()
    )
    return cube.filter(col("n_sales") > 0).select(
        "grain", *group_columns, "n_sales", "total_revenue", "total_quantity"
    )
