"""Data quality reports for incremental deliveries: key violations, ignored corrections, late sales and drift."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    every,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.analytics.calendar import with_sale_day
from tillhouse.analytics.subtotals import roll_up_subtotals, aggregate_sales
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import (
    TOTAL_TYPE,
    to_cents,
    zero_if_null,
    sum_money_or_zero,
)
from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.constraints import count_invalid_key_versions
from tillhouse.operators.distributions import ks_distances
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import prefilter_by_keys, star_join
from tillhouse.operators.versions import (
    FIRST_DELIVERY_ORDER,
    first_delivered_rows,
    latest_per_key,
    drop_null_keys,
)
from tillhouse.schema import DATES, DIMENSIONS, PRODUCTS, SALES, STORES, Table
from tillhouse.sources.scratch import materialize

# Dimensions required by each KPI view type, and the possible join outcomes in increasing order of severity.
_VIEW_DIMENSIONS = {
    "store": [STORES],
    "date": [DATES],
    "product": [PRODUCTS],
    "date_product": [DATES, PRODUCTS],
}
_MATCH_OUTCOMES = ["counted", "orphan", "null_reference"]


def find_primary_key_violations(feeds: Mapping[Table, DataFrame]) -> DataFrame:
    """Return primary keys that are null or duplicated within a delivery, with row and version counts."""
    return union_all(
        count_invalid_key_versions(
            feed.drop("row_no"), table.key, ["delivered"]
        ).select(
            lit(table.name).alias("table_name"),
            "delivered",
            col(table.key).alias("id"),
            "n_rows",
            "n_versions",
        )
        for table, feed in feeds.items()
    )


def get_first_seen_dates(snapshot: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Return each dimension key's first delivery date as `first_listed`, or null if it is in the initial snapshot."""
    all_keys = union_all(
        [drop_null_keys(feed, key).select(key, "delivered"), snapshot.select(key)]
    )
    delivered = col("delivered")
    return all_keys.groupBy(key).agg(
        when(every(delivered.isNotNull()), F.min(delivered)).alias("first_listed")
    )


def find_foreign_key_violations(
    snapshots: Mapping[Table, DataFrame], feeds: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return one row per sale and non-null foreign key missing from its dimension as of the sale's delivery date."""
    first_seen_dates = {
        table: get_first_seen_dates(snapshots[table], feeds[table], table.key).select(
            table.key, struct("first_listed").alias(table.name)
        )
        for table in DIMENSIONS
    }

    def check_foreign_key(table: Table) -> Column:
        key, dim_row = col(table.key), col(table.name)
        is_missing = key.isNotNull() & (
            dim_row.isNull() | (dim_row["first_listed"] > col("delivered"))
        )
        return struct(
            is_missing.alias("unknown"),
            lit(table.key).alias("column_name"),
            key.alias("missing_id"),
            dim_row["first_listed"].alias("first_listed"),
        )

    return (
        star_join(feeds[SALES], first_seen_dates, "left")
        .select("row_no", "salesid", inline(array(*map(check_foreign_key, DIMENSIONS))))
        .filter("unknown")
        .select("row_no", "column_name", "salesid", "missing_id", "first_listed")
    )


def reconcile_views(
    sales: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Summarize the sales each KPI view type includes, and those it drops due to null or orphaned foreign keys.

    Sales are pre-aggregated by product before joining the large product dimension, then rolled up to the 27
    possible combinations of join outcomes before being expanded by view type.
    """

    def get_severity(table: Table) -> Column:
        return (
            when(isnull(table.key), 2)
            .when(isnull(f"in_{table.name}"), 1)
            .otherwise(0)
            .alias(table.name)
        )

    dimension_keys = {
        table: df.selectExpr(table.key, f"true AS in_{table.name}")
        for table, df in dimensions.items()
    }
    joined_sales = star_join(
        sales, {table: dimension_keys[table] for table in (STORES, DATES)}, "left"
    )
    product_totals = aggregate_sales(
        joined_sales, "productid", get_severity(STORES), get_severity(DATES)
    )
    joined_totals = product_totals.join(dimension_keys[PRODUCTS], "productid", "left")
    outcome_totals = roll_up_subtotals(
        joined_totals, get_severity(PRODUCTS), STORES.name, DATES.name
    )
    zero_count_rows = sales.sparkSession.range(
        len(_MATCH_OUTCOMES), numPartitions=1
    ).select(
        *(col("id").cast("int").alias(table.name) for table in DIMENSIONS),
        lit(0).cast("long").alias("n_sales"),
    )
    view_outcomes = (
        struct(
            lit(view_type).alias("needs"),
            lit(_MATCH_OUTCOMES)[
                array_max(array(*(table.name for table in tables)))
            ].alias("outcome"),
        )
        for view_type, tables in _VIEW_DIMENSIONS.items()
    )
    return (
        union_all([outcome_totals, zero_count_rows])
        .select(inline(array(*view_outcomes)), "n_sales", "revenue")
        .groupBy("needs", "outcome")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            sum_money_or_zero("revenue").alias("total_revenue"),
        )
    )


def find_ignored_corrections(sales: DataFrame, feed: DataFrame) -> DataFrame:
    """Return sales whose latest delivered version differs from the version stored by an insert-only load."""
    values = struct(*SALES.values)
    first_delivered = max_by(values, expr(FIRST_DELIVERY_ORDER))
    latest_versions = latest_per_key(
        drop_null_keys(feed, "salesid"), "salesid", first_delivered=first_delivered
    )
    snapshot = prefilter_by_keys(sales, feed, "salesid").select(
        "salesid", values.alias("opening")
    )
    stored_values = coalesce("opening", "first_delivered")
    change_flags = {
        name: ~col(name).eqNullSafe(stored_values[name]) for name in SALES.values
    }
    return (
        latest_versions.join(snapshot, "salesid", "left")
        .filter(stored_values != values)
        .select(
            "salesid",
            "delivered",
            concat_matching_names(change_flags).alias("changed_columns"),
            stored_values["revenue"].alias("stored_revenue"),
            col("revenue").alias("latest_revenue"),
            (zero_if_null("revenue") - zero_if_null(stored_values["revenue"]))
            .cast(TOTAL_TYPE)
            .alias("revenue_gap"),
        )
    )


def late_sales_restatement(
    sales: DataFrame, feed: DataFrame, calendar: DataFrame, late_after_days: int = 28
) -> DataFrame:
    """Aggregate new sales by delivery and sale month, with separate totals for late-arriving sales."""
    lag_days = datediff("delivered", "sale_day")
    is_late = lag_days > late_after_days
    return (
        with_sale_day(first_delivered_rows(feed, sales, "salesid"), calendar)
        .groupBy("delivered", month_start(col("sale_day")).alias("month_start"))
        .agg(
            count("*").alias("n_sales"),
            count_if(is_late).alias("n_late"),
            sum_money_or_zero("revenue").alias("added_revenue"),
            sum_money_or_zero(when(is_late, col("revenue"))).alias("late_revenue"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def delivery_drift(sales: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each delivery's quantity and revenue with historical sales by null rate and Kolmogorov-Smirnov distance.

    Both tables are scanned once to get counts per delivery, column and value. Historical rows have a null `delivered`.
    """
    measures = col("qtysold").cast("long").alias("qtysold"), to_cents(
        col("revenue")
    ).alias("revenue")
    unpivoted_df = (
        union_all([feed, sales])
        .select("delivered", *measures)
        .unpivot("delivered", None, "column_name", "value")
    )
    value_counts = materialize(
        unpivoted_df.groupBy(*unpivoted_df.columns).agg(count("*").alias("n_rows"))
    )
    baseline_counts = value_counts.filter(col("delivered").isNull()).drop("delivered")
    delivery_counts = drop_null_keys(value_counts, "delivered")

    null_rate = F.sum(when(col("value").isNull(), col("n_rows")).otherwise(0)) / F.sum(
        "n_rows"
    )
    distances = ks_distances(
        drop_null_keys(baseline_counts, "value"),
        drop_null_keys(delivery_counts, "value"),
        "column_name",
        "delivered",
    )
    return (
        delivery_counts.groupBy("delivered", "column_name")
        .agg(F.sum("n_rows").alias("n_rows"), null_rate.alias("null_share"))
        .join(distances, ["delivered", "column_name"], "left")
        .join(
            baseline_counts.groupBy("column_name").agg(
                null_rate.alias("base_null_share")
            ),
            "column_name",
            "left",
        )
        .select(
            "delivered",
            "column_name",
            "n_rows",
            "null_share",
            "base_null_share",
            "distance",
        )
    )
