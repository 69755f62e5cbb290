"""Streaming KPIs. None uses a watermark, so late-arriving sales are always counted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, desc, equal_null, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analytics.calendar import with_sale_day
from tillhouse.analytics.subtotals import product_revenue
from tillhouse.functions.dates import week_start
from tillhouse.functions.money import sales_totals
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_n
from tillhouse.operators.versions import latest_per_key
from tillhouse.plans.layers import compact_layers
from tillhouse.plans.totals import IncrementalTotals, finalize_totals
from tillhouse.schema import SALES
from tillhouse.sources.extract import feed_types
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.store import TableStore
from tillhouse.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Progress,
    Trigger,
    start_job,
    read_parquet_stream,
)

REGION_TOTALS = "live_sales_by_region"
WEEKLY_TOTALS = "live_weekly_sales"
TOP_PRODUCTS = "live_top_products"
PRODUCT_TOTALS = "live_product_totals"


def total_by_region(
    store: TableStore,
    opening: DataFrame,
    stores: DataFrame,
    landing: object,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Publish `REGION_TOTALS` after each batch of new, duplicate and corrected sales, which may arrive out of order.

    The row with the highest `row_no` is a sale's current version and retracts the previous version's contribution.
    """
    totals = IncrementalTotals(
        store, "store_totals", opening, by=["storeid"], order=["row_no"]
    )

    def publish_totals(progress: Progress | None = None) -> None:
        store.overwrite(
            REGION_TOTALS,
            finalize_totals(totals.sums().join(stores, "storeid"), ["region"]),
            progress,
        )

    def commit_batch(batch_df: DataFrame, progress: Progress) -> None:
        # Applying a batch is idempotent, so the progress marker is written with the second commit.
        totals.apply(batch_df)
        publish_totals(progress)

    if not store.has(REGION_TOTALS):
        publish_totals()
    sales = read_parquet_stream(store.spark, landing, feed_types(SALES))
    return start_job(sales, store, REGION_TOTALS, commit_batch, trigger)


def total_by_week(
    store: TableStore,
    calendar: DataFrame,
    stores: DataFrame,
    landing: object,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain `WEEKLY_TOTALS` per region. State holds one row per week and region; each batch emits updated rows."""
    sales = with_sale_day(
        read_parquet_stream(store.spark, landing, SALES.types), calendar
    )
    weekly_totals = (
        lookup_join(sales, stores.select("storeid", "region"), "storeid", "inner")
        .groupBy(week_start(col("sale_day")).alias("week_start"), "region")
        .agg(count("*").alias("n_sales"), *sales_totals())
    )
    store.create({WEEKLY_TOTALS: weekly_totals.schema})

    def commit_batch(batch_df: DataFrame, progress: Progress) -> None:
        # A week's sales count only increases, so the row with the higher count is the latest version.
        versions = store.read(WEEKLY_TOTALS).unionByName(batch_df)
        store.overwrite(
            WEEKLY_TOTALS,
            latest_per_key(versions, ["week_start", "region"], "n_sales"),
            progress,
        )

    return start_job(
        weekly_totals, store, WEEKLY_TOTALS, commit_batch, trigger, "update"
    )


def rank_products(
    store: TableStore,
    products: DataFrame,
    landing: object,
    n: int = 10,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Publish `TOP_PRODUCTS`, each category's top `n` products by revenue, after each batch.

    State holds every product's total, and each batch emits and stores only the updated ones. These are ranked
    against the current top `n`. A category is re-ranked from all stored totals only if a top product's revenue fell.
    """
    categories = products.select("productid", "category")
    columns = ("category", "productid", "total_revenue")

    def rank_by_revenue(totals: DataFrame) -> DataFrame:
        top_products = top_n(
            totals, n, [desc("total_revenue"), asc("productid")], ["category"]
        )
        return top_products.select("category", "place", "productid", "total_revenue")

    def get_latest_totals(totals: DataFrame) -> DataFrame:
        return latest_per_key(totals, ["productid", "category"], "batch_no")

    def commit_batch(batch_df: DataFrame, progress: Progress) -> None:
        with Scratch(store.spark) as scratch:
            # Materialize to consume the whole batch and commit its state; a join with few products might not.
            categorized_totals = categories.join(
                scratch.keep(batch_df), "productid"
            ).select(*columns)
            staged_totals = store.stage(
                PRODUCT_TOTALS,
                categorized_totals.withColumn("batch_no", lit(progress[TOP_PRODUCTS])),
            )
        updated_totals = store.read_staged(staged_totals)
        top_products = store.read(TOP_PRODUCTS)
        candidates = updated_totals.unionByName(
            top_products.select(*columns, lit(-1).alias("batch_no"))
        )
        previous_totals = top_products.select(
            "productid", col("total_revenue").alias("before")
        )
        categories_to_rerank = (
            updated_totals.join(previous_totals, "productid")
            .filter("total_revenue < before")
            .selectExpr("category AS opened")
        )
        if not categories_to_rerank.isEmpty():
            stored_totals = store.read(PRODUCT_TOTALS).join(
                categories_to_rerank, equal_null("category", "opened"), "left_semi"
            )
            candidates = candidates.unionByName(stored_totals)
        staged_ranking = store.stage(
            TOP_PRODUCTS, rank_by_revenue(get_latest_totals(candidates))
        )
        store.commit(
            append=[staged_totals], replace=[staged_ranking], progress=progress
        )
        compact_layers(store, PRODUCT_TOTALS, ["productid"], get_latest_totals)

    revenues = product_revenue(read_parquet_stream(store.spark, landing, SALES.types))
    store.create(
        {TOP_PRODUCTS: rank_by_revenue(categories.join(revenues, "productid")).schema}
    )
    return start_job(revenues, store, TOP_PRODUCTS, commit_batch, trigger, "update")
