"""Streaming jobs, run by replaying the extract in micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tillhouse.functions.money import sales_totals
from tillhouse.operators.frames import union_all
from tillhouse.operators.versions import insert_missing_keys
from tillhouse.queries.workspace import create_temp_store, opening_warehouse
from tillhouse.schema import DATES, PRODUCTS, SALES, STORES
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.csv_lines import is_dataset_file
from tillhouse.sources.extract import Extract
from tillhouse.sources.scratch import materialize
from tillhouse.streaming import kpis, loads, replay


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest partner sales files as they arrive and return stored and quarantined line counts per partner."""
    store = create_temp_store(spark)
    csv_replay = replay.replay_as_csv_files(
        Extract(spark, data_dir).partner_lines().filter(is_dataset_file(SALES.dataset))
    )
    replay.run_replays(
        partial(
            loads.ingest_sales_files,
            store,
            csv_replay.landing,
            file_pattern="part-*",
            line_end="\n",
        ),
        csv_replay,
    )
    is_quarantined = col("reason").isNotNull()
    return (
        union_all([store.read(loads.INGESTED_SALES), store.read(loads.BAD_LINES)])
        .groupBy("folder")
        .agg(
            count_if(~is_quarantined).alias("n_stored"),
            count_if(is_quarantined).alias("n_quarantined"),
            *sales_totals()
        )
    )


def stream_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new sales into the fact table as they arrive and return the inserted rows with their delivery dates."""
    extract = Extract(spark, data_dir)
    warehouse, sales_replay = run_concurrently(
        spark,
        lambda: opening_warehouse(extract, SALES),
        lambda: replay.replay_by_delivery(extract.feed(SALES)),
    )
    replay.run_replays(
        partial(loads.add_new_sales, warehouse, sales_replay.landing), sales_replay
    )
    return warehouse.added(SALES).select(*SALES.columns, "delivered")


def stream_upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order product changes and return the product table with each row's source row number."""
    extract = Extract(spark, data_dir)
    warehouse, products_replay = run_concurrently(
        spark,
        lambda: opening_warehouse(extract, PRODUCTS),
        lambda: replay.replay_out_of_order(extract.feed(PRODUCTS), "row_no"),
    )
    replay.run_replays(
        partial(loads.keep_current, warehouse, PRODUCTS, products_replay.landing),
        products_replay,
    )
    return warehouse.read(PRODUCTS, lineage=True).select(
        *PRODUCTS.columns, "source_row_no"
    )


def stream_sales_awaiting_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer sales for late-arriving products and return whether and when each sale was released."""
    extract = Extract(spark, data_dir)
    store = create_temp_store(spark)
    sales_replay, products_replay = map_concurrently(
        spark,
        [SALES, PRODUCTS],
        lambda table: replay.replay_by_delivery(extract.feed(table)),
    ).values()
    replay.run_replays(
        partial(
            loads.release_sales_with_products,
            store,
            extract.base(PRODUCTS),
            sales_replay.landing,
            products_replay.landing,
        ),
        sales_replay,
        products_replay,
    )
    pending_df = store.read(loads.PENDING_SALES).withColumn("outcome", lit("waiting"))
    all_sales_df = union_all([store.read(loads.RELEASED_SALES), pending_df])
    return all_sales_df.select("row_no", "salesid", "productid", "outcome", "released")


def stream_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain regional totals as new sales, duplicates and corrections arrive out of order."""
    extract = Extract(spark, data_dir)
    store = create_temp_store(spark)
    stores_df, sales_replay = run_concurrently(
        spark,
        lambda: materialize(
            insert_missing_keys(extract.base(STORES), extract.feed(STORES), STORES.key)
        ),
        lambda: replay.replay_out_of_order(extract.feed(SALES), "row_no"),
    )
    replay.run_replays(
        partial(
            kpis.total_by_region,
            store,
            extract.base(SALES),
            stores_df,
            sales_replay.landing,
        ),
        sales_replay,
    )
    return store.read(kpis.REGION_TOTALS)


def stream_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly totals per region, assigning sales to weeks by event time."""
    extract = Extract(spark, data_dir)
    store = create_temp_store(spark)
    sales_replay = replay.replay_out_of_order(extract.base(SALES), SALES.key)
    replay.run_replays(
        partial(
            kpis.total_by_week,
            store,
            extract.base(DATES),
            extract.base(STORES),
            sales_replay.landing,
        ),
        sales_replay,
    )
    return store.read(kpis.WEEKLY_TOTALS)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten products by revenue in each category."""
    extract = Extract(spark, data_dir)
    store = create_temp_store(spark)
    sales_replay = replay.replay_out_of_order(extract.base(SALES), SALES.key)
    replay.run_replays(
        partial(
            kpis.rank_products, store, extract.base(PRODUCTS), sales_replay.landing
        ),
        sales_replay,
    )
    return store.read(kpis.TOP_PRODUCTS)
