"""Load jobs that read the extract into a fresh warehouse."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, from_json, lit

from tillhouse.analytics.dashboard import join_dimension_attributes
from tillhouse.functions.money import sum_money
from tillhouse.operators.cleaning import clean, deduplicate_city_lookup
from tillhouse.operators.frames import union_all
from tillhouse.plans import preprocess as preprocessing
from tillhouse.plans.checks import CheckMode, LoadRejectedError
from tillhouse.plans.deliveries import Deliveries
from tillhouse.plans.incremental import (
    commit_delivery,
    load_deliveries,
    stage_deliveries,
)
from tillhouse.plans.load_warnings import record_warnings, read_warnings
from tillhouse.plans.merge import merge_deliveries, merge_into
from tillhouse.plans.quarantine import load_valid_rows, rebuild
from tillhouse.plans.run import LoadMode, run_etl
from tillhouse.queries.workspace import (
    as_raw_files,
    create_temp_store,
    create_temp_warehouse,
    create_temp_cleaned_zone,
    opening_warehouse,
)
from tillhouse.schema import DATES, PRODUCTS, SALES, STAR_TABLES, STORES
from tillhouse.session import run_concurrently
from tillhouse.sources.cleaned_zone import CleanedZone
from tillhouse.sources.extract import (
    Extract,
    filter_by_delivery_date,
    list_delivery_dates,
)
from tillhouse.sources.scratch import create_work_folder
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the five raw CSV datasets and return the union of the four cleaned datasets."""
    extract = Extract(spark, data_dir)
    zone = create_temp_cleaned_zone(spark)
    with create_work_folder(spark, "raw") as raw_dir:
        preprocessing.preprocess(as_raw_files(extract, extract.bases(), raw_dir), zone)
    column_renames = {
        SALES: {"revenue": "amount"},
        PRODUCTS: {"productname": "name", "saleprice": "amount"},
        STORES: {"storename": "name"},
        DATES: {"weekday": "name"},
    }
    return union_all(
        zone.read(table)
        .withColumnsRenamed({table.key: "id", **renames})
        .withColumn("dataset", lit(table.dataset))
        for table, renames in column_renames.items()
    ).select(
        "dataset", "id", "name", "amount", "city", "date", "weeknumber", "isweekend"
    )


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically load raw CSV files into the star schema and return sales with selected dimension attributes."""
    extract = Extract(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    zone = create_temp_cleaned_zone(spark)
    with create_work_folder(spark, "raw") as raw_dir:
        as_raw_files(extract, extract.bases(), raw_dir)
        try:
            run_etl(
                spark, raw_dir, zone.store.root, warehouse.store.root, LoadMode.FULL
            )
        except LoadRejectedError as error:
            logger.error("the full load failed and changed nothing: %s", error)
    dimension_attributes = {
        PRODUCTS: ("productname", "saleprice"),
        STORES: ("city", "region"),
        DATES: ("date", "weeknumber", "isweekend"),
    }
    return join_dimension_attributes(warehouse.tables(), dimension_attributes, "left")


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically commit or reject each delivery and return the inserted rows."""
    warehouse, deliveries = _load_base_and_deliveries(Extract(spark, data_dir))
    load_deliveries(warehouse, create_temp_cleaned_zone(spark), deliveries)
    return union_all(
        warehouse.added(table).withColumns(
            {"table_name": lit(table.name), "id": col(table.key)}
        )
        for table in STAR_TABLES
    ).select(
        "table_name",
        "id",
        "delivered",
        "saleprice",
        "city",
        "weeknumber",
        "qtysold",
        "revenue",
    )


def incremental_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid new rows, quarantine invalid ones and return the outcome of every delivered row."""
    warehouse, deliveries = _load_base_and_deliveries(Extract(spark, data_dir))
    load_valid_rows(warehouse, deliveries)
    return warehouse.ledger().drop("delivered", "row_hash")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries one at a time without validation and return the logged row counts and durations per table."""
    warehouse, deliveries = _load_base_and_deliveries(
        Extract(spark, data_dir), standard_cities=False
    )
    load_deliveries(warehouse, None, deliveries, CheckMode.SKIP, most_per_pass=1)
    return (
        warehouse.load_log().filter(col("rows_read") > 0).drop("version", "n_in_pass")
    )


def load_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return warnings for unmapped store cities and unparseable dates in the base and feed data."""
    extract = Extract(spark, data_dir)
    store = create_temp_store(spark)
    stores, calendar = (
        union_all([extract.base(table), extract.feed(table)])
        for table in (STORES, DATES)
    )
    record_warnings(store, stores, calendar, extract.city_lookup())
    return read_warnings(store)


def incremental_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failures before and after the last delivery's commit, then resume the load to completion.

    Returns every sale with its number of copies in the warehouse and in the cleaned zone.
    """
    extract = Extract(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    zone = create_temp_cleaned_zone(spark)
    base_tables = extract.bases([SALES])
    deliveries, *_ = run_concurrently(
        spark,
        lambda: Deliveries.from_feeds(extract.feeds([SALES])),
        lambda: warehouse.adopt(base_tables),
        lambda: preprocessing.overwrite_zone(zone, base_tables),
    )
    preprocessing.save_zone_checkpoints(zone, warehouse.store.version)

    def reopen_warehouse() -> Warehouse:
        return Warehouse(spark, warehouse.store.root)

    if deliveries.days:
        load_deliveries(
            warehouse, zone, deliveries.only(deliveries.days[:-1]), CheckMode.SKIP
        )
        last_delivery = deliveries.only(deliveries.days[-1:])
        stage_deliveries(reopen_warehouse(), last_delivery, CheckMode.SKIP)
        commit_delivery(
            reopen_warehouse(),
            *stage_deliveries(reopen_warehouse(), last_delivery, CheckMode.SKIP),
        )
        load_deliveries(
            reopen_warehouse(),
            CleanedZone(spark, zone.store.root),
            last_delivery,
            CheckMode.SKIP,
        )

    combined_sales = union_all(
        [
            warehouse.read(SALES).withColumn("stored", lit(True)),
            zone.read(SALES).select(SALES.key),
        ]
    )
    return combined_sales.groupBy(SALES.key).agg(
        *(F.max(name).alias(name) for name in SALES.values),
        count("stored").alias("warehouse_copies"),
        count_if(col("stored").isNull()).alias("cleaned_copies"),
    )


def etl_run_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call `run_etl` five times, covering every load mode, and return each table's row count after each run."""
    extract = Extract(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    zone = create_temp_cleaned_zone(spark)
    feeds = extract.feeds()
    first_delivery_date = min(list_delivery_dates(feeds.values()), default=None)
    warehouse.clear()
    row_counts = []
    with create_work_folder(spark, "raw") as raw_dir:
        base_files, delivery_files = run_concurrently(
            spark,
            partial(as_raw_files, extract, extract.bases(), raw_dir / "opening"),
            partial(
                as_raw_files,
                extract,
                filter_by_delivery_date(feeds, first_delivery_date),
                raw_dir / "delivery",
            ),
        )
        run_configs = [
            (LoadMode.AUTO, base_files),
            (LoadMode.AUTO, delivery_files),
            (LoadMode.INCREMENTAL, delivery_files),
            (LoadMode.FULL, base_files),
            (LoadMode.FORCE, base_files),
        ]
        output_paths = zone.store.root, warehouse.store.root
        for run_no, (mode, files) in enumerate(run_configs, 1):
            run = run_etl(
                spark,
                files,
                *output_paths,
                mode,
                checks=CheckMode.WARN,
                delivered=first_delivery_date,
            )
            run_exprs = (
                f"{run_no} AS run_no",
                f"'{run.mode}' AS mode",
                f"{run.reused_cleaned} AS reused_cleaned",
            )
            for table, df in warehouse.tables().items():
                row_counts.append(
                    df.selectExpr(
                        *run_exprs,
                        f"'{table.name}' AS table_name",
                        "count(*) AS n_rows",
                    )
                )
    return union_all(row_counts).select(
        "run_no", "table_name", "mode", "reused_cleaned", "n_rows"
    )


def force_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the latest record per key and return row counts and revenue by table and outcome."""
    extract = Extract(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    rebuild(
        warehouse,
        create_temp_cleaned_zone(spark),
        extract.bases(),
        extract.feeds(),
        extract.city_lookup(),
    )
    loaded_dfs = (
        df.withColumns({"table_name": lit(table.name), "outcome": lit("loaded")})
        for table, df in warehouse.tables().items()
    )
    revenue = from_json("record", SALES.schema)["revenue"]
    quarantined_df = warehouse.quarantine().select(
        "table_name", col("reason").alias("outcome"), revenue.alias("revenue")
    )
    return (
        union_all([*loaded_dfs, quarantined_df])
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("n_rows"), sum_money("revenue").alias("total_revenue"))
    )


def corrections_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into the four tables in one commit and return row counts and revenue by table and outcome."""
    extract = Extract(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    city_lookup = deduplicate_city_lookup(extract.city_lookup())
    warehouse.adopt(clean(extract.bases(), city_lookup))
    merge_deliveries(
        warehouse,
        create_temp_cleaned_zone(spark),
        Deliveries.one(None, clean(extract.feeds(), city_lookup)),
        CheckMode.WARN,
    )
    table_dfs = (
        warehouse.read(table, lineage=True).withColumn("table_name", lit(table.name))
        for table in STAR_TABLES
    )
    return (
        union_all(table_dfs)
        .groupBy(
            "table_name", coalesce("last_merge", lit("untouched")).alias("outcome")
        )
        .agg(count("*").alias("n_rows"), sum_money("revenue").alias("total_revenue"))
    )


def upsert_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected sales and return the fact table with each row's merge outcome."""
    extract = Extract(spark, data_dir)
    warehouse = opening_warehouse(extract, SALES)
    merge_into(warehouse, SALES, extract.feed(SALES))
    outcome = coalesce("last_merge", lit("untouched"))
    return warehouse.read(SALES, lineage=True).select(
        *SALES.columns, outcome.alias("outcome")
    )


def upsert_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert product prices, preserving names and categories, and return the product table."""
    extract = Extract(spark, data_dir)
    warehouse = opening_warehouse(extract, PRODUCTS)
    merge_into(
        warehouse,
        PRODUCTS,
        extract.feed(PRODUCTS).select("row_no", "productid", "costprice", "saleprice"),
    )
    return warehouse.read(PRODUCTS)


def _load_base_and_deliveries(
    extract: Extract, standard_cities: bool = True
) -> tuple[Warehouse, Deliveries]:
    city_lookup = extract.city_lookup() if standard_cities else None
    jobs = partial(opening_warehouse, extract), partial(
        Deliveries.from_feeds, extract.feeds(), city_lookup
    )
    return tuple(run_concurrently(extract.spark, *jobs))
