"""Entry point for the end-to-end pipeline, from raw CSV files to published KPIs."""

import datetime
import logging
from collections.abc import Callable
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import clean, deduplicate_city_lookup
from tillhouse.operators.conform import conform
from tillhouse.plans.checks import CheckMode, LoadRejectedError
from tillhouse.plans.deliveries import Deliveries
from tillhouse.plans.full import load_full
from tillhouse.plans.incremental import load_deliveries
from tillhouse.plans.load_warnings import record_file_warnings
from tillhouse.plans.merge import merge_deliveries
from tillhouse.plans.preprocess import sync_zone, preprocess
from tillhouse.schema import CITY_LOOKUP, PRODUCTS, STAR_TABLES, Table
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.cleaned_zone import CleanedZone
from tillhouse.sources.csv_files import read_raw_extract
from tillhouse.sources.scratch import Scratch, materialize
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_REUSED_ZONE_MESSAGE = "no raw file was read, as the cleaned zone is complete: mode force cleans mended raw files anew"


class LoadMode(StrEnum):
    """The load strategy for a run.

    FULL overwrites the warehouse from the cleaned zone, and cleans raw files only if the zone is incomplete. A
    complete zone is first backfilled with any missing committed rows. FORCE always reprocesses the raw files.
    INCREMENTAL appends raw rows with new keys to the warehouse and the cleaned zone.
    AUTO resolves to FULL if the product table is empty, and to INCREMENTAL otherwise.
    """

    AUTO = "auto"
    FULL = "full"
    FORCE = "force"
    INCREMENTAL = "incremental"


@dataclass(frozen=True)
class RunResult:
    """The load mode used, and whether the run reused the cleaned zone instead of reading raw files."""

    mode: LoadMode
    reused_cleaned: bool


def detect_mode(warehouse: Warehouse) -> LoadMode:
    """Resolve AUTO to a concrete mode. An unreadable warehouse raises an error rather than triggering a full load."""
    return LoadMode.FULL if warehouse.read(PRODUCTS).isEmpty() else LoadMode.INCREMENTAL


def run_etl(
    spark: SparkSession,
    raw: object,
    cleaned: object,
    warehouse: object,
    mode: LoadMode | str = LoadMode.AUTO,
    *,
    checks: CheckMode | str = CheckMode.REFUSE,
    update_existing: bool = False,
    cluster: bool = False,
    date_pattern: str | None = None,
    delivered: datetime.date | None = None,
    database: str | None = None,
) -> RunResult:
    """Load the raw CSV datasets and publish the KPI views. A failed run raises and never publishes partial results.

    Args:
        raw: the folder containing sales.csv, products.csv, stores.csv, calendar.csv and cities_lookup.csv.
        cleaned: the root folder of the cleaned zone.
        warehouse: the root folder of the warehouse.
        checks: how to handle rows that violate the schema.
        update_existing: in an incremental run, also update rows whose keys already exist (upsert).
        cluster: in a run that overwrites the tables, cluster sales by date range. Useful for unsorted input.
        date_pattern: the calendar's date format, if it isn't yyyy-M-d.
        delivered: the delivery date recorded for an incremental run's rows.
        database: the catalog database for persistent views; by default the views are temporary.
    """
    zone = CleanedZone(spark, cleaned)
    target = Warehouse(spark, warehouse, database)
    checks = CheckMode(checks)
    mode = detect_mode(target) if mode == LoadMode.AUTO else LoadMode(mode)
    logger.info("loading %s in %s mode", target.store.root, mode)
    if mode is LoadMode.INCREMENTAL:
        with Scratch(spark) as scratch:
            delivery = read_delivery(
                spark, raw, delivered, date_pattern, scratch.keep, zone.notes
            )
            target.create()
            if update_existing:
                merge_deliveries(target, zone, delivery, checks)
            elif rejections := load_deliveries(target, zone, delivery, checks):
                raise rejections[delivered]
        return RunResult(mode, reused_cleaned=False)

    # Duplicate lookup rows produce duplicate stores, so deduplicate unless the key check can reject the load.
    did_read_raw = preprocess(
        raw,
        zone,
        force=mode is LoadMode.FORCE,
        one_row_per_store=checks is not CheckMode.REFUSE,
        date_pattern=date_pattern,
    )
    if not did_read_raw:
        sync_zone(zone, target)
    try:
        load_full(zone, target, checks, cluster=cluster, keep_records=not did_read_raw)
    except LoadRejectedError as error:
        if did_read_raw:
            raise
        raise LoadRejectedError(error.violations, _REUSED_ZONE_MESSAGE) from None
    return RunResult(mode, reused_cleaned=not did_read_raw)


def read_delivery(
    spark: SparkSession,
    raw: object,
    delivery_date: datetime.date | None = None,
    date_pattern: str | None = None,
    persist: Callable[[DataFrame], DataFrame] = materialize,
    warning_store: TableStore | None = None,
) -> Deliveries:
    """Read a folder of raw CSV datasets as a cleaned, typed delivery in which later rows take precedence.

    A load scans a delivery's key columns several times, so the CSV is parsed once and materialized with `persist`.
    Data quality warnings from cleaning are recorded in `warning_store`.
    """
    datasets = read_raw_extract(spark, raw)
    raw_tables = {table: datasets[table.dataset] for table in STAR_TABLES}
    cleaned = clean(
        raw_tables, deduplicate_city_lookup(datasets[CITY_LOOKUP]), date_pattern
    )

    def parse_tables() -> dict[Table, DataFrame]:
        return map_concurrently(
            spark, STAR_TABLES, lambda table: persist(conform(cleaned[table], table))
        )

    def write_warnings() -> None:
        if warning_store is not None:
            record_file_warnings(warning_store, datasets, delivery_date, date_pattern)

    return Deliveries.one(
        delivery_date, run_concurrently(spark, parse_tables, write_warnings)[0]
    )
