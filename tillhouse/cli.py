"""Command-line interface. See `python -m tillhouse --help`."""

import argparse
import datetime
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.operators.cleaning import clean, deduplicate_city_lookup
from tillhouse.plans.change_export import export_changes
from tillhouse.plans.checks import CheckMode, LoadRejectedError
from tillhouse.plans.deliveries import Deliveries
from tillhouse.plans.dump import IncompleteDumpError, dump, restore
from tillhouse.plans.incremental import load_deliveries
from tillhouse.plans.inspection import inspect_raw
from tillhouse.plans.load_warnings import LOAD_WARNINGS, record_warnings, read_warnings
from tillhouse.plans.maintenance import compact
from tillhouse.plans.mirror import mirror
from tillhouse.plans.partners import load_partner_extracts
from tillhouse.plans.preprocess import append_to_zone
from tillhouse.plans.publish import publish_views
from tillhouse.plans.quarantine import load_valid_rows, rebuild
from tillhouse.plans.run import LoadMode, run_etl
from tillhouse.queries.catalog import all_queries
from tillhouse.schema import DATES, STORES, TABLES
from tillhouse.session import build_session
from tillhouse.sources.cleaned_zone import CleanedZone
from tillhouse.sources.csv_files import UnreadableDatasetError, is_input_error
from tillhouse.sources.csv_lines import read_lines
from tillhouse.sources.database import Database
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.loads import add_new_sales, keep_current
from tillhouse.streaming.runner import AVAILABLE_NOW_TRIGGER, CheckpointMismatchError

logger = logging.getLogger("tillhouse")

_LOG_FORMAT = "%(asctime)s %(levelname)s %(message)s"

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if data was rejected or a raw dataset was unreadable."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format=_LOG_FORMAT)
    logger.setLevel(logging.INFO)
    log_handler = (
        logging.FileHandler(options.log_file)
        if options.log_file
        else logging.NullHandler()
    )
    log_handler.setFormatter(logging.Formatter(_LOG_FORMAT))
    logger.addHandler(log_handler)
    try:
        options.run(options)
    except (LoadRejectedError, IncompleteDumpError, CheckpointMismatchError) as error:
        logger.error("refused: %s", error)
        return 1
    except (UnreadableDatasetError, SparkRuntimeException) as error:
        if not is_input_error(error):
            raise
        logger.error("nothing was loaded: %s", error)
        return 1
    finally:
        logger.removeHandler(log_handler)
        log_handler.close()
    return 0


def _inspect(options: Options) -> None:
    """Profile raw CSV datasets and compute the exploration charts."""
    for name, report in inspect_raw(build_session(), options.raw).items():
        print(name)
        _write_or_show(report, options, subfolder=name)


def _load(options: Options) -> None:
    """Load raw CSV datasets and publish the KPI views."""
    run_etl(
        build_session(),
        options.raw,
        options.cleaned,
        options.warehouse,
        options.mode,
        checks=options.checks,
        update_existing=options.update_existing,
        cluster=options.cluster,
        date_pattern=options.date_pattern,
        delivered=options.delivered,
        database=options.database,
    )


def _catch_up(options: Options) -> None:
    """Load the deliveries in an extract's feed tables, one commit each."""
    warehouse = _open_warehouse(options)
    extract = Extract(warehouse.spark, options.data)
    zone = CleanedZone(warehouse.spark, options.cleaned)
    date_filter = col("delivered") >= options.since if options.since else lit(True)
    feeds = {table: feed.filter(date_filter) for table, feed in extract.feeds().items()}
    deliveries = Deliveries.from_feeds(feeds, extract.city_lookup())
    record_warnings(zone.notes, feeds[STORES], feeds[DATES], extract.city_lookup())
    if options.quarantine:
        load_valid_rows(warehouse, deliveries)
        append_to_zone(zone, warehouse)
    elif rejections := load_deliveries(
        warehouse, zone, deliveries, most_per_pass=options.per_pass
    ):
        raise rejections[min(rejections)]


def _rebuild(options: Options) -> None:
    """Replace the warehouse by the latest version of every id in an extract."""
    warehouse = _open_warehouse(options)
    extract = Extract(warehouse.spark, options.data)
    zone = CleanedZone(warehouse.spark, options.cleaned)
    rebuild(warehouse, zone, extract.bases(), extract.feeds(), extract.city_lookup())


def _stream(options: Options) -> None:
    """Load the Parquet files that land in a folder, each exactly once."""
    trigger = (
        {"processingTime": options.every} if options.every else AVAILABLE_NOW_TRIGGER
    )
    if options.merge:
        query = keep_current(
            _open_warehouse(options), TABLES[options.merge], options.landing, trigger
        )
    else:
        query = add_new_sales(_open_warehouse(options), options.landing, trigger)
    query.awaitTermination()


def _partners(options: Options) -> None:
    """Load one folder of raw files per partner, each all or nothing."""
    spark = build_session()
    _write_or_show(
        load_partner_extracts(
            TableStore(spark, options.tables), read_lines(spark, options.raw)
        ),
        options,
    )


def _reset(options: Options) -> None:
    """Create the four tables, or empty them."""
    warehouse = _open_warehouse(options)
    warehouse.clear()
    publish_views(warehouse)


def _compact(options: Options) -> None:
    """Cluster the tables anew and print the folders no longer in use."""
    warehouse = _open_warehouse(options)
    zone = CleanedZone(warehouse.spark, options.cleaned) if options.cleaned else None
    compact(
        warehouse, zone, options.recent, options.file_mb and options.file_mb * 2**20
    )
    print(*warehouse.store.unused_folders(), sep="\n")


def _mirror(options: Options) -> None:
    """Copy the tables and KPIs into a relational database."""
    warehouse = Warehouse(build_session(), options.warehouse)
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    database = Database(warehouse.spark, options.url, properties, options.connections)
    mirror(warehouse, database, not options.kpis_only, options.keyed)


def _export_changes(options: Options) -> None:
    """Write what each delivery of an extract inserts or changes."""
    extract = Extract(build_session(), options.data)
    base_tables = clean(extract.bases(), deduplicate_city_lookup(extract.city_lookup()))
    deliveries = Deliveries.from_feeds(extract.feeds(), extract.city_lookup())
    export_changes(TableStore(extract.spark, options.tables), base_tables, deliveries)


def _dump(options: Options) -> None:
    """Write the four tables as a portable text dump."""
    dump(Warehouse(build_session(), options.warehouse), options.dump)


def _restore(options: Options) -> None:
    """Replace the four tables by those of a dump."""
    restore(options.dump, _open_warehouse(options))


def _sql(options: Options) -> None:
    """Query the tables, the KPI views, load_log, ledger and quarantine by name."""
    warehouse = Warehouse(build_session(), options.warehouse)
    publish_views(warehouse)
    audit_tables = {
        "load_log": warehouse.load_log(),
        "ledger": warehouse.ledger(),
        "quarantine": warehouse.quarantine(),
    }
    if options.cleaned:
        audit_tables[LOAD_WARNINGS] = read_warnings(
            CleanedZone(warehouse.spark, options.cleaned).notes
        )
    for name, df in audit_tables.items():
        df.createOrReplaceTempView(name)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _job(options: Options) -> None:
    """Run a ready-made job on a folder of Parquet extracts."""
    _write_or_show(all_queries()[options.name](build_session(), options.data), options)


def _jobs(options: Options) -> None:
    """List the ready-made jobs."""
    for name, query in all_queries().items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _open_warehouse(options: Options) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.database)


def _write_or_show(result: DataFrame, options: Options, subfolder: str = "") -> None:
    if options.output:
        result.write.parquet(f"{options.output}/{subfolder}")
    else:
        result.show(options.show, truncate=False)


def _build_shared_option(
    flag: str, help_text: str, required: bool = True
) -> argparse.ArgumentParser:
    """Build a parent parser for an option shared by several commands."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(flag, required=required, help=help_text)
    return parser


def _build_parser() -> argparse.ArgumentParser:
    raw_opt = _build_shared_option("--raw", "the folder with the raw CSV datasets")
    data_opt = _build_shared_option("--data", "the folder with the Parquet extract")
    cleaned_opt = _build_shared_option("--cleaned", "the cleaned zone's folder")
    warehouse_opt = _build_shared_option("--warehouse", "the warehouse's folder")
    database_opt = _build_shared_option(
        "--database",
        "keep the views in this catalog database, for dashboards",
        required=False,
    )
    output_opt = _build_shared_option(
        "--output",
        "write the whole result as Parquet to this new folder",
        required=False,
    )
    output_opt.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="otherwise, print this many rows",
    )
    log_opt = _build_shared_option(
        "--log-file", "also append the log to this file", required=False
    )
    date_kwargs = {"type": datetime.date.fromisoformat, "metavar": "DAY"}

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable[[Options], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=[*parents, log_opt]
        )
        subparser.set_defaults(run=run)
        return subparser

    add_command("inspect", _inspect, raw_opt, output_opt)

    load_cmd = add_command(
        "load", _load, raw_opt, cleaned_opt, warehouse_opt, database_opt
    )
    load_cmd.add_argument(
        "--mode", type=LoadMode, choices=list(LoadMode), default=LoadMode.AUTO
    )
    load_cmd.add_argument(
        "--checks", type=CheckMode, choices=list(CheckMode), default=CheckMode.REFUSE
    )
    load_cmd.add_argument(
        "--update-existing",
        action="store_true",
        help="let an incremental run overwrite stored ids",
    )
    load_cmd.add_argument(
        "--cluster",
        action="store_true",
        help="let a full run sort the sales into ranges of days",
    )
    load_cmd.add_argument(
        "--date-pattern", help="the calendar's date format, if it isn't yyyy-M-d"
    )
    load_cmd.add_argument(
        "--delivered",
        default=datetime.date.today(),
        help="record new rows under this day",
        **date_kwargs,
    )

    catch_up_cmd = add_command(
        "catch-up", _catch_up, data_opt, cleaned_opt, warehouse_opt, database_opt
    )
    catch_up_cmd.add_argument(
        "--since", help="leave out the deliveries before this day", **date_kwargs
    )
    catch_up_cmd.add_argument(
        "--quarantine",
        action="store_true",
        help="set faulty rows aside instead of refusing all",
    )
    catch_up_cmd.add_argument(
        "--per-pass",
        type=int,
        help="how many deliveries may share a pass; 1 times each alone",
    )

    add_command("rebuild", _rebuild, data_opt, cleaned_opt, warehouse_opt, database_opt)

    stream_cmd = add_command("stream", _stream, warehouse_opt, database_opt)
    stream_cmd.add_argument("--landing", required=True, help="the folder to watch")
    stream_cmd.add_argument(
        "--merge",
        choices=TABLES,
        help="merge rows into this table instead of adding new sales",
    )
    stream_cmd.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running and look this often, such as "1 minute"',
    )

    partners_cmd = add_command("partners", _partners, raw_opt, output_opt)
    partners_cmd.add_argument(
        "--tables", required=True, help="the folder of the partners' tables"
    )

    add_command("reset", _reset, warehouse_opt, database_opt)

    compact_cmd = add_command("compact", _compact, warehouse_opt, database_opt)
    compact_cmd.add_argument(
        "--cleaned", help="a cleaned zone to bring up to date first"
    )
    compact_cmd.add_argument(
        "--recent",
        action="store_true",
        help="rewrite only what was appended since the last time",
    )
    compact_cmd.add_argument("--file-mb", type=int, help="the size of file to aim at")

    mirror_cmd = add_command("mirror", _mirror, warehouse_opt)
    mirror_cmd.add_argument("--url", required=True, help="the database's JDBC URL")
    mirror_cmd.add_argument(
        "--properties",
        type=Path,
        help="a JSON file with user, password and other JDBC options",
    )
    mirror_cmd.add_argument("--connections", type=int, default=Database.connections)
    mirror_cmd.add_argument(
        "--kpis-only", action="store_true", help="leave out the four tables"
    )
    mirror_cmd.add_argument(
        "--keyed",
        action="store_true",
        help="create keys and indexes, and later send only changed rows",
    )

    add_command(
        "export-changes",
        _export_changes,
        data_opt,
        _build_shared_option("--tables", "the folder of the exported tables"),
    )
    dump_opt = _build_shared_option("--dump", "the dump's folder")
    add_command("dump", _dump, warehouse_opt, dump_opt)
    add_command("restore", _restore, dump_opt, warehouse_opt, database_opt)

    warnings_opt = _build_shared_option(
        "--cleaned", "a cleaned zone, to query its load_warnings too", required=False
    )
    add_command("sql", _sql, warehouse_opt, warnings_opt, output_opt).add_argument(
        "statement"
    )
    add_command("job", _job, data_opt, output_opt).add_argument(
        "name", choices=all_queries(), metavar="name"
    )
    add_command("jobs", _jobs)
    return parser
