"""Insert-only incremental load: atomically append each delivery's new keys, or reject the entire delivery."""

import datetime
import logging
import time
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from tillhouse.operators.constraints import invalid_columns, flag_orphans
from tillhouse.operators.frames import PartWriteMetrics, union_all
from tillhouse.plans.checks import CheckMode, LoadRejectedError, Violation
from tillhouse.plans.deliveries import (
    MAX_DELIVERIES_PER_PASS,
    Deliveries,
    deduplicate_deliveries,
)
from tillhouse.plans.preprocess import append_to_zone
from tillhouse.plans.publish import publish_views
from tillhouse.schema import DIMENSIONS, SALES, Table
from tillhouse.session import map_concurrently
from tillhouse.sources.cleaned_zone import CleanedZone
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.store import StagedWrite
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_LOG_LINE = "%(table_name)s: %(rows_read)d read, %(rows_skipped)d skipped, %(rows_written)d written, %(seconds).2f s"

Rejections = dict[datetime.date | None, LoadRejectedError]


@dataclass(frozen=True)
class StagedAppend:
    """An uncommitted write of one delivery's new rows to one table, with its violations and load metrics."""

    staged: StagedWrite
    violations: list[Violation]
    log: dict[str, object]


def load_deliveries(
    warehouse: Warehouse,
    zone: CleanedZone | None,
    deliveries: Deliveries,
    checks: CheckMode = CheckMode.REFUSE,
    most_per_pass: int | None = None,
) -> Rejections:
    """Commit the deliveries in order, publishing the views after each, and append to the cleaned zone if given.

    Every row needs a non-null key and every sale a date. New rows must also satisfy their column constraints and
    reference existing or delivered dimension rows. Returns the rejected deliveries, from which nothing is committed.
    The load is idempotent: an interrupted run can be recovered by rerunning it, and a repeated delivery adds nothing.

    Up to `most_per_pass` deliveries share one pass over the existing keys, without affecting the loaded rows or
    rejections. In the log, `seconds` is a table's duration for the whole pass and `n_in_pass` is the number of
    deliveries in that pass. Set `most_per_pass` to 1 to time each delivery separately.
    """
    most_per_pass = most_per_pass or MAX_DELIVERIES_PER_PASS
    rejections = {}
    pending_days = list(deliveries.days)
    pass_size = most_per_pass
    invalid_days = (
        _precheck_deliveries(deliveries.only(pending_days[:-1]))
        if checks is CheckMode.REFUSE
        else set()
    )
    while pending_days:
        staged = stage_deliveries(
            warehouse, deliveries.only(pending_days[:pass_size]), checks, invalid_days
        )
        pass_size = 1
        for index, appends in enumerate(staged):
            day = pending_days.pop(0)
            try:
                checks.enforce(
                    violation for append in appends for violation in append.violations
                )
            except LoadRejectedError as error:
                rejections[day] = error
                _discard_staged([appends])
                if day in invalid_days:
                    continue
                # Later deliveries were staged assuming this one's keys would load, so restage them in the next pass.
                _discard_staged(staged[index + 1 :])
                break
            commit_delivery(warehouse, appends)
            publish_views(warehouse)
            # Increase the pass size only on success, so consecutive rejections don't keep restaging the same rows.
            pass_size = min(pass_size + 2, most_per_pass)

    for day, error in rejections.items():
        logger.error("the delivery of %s was refused: %s", day, error)
    if zone is not None:
        append_to_zone(zone, warehouse)
    return rejections


def stage_deliveries(
    warehouse: Warehouse,
    deliveries: Deliveries,
    checks: CheckMode = CheckMode.REFUSE,
    invalid_days: Collection[datetime.date] = (),
) -> list[tuple[StagedAppend, ...]]:
    """Stage each delivery's new rows without committing, assuming all earlier ones except `invalid_days` are accepted.

    Keeps the last row per key in each delivery. Each table needs one write, which also collects violations and metrics.
    """
    days = deliveries.days
    eligible_days = [day for day in days if day not in invalid_days]
    loads = col("delivered").isin(eligible_days) if invalid_days else None

    def stage_dimension(table: Table) -> list[StagedAppend]:
        return _stage_table(
            warehouse,
            deliveries,
            table,
            deliveries.rows(table),
            loads,
            time.monotonic(),
        )

    def flag_orphan_sales(
        check_days: list[datetime.date | None], scratch: Scratch
    ) -> DataFrame:
        """Flag orphan sales in `check_days`, allowing for dimension rows from these and earlier eligible deliveries."""
        part_indices = [
            i
            for i, day in enumerate(days[: days.index(check_days[-1]) + 1])
            if day in eligible_days or day in check_days
        ]

        def read_dimension(table: Table) -> DataFrame:
            staged_dfs = (
                [
                    warehouse.store.read_staged(
                        *(staged[table][i].staged for i in part_indices)
                    )
                ]
                if table in staged
                else []
            )
            return union_all([warehouse.read(table), *staged_dfs])

        sales_df = deliveries.rows(SALES)
        sales_df = (
            sales_df
            if len(check_days) == len(days)
            else sales_df.filter(col("delivered").isin(check_days))
        )
        return flag_orphans(
            sales_df,
            {table: read_dimension(table) for table in DIMENSIONS},
            scratch.keep,
            by_day=True,
        )

    staged = map_concurrently(
        warehouse.spark,
        [table for table in DIMENSIONS if table in deliveries.tables],
        stage_dimension,
    )
    if SALES in deliveries.tables:
        with Scratch(warehouse.spark) as scratch:
            start_time, sales_df = time.monotonic(), deliveries.rows(SALES)
            if checks is not CheckMode.SKIP:
                day_groups = [
                    eligible_days,
                    *([day] for day in days if day in invalid_days),
                ]
                sales_df = union_all(
                    flag_orphan_sales(group, scratch) for group in day_groups if group
                )
            staged[SALES] = _stage_table(
                warehouse, deliveries, SALES, sales_df, loads, start_time
            )
    return list(zip(*staged.values()))


def commit_delivery(warehouse: Warehouse, appends: Iterable[StagedAppend]) -> None:
    """Atomically commit the staged rows of all tables together with their load log records."""
    store = warehouse.store
    staged = []
    log_records = []
    for append in appends:
        staged.append(append.staged)
        log_records.append(
            append.log
            | {"rows_after": store.count(append.staged.table) + append.staged.n_rows}
        )
    store.commit(append=staged, log=log_records)
    for record in log_records:
        logger.info(_LOG_LINE, record)


def _mandatory_row_checks(table: Table) -> dict[str, Column]:
    """Return the violation predicates that apply to every row, including rows that would be skipped."""
    rules = {"null key": col(table.key).isNull()}
    return rules | {"null dateid": col("dateid").isNull()} if table is SALES else rules


def _precheck_deliveries(deliveries: Deliveries) -> set[datetime.date]:
    """Return the dates of deliveries that fail regardless of warehouse state, so later ones need not wait on them.

    Parquet stores null counts in its statistics, so this reads very little data.
    """
    if not deliveries.days:
        return set()
    invalid_df = union_all(
        df.filter(is_invalid).select("delivered")
        for table, df in deliveries.tables.items()
        for is_invalid in _mandatory_row_checks(table).values()
    )
    return {row.delivered for row in invalid_df.distinct().collect()}


def _stage_table(
    warehouse: Warehouse,
    deliveries: Deliveries,
    table: Table,
    df: DataFrame,
    loads: Column | None,
    start_time: float,
) -> list[StagedAppend]:
    is_new = col("is_new")
    n_copies = col("n_copies")
    violation_aggs = {
        rule: count_if(is_invalid)
        for rule, is_invalid in _mandatory_row_checks(table).items()
    }
    rules = {rule: col(rule) for rule in violation_aggs} | {
        "bad value": is_new & invalid_columns(table, df).isNotNull()
    }
    if "orphan" in df.columns:
        rules["unknown dimension id"] = is_new & col("orphan")

    target_keys_df = deliveries.stored_ids(table, warehouse.read(table))
    latest_df = deduplicate_deliveries(
        df, target_keys_df, loads, n_copies=count("*"), **violation_aggs
    )
    metrics = PartWriteMetrics(
        len(deliveries.days), read=n_copies, new=when(is_new, n_copies), **rules
    )
    parts = warehouse.stage_parts(
        table, metrics.watch(latest_df).filter(is_new), len(deliveries.days)
    )
    elapsed_seconds = time.monotonic() - start_time

    def build_staged_append(
        day: datetime.date | None, staged: StagedWrite, counts: dict[str, int]
    ) -> StagedAppend:
        log_record = {
            "delivered": day,
            "table_name": table.name,
            "rows_read": counts["read"],
            "rows_null_key": counts["null key"],
            "rows_skipped": counts["read"] - counts["null key"] - counts["new"],
            "rows_repeated": counts["new"] - staged.n_rows,
            "rows_written": staged.n_rows,
            "seconds": elapsed_seconds,
            "n_in_pass": len(deliveries.days),
        }
        return StagedAppend(
            staged, [Violation(table, rule, counts[rule]) for rule in rules], log_record
        )

    return list(map(build_staged_append, deliveries.days, parts, metrics))


def _discard_staged(staged: Iterable[Iterable[StagedAppend]]) -> None:
    for appends in staged:
        for append in appends:
            append.staged.discard()
