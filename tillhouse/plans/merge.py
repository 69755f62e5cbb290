"""Upserts of new and corrected rows into warehouse tables.

Only files that contain a changed key are rewritten, so correcting recent sales leaves historical data untouched.
The lineage column `last_merge` is set to "inserted", "updated" or "same" for each key in the merge source.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tillhouse.functions.text import first_matching_name
from tillhouse.operators.constraints import too_long
from tillhouse.operators.frames import union_all
from tillhouse.operators.versions import latest_per_key, upsert, drop_null_keys
from tillhouse.plans.checks import CheckMode, find_violations
from tillhouse.plans.deliveries import Deliveries
from tillhouse.plans.preprocess import correct_zone, append_to_zone
from tillhouse.plans.publish import publish_views, refresh_view
from tillhouse.schema import DIMENSIONS, STAR_TABLES, Table
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.cleaned_zone import CleanedZone
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.store import StagedWrite
from tillhouse.sources.warehouse import QUARANTINE, Warehouse, to_quarantine_rows


@dataclass(frozen=True)
class _StagedRewrite:
    """A table's staged merge result and, if it replaces any files, the paths to retain, keyed by table name."""

    staged: StagedWrite
    keep: dict[str, list[str]]


def merge_into(
    warehouse: Warehouse,
    table: Table,
    batch_df: DataFrame,
    *,
    check_lengths: bool = False,
    only_newer: bool = False,
    progress: Mapping[str, object] | None = None,
) -> None:
    """Upsert a batch in one commit, inserting new keys and updating only the supplied columns of existing ones.

    The batch is deduplicated by key, keeping the highest `row_no`. Rows with a null key are quarantined.

    Args:
        batch_df: `row_no`, the table's key and any of its other columns.
        check_lengths: also quarantine rows with strings that exceed the column's maximum length.
        only_newer: skip a row if a higher `row_no` was already merged for its key, so batches can arrive out of order.
        progress: checkpoints to commit atomically with the rows.
    """
    source_columns = [name for name in table.columns if name in batch_df.columns]
    rejection_rules = {"null_key": col(table.key).isNull()}
    if check_lengths:
        rejection_rules["too_long"] = too_long(table, source_columns)
    reason = first_matching_name(rejection_rules)
    valid_df = batch_df.filter(reason.isNull()).select(
        *source_columns, col("row_no").alias("source_row_no")
    )
    rejected_df = to_quarantine_rows(table, batch_df.filter(reason.isNotNull()), reason)
    with Scratch(warehouse.spark) as scratch:
        changes_df, staged_quarantine = run_concurrently(
            warehouse.spark,
            partial(scratch.keep, latest_per_key(valid_df, table.key, "source_row_no")),
            partial(warehouse.store.stage, QUARANTINE, rejected_df),
        )
        rewrite = _stage_rewrite(
            warehouse, table, changes_df, "source_row_no" if only_newer else None
        )
    warehouse.store.commit(
        append=[rewrite.staged, staged_quarantine], keep=rewrite.keep, progress=progress
    )
    refresh_view(warehouse, table)


def merge_deliveries(
    warehouse: Warehouse,
    zone: CleanedZone,
    deliveries: Deliveries,
    checks: CheckMode = CheckMode.REFUSE,
) -> None:
    """Upsert the latest delivered row for each key into all four tables.

    The warehouse tables are updated in one commit, then the cleaned zone in a separate commit.

    Raises:
        LoadRejectedError: with `CheckMode.REFUSE`, if a row has a null key, or a key's latest row violates the
            schema or is an orphan.
    """
    with Scratch(warehouse.spark) as scratch:

        def get_latest_rows(table: Table) -> DataFrame:
            return scratch.keep(
                latest_per_key(deliveries.tables[table], table.key).drop("row_no")
            )

        latest = map_concurrently(warehouse.spark, STAR_TABLES, get_latest_rows)
        if checks is not CheckMode.SKIP:
            dimensions = {
                table: union_all([warehouse.read(table), latest[table]])
                for table in DIMENSIONS
            }
            checks.enforce(find_violations(latest, dimensions))
        # Append rows left pending by an interrupted load first: they can't be identified once their files are rewritten.
        was_synced = append_to_zone(zone, warehouse)

        changes = {table: drop_null_keys(df, table.key) for table, df in latest.items()}
        rewrites = map_concurrently(
            warehouse.spark,
            STAR_TABLES,
            lambda table: _stage_rewrite(warehouse, table, changes[table]),
        ).values()
        retained_paths = {
            name: paths for rewrite in rewrites for name, paths in rewrite.keep.items()
        }
        version = warehouse.store.commit(
            append=[rewrite.staged for rewrite in rewrites], keep=retained_paths
        )
        apply_corrections = partial(correct_zone, zone, changes, version, was_synced)
        run_concurrently(
            warehouse.spark, apply_corrections, partial(publish_views, warehouse)
        )


def _stage_rewrite(
    warehouse: Warehouse,
    table: Table,
    changes_df: DataFrame,
    sequence_column: str | None = None,
) -> _StagedRewrite:
    affected_paths, retained_paths = warehouse.store.split_paths(
        table.name, changes_df, table.key
    )
    source_columns = [name for name in table.columns if name in changes_df.columns]
    merged_df = upsert(
        warehouse.read(table, lineage=True, paths=affected_paths),
        changes_df,
        table.key,
        source_columns,
        sequence_column,
    )
    staged = warehouse.stage(
        table, merged_df.withColumn("last_merge", coalesce("outcome", "last_merge"))
    )
    return _StagedRewrite(
        staged, {table.name: retained_paths} if affected_paths else {}
    )
