"""Preprocessing of raw CSV into the cleaned zone, and synchronization of that zone with the warehouse."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.cleaning import clean, deduplicate_city_lookup
from tillhouse.operators.versions import filter_new_rows, drop_null_keys
from tillhouse.plans.load_warnings import record_file_warnings
from tillhouse.schema import CITY_LOOKUP, STAR_TABLES, Table
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.cleaned_zone import CleanedZone, upsert_rows
from tillhouse.sources.csv_files import read_raw_extract
from tillhouse.sources.store import StagedWrite
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The zone's two checkpoints, both reset to None by an overwrite: the warehouse version up to which appends have
# been copied, and the version at which the zone was fully in sync. Any rewrite after the latter makes the zone stale.
_APPEND_CHECKPOINT_KEY = "warehouse_version"
_SYNC_CHECKPOINT_KEY = "level_with_version"


def preprocess(
    raw: object,
    zone: CleanedZone,
    *,
    force: bool = False,
    one_row_per_store: bool = False,
    date_pattern: str | None = None,
) -> bool:
    """Transform the five raw datasets into the four cleaned ones. Return whether any work was done.

    A complete zone is skipped unless `force` is set; the raw files are not checked for changes.
    Stores left without a city and unparseable dates are logged and recorded in `zone.notes`.

    Args:
        raw: the folder containing the raw CSV datasets.
        one_row_per_store: keep only the last lookup row per raw city name, so the join doesn't duplicate stores.
        date_pattern: the calendar's date format, if it isn't yyyy-M-d.
    """
    if zone.is_complete() and not force:
        logger.info("the cleaned zone is complete; raw files are not read")
        return False
    datasets = read_raw_extract(zone.spark, raw)
    cities_df = (
        deduplicate_city_lookup(datasets[CITY_LOOKUP])
        if one_row_per_store
        else datasets[CITY_LOOKUP]
    )
    cleaned = clean(
        {table: datasets[table.dataset] for table in STAR_TABLES},
        cities_df,
        date_pattern,
    )
    write_warnings = partial(
        record_file_warnings, zone.notes, datasets, None, date_pattern
    )
    run_concurrently(zone.spark, partial(overwrite_zone, zone, cleaned), write_warnings)
    return True


def overwrite_zone(
    zone: CleanedZone,
    cleaned: Mapping[Table, DataFrame],
    synced_version: int | None = None,
) -> None:
    """Overwrite cleaned datasets in one commit, marking the zone as in sync with warehouse version `synced_version`."""
    staged = map_concurrently(
        zone.spark, cleaned, lambda table: zone.stage(table, cleaned[table])
    )
    zone.store.commit(
        replace=staged.values(),
        empty=zone.no_corrections(cleaned),
        progress=_build_checkpoints(synced_version),
    )


def correct_zone(
    zone: CleanedZone,
    changes: Mapping[Table, DataFrame],
    version: int,
    was_synced: bool,
) -> None:
    """Apply the changes merged in warehouse `version` to the zone. `append_to_zone` must run just before that merge."""
    staged = map_concurrently(
        zone.spark, changes, lambda table: zone.stage_corrections(table, changes[table])
    )
    zone.store.commit(
        append=staged.values(), progress=_build_checkpoints(version, was_synced)
    )


def save_zone_checkpoints(
    zone: CleanedZone, version: int, is_synced: bool = True
) -> None:
    """Record that the zone has no pending appends as of warehouse `version`, and whether it is fully in sync."""
    zone.store.commit(progress=_build_checkpoints(version, is_synced))


def append_to_zone(zone: CleanedZone, warehouse: Warehouse) -> bool:
    """Copy rows appended to the warehouse into the cleaned datasets, creating any missing datasets.

    This relies only on persisted state, so it is idempotent and recovers from a run that failed after its commit.
    Normally it appends the rows committed since the checkpoint without reading any CSV. Rows are deduplicated
    against the dataset's existing keys only if either side was overwritten.

    Returns whether the zone now contains every warehouse row. It doesn't if it missed a rewrite; see `sync_zone`.
    """
    version = warehouse.store.version
    checkpoint = _read_checkpoint(zone, warehouse, _APPEND_CHECKPOINT_KEY)

    def stage_new_rows(table: Table) -> StagedWrite:
        df = warehouse.added(table, since=checkpoint or 0)
        is_append_only = (
            checkpoint is not None
            and checkpoint >= warehouse.store.rewritten_at(table.name)
        )
        if zone.has(table) and not is_append_only:
            df = filter_new_rows(df, zone.read(table), table.key)
        return zone.stage(table, df)

    if version != checkpoint:
        pending_tables = [
            table
            for table in STAR_TABLES
            if warehouse.added_paths(table, since=checkpoint or 0)
        ]
        zone.store.commit(
            append=map_concurrently(
                zone.spark, pending_tables, stage_new_rows
            ).values(),
            progress={_APPEND_CHECKPOINT_KEY: version},
        )
    return not _find_stale_tables(zone, warehouse)


def sync_zone(zone: CleanedZone, warehouse: Warehouse) -> None:
    """Sync all committed rows to a complete zone, so that reloading the warehouse from it loses no data.

    A dataset that missed a merge or compaction is rebuilt from the full table plus the keys found only in the
    zone. Warehouse values take precedence, unless the zone was built from raw files that have not been loaded yet.
    """
    is_zone_newer = _read_checkpoint(zone, warehouse, _APPEND_CHECKPOINT_KEY) is None
    if not is_zone_newer:
        append_to_zone(zone, warehouse)

    def reconcile_table(table: Table) -> DataFrame:
        sources = zone.read_text(table), drop_null_keys(
            warehouse.read(table), table.key
        )
        return upsert_rows(table, *(reversed(sources) if is_zone_newer else sources))

    if stale_tables := _find_stale_tables(zone, warehouse):
        logger.info(
            "the cleaned zone is behind in %s and is brought level first", stale_tables
        )
        version = None if is_zone_newer else warehouse.store.version
        overwrite_zone(
            zone, {table: reconcile_table(table) for table in stale_tables}, version
        )


def _find_stale_tables(zone: CleanedZone, warehouse: Warehouse) -> list[Table]:
    """Return the tables for which appending alone may not have brought the zone in sync."""
    store = warehouse.store
    synced_version = _read_checkpoint(zone, warehouse, _SYNC_CHECKPOINT_KEY)
    populated_tables = [
        table
        for table in STAR_TABLES
        if store.has(table.name) and store.paths(table.name)
    ]
    return [
        table
        for table in populated_tables
        if synced_version is None or store.rewritten_at(table.name) > synced_version
    ]


def _read_checkpoint(zone: CleanedZone, warehouse: Warehouse, key: str) -> int | None:
    """Read a zone checkpoint. One that is ahead of the warehouse version belongs to another warehouse and is ignored."""
    version = zone.store.progress(key)
    return (
        version if version is not None and version <= warehouse.store.version else None
    )


def _build_checkpoints(
    version: int | None, is_synced: bool = True
) -> dict[str, int | None]:
    return {_APPEND_CHECKPOINT_KEY: version} | (
        {_SYNC_CHECKPOINT_KEY: version} if is_synced else {}
    )
