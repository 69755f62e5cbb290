"""Compaction of the small files that incremental loads leave in the warehouse."""

import math
from functools import partial

from tillhouse.operators.joins import size_in_bytes
from tillhouse.plans.preprocess import append_to_zone, save_zone_checkpoints
from tillhouse.plans.publish import publish_views
from tillhouse.schema import STAR_TABLES, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.cleaned_zone import CleanedZone
from tillhouse.sources.store import StagedWrite
from tillhouse.sources.warehouse import Warehouse


def compact(
    warehouse: Warehouse,
    zone: CleanedZone | None = None,
    recent_only: bool = False,
    file_bytes: int | None = None,
) -> None:
    """Rewrite the tables into large, clustered files in one commit, preserving rows and lineage.

    Appends and merges leave small files with overlapping ranges, which degrades data skipping over time.

    Args:
        zone: a cleaned zone to append pending rows to first. If omitted, the next full run has to rewrite that zone.
        recent_only: rewrite only the data appended since a table was last replaced, merged into or compacted.
            The cost then scales with those loads, not the full history. The ledger and quarantine are skipped.
        file_bytes: the target file size; by default one file is written per shuffle partition.
    """
    store = warehouse.store
    is_synced = zone is not None and append_to_zone(zone, warehouse)
    tables = [table for table in STAR_TABLES if store.has(table.name)]
    paths_to_compact = {
        table: warehouse.added_paths(table) if recent_only else store.paths(table.name)
        for table in tables
    }
    paths_to_compact = {
        table: paths for table, paths in paths_to_compact.items() if paths
    }
    audit_tables = {} if recent_only else warehouse.records()

    def compact_table(table: Table) -> StagedWrite:
        df = warehouse.read(table, lineage=True, paths=paths_to_compact[table])
        n_files = math.ceil(size_in_bytes(df) / file_bytes) if file_bytes else None
        return warehouse.stage(table, df, cluster=True, n_files=n_files)

    staged = run_concurrently(
        warehouse.spark,
        *(partial(compact_table, table) for table in paths_to_compact),
        *(partial(store.stage, name, df) for name, df in audit_tables.items()),
    )
    retained_paths = {
        table.name: sorted(set(store.paths(table.name)) - set(paths))
        for table, paths in paths_to_compact.items()
    }
    version = store.commit(
        append=staged, keep=retained_paths | dict.fromkeys(audit_tables, ())
    )
    if zone is not None:
        save_zone_checkpoints(zone, version, is_synced)
    publish_views(warehouse)
