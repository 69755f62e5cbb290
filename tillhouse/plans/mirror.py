"""Replication of the warehouse and its KPIs to a relational database."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.analytics.kpi import VIEWS, compute_kpi
from tillhouse.schema import STAR_TABLES, Table
from tillhouse.sources.database import Database
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Warehouse

# Single-row table that records the source warehouse and version of the four mirrored tables.
_MIRROR_STATE_TABLE = "mirrored_commit"


def mirror(
    warehouse: Warehouse,
    database: Database,
    with_tables: bool = True,
    keyed: bool = False,
) -> None:
    """Replicate the eight KPIs and, by default, the four tables from a single snapshot in one transaction.

    Args:
        keyed: create missing tables with key constraints, length limits and indexes, and send only changed rows
            on subsequent runs. The database then rejects a warehouse that violates the key constraints.
    """
    version = warehouse.store.version
    root = warehouse.store.root.absolute()
    tables = {
        table: warehouse.read(
            table, paths=warehouse.store.paths_at(table.name, version)
        )
        for table in STAR_TABLES
    }
    with Scratch(warehouse.spark) as scratch:
        overwrites = {view: scratch.keep(compute_kpi(view, tables)) for view in VIEWS}
        if not with_tables:
            database.write(overwrites)
            return
        mirrored_version = _get_mirrored_version(database, root) if keyed else None
        overwrites[_MIRROR_STATE_TABLE] = warehouse.spark.range(1).select(
            lit(root).alias("root"), lit(version).alias("version")
        )
        if mirrored_version is None or mirrored_version > version:
            if keyed:
                database.create_star()
            database.write(
                {table.name: df for table, df in tables.items()} | overwrites
            )
            return
        upserts, deletes = {}, {}
        for table in STAR_TABLES:
            if changes := _diff_versions(warehouse, table, mirrored_version, version):
                upserts[table], deletes[table] = map(scratch.keep, changes)
        database.write(overwrites, upserts, deletes)


def _get_mirrored_version(database: Database, root: str) -> int | None:
    if not all(
        map(database.has, [_MIRROR_STATE_TABLE, *(table.name for table in STAR_TABLES)])
    ):
        return None
    return dict(database.ask(f"SELECT * FROM {_MIRROR_STATE_TABLE}").collect()).get(
        root
    )


def _diff_versions(
    warehouse: Warehouse, table: Table, from_version: int, to_version: int
) -> tuple[DataFrame, DataFrame] | None:
    """Return the inserted or updated rows and the deleted keys. Paths shared by both versions are not read."""
    old_paths, new_paths = (
        set(warehouse.store.paths_at(table.name, version))
        for version in (from_version, to_version)
    )
    if old_paths == new_paths:
        return None
    old_df, new_df = (
        warehouse.read(table, paths=sorted(paths))
        for paths in (old_paths - new_paths, new_paths - old_paths)
    )
    return new_df.subtract(old_df), old_df.select(table.key).subtract(
        new_df.select(table.key)
    )
