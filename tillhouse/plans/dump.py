"""Dump the warehouse to a portable text format and restore it.

Each table is a directory of JSON Lines files, a format that preserves nulls, empty strings and line breaks. The
manifest of table schemas, row counts and checksums is written last, so a dump without one is incomplete.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, coalesce, count, lit
from pyspark.sql.types import StructType

from tillhouse.operators.frames import WriteMetrics, empty_dataframe, row_hash
from tillhouse.plans.publish import publish_views
from tillhouse.schema import STAR_TABLES, Table
from tillhouse.session import map_concurrently
from tillhouse.sources.files import Location
from tillhouse.sources.store import StagedWrite
from tillhouse.sources.warehouse import Warehouse

_MANIFEST_FILE = "contents.json"


class IncompleteDumpError(ValueError):
    """Raised when a dump is incomplete or corrupt. Nothing is restored."""


def dump(warehouse: Warehouse, dump_dir: object) -> None:
    """Write a consistent snapshot of the four tables to a new directory."""
    target = Location(warehouse.spark, dump_dir)
    tables = warehouse.tables()
    if target.names():
        raise FileExistsError(f"{target} is not empty")

    def write_table(table: Table) -> dict[str, object]:
        metrics = WriteMetrics(**_checksum_aggregates(table))
        metrics.watch(tables[table]).write.json((target / table.name).path)
        return {"schema": table.schema.toDDL(), "proof": dict(metrics)}

    manifest = {
        table.name: entry
        for table, entry in map_concurrently(
            warehouse.spark, STAR_TABLES, write_table
        ).items()
    }
    (target / _MANIFEST_FILE).write_text(json.dumps(manifest, indent=2))


def restore(dump_dir: object, warehouse: Warehouse) -> None:
    """Replace the four tables from a dump in a single commit, then publish the views.

    Raises:
        IncompleteDumpError: if the manifest is missing or incomplete, or a table's row count or checksum doesn't match.
    """
    spark = warehouse.spark
    source = Location(warehouse.spark, dump_dir)
    manifest = _read_manifest(source)

    def stage_table(table: Table) -> StagedWrite:
        schema = StructType.fromDDL(manifest[table.name]["schema"])
        table_dir = source / table.name
        df = (
            spark.read.json(table_dir.path, schema)
            if table_dir.exists()
            else empty_dataframe(spark, schema)
        )
        return warehouse.stage(table, df)

    def checksums_match(table: Table) -> bool:
        return (
            _compute_checksums(table, warehouse.store.read_staged(staged[table]))
            == manifest[table.name]["proof"]
        )

    staged = map_concurrently(spark, STAR_TABLES, stage_table)
    if corrupt_tables := [
        table
        for table, is_valid in map_concurrently(
            spark, STAR_TABLES, checksums_match
        ).items()
        if not is_valid
    ]:
        for write in staged.values():
            write.discard()
        raise IncompleteDumpError(
            f"{source} doesn't hold the rows that were dumped of {corrupt_tables}"
        )
    warehouse.store.commit(replace=staged.values(), empty=warehouse.no_records())
    publish_views(warehouse)


def _read_manifest(source: Location) -> dict[str, dict]:
    try:
        manifest = (
            json.loads((source / _MANIFEST_FILE).read_text())
            if (source / _MANIFEST_FILE).exists()
            else {}
        )
    except json.JSONDecodeError:
        manifest = {}
    if missing_tables := [table for table in STAR_TABLES if table.name not in manifest]:
        raise IncompleteDumpError(
            f"{source} has no {_MANIFEST_FILE} that lists {missing_tables}"
        )
    return manifest


def _checksum_aggregates(table: Table) -> dict:
    """Return order-independent aggregates that detect missing, duplicated or modified rows."""
    return {
        "n_rows": count("*"),
        "checksum": coalesce(bit_xor(row_hash(table.columns)), lit(0)),
    }


def _compute_checksums(table: Table, df: DataFrame) -> dict[str, int]:
    return (
        df.agg(
            *(expr.alias(name) for name, expr in _checksum_aggregates(table).items())
        )
        .first()
        .asDict()
    )
