"""Change data capture (CDC): export each delivery's inserts and updates for downstream warehouse replicas."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, struct, when

from tillhouse.operators.frames import PART_COLUMN, union_all
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.versions import latest_per_key, drop_null_keys
from tillhouse.plans.deliveries import Deliveries
from tillhouse.schema import DATE, TEXT, Table, build_schema
from tillhouse.session import map_concurrently
from tillhouse.sources.store import StagedWrite, TableStore


def export_changes(
    store: TableStore, opening: Mapping[Table, DataFrame], deliveries: Deliveries
) -> None:
    """Write changed rows with `delivered` and `operation` under each table's name, in one commit per delivery.

    A key's last row in a delivery is an "insert" if the key is new, or an "update" if it differs from the previous
    version. Replaying the changes on the cleaned `opening` tables reproduces the current tables. Deliveries may
    span several runs but must arrive in order. Re-exporting a delivery replaces its previous export.
    """
    store.create(
        {
            table.name: build_schema(
                table.types | {"delivered": DATE, "operation": TEXT}
            )
            for table in opening
        }
    )
    for batch in deliveries.passes():
        staged = map_concurrently(
            store.spark, opening, partial(_stage_changes, store, opening, batch)
        )
        for day, *parts in zip(batch.days, *staged.values()):
            progress_key = f"export of {day}"
            previous_paths = set(store.progress(progress_key) or ())
            retained_paths = {
                part.table: sorted(set(store.paths(part.table)) - previous_paths)
                for part in parts
                if previous_paths
            }
            store.commit(
                append=parts,
                keep=retained_paths,
                progress={progress_key: [part.path for part in parts]},
            )


def _stage_changes(
    store: TableStore,
    opening: Mapping[Table, DataFrame],
    deliveries: Deliveries,
    table: Table,
) -> list[StagedWrite]:
    """Stage a table's changes. Rows are deduplicated first, so the window has at most one row per key and delivery."""
    incoming_df = latest_per_key(
        drop_null_keys(deliveries.rows(table), table.key), [table.key, PART_COLUMN]
    )
    exported_df = (
        store.read(table.name)
        .filter(col("delivered") < deliveries.days[0])
        .drop("operation")
    )
    history_dfs = (
        prefilter_by_keys(df, deliveries.tables[table], table.key)
        for df in (opening[table], exported_df)
    )
    current = struct(*table.values)
    previous = lag(current).over(Window.partitionBy(table.key).orderBy("delivered"))
    operation = (
        when(previous.isNull(), "insert")
        .when(previous != current, "update")
        .alias("operation")
    )
    changes_df = union_all([incoming_df, *history_dfs]).select(
        *table.columns, "delivered", operation, PART_COLUMN
    )
    return store.stage_parts(
        table.name,
        changes_df.dropna(subset=["operation", PART_COLUMN]),
        len(deliveries.days),
    )
