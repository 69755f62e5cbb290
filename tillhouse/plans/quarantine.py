"""Loads that accept valid rows and quarantine invalid ones with a reason, instead of rejecting the whole batch."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.text import first_matching_name
from tillhouse.operators.cleaning import clean, deduplicate_city_lookup
from tillhouse.operators.constraints import flag_orphans, too_long
from tillhouse.operators.frames import PART_COLUMN, row_hash, union_all
from tillhouse.operators.joins import lookup_join, anti_join_keys
from tillhouse.operators.versions import latest_per_key, drop_null_keys
from tillhouse.plans.deliveries import Deliveries, deduplicate_deliveries
from tillhouse.plans.load_warnings import record_warnings
from tillhouse.plans.preprocess import save_zone_checkpoints, overwrite_zone
from tillhouse.plans.publish import publish_views
from tillhouse.schema import DATES, DIMENSIONS, SALES, STAR_TABLES, STORES, Table
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.cleaned_zone import CleanedZone
from tillhouse.sources.extract import list_delivery_dates
from tillhouse.sources.scratch import Scratch, materialize
from tillhouse.sources.warehouse import (
    LEDGER,
    QUARANTINE,
    Warehouse,
    to_quarantine_rows,
)

_REJECTION_REASONS = ("null_key", "too_long", "no_date", "orphan")


def load_valid_rows(warehouse: Warehouse, deliveries: Deliveries) -> None:
    """Append valid new rows to all four tables and record every row's outcome, in one commit per delivery.

    A row's ledger outcome is the first match among "null_key", "existing", "superseded" (by a later row in the
    same delivery), "too_long", "no_date", "orphan" and "loaded". Rows that violate the schema are also
    quarantined. Dimensions are validated first, so a sale of a rejected product is an orphan.

    Rows already in the ledger with the same delivery date, row number and values are skipped. An interrupted run can
    therefore be retried with the same deliveries, and late-arriving rows for a loaded date are still processed.
    """
    for batch in _unprocessed_deliveries(warehouse, deliveries).passes():
        with Scratch(warehouse.spark) as scratch:
            validated, n_parts = _validate_deliveries(warehouse, batch, scratch), len(
                batch.days
            )
            staged = run_concurrently(
                warehouse.spark,
                *(
                    partial(
                        warehouse.stage_parts,
                        table,
                        _filter_loaded(validated[table]),
                        n_parts,
                    )
                    for table in STAR_TABLES
                ),
                partial(
                    warehouse.store.stage_parts,
                    LEDGER,
                    _build_ledger(batch, validated),
                    n_parts,
                ),
                partial(
                    warehouse.store.stage_parts,
                    QUARANTINE,
                    _get_rejected_rows(batch, validated),
                    n_parts,
                ),
            )
        for delivery_writes in zip(*staged):
            warehouse.store.commit(append=delivery_writes)
            publish_views(warehouse)


def rebuild(
    warehouse: Warehouse,
    zone: CleanedZone,
    snapshot: Mapping[Table, DataFrame],
    feeds: Mapping[Table, DataFrame],
    cities_df: DataFrame,
) -> None:
    """Rebuild the warehouse, quarantine and cleaned zone from the initial snapshot and feeds, and truncate the ledger.

    Only the latest version of each key is used; if it fails validation, there is no fallback to an older version.
    The old tables remain readable until they are replaced in a single commit.
    """
    record_warnings(
        zone.notes,
        *(union_all([snapshot[table], feeds[table]]) for table in (STORES, DATES)),
        cities_df,
    )
    lookup_df = deduplicate_city_lookup(cities_df)
    snapshot, feeds = clean(snapshot, lookup_df), clean(feeds, lookup_df)
    with Scratch(warehouse.spark) as scratch:

        def get_latest_rows(table: Table) -> DataFrame:
            null_key_df = feeds[table].filter(col(table.key).isNull())
            return latest_per_key(
                drop_null_keys(feeds[table], table.key), table.key
            ).unionByName(null_key_df)

        def validate_dimension(table: Table) -> DataFrame:
            changes_df = get_latest_rows(table)
            df = union_all(
                [
                    changes_df,
                    snapshot[table].join(
                        drop_null_keys(changes_df, table.key), table.key, "left_anti"
                    ),
                ]
            )
            return scratch.keep(
                df.withColumn("outcome", _outcome(table, too_long=too_long(table)))
            )

        validated, changed_sales_df = run_concurrently(
            warehouse.spark,
            lambda: map_concurrently(warehouse.spark, DIMENSIONS, validate_dimension),
            lambda: scratch.keep(get_latest_rows(SALES)),
        )
        # The snapshot's sales are by far the largest input, so write them directly without a scratch copy.
        dimensions = {table: _filter_loaded(df) for table, df in validated.items()}
        snapshot_sales_df, feed_sales_df = (
            flag_orphans(sales_df, dimensions, scratch.keep)
            for sales_df in (snapshot[SALES], changed_sales_df)
        )
        sales_df = union_all(
            [
                feed_sales_df,
                anti_join_keys(
                    snapshot_sales_df,
                    drop_null_keys(changed_sales_df, SALES.key),
                    SALES.key,
                ),
            ]
        )
        validated[SALES] = sales_df.withColumn(
            "outcome", _outcome(SALES, orphan=col("orphan"))
        )

        *staged, staged_quarantine = run_concurrently(
            warehouse.spark,
            *(
                partial(warehouse.stage, table, _filter_loaded(validated[table]))
                for table in STAR_TABLES
            ),
            partial(warehouse.store.stage, QUARANTINE, _to_quarantine_rows(validated)),
        )
    overwrite_zone(
        zone, dict(zip(STAR_TABLES, map(warehouse.store.read_staged, staged)))
    )
    save_zone_checkpoints(
        zone,
        warehouse.store.commit(
            replace=[*staged, staged_quarantine], empty=warehouse.no_records()
        ),
    )
    publish_views(warehouse)


def _delivery_row_hash(table: Table) -> Column:
    return row_hash(["delivered", *table.columns])


def _unprocessed_deliveries(warehouse: Warehouse, deliveries: Deliveries) -> Deliveries:
    delivery_date = col("delivered")
    ledger_df = warehouse.ledger().filter(
        delivery_date.isin(*deliveries.days) | delivery_date.isNull()
    )
    if ledger_df.isEmpty():
        return deliveries

    def get_unprocessed_rows(table: Table) -> DataFrame:
        hashed_df = deliveries.tables[table].withColumn(
            "row_hash", _delivery_row_hash(table)
        )
        processed_df = ledger_df.filter(col("table_name") == table.name)
        return materialize(
            hashed_df.join(processed_df, ["row_no", "row_hash"], "left_anti").drop(
                "row_hash"
            )
        )

    tables = map_concurrently(warehouse.spark, STAR_TABLES, get_unprocessed_rows)
    return Deliveries(list_delivery_dates(tables.values()), tables)


def _outcome(table: Table, **conditions: Column) -> Column:
    """Return the first matching outcome among "null_key", the names in `conditions`, and "loaded"."""
    return first_matching_name(
        {"null_key": col(table.key).isNull(), **conditions, "loaded": lit(True)}
    )


def _filter_loaded(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("outcome") == "loaded")


def _to_quarantine_rows(validated: Mapping[Table, DataFrame]) -> DataFrame:
    outcome = col("outcome")
    is_rejected = outcome.isin(*_REJECTION_REASONS)
    return union_all(
        to_quarantine_rows(table, df.filter(is_rejected), outcome)
        for table, df in validated.items()
    )


def _validate_deliveries(
    warehouse: Warehouse, deliveries: Deliveries, scratch: Scratch
) -> dict[Table, DataFrame]:
    """Assign an `outcome` to the latest row for each key in each delivery."""

    def validate_table(
        table: Table, df: DataFrame, **rejection_rules: Column
    ) -> DataFrame:
        rejection_rules = {"too_long": too_long(table), **rejection_rules}
        existing_ids_df = deliveries.stored_ids(table, warehouse.read(table))
        latest_df = deduplicate_deliveries(
            df, existing_ids_df, loads=first_matching_name(rejection_rules).isNull()
        )
        return scratch.keep(
            latest_df.withColumn(
                "outcome", _outcome(table, existing=~col("is_new"), **rejection_rules)
            )
        )

    validated = map_concurrently(
        warehouse.spark,
        DIMENSIONS,
        lambda table: validate_table(table, deliveries.rows(table)),
    )
    dimensions = {
        table: union_all([warehouse.read(table), _filter_loaded(validated[table])])
        for table in DIMENSIONS
    }
    sales_df = flag_orphans(
        deliveries.rows(SALES), dimensions, scratch.keep, by_day=True
    )
    return validated | {
        SALES: validate_table(
            SALES, sales_df, no_date=col("dateid").isNull(), orphan=col("orphan")
        )
    }


def _build_ledger(
    deliveries: Deliveries, validated: Mapping[Table, DataFrame]
) -> DataFrame:
    """Label each delivered row with its key's outcome, unless a later row in the same delivery superseded it."""

    def union_tables(tables: Mapping[Table, DataFrame], *columns: str) -> DataFrame:
        return union_all(
            df.selectExpr(
                f"'{table.name}' AS table_name",
                f"{table.key} AS id",
                PART_COLUMN,
                *columns,
            )
            for table, df in tables.items()
        )

    hashed_tables = {
        table: deliveries.rows(table).withColumn("row_hash", _delivery_row_hash(table))
        for table in STAR_TABLES
    }
    delivered_df = union_tables(hashed_tables, "delivered", "row_no", "row_hash")
    outcomes_df = union_tables(validated, "is_new", "row_no AS winner", "outcome")
    outcome = when(
        col("is_new") & (col("row_no") != col("winner")), "superseded"
    ).otherwise(col("outcome"))
    joined_df = lookup_join(
        delivered_df,
        outcomes_df,
        ["id", "table_name", PART_COLUMN],
        "inner",
        match_nulls=True,
    )
    return joined_df.select(
        "table_name",
        "delivered",
        "row_no",
        "id",
        outcome.alias("outcome"),
        "row_hash",
        PART_COLUMN,
    )


def _get_rejected_rows(
    deliveries: Deliveries, validated: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return each key's latest row if it was rejected, plus all rows with a null key."""
    null_key_dfs = (
        to_quarantine_rows(
            table,
            deliveries.rows(table).filter(col(table.key).isNull()),
            lit("null_key"),
        )
        for table in STAR_TABLES
    )
    return union_all(
        [
            _to_quarantine_rows(
                {
                    table: drop_null_keys(df, table.key)
                    for table, df in validated.items()
                }
            ),
            *null_key_dfs,
        ]
    )
