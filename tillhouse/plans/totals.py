"""Materialized sales totals, maintained incrementally as sales are inserted and corrected."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct, when

from tillhouse.functions.money import to_cents, from_cents
from tillhouse.operators.frames import PART_COLUMN, union_all
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.partitions import repartition_by_keys
from tillhouse.operators.versions import latest_per_key, drop_null_keys
from tillhouse.plans.deliveries import Deliveries
from tillhouse.plans.layers import compact_layers
from tillhouse.schema import SALES
from tillhouse.sources.store import TableStore


class IncrementalTotals:
    """Per-group totals over the latest version of each sale.

    The base sales in `base_df` are never copied or rewritten. Each batch appends its new versions to a journal,
    each paired with the version it replaces, and appends the deltas to the totals as a new layer, so write
    volume is bounded by the batch size. Older journal entries are compacted to one row per sale. The totals
    also track non-null counts, so retracting a group's last non-null value yields null rather than 0.

    Args:
        name: name of the totals table in `store`, created immediately if missing. The journal is `<name>_journal`.
        by: sales columns to group by.
        order: batch columns that order the versions of a sale. The base version always ranks lowest.
        max_layers: the totals are compacted into one layer when they exceed this many layers.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        base_df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        max_layers: int = 16,
    ):
        self._store = store
        self._opening = base_df
        self._by = list(by)
        self._order = list(order)
        self._totals = name
        self._journal = f"{name}_journal"
        self._max_layers = max_layers
        if not store.has(name):
            store.overwrite(
                name, _sum_deltas(_signed_deltas(base_df, self._by, lit(1)), self._by)
            )

    def apply(self, batch_df: DataFrame) -> None:
        """Apply a batch to the totals in one commit, ignoring null keys and previously seen versions."""
        self._apply_parts(batch_df.withColumn(PART_COLUMN, lit(0)), 1)

    def apply_each(self, deliveries: Deliveries) -> None:
        """Like `apply`, with one commit for each delivery's sales."""
        for chunk in deliveries.passes():
            self._apply_parts(chunk.rows(SALES), len(chunk.days))

    def sums(self) -> DataFrame:
        """Return the stored partial aggregates, which can be joined to a dimension before `finalize_totals`."""
        return self._store.read(self._totals)

    def _apply_parts(self, batch_df: DataFrame, n_parts: int) -> None:
        store = self._store
        group_cols = [PART_COLUMN, *self._by]
        journal_parts = store.stage_parts(
            self._journal,
            self._newer_versions(drop_null_keys(batch_df, SALES.key)),
            n_parts,
        )
        # The partitioned write moves `part_no` into directory names, so journal entries keep a copy in `step`.
        signed_df = store.read_staged(*journal_parts).selectExpr(
            f"step AS {PART_COLUMN}",
            "stack(2, 1, sale, -1, replaced) AS (sign, counted)",
        )
        deltas_df = _signed_deltas(
            drop_null_keys(signed_df, "counted").select(
                PART_COLUMN, "sign", "counted.*"
            ),
            group_cols,
            col("sign"),
        )
        for staged_pair in zip(
            journal_parts,
            store.stage_parts(
                self._totals, _sum_deltas(deltas_df, group_cols), n_parts
            ),
        ):
            store.commit(append=staged_pair)
        compact_layers(
            store,
            self._journal,
            [SALES.key],
            lambda journal_df: latest_per_key(journal_df, SALES.key, "version"),
        )
        if len(store.paths(self._totals)) > self._max_layers:
            store.overwrite(
                self._totals, _sum_deltas(self.sums(), self._by).filter("n_sales > 0")
            )

    def _newer_versions(self, batch_df: DataFrame) -> DataFrame:
        """Return each sale's latest version per part, if newer than all prior ones, with the old values in `replaced`.

        The joins, window and write all sort in the same task, so partitions are sized by the row count of all inputs.
        """
        key = SALES.key
        sale_struct = struct(*SALES.values)
        entry_struct = struct("version", "sale")
        versions_df = batch_df.select(
            key,
            PART_COLUMN,
            struct(*self._order).alias("version"),
            sale_struct.alias("sale"),
        )
        existing_dfs = [
            prefilter_by_keys(self._opening, batch_df, key).select(
                key, sale_struct.alias("opening")
            )
        ]
        current_entry = F.max(entry_struct).over(
            Window.partitionBy(key)
            .orderBy(PART_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        if self._store.has(self._journal):
            journal_df = prefilter_by_keys(
                self._store.read(self._journal), batch_df, key
            )
            existing_dfs.append(
                journal_df.groupBy(key).agg(F.max(entry_struct).alias("journaled"))
            )
            current_entry = greatest(current_entry, "journaled")
        n_rows = union_all(
            df.select(key) for df in (versions_df, *existing_dfs)
        ).count()
        incoming_df = repartition_by_keys(
            latest_per_key(versions_df, [key, PART_COLUMN], "version"), [key], n_rows
        )
        for df in existing_dfs:
            incoming_df = incoming_df.join(
                repartition_by_keys(df, [key], n_rows), key, "left"
            )
        return (
            incoming_df.withColumn("current", current_entry)
            .filter("current IS NULL OR version > current.version")
            .selectExpr(
                key,
                PART_COLUMN,
                f"{PART_COLUMN} AS step",
                "version",
                "sale",
                "coalesce(current.sale, opening) AS replaced",
            )
        )


def finalize_totals(sums_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate `IncrementalTotals.sums` into `n_sales`, `total_revenue` and `total_quantity` per group."""
    totals_df = _sum_deltas(sums_df, by).filter("n_sales > 0")
    return totals_df.select(
        *by,
        "n_sales",
        when(col("n_revenues") > 0, from_cents(col("cents"))).alias("total_revenue"),
        when(col("n_quantities") > 0, col("units")).alias("total_quantity"),
    )


def _signed_deltas(sales_df: DataFrame, by: Sequence[str], sign: Column) -> DataFrame:
    """Return each sale's delta to its group's totals. A sign of 1 adds the sale and -1 retracts it."""
    revenue = col("revenue")
    quantity = col("qtysold")
    return sales_df.select(
        *by,
        sign.alias("n_sales"),
        when(revenue.isNotNull(), sign).alias("n_revenues"),
        when(quantity.isNotNull(), sign).alias("n_quantities"),
        (to_cents(revenue) * sign).alias("cents"),
        (quantity.cast("long") * sign).alias("units"),
    )


def _sum_deltas(deltas_df: DataFrame, by: Sequence[str]) -> DataFrame:
    measure_cols = ("n_sales", "n_revenues", "n_quantities", "cents", "units")
    return deltas_df.groupBy(*by).agg(
        *(expr(f"sum({name}) AS {name}") for name in measure_cols)
    )
