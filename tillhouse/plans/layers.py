"""Tiered compaction for tables that gain a directory with every batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillhouse.sources.store import TableStore

LAYERS_PER_FOLD = 8


def compact_layers(
    store: TableStore,
    table_name: str,
    order: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Compact the lowest tier's directories into one whenever there are at least `LAYERS_PER_FOLD` of them.

    The rows are passed through `reduce_fn`, range-partitioned by `order` and promoted to the next tier. Both the
    directory count and write amplification therefore grow only logarithmically with the number of batches.
    """
    progress_key = f"{table_name} tiers"
    while True:
        tiers, paths = store.progress(progress_key) or {}, store.paths(table_name)
        min_tier = min((tiers.get(path, 0) for path in paths), default=0)
        higher_tiers = {
            path: tiers[path] for path in paths if tiers.get(path, 0) > min_tier
        }
        if len(paths) - len(higher_tiers) < LAYERS_PER_FOLD:
            return
        df = reduce_fn(
            store.read(
                table_name, paths=[path for path in paths if path not in higher_tiers]
            )
        )
        compacted = store.stage(
            table_name, df.repartitionByRange(*order).sortWithinPartitions(*order)
        )
        store.commit(
            append=[compacted],
            keep={table_name: list(higher_tiers)},
            progress={progress_key: higher_tiers | {compacted.path: min_tier + 1}},
        )
