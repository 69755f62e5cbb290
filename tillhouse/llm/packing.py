"""Bin-pack document chunks into as few training sequences as possible without splitting any chunk.

A sequence can hold at most two chunks longer than a third of its capacity, so these large chunks are paired
first by greedy matching. The remaining chunks are then placed using best-fit decreasing.

Chunks are hash-partitioned into pools of bounded size, each packed by one task. Every pool follows the corpus's
length distribution, so pooling costs about one partially filled sequence per pool. Only lengths are shuffled.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.functions.text import named
from tillhouse.llm.rows import (
    CountedTable,
    join_as_struct,
    counted,
    n_blocks,
    unique_column_name,
)
from tillhouse.sources.scratch import materialize


def pair_large_items(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pair each item with the longest unpaired item that fits, if any. `lengths` must be in descending order.

    A candidate that fits one item also fits all later ones, so this greedy choice maximizes the number of pairs.
    """
    groups, candidates, right = [], [], len(lengths)
    left = 0
    while left < right:
        while right - 1 > left and lengths[left] + lengths[right - 1] <= capacity:
            right -= 1
            candidates.append(right)
        groups.append([left, candidates.pop()] if candidates else [left])
        left += 1
    # Each remaining candidate fit with a longer item, so any two of them fit together.
    candidates.reverse()
    return groups + [
        candidates[start : start + 2] for start in range(0, len(candidates), 2)
    ]


def pack_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin's item indices. `lengths` must be in descending order."""
    n_large = sum(3 * length > capacity for length in lengths)
    bins = pair_large_items(lengths[:n_large], capacity)
    bins_by_gap = defaultdict(list)
    for items in bins:
        bins_by_gap[capacity - sum(lengths[item] for item in items)].append(items)
    gaps = sorted(bins_by_gap)

    for item in range(n_large, len(lengths)):
        gap_idx = bisect_left(gaps, lengths[item])
        if gap_idx == len(gaps):
            gap, items = capacity, []
            bins.append(items)
        else:
            gap = gaps[gap_idx]
            items = bins_by_gap[gap].pop()
            if not bins_by_gap[gap]:
                del gaps[gap_idx]
        items.append(item)
        gap -= lengths[item]
        if not bins_by_gap[gap]:
            insort(gaps, gap)
        bins_by_gap[gap].append(items)
    return bins


def assign_to_sequences(
    chunks: DataFrame, capacity: int = 4096, pieces_per_pool: int = 50_000
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within it, so that no sequence exceeds `capacity`.

    Offsets are contiguous from 0; sequence ids are unique but not consecutive. Each row needs a `length` of at
    most `capacity`; null is treated as 0. Rows of equal length are interchangeable, and duplicate rows are placed
    separately. Existing `sequence_id` and `offset` columns are overwritten and all others are preserved.
    Empty input produces empty output.
    """
    chunks = chunks.drop("sequence_id", "offset")
    item_col = unique_column_name(chunks, "item")
    assignment_col = unique_column_name(chunks, "place")
    # Materialize the generated ids so that they stay stable across task retries.
    indexed, n_chunks = counted(
        chunks.withColumn(item_col, monotonically_increasing_id()), materialize
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = pool["item"].to_pylist()
        lengths = pool["length"].to_pylist()
        if lengths[0] > capacity or lengths[-1] < 0:
            raise ValueError(
                f"lengths must lie between 0 and the capacity of {capacity}"
            )
        rows = [
            (item_ids[member], item_ids[members[0]], offset)
            for members in pack_bins(lengths, capacity)
            for member, offset in zip(
                members, accumulate((lengths[member] for member in members), initial=0)
            )
        ]
        return pa.table(
            list(map(list, zip(*rows))), names=["item", "sequence_id", "offset"]
        )

    pools = indexed.select(
        pmod(xxhash64(item_col), lit(n_blocks(n_chunks, pieces_per_pool))).alias(
            "pool"
        ),
        col(item_col).alias("item"),
        coalesce(col("length").cast("long"), lit(0)).alias("length"),
    )
    assignments = pools.groupBy("pool").applyInArrow(
        pack_pool, "item long, sequence_id long, offset long"
    )
    joined = join_as_struct(
        indexed,
        {"item": col(item_col)},
        CountedTable(assignments, n_chunks),
        assignment_col,
        "inner",
    )
    return joined.select(
        *map(named, chunks.columns),
        f"{assignment_col}.sequence_id",
        f"{assignment_col}.offset",
    )


def build_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Build one training row per sequence from `tokenize_into_chunks` output that has been assigned to sequences.

    Returns `sequence_id`, `length`, packed `ids`, `doc_ids` and `offsets`. The offsets mark where attention
    should be reset.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
