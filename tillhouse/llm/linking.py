"""Cluster similar members of each group without materializing all pairs or sending a large group to one task.

Members are compared in tiles of bounded size. Each tile skips pairs that are already connected and
returns a spanning forest, so it emits fewer edges than it has members.

1. A small group fits in one tile. A large group is hash-partitioned into blocks, with a few anchors replicated
   to every block, so a large group of near-duplicates becomes one component in linear time.
2. An exact second pass finds edges missed across blocks. Members outside their group's largest component (the
   core) are compared with each other and with the core, block by block. Pairs within the core are skipped.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.components import find_connected_components
from tillhouse.llm.rows import CountedTable, join_as_struct, counted
from tillhouse.operators.joins import lookup_join

# Similarity predicate: maps a member's index in a tile and an array of candidate indices to a boolean mask.
Test = Callable[[int, np.ndarray], np.ndarray]

# The total size of a group's anchors is roughly the block size divided by this ratio.
_BLOCK_TO_ANCHOR_RATIO = 16


class Linker(NamedTuple):
    """A factory that builds a similarity predicate from a tile's payloads, and the target block size in bytes."""

    make_test: Callable[[list], Test]
    block_bytes: int


def find_spanning_edges(
    initial_labels: np.ndarray, n_leading: int, is_similar: Test
) -> Iterator[tuple[int, int]]:
    """Yield edges that extend `initial_labels` to connect all similar pairs with a member in the first `n_leading`."""
    labels = initial_labels.copy()
    for member in range(min(n_leading, len(labels) - 1)):
        candidates = member + 1 + np.flatnonzero(labels[member + 1 :] != labels[member])
        if len(candidates) and len(
            matches := candidates[is_similar(member, candidates)]
        ):
            match_by_label = dict(zip(labels[matches].tolist(), matches.tolist()))
            yield from ((member, other) for other in match_by_label.values())
            labels[np.isin(labels, list(match_by_label), kind="sort")] = labels[member]


def cluster_similar_members(
    members: DataFrame, linker: Linker, persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the `component` of each `node` that is similar to another member of one of its groups.

    `members` must be a materialized table of `group`, `node`, `payload` and `weight` (the payload size in bytes).
    """

    def block_count(weight: Column) -> Column:
        return ceil(weight / linker.block_bytes).cast("int")

    def hash_to_block(n: Column, salt: str) -> Column:
        return pmod(xxhash64(lit(salt), "group", "node"), n).cast("int")

    group_sizes = members.groupBy("group").agg(
        block_count(F.sum("weight")).alias("n_blocks")
    )
    large_groups = counted(group_sizes.filter("n_blocks > 1"), persist)
    with_sizes = join_as_struct(members, {"group": col("group")}, large_groups, "large")
    n_blocks = coalesce("large.n_blocks", lit(1))
    is_anchor = hash_to_block(n_blocks * _BLOCK_TO_ANCHOR_RATIO, "anchor") == 0
    tiles = when(is_anchor, sequence(lit(0), n_blocks - 1)).otherwise(
        array(hash_to_block(n_blocks, "block"))
    )
    tiled = with_sizes.select(
        "*",
        explode(tiles).alias("tile"),
        col("node").alias("known"),
        lit(True).alias("leads"),
    )
    edges = counted(_find_tile_edges(tiled, linker), persist)
    components = find_connected_components(edges, persist)
    if not large_groups.n_rows:
        return components

    labelled = lookup_join(
        with_sizes.filter("large IS NOT NULL").drop("large"), components, "node"
    )
    labelled = persist(labelled.withColumn("known", coalesce("component", "node")))
    component_sizes = labelled.groupBy("group", "known").agg(
        F.sum("weight").alias("weight")
    )
    splits = component_sizes.groupBy("group").agg(
        max_by("known", "weight").alias("core"),
        block_count(F.max("weight")).alias("n_core"),
        block_count(F.sum("weight") - F.max("weight")).alias("n_outside"),
    )
    with_splits = join_as_struct(
        labelled,
        {"group": col("group")},
        counted(splits.filter("n_outside > 0"), persist),
        "split",
        "inner",
    )
    # Non-core blocks are numbered first. Each is the leading block of a tile with itself and with every later block.
    n_outside = col("split.n_outside")
    n_core = col("split.n_core")
    block = col("block")
    in_core = col("known") == col("split.core")
    block_id = when(in_core, n_outside + hash_to_block(n_core, "core")).otherwise(
        hash_to_block(n_outside, "outside")
    )
    n_tiles = when(in_core, n_outside).otherwise(n_outside + n_core)
    block_pairs = with_splits.select(
        "*",
        block_id.alias("block"),
        explode(sequence(lit(0), n_tiles - 1)).alias("other"),
    )
    tiled = block_pairs.withColumns(
        {"tile": sort_array(array(block, "other")), "leads": block <= col("other")}
    )
    extra_edges = counted(_find_tile_edges(tiled, linker), persist)
    if not extra_edges.n_rows:
        return components
    return find_connected_components(
        CountedTable(
            edges.rows.union(extra_edges.rows), edges.n_rows + extra_edges.n_rows
        ),
        persist,
    )


def _find_tile_edges(tiled: DataFrame, linker: Linker) -> DataFrame:
    """Return the edges (`left`, `right`) found in each `tile` of each group."""
    make_matcher = linker.make_test

    def iter_edges(tile: pa.StructArray) -> Iterator[tuple[int, int]]:
        rows = sorted(tile.to_pylist(), key=lambda row: (not row["leads"], row["node"]))
        labels = np.array([row["known"] for row in rows])
        is_similar = make_matcher([row["payload"] for row in rows])
        for left, right in find_spanning_edges(
            labels, sum(row["leads"] for row in rows), is_similar
        ):
            yield rows[left]["node"], rows[right]["node"]

    def find_batch_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.array(
                list({edge for tile in batch[0] for edge in iter_edges(tile.values)}),
                np.int64,
            )
            yield pa.record_batch(dict(zip(("left", "right"), edges.reshape(-1, 2).T)))

    member = struct("node", "known", "leads", "payload")
    tiles = (
        tiled.repartition("group", "tile")
        .groupBy("group", "tile")
        .agg(collect_list(member).alias("members"))
    )
    return tiles.select("members").mapInArrow(find_batch_edges, "left long, right long")
