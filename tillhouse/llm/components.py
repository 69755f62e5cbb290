"""Connected components over integer node IDs, computed by graph contraction.

Edges are hash-partitioned into blocks of bounded size, and each block computes its local components. Each node
is then assigned its lowest-ranked root across all blocks, and the edges between distinct roots form the next,
smaller graph. Ranks are rehashed at each level, so no ordering of node IDs can slow convergence.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from tillhouse.llm.rows import CountedTable, counted, n_blocks
from tillhouse.operators.joins import lookup_join

EDGES_PER_BLOCK = 500_000


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's connected component, for nodes 0 to `n_nodes - 1`."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_block(block: pa.Table) -> pa.Table:
    endpoints, ranks = (
        np.concatenate([block[f"{side}{suffix}"] for side in ("left", "right")])
        for suffix in ("", "_rank")
    )
    nodes, first_indices, node_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices], kind="stable")
    roots = rank_order[
        find_component_roots(
            len(nodes), *np.split(np.argsort(rank_order)[node_indices], 2)
        )
    ]
    return pa.table(
        {
            "node": nodes[rank_order],
            "root": nodes[roots],
            "rank": ranks[first_indices][roots],
        }
    )


def find_connected_components(
    edges: CountedTable,
    checkpoint: Callable[[DataFrame], DataFrame],
    edges_per_block: int = EDGES_PER_BLOCK,
    level: int = 0,
) -> DataFrame:
    """Label each `node` in the `left` or `right` column with its `component`, identified by a member node's ID.

    Every level is materialized with `checkpoint`, so losing an executor only requires rerunning its tasks.
    """
    block_count = n_blocks(edges.n_rows, edges_per_block)
    ranked = edges.rows.withColumns(
        {f"{side}_rank": xxhash64(lit(level), side) for side in ("left", "right")}
    )
    partitioned = ranked.withColumn(
        "block", pmod(xxhash64("left_rank", "right_rank"), lit(block_count))
    )
    local_roots = checkpoint(
        partitioned.groupBy("block").applyInArrow(
            _contract_block, "node long, root long, rank long"
        )
    )
    if block_count == 1:
        return local_roots.select("node", col("root").alias("component"))

    parents = checkpoint(
        local_roots.groupBy("node").agg(min_by("root", "rank").alias("moved"))
    )
    next_edges = lookup_join(
        lookup_join(local_roots, parents.toDF("node", "left"), "node"),
        parents.toDF("root", "right"),
        "root",
    )
    next_edges = next_edges.filter("left != right").select(
        least("left", "right"), greatest("left", "right")
    )
    parent_components = find_connected_components(
        counted(next_edges.toDF("left", "right").distinct(), checkpoint),
        checkpoint,
        edges_per_block,
        level + 1,
    )
    labelled = lookup_join(
        parents, parent_components.withColumnRenamed("node", "moved"), "moved"
    )
    return checkpoint(
        labelled.select("node", coalesce("component", "moved").alias("component"))
    )
