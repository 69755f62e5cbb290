"""Chain resolution and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates the lineage and limits recomputation after
an executor failure to a single task. Only the final result is retained.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.frames import WriteMetrics
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Scratch, materialize


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve `links` (one `target` per `name`) transitively, returning `name`, `outcome`, `end` and `hops`.

    The outcome is "resolved" if the chain ends at a name that maps to itself or has no link, "dead_end" if it
    reaches a null target, and "cycle" if it enters a cycle. `end` and `hops` are set only for resolved chains.

    Pointer jumping doubles the distance covered in each iteration. As long as any pending chain has an end, the
    one closest to it finishes, so an iteration that makes no progress means only cycles remain.
    """
    name = col("name")
    target = col("target")
    outcome = col("outcome")
    chains = links.select(
        name,
        when(target.isNull(), "dead_end")
        .when(target == name, "resolved")
        .alias("outcome"),
        target.alias("end"),
        (target != name).cast("long").alias("hops"),
    )
    prev_n_open = None
    with Scratch(links.sparkSession) as scratch:
        while True:
            metrics = WriteMetrics(n_open=count_if(outcome.isNull()))
            chains = scratch.keep(metrics.watch(_jump_pointers(chains)))
            if metrics["n_open"] in (0, prev_n_open):
                break
            prev_n_open = metrics["n_open"]
        chains = materialize(chains)

    resolved_cols = (
        when(outcome == "resolved", col(column)).alias(column)
        for column in ("end", "hops")
    )
    return chains.select(
        name, coalesce(outcome, lit("cycle")).alias("outcome"), *resolved_cols
    )


def _jump_pointers(chains: DataFrame) -> DataFrame:
    outcome = col("outcome")
    successor = col("ahead")
    successor_lookup = chains.select(
        col("name").alias("end"), struct("outcome", "end", "hops").alias("ahead")
    )
    can_jump = outcome.isNull() & successor.isNotNull()
    return lookup_join(chains, successor_lookup, "end").select(
        "name",
        when(can_jump, successor["outcome"])
        .otherwise(coalesce(outcome, lit("resolved")))
        .alias("outcome"),
        when(can_jump, successor["end"]).otherwise(col("end")).alias("end"),
        (col("hops") + when(can_jump, successor["hops"]).otherwise(0)).alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the (`left`, `right`) edges with its connected `component`, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration reseeds the hash, picks the
    lowest-hash node in each neighbourhood as a representative, and rewrites the edges between representatives.
    An iteration is expected to shrink the graph by a constant factor, regardless of its topology.
    """
    edges = edges.filter(col("left") != col("right"))
    mappings = []
    with Scratch(edges.sparkSession) as scratch:
        while True:
            mappings.append(scratch.keep(_choose_neighbours(edges, seed=len(mappings))))
            metrics = WriteMetrics(n_edges=count("*"))
            edges = scratch.keep(metrics.watch(_contract_edges(edges, mappings[-1])))
            if not metrics["n_edges"]:
                return materialize(_propagate_labels(mappings, scratch))


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its representative, `chosen`: the lowest-hash node among itself and its neighbours."""

    def hash_node(node: Column | str) -> Column:
        return xxhash64(lit(seed), node)

    min_endpoint = when(hash_node("left") <= hash_node("right"), col("left")).otherwise(
        col("right")
    )
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), min_endpoint.alias("chosen")
    )
    return candidates.groupBy("node").agg(
        min_by("chosen", hash_node("chosen")).alias("chosen")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    for endpoint in ("left", "right"):
        edges = lookup_join(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), endpoint, "inner"
        )
    left = col("new_left")
    right = col("new_right")
    contracted = edges.filter(left != right).select(
        least(left, right), greatest(left, right)
    )
    return contracted.toDF("left", "right").distinct()


def _propagate_labels(mappings: list[DataFrame], scratch: Scratch) -> DataFrame:
    """Propagate component labels from the last iteration back to the first.

    A label combines the iteration that fully contracted the component with its final representative.
    """
    labels = None
    for iteration, mapping in reversed(list(enumerate(mappings))):
        label = concat_ws(":", lit(iteration), "chosen")
        if labels is not None:
            mapping = lookup_join(
                mapping,
                scratch.keep(labels).withColumnRenamed("node", "chosen"),
                "chosen",
            )
            label = coalesce("component", label)
        labels = mapping.select("node", label.alias("component"))
    return labels
