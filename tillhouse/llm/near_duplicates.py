"""Near-duplicate document detection using b-bit MinHash, with every edge verified on the full shingle sets.

1. Sketch every text in one pass. Any number of texts with identical shingle sets collapse into one node.
2. Compare nodes that share an LSH band, using only their signatures. Pairs with a high enough estimated
   similarity are connected into neighbourhoods.
3. Re-read the texts of only those nodes and shuffle them by neighbourhood, where pairs with a high estimate
   are verified by exact Jaccard similarity.

Bucket and neighbourhood sizes are not capped; see `linking` for how large ones are split.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillhouse.llm.linking import Linker, Test, cluster_similar_members
from tillhouse.llm.minhash import MinHash, SetComparison
from tillhouse.llm.rows import (
    join_as_struct,
    counted,
    make_arrow_udf,
    text_or_empty,
    unique_column_name,
    utf8,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Scratch, materialize

# Approximate nodes per block and bytes of text per node. A task processes at most two blocks.
NODES_PER_BLOCK = 2048
_TEXT_BYTES_PER_NODE = 2048
_SKETCH_SCHEMA = (
    "struct<n_shingles: long, set: binary, bits: binary, bands: array<long>>"
)


def _identity_columns() -> dict[str, Column]:
    """Return the composite key that identifies a document, even when ids are null or duplicated."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64(text_or_empty())}


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    nodes_per_block: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest connected id), `kept`, `component_size`.

    `kept` is true when `doc_id` equals `component_id`. Texts are never truncated, and null or empty text matches
    nothing. Duplicate rows each get an output row, and rows with the same id but different text are separate
    documents. `component_id` is null only if the component has no non-null id. Other columns are ignored. Empty
    input gives empty output.
    """
    with Scratch(docs.sparkSession) as scratch:
        clustered = _assign_components(docs, minhash, nodes_per_block, scratch.keep)
        component_id = col("first.doc_id").alias("component_id")
        is_kept = col("doc_id").eqNullSafe(component_id).alias("kept")
        return materialize(
            clustered.select(
                "doc_id", "n_shingles", component_id, is_kept, "component_size"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    nodes_per_block: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each of the `near_duplicate_groups`, preserving all columns.

    Rows with the same id and text are deduplicated, even if the text is null or empty. If different texts
    share the smallest id, the text hash breaks the tie.
    """
    with Scratch(docs.sparkSession) as scratch:
        clustered = _assign_components(docs, minhash, nodes_per_block, scratch.keep)
        decisions = clustered.groupBy(*_identity_columns()).agg(
            bool_and(col("first") == col("own")).alias("stays"),
            count("*").alias("n_rows"),
        )
        duplicates = counted(
            decisions.filter("NOT stays OR n_rows > 1").drop("n_rows"), materialize
        )

    decision_col = unique_column_name(docs, "verdict")
    with_decisions = join_as_struct(docs, _identity_columns(), duplicates, decision_col)
    unaffected = with_decisions.filter(col(decision_col).isNull())
    if duplicates.rows.filter("stays").isEmpty():
        return unaffected.drop(decision_col)
    return unaffected.union(
        with_decisions.filter(col(decision_col)["stays"]).dropDuplicates([decision_col])
    ).drop(decision_col)


def _assign_components(
    docs: DataFrame, minhash: MinHash, nodes_per_block: int, persist: Callable
) -> DataFrame:
    """Return each row's key, `n_shingles`, `component_size`, sort key (`own`) and its component's minimum (`first`)."""
    sketch_udf = make_arrow_udf(lambda: minhash.sketch, _SKETCH_SCHEMA)
    key_cols = [value.alias(name) for name, value in _identity_columns().items()]
    sketched = docs.select(*key_cols, sketch_udf(utf8()).alias("sketch")).select(
        *_identity_columns(), "sketch.*"
    )
    sketches = persist(sketched.withColumn("row_no", monotonically_increasing_id()))
    sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set")
        .agg(F.min("row_no").alias("node"), count("*").alias("n"))
    )
    doc_nodes = lookup_join(
        sketches.drop("bands"), persist(sets.filter("n > 1").drop("n")), "set"
    ).drop("set")
    doc_nodes = persist(
        doc_nodes.withColumns(
            {"has_copies": col("node").isNotNull(), "node": coalesce("node", "row_no")}
        )
    )
    nodes = doc_nodes.filter("node = row_no")

    approx_linker = Linker(partial(_make_approx_matcher, minhash), nodes_per_block)
    neighbourhoods = cluster_similar_members(
        persist(_get_bucket_members(sketches, nodes, persist)), approx_linker, persist
    )
    exact_linker = Linker(
        partial(_make_exact_matcher, minhash), nodes_per_block * _TEXT_BYTES_PER_NODE
    )
    components = cluster_similar_members(
        _get_neighbourhood_members(docs, nodes, neighbourhoods, persist),
        exact_linker,
        persist,
    )

    sort_key = struct(
        col("doc_id").isNull().alias("nameless"), *_identity_columns()
    ).alias("own")
    component = coalesce("component", "node").alias("component")
    labelled = lookup_join(
        doc_nodes.select(*_identity_columns(), "n_shingles", "node"), components, "node"
    )
    labelled = persist(
        labelled.select(*_identity_columns(), "n_shingles", sort_key, component)
    )
    groups = labelled.groupBy("component").agg(
        F.min("own").alias("first"), count("*").alias("component_size")
    )
    clustered = lookup_join(
        labelled, persist(groups.filter("component_size > 1")), "component"
    )
    return clustered.withColumn("first", coalesce("first", "own")).fillna(
        {"component_size": 1}
    )


def _get_bucket_members(
    sketches: DataFrame, nodes: DataFrame, persist: Callable
) -> DataFrame:
    """Return the nodes and signatures of each LSH bucket that contains more than one row.

    Near-duplicates share most of their bands, so buckets with identical membership are deduplicated.
    """
    entries = sketches.select(
        explode("bands").alias("group"), col("row_no").alias("node")
    )
    buckets = entries.groupBy("group").agg(
        count("*").alias("n"), bit_xor(xxhash64("node")).alias("nodes")
    )
    distinct_buckets = counted(
        buckets.filter("n > 1")
        .groupBy("nodes")
        .agg(F.min("group").alias("group"))
        .drop("nodes"),
        persist,
    )
    candidates = join_as_struct(
        entries, {"group": col("group")}, distinct_buckets, "bucket", "inner"
    )
    with_signatures = candidates.join(
        nodes.select("node", col("bits").alias("payload")), "node"
    )
    return with_signatures.select("group", "node", "payload", lit(1).alias("weight"))


def _get_neighbourhood_members(
    docs: DataFrame, nodes: DataFrame, neighbourhoods: DataFrame, persist: Callable
) -> DataFrame:
    """Return each neighbourhood's nodes with their signatures and texts, deduplicated to one row per node."""
    candidates = nodes.join(neighbourhoods, "node").select(
        *_identity_columns(), "component", "node", "bits", "has_copies"
    )
    candidate_docs = join_as_struct(
        docs.select("doc_id", "text"),
        _identity_columns(),
        counted(candidates, persist),
        "wanted",
        "inner",
    )
    members = persist(
        candidate_docs.select(
            col("wanted.component").alias("group"),
            "wanted.node",
            "wanted.has_copies",
            struct("wanted.bits", utf8().alias("text")).alias("payload"),
            greatest(length(utf8()), lit(_TEXT_BYTES_PER_NODE)).alias("weight"),
        )
    )
    return members.filter("NOT has_copies").unionByName(
        persist(members.filter("has_copies").dropDuplicates(["node"]))
    )


def _make_approx_matcher(minhash: MinHash, packed_signatures: list[bytes]) -> Test:
    signatures = np.frombuffer(b"".join(packed_signatures), np.uint64).reshape(
        len(packed_signatures), -1
    )
    return (
        lambda index, candidates: minhash.estimate(
            signatures[index], signatures[candidates]
        )
        >= minhash.lowest_estimate
    )


def _make_exact_matcher(minhash: MinHash, payloads: list[dict]) -> Test:
    approx_matcher, comparison = (
        _make_approx_matcher(minhash, [payload["bits"] for payload in payloads]),
        None,
    )

    def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
        nonlocal comparison
        is_match = approx_matcher(index, candidates)
        if is_match.any():
            comparison = comparison or SetComparison(
                [minhash.shingles(payload["text"]) for payload in payloads]
            )
            is_match[is_match] = comparison.reaches(
                minhash.percent, index, candidates[is_match]
            )
        return is_match

    return is_similar
