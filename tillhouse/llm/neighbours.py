"""Approximate nearest neighbour search by cosine similarity, using one robust-pruned graph per shard.

Vectors are hash-partitioned into shards of bounded size, so dense regions don't cause skew. Queries are
replicated to every shard in bounded blocks, where a beam search generates candidates. The candidates are
scored exactly, and each task emits only its top k per query.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.pruned_graph import NO_NODE, Graph, build_graph
from tillhouse.llm.rows import counted, n_blocks
from tillhouse.operators.ranking import top_n
from tillhouse.sources.scratch import materialize

_INDEX_SCHEMA = "shard int, dimension int, node int, vec_ids array<long>, vector array<double>, edges array<int>, is_entry boolean"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id`, `vector` and `dimension` for rows with a non-null id and a finite, non-zero vector."""
    vector = col("embedding").cast("array<double>")

    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component) < float("inf"), lit(False))

    is_valid = (
        col("vec_id").isNotNull()
        & forall(vector, is_finite)
        & exists(vector, lambda value: value != 0)
    )
    columns = (
        col("vec_id").cast("long"),
        vector.alias("vector"),
        size(vector).alias("dimension"),
    )
    return df.filter(is_valid).select(*columns)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their L2 norms. Scaling by powers of two avoids overflow and preserves cosines."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled, norms = _rescale_vectors(vectors)
    return (scaled / norms[:, None]).astype(np.float32)


def build_index(
    vectors: DataFrame,
    shard_size: int = 4096,
    degree: int = 32,
    beam_width: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Build an index over `vec_id` and `embedding`, as a DataFrame with one row per node that can be stored as Parquet.

    Rows are skipped if the id is null, or if the vector is null, zero or has a null or non-finite component.
    Exact duplicate rows are dropped, and equal vectors in a shard share a node. Vectors of different dimensions
    are indexed separately. Other columns are ignored. Empty input gives an empty index.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    shard = pmod(
        xxhash64("vec_id", "vector"), lit(n_blocks(valid_vectors.count(), shard_size))
    ).cast("int")

    def index_shard(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        unique_vectors, row_to_node, n_ids = np.unique(
            _to_matrix(table["vector"]), axis=0, return_inverse=True, return_counts=True
        )
        graph = build_graph(_l2_normalize(unique_vectors), degree, beam_width, alpha)
        nodes = np.arange(len(unique_vectors))
        ids = table["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
        return pa.table(
            {
                "shard": pa.repeat(key[0], len(nodes)),
                "dimension": pa.repeat(key[1], len(nodes)),
                "node": nodes.astype(np.int32),
                "vec_ids": np.split(ids, np.cumsum(n_ids[:-1])),
                "vector": list(unique_vectors),
                "edges": list(graph.edges),
                "is_entry": np.isin(nodes, graph.entries),
            }
        )

    return (
        valid_vectors.distinct()
        .withColumn("shard", shard)
        .groupBy("shard", "dimension")
        .applyInArrow(index_shard, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 96,
    queries_per_block: int = 16_384,
) -> DataFrame:
    """Return the top `k` found per query (`vec_id`, `embedding`) as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision cosine similarity of the original vectors, with ties going to the smaller id.
    A query never matches its own id or another dimension. Queries with a null id or invalid vector are skipped, and
    duplicate query ids use the smallest vector in sort order. `index` should be materialized, as it is read twice.
    """
    valid_queries, n_queries = counted(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector")),
        materialize,
    )
    n_query_blocks = n_blocks(n_queries, queries_per_block)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    replicated_queries = valid_queries.select(
        col("vec_id").alias("query_id"),
        col("vector").alias("query"),
        explode(sequence(lit(0), lit(last_shard))).alias("shard"),
        size("vector").alias("dimension"),
        pmod(xxhash64("vec_id"), lit(n_query_blocks)).cast("int").alias("block"),
    )
    replicated_index = index.withColumn(
        "block", explode(sequence(lit(0), lit(n_query_blocks - 1)))
    )

    def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        return _search_shard(
            nodes.sort_by("node"), block.sort_by("query_id"), k, max(beam_width, k + 1)
        )

    group_keys = ("shard", "dimension", "block")
    cogrouped = replicated_index.groupBy(*group_keys).cogroup(
        replicated_queries.groupBy(*group_keys)
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    ranked = top_n(candidates, k, [desc("score"), col("vec_id")], by=["query_id"])
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _search_shard(
    nodes: pa.Table, block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    (vectors, norms), (queries, query_norms) = _rescale_vectors(
        _to_matrix(nodes["vector"])
    ), _rescale_vectors(_to_matrix(block["query"]))
    graph = Graph(
        _l2_normalize(vectors),
        _to_matrix(nodes["edges"]),
        np.flatnonzero(nodes["is_entry"]),
    )
    ids_by_node = pc.list_slice(nodes["vec_ids"], 0, k + 1).to_pylist()

    results = []
    beams = graph.search(_l2_normalize(queries), beam_width)
    for query_id, query, query_norm, beam in zip(
        block["query_id"].to_pylist(), queries, query_norms, beams
    ):
        beam = beam[beam != NO_NODE]
        scores = (vectors[beam] * query).sum(axis=1) / (norms[beam] * query_norm)
        top_mask = scores >= np.sort(scores)[-k - 1 :][0]
        nearest = sorted(
            (-score, vec_id)
            for node, score in zip(beam[top_mask].tolist(), scores[top_mask].tolist())
            for vec_id in ids_by_node[node]
            if vec_id != query_id
        )
        results += (
            {"query_id": query_id, "vec_id": vec_id, "score": -neg_score}
            for neg_score, vec_id in nearest[:k]
        )
    return pa.Table.from_pylist(results, _RESULT_SCHEMA)
