from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import records, read_sample_table, with_conflicting_columns
from tests.support import make_df
from tillhouse.llm import queries
from tillhouse.llm.neighbours import build_index, search_index
from tillhouse.llm.pruned_graph import NO_NODE, build_graph, robust_prune
from tillhouse.sources.scratch import materialize

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def validate_and_compute_recall(results, vectors, query_ids, k):
    """Validate scores, ordering and ranks, then return recall@k against the exact nearest neighbours."""
    by_query = defaultdict(list)
    unit_vectors = l2_normalize(vectors)
    n_hits = 0
    for row in sorted(results, key=lambda row: row["rank"]):
        by_query[row["query_id"]].append(row)
    assert sorted(by_query) == list(query_ids)
    for query_id, neighbours in by_query.items():
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        cosines[query_id] = -np.inf
        assert [row["rank"] for row in neighbours] == list(range(1, k + 1))
        assert [row["score"] for row in neighbours] == pytest.approx(
            [cosines[row["vec_id"]] for row in neighbours], abs=1e-12
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row["score"], row["vec_id"])
        )
        n_hits += len(
            {row["vec_id"] for row in neighbours}
            & set(np.argsort(-cosines, kind="stable")[:k])
        )
    return n_hits / (k * len(by_query))


def test_pruning_keeps_diverse_edges_and_higher_alpha_keeps_more():
    angles = np.radians([0, 10, 20, 100, -30])
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)

    def prune_neighbours(alpha):
        return robust_prune(
            vectors, np.array([0]), np.array([[3, 2, 1, 4, 1, 0, NO_NODE]]), 4, alpha
        )[0].tolist()

    assert prune_neighbours(1.0) == [1, 4, NO_NODE, NO_NODE]
    assert prune_neighbours(1.2) == [1, 4, 3, NO_NODE]


@pytest.mark.parametrize("n_nodes", [1, 2, 300])
def test_all_nodes_are_reachable_in_sparse_graph(n_nodes):
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(n_nodes, 32))).astype(
        np.float32
    )
    graph = build_graph(vectors, degree=2, beam_width=4, alpha=1.2)
    assert graph.edges.shape == (n_nodes, 2)
    assert sorted(graph.search(vectors[:1], n_nodes)[0]) == list(range(n_nodes))


def test_maintains_recall_across_shards_and_blocks_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(6000, 48))
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = materialize(build_index(vectors_df, shard_size=3000))
    assert sorted(
        vec_id for row in index.select("vec_ids").collect() for vec_id in row[0]
    ) == list(range(6000))
    neighbours_df = search_index(
        index, vectors_df.filter("vec_id % 50 = 0"), 5, queries_per_block=50
    )
    assert (
        validate_and_compute_recall(
            records(neighbours_df), vectors, range(0, 6000, 50), 5
        )
        >= 0.95
    )


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [4e300, 0.0]),
        (2, [2e-300, 0.0]),
        (4, [0.0, 1.0]),
        (5, [1.0] * 3),
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(
        make_df(spark, rows, VECTORS_SCHEMA), "vector", "shard", "score", "query_id"
    )
    actual = sorted(
        search_index(materialize(build_index(vectors_df)), vectors_df, 5).collect()
    )
    assert {row.query_id for row in actual} == {1, 2, 3, 4}
    assert [tuple(row) for row in actual if row.query_id == 1] == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (1, 3, 4, 0.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    vectors_df = make_df(spark, [], VECTORS_SCHEMA)
    assert (
        search_index(materialize(build_index(vectors_df)), vectors_df, 5).count() == 0
    )


def test_job_meets_recall_target_against_brute_force(spark, small_dir):
    rows = sorted(
        read_sample_table(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    actual = records(queries.nearest_neighbours(spark, small_dir))
    assert (
        validate_and_compute_recall(actual, vectors, range(0, len(rows), 50), 5) >= 0.95
    )
