import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    records,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, make_df
from tillhouse.llm import queries, queries_sql, rows
from tillhouse.llm.components import find_connected_components, find_component_roots
from tillhouse.llm.linking import find_spanning_edges
from tillhouse.llm.minhash import MinHash, SetComparison
from tillhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillhouse.llm.rows import counted
from tillhouse.sources.scratch import materialize

PAIRS = st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30)


def reference_shingles(text, width):
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        labels = (
            {node: low if label == high else label for node, label in labels.items()}
            if low != high
            else labels
        )
    return labels


def reference_groups(texts, width):
    shingles = {
        doc_id: reference_shingles(text, width) for doc_id, text in enumerate(texts)
    }
    pairs = ((a, b) for a, b in combinations(shingles, 2) if shingles[a])
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    roots = reference_components(shingles, edges)
    return {
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    }


def make_adversarial_texts():
    """Generate near-threshold duplicates, a transitive chain, exact duplicates, a shared passage and borderline pairs."""
    rng = random.Random(0)
    base_words = prose(120, 0).split()
    chain_words = [f"w{i}" for i in range(500)]
    near_duplicates = [
        " ".join(f"x{i}" if rng.random() < i / 1200 else word for word in base_words)
        for i in range(120)
    ]
    sliding_windows = [
        " ".join(chain_words[start : start + 101]) for start in range(0, 400, 10)
    ]
    shared_prefix_texts = [f"{prose(100, 1)} {prose(20, 100 + i)}" for i in range(40)]
    borderline = [
        "a b c d e f",
        "A\tb c\nd e",
        "g h i j k",
        "g h i j",
        "É one",
        "é one",
        "one",
        "ONE ",
        "",
        "",
        None,
    ]
    texts = (
        near_duplicates
        + sliding_windows
        + shared_prefix_texts
        + borderline
        + [prose(50, 2)] * 100
    )
    rng.shuffle(texts)
    return texts


@given(st.text("aAbé É\t\n\x0b\x1c ", max_size=40), st.integers(1, 5))
def test_shingle_count_matches_reference(text, width):
    assert len(MinHash(width).shingles(text.encode())) == len(
        reference_shingles(text, width)
    )


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=7),
    st.integers(1, 100),
)
def test_set_comparison_matches_exact_jaccard_threshold(shingle_sets, percent):
    comparison = SetComparison(
        [np.array(sorted(shingles), np.uint64) for shingles in shingle_sets]
    )
    for index, shingles in enumerate(shingle_sets):
        expected = [
            100 * len(shingles & other) >= percent * len(shingles | other)
            for other in shingle_sets
        ]
        assert (
            comparison.reaches(percent, index, np.arange(len(shingle_sets))).tolist()
            == expected
        )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("n_shared", [0, 50, 80])
def test_jaccard_estimates_correct_for_hash_collisions(bits, n_shared):
    minhash, estimates = MinHash(1, bits=bits), []
    for trial in range(60):
        words = [f"{trial}-{i}".encode() for i in range(100)]
        subsets = words[: 50 + n_shared // 2], words[50 - n_shared // 2 :]
        signatures = (
            np.frombuffer(minhash.sketch(b" ".join(subset))[2], np.uint64)
            for subset in subsets
        )
        estimates.append(minhash.estimate(*signatures))
    assert np.mean(estimates) == pytest.approx(n_shared / 100, abs=0.025)


def test_pairs_exactly_at_the_threshold_become_candidates():
    minhash = MinHash(1)
    for trial in range(2000):
        words = [f"{trial}-{i}".encode() for i in range(5 * (1 + trial % 20))]
        left, right = minhash.sketch(b" ".join(words)), minhash.sketch(
            b" ".join(words[len(words) // 5 :])
        )
        assert (left[3] == right[3]).any()
        assert (
            minhash.estimate(
                *(np.frombuffer(sketch[2], np.uint64) for sketch in (left, right))
            )
            >= minhash.lowest_estimate
        )


@given(PAIRS)
def test_component_root_is_smallest_reachable_node(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(find_component_roots(20, left, right))
    ) == reference_components(range(20), edges)


@given(PAIRS)
def test_find_spanning_edges_returns_spanning_forest(edges):
    def is_adjacent(node, candidates):
        return np.array(
            [
                (node, candidate) in edges or (candidate, node) in edges
                for candidate in candidates
            ]
        )

    forest = list(find_spanning_edges(np.arange(20), 20, is_adjacent))
    expected = reference_components(range(20), edges)
    assert reference_components(range(20), forest) == expected and len(
        forest
    ) == 20 - len(set(expected.values()))


def test_merges_components_across_blocks(spark, no_broadcast):
    edges = [(i, i + 1) for i in range(300) if i != 99] + [
        (1000, 1001 + i) for i in range(150)
    ]
    actual = find_connected_components(
        counted(make_df(spark, edges, "left long, right long"), materialize),
        materialize,
        60,
    ).collect()
    assert sorted(Counter(row.component for row in actual).values()) == [100, 151, 201]
    assert (
        len({(row.component, (row.node > 99) + (row.node > 999)) for row in actual})
        == 3
    )


@pytest.mark.parametrize(
    ("width", "nodes_per_block", "max_broadcast"),
    [(2, 2048, 1000), (2, 8, -1), (5, 8, 1000)],
)
def test_groups_match_brute_force_regardless_of_partitioning(
    spark, monkeypatch, width, nodes_per_block, max_broadcast
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", max_broadcast)
    texts = make_adversarial_texts()
    groups_df = near_duplicate_groups(
        documents(spark, list(enumerate(texts))), MinHash(width), nodes_per_block
    )
    assert sorted(row[:4] for row in groups_df.collect()) == sorted(
        reference_groups(texts, width)
    )


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, small_dir),
        queries_sql.NEAR_DUPLICATES,
        small_dir,
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    duplicates = [
        (9, prose(30_000, 4) + " more", "b"),
        (10, prose(60, 8), "a"),
        (2, "", "a"),
        (11, "", "a"),
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + duplicates),
        "verdict",
        "node",
        "text_hash",
        "kept",
    )
    groups = Counter(
        (row.doc_id, row.component_id, row.kept)
        for row in near_duplicate_groups(docs).collect()
    )
    representatives = [
        (doc_id, doc_id, True)
        for doc_id in (1, 2, 2, 3, 4, 5, 5, 6, 6, None, -(2**63), 10, 11)
    ]
    assert groups == Counter([*representatives, (9, 4, False), (None, 10, False)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row["doc_id"] for row in records(deduplicated_df)) == Counter(
        [1, 2, 3, 4, 5, 6, 6, None, -(2**63), 10, 11]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
