import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    records,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, get_executed_plan
from tillhouse.llm import queries
from tillhouse.llm.mixing import SourceMixture, fixed_weights
from tillhouse.llm.recipe import build_source_mix


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped_targets = {
        name: index % 3 + 1 for index, name in enumerate(sources)
    }, {}
    while True:
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        scale = Fraction(
            sum(sizes.values()) - sum(capped_targets.values()),
            sum(uncapped_weights.values()),
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped_weights
            if scale * uncapped_weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped_targets | {
                name: scale * weight for name, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_meets_targets(decisions, docs):
    sizes, by_source = Counter(), defaultdict(list)
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in docs
    ]
    assert Counter(
        (row["doc_id"], row["size"], row["source"]) for row in decisions
    ) == Counter(doc_sizes)
    for row in decisions:
        sizes[row["source"]] += row["size"]
        by_source[row["source"]].append(row)
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        max_group_size = max(
            size * n
            for (_, size, name), n in Counter(doc_sizes).items()
            if name == source
        )
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max_group_size / 2 + 0.5
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] and row["copies"] <= 3
            for row in source_rows
        )
        assert (
            max(row["copies"] for row in source_rows)
            - min(row["copies"] for row in source_rows)
            <= 1
        )


def test_job_meets_target_for_each_source(spark, medium_dir):
    docs = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_table(medium_dir, "documents")
    ]
    assert_meets_targets(records(queries.source_mixing(spark, medium_dir)), docs)


def test_mixes_edge_case_rows_and_redistributes_excess_from_capped_sources(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()),
        "size",
        "ticket",
        "rule",
        "copy",
        "source_key",
    )
    mix = build_source_mix(docs)
    decisions = records(mix.decisions())
    mixed_df = mix.documents()
    assert_meets_targets(decisions, make_edge_case_rows())
    assert mixed_df.dtypes == docs.dtypes and "Sort" not in get_executed_plan(mixed_df)
    expected_counts = Counter(
        row["doc_id"] for row in decisions for _ in range(row["copies"])
    )
    assert (
        Counter(
            row["doc_id"]
            for row in records(mixed_df)
            if row["rule"] == row["copy"] == "mine"
        )
        == expected_counts
    )


def test_samples_are_nested_and_meet_budgets_exactly_with_large_buckets(
    spark, no_broadcast
):
    source_expr = "elt(int(id % 3) + 1, 'a', 'b', NULL) AS source"
    docs = spark.range(60_000).selectExpr("id AS doc_id", "'w' AS text", source_expr)
    mix = SourceMixture(docs, fixed_weights({"a": 1, None: 3}), budgets=(0.1, 0.2, 0.7))
    copies = []
    for budget in (0.1, 0.2, 0.7):
        decisions = mix.decisions(budget).toPandas().set_index("doc_id").sort_index()
        sampled_sizes = (
            decisions.groupby(decisions["source"].fillna("null"))["taken"]
            .sum()
            .to_dict()
        )
        assert sampled_sizes == {
            "a": round(15_000 * budget),
            "b": 0,
            "null": round(45_000 * budget),
        }
        copies.append(decisions["copies"])
    assert (copies[0] <= copies[1]).all() and (copies[1] <= copies[2]).all()


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(0)
    rows = [(doc_id, "", "a", rng.randrange(50)) for doc_id in range(200)]
    docs = make_df(
        spark, rows, "doc_id long, text string, source string, n_tokens long"
    )

    def sample_doc_ids(df, seed):
        mix = SourceMixture(
            df, fixed_weights({"a": 1}), [0.5], size=col("n_tokens"), seed=seed
        )
        return sorted(row.doc_id for row in mix.documents().collect())

    assert (
        sample_doc_ids(docs.repartition(5), 0)
        == sample_doc_ids(docs.coalesce(1), 0)
        != sample_doc_ids(docs, 1)
    )


def test_empty_input_returns_empty_mix(spark):
    mix = build_source_mix(documents(spark, []))
    assert mix.decisions().count() == mix.documents().count() == 0
