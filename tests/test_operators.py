"""Tests comparing the reusable operators with brute-force results on synthetic data."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import asc, col, desc, spark_partition_id, when

from tests.support import (
    make_df,
    sort_rows,
    get_executed_plan,
    collect_sorted,
    settings,
)
from tillhouse.analytics.cities import cluster_spellings
from tillhouse.operators import (
    constraints,
    distributions,
    graphs,
    joins,
    profiling,
    ranking,
    versions,
)
from tillhouse.operators.cleaning import enrich_calendar, standardize_cities
from tillhouse.operators.sampling import stratified_sample

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_df(spark, n_rows=60_000):
    """Build a skewed DataFrame: a third of the keys are 7, a third are null, and the rest are evenly distributed."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(n_rows, numPartitions=32).withColumn("key", key)


@pytest.mark.parametrize(
    "how, match_nulls", [("left", False), ("inner", False), ("left", True)]
)
def test_salted_lookup_matches_plain_join(spark, no_broadcast, how, match_nulls):
    lookup_rows = [(key, f"name {key}") for key in [None, *range(0, 1000, 7)]] + [
        (7, "again")
    ]
    df = make_skewed_df(spark, 6000)
    expected = []
    for row_id, key in df.collect():
        names = [
            name
            for lookup_key, name in lookup_rows
            if lookup_key == key and (match_nulls or key is not None)
        ]
        expected += [(row_id, key, name) for name in names or [None] * (how == "left")]
    result_df = joins.lookup_join(
        df, make_df(spark, lookup_rows, "key int, name string"), "key", how, match_nulls
    )
    assert "_salt" in get_executed_plan(result_df)
    assert collect_sorted(result_df) == sort_rows(expected)


def test_salted_lookup_distributes_hot_and_null_keys_across_partitions(
    spark, no_broadcast
):
    lookup_df = spark.range(1000).toDF("key")
    with settings(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "32"}):
        sizes = (
            joins.lookup_join(make_skewed_df(spark), lookup_df, "key")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in sizes) < 0.15 * 60_000


def test_small_lookup_table_is_broadcast_without_shuffle(spark):
    plan = get_executed_plan(
        joins.lookup_join(make_skewed_df(spark), spark.range(1000).toDF("key"), "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("threshold", ["-1", "1000"])
@pytest.mark.parametrize("keys", [[], [None], [10, 20, 5000]])
def test_large_tables_are_prefiltered_without_losing_rows(spark, threshold, keys):
    target_df = spark.range(1000)
    batch_df = make_df(spark, [(key,) for key in keys], "id long")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert collect_sorted(versions.filter_new_rows(batch_df, target_df, "id")) == [
            (key,) for key in keys if key in (None, 5000)
        ]
        assert collect_sorted(joins.anti_join_keys(target_df, batch_df, "id")) == [
            (key,) for key in range(1000) if key not in keys
        ]
        assert all(
            row.id >= 10
            for row in joins.prefilter_by_keys(target_df, batch_df, "id").collect()
        )


@pytest.mark.parametrize("max_blocks, n_near", [(100, 103), (2, 1000)])
def test_outlier_key_does_not_widen_key_ranges_to_whole_table(
    spark, no_broadcast, monkeypatch, max_blocks, n_near
):
    monkeypatch.setattr(joins, "_MAX_ID_BLOCKS", max_blocks)
    ids = [i * 10**5 for i in range(1000)]
    target_df = make_df(spark, [(key,) for key in [*ids, None]], "id long")
    batch_df = make_df(
        spark,
        [(key,) for key in [-(2**63), ids[3], ids[5], *ids[900:], 2**63 - 1]],
        "id long",
    )
    in_range, out_of_range = (
        set(collect_sorted(df)) for df in joins.split_by_keys(target_df, batch_df, "id")
    )
    assert (len(in_range), len(out_of_range)) == (n_near, 1001 - n_near)
    assert not out_of_range & set(collect_sorted(batch_df))


def test_finds_all_key_blocks_with_null_or_duplicate_keys(spark):
    unique_keys = [-(2**63), 2**63 - 1, *range(-130, 130)]
    df = make_df(
        spark, [(key,) for key in [*unique_keys, -1, 64, 2**63 - 1, None]], "id long"
    )
    result_df = constraints.find_invalid_key_blocks(df, "id").selectExpr(
        "block", "n_rows"
    )
    assert collect_sorted(result_df) == [(None, 1), (-1, 65), (1, 65), (2**57 - 1, 2)]


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = make_df(
        spark,
        [(1, 1, "a", 5), (2, 1, None, 6), (3, None, "b", None)],
        "row_no int, id int, x string, y int",
    )
    assert collect_sorted(versions.latest_per_key(df, "id")) == [
        (2, 1, None, 6),
        (3, None, "b", None),
    ]


def test_as_of_join_includes_same_day_state_and_preserves_nulls(spark):
    events_df = make_df(
        spark, [(1, 1), (1, 5), (1, 9), (2, 3), (3, 1)], "id int, day int"
    )
    states_df = make_df(
        spark,
        [(1, None, 10), (1, 5, 20), (1, 8, None), (2, 4, 30)],
        "id int, day int, cost int",
    )
    expected = [(1, 1, 10), (1, 5, 20), (1, 9, None), (2, 3, None), (3, 1, None)]
    assert (
        collect_sorted(versions.as_of_join(events_df, states_df, "id", "day"))
        == expected
    )


def test_running_sums_span_blocks_with_many_tied_values(spark):
    amounts = [(row_id, 5 if row_id % 2 else row_id) for row_id in range(2000)]
    order = [desc("amount"), asc("id")]
    with settings(spark, NO_COALESCE_CONF):
        blocks_df = ranking.assign_range_blocks(
            make_df(spark, amounts, "id int, amount int"), order
        )
    assert max(size for _, size in blocks_df.groupBy("block").count().collect()) < 500

    result_df = ranking.with_running_sums(
        blocks_df, order, so_far=col("amount")
    ).select("id", "so_far")
    ranked = sorted(amounts, key=lambda row: (-row[1], row[0]))
    assert dict(result_df.collect()) == dict(
        zip(dict(ranked), itertools.accumulate(dict(ranked).values()))
    )


def test_quartiles_match_numpy_across_value_blocks(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.choice([3, rng.randint(-(10**6), 10**6)]) for _ in range(size)]
        for size in range(1, 40)
    }
    df = make_df(
        spark,
        [(size, value) for size, values in groups.items() for value in values],
        "size int, x int",
    )
    for row in distributions.quartiles(
        distributions.value_counts(df, col("x"), ["size"]), ["size"]
    ).collect():
        assert [row.q1, row.median, row.q3] == list(
            np.percentile(groups[row.size], [25, 50, 75])
        )


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1, 2, 3, 2, 50], (5, 2, 2, 3, 1, 3, 1)),
        ([0, 0, 0, 100], (4, 0, 0, 25, 0, 25, 1)),
        ([4, None], (1, 4, 4, 4, 4, 4, 0)),
    ],
)
def test_boxplot_whiskers_are_observed_values_or_clamped_to_quartiles(
    spark, values, expected
):
    assert collect_sorted(
        distributions.boxplot(
            make_df(spark, [(value,) for value in values], "x int"), "x"
        )
    ) == [expected]


def test_histogram_bins_are_left_closed(spark):
    df = make_df(spark, [(f"0.{tenths}",) for tenths in range(4)], "x decimal(10,2)")
    assert collect_sorted(distributions.histogram(df, "x", 3)) == [
        (1, 0, 0.1, 1),
        (2, 0.1, 0.2, 1),
        (3, 0.2, 0.3, 2),
    ]


def test_histogram_widens_range_for_constant_column(spark):
    df = make_df(spark, [("2.00",), ("2.00",), (None,)], "x decimal(10,2)")
    assert collect_sorted(distributions.histogram(df, "x", 2)) == [
        (1, 1.5, 2.0, 0),
        (2, 2.0, 2.5, 2),
    ]


@pytest.mark.parametrize("bins, tolerance", [(None, 1e-9), (50, 0.01)])
def test_density_curves_match_gaussian_kde(spark, bins, tolerance):
    rng = np.random.default_rng(2)
    cents = {
        None: rng.lognormal(7, 1, 3000).astype(int),
        "far outliers": np.array(
            [-(10**7), 10**7, *rng.normal(0, 40_000, 3000).astype(int)]
        ),
        "close and large": np.array([9_999_999_998] * 500 + [9_999_999_999]),
        "constant": np.array([5, 5]),
    }
    amounts = [
        (group, f"{value}e-2") for group, values in cents.items() for value in values
    ]
    curves_df = distributions.density_curves(
        make_df(spark, amounts, "g string, x decimal(10,2)"), "x", "g", 200, bins
    )
    points = sorted(curves_df.collect(), key=lambda row: row.point_no)
    assert Counter(row.g for row in points) == dict.fromkeys(
        cents.keys() - {"constant"}, 200
    )
    for group in cents.keys() - {"constant"}:
        values = (cents[group] - cents[group].min()) / 100
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        z = (np.linspace(0, values.max(), 200)[:, None] - values) / bandwidth
        expected = np.exp(-z * z / 2).mean(axis=1) / (
            bandwidth * math.sqrt(2 * math.pi)
        )
        assert (
            np.abs([row.density for row in points if row.g == group] - expected).max()
            <= tolerance * expected.max()
        )


def test_resolve_chains_handles_long_chains_dead_ends_and_cycles(spark):
    links = {f"n{i}": f"n{i + 1}" for i in range(70)}
    links |= {"self": "self", "to self": "self", "gone": None, "to gone": "gone"}
    links |= {"a": "b", "b": "c", "c": "d", "d": "a", "tail": "a"}
    expected = [(f"n{i}", "resolved", "n70", 70 - i) for i in range(70)]
    expected += [("self", "resolved", "self", 0), ("to self", "resolved", "self", 1)]
    expected += [(name, "dead_end", None, None) for name in ("gone", "to gone")]
    expected += [(name, "cycle", None, None) for name in (*"abcd", "tail")]
    result_df = graphs.resolve_chains(
        make_df(spark, links.items(), "name string, target string")
    )
    assert collect_sorted(result_df) == sort_rows(expected)


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(f"p{i}", f"p{i + 1}") for i in range(150)] + [
        ("hub", f"s{leaf}") for leaf in range(200)
    ]
    edges += [
        tuple(f"r{node}" for node in rng.sample(range(300), 2)) for _ in range(130)
    ]
    labels = dict(
        graphs.connected_components(
            make_df(spark, edges, "left string, right string")
        ).collect()
    )
    actual = {
        node: frozenset(other for other in labels if labels[other] == label)
        for node, label in labels.items()
    }
    assert actual == reference_components(itertools.chain(*edges), edges)


def test_spelling_clusters_match_pairwise_comparison(spark):
    rng = random.Random(4)
    words = sorted(
        {"".join(rng.choices("abcd🍮é", k=rng.randint(1, 6))) for _ in range(200)}
    )

    def is_one_edit_apart(a, b):
        return any(
            a[:i] == b[:i] and a[i + 1 :] in (b[i:], b[i + 1 :]) for i in range(len(a))
        )

    clusters = reference_components(
        words,
        [pair for pair in itertools.permutations(words, 2) if is_one_edit_apart(*pair)],
    )
    stores_df = make_df(spark, [(word,) for word in words], "city string")
    result_df = cluster_spellings(
        stores_df, make_df(spark, [], "rawcity string, standardcity string")
    )
    assert collect_sorted(result_df) == [
        (word, min(clusters[word]), len(clusters[word]), False) for word in words
    ]


def test_stratified_sample_is_exact_unbiased_and_deterministic(spark):
    df = make_skewed_df(spark)
    sample = collect_sorted(stratified_sample(df, "key", "id"))
    stratum_sizes = dict(df.groupBy("key").count().collect())
    assert Counter(key for _, key, _ in sample) == {
        key: math.ceil(size / 100) for key, size in stratum_sizes.items()
    }
    assert sum(weight for *_, weight in sample) == pytest.approx(60_000)
    for (row_id, *_), cumulative_weight in zip(
        sample, itertools.accumulate(weight for *_, weight in sample)
    ):
        assert abs(cumulative_weight - row_id) / 60_000 < 3 / math.sqrt(600)
    assert collect_sorted(stratified_sample(df.repartition(5), "key", "id")) == sample
    assert collect_sorted(stratified_sample(df, "key", "id", seed=1)) != sample


def test_finds_frequent_values_in_high_cardinality_and_sparse_columns(spark):
    row_id = col("id")
    df = spark.range(100_000, numPartitions=7).select(
        when(row_id % 450 == 0, -1).otherwise(row_id).alias("rare"),
        when(row_id % 4000 == 0, -2).when(row_id % 10 == 0, row_id).alias("sparse"),
    )
    result_df = profiling.frequent_values(df, ["rare", "sparse"], 0.002)
    assert collect_sorted(result_df) == [
        ("rare", -1, 100_000, 223),
        ("sparse", -2, 10_000, 25),
    ]


def test_full_profile_supports_arbitrary_schema(spark):
    df = make_df(
        spark,
        [(math.nan, " NULL"), (None, None), (1.0, "x"), (1.0, "x")],
        "`a.b` double, c string",
    )
    expected = [("a.b", 1, "double", 4, 2, 2, 0, 1), ("c", 2, "string", 4, 2, 1, 1, 1)]
    assert collect_sorted(profiling.full_profile(df)) == expected


def test_cleaning_accepts_column_names_in_any_case(spark):
    dates_df = enrich_calendar(
        make_df(spark, [(1, "2023-1-1")], "DateID int, DATE string")
    )
    assert dates_df.columns == ["dateid", "date", "weeknumber", "isweekend"]
    cities_df = make_df(
        spark,
        [(None, "Nowhere"), ("A", "B"), ("B", "C")],
        "RawCity string, StandardCity string",
    )
    stores_df = standardize_cities(
        make_df(spark, [("A", 1), (None, 2), ("a", 3)], "City string, StoreID int"),
        cities_df,
    )
    assert (stores_df.columns, collect_sorted(stores_df)) == (
        ["storeid", "city"],
        [(1, "B"), (2, "Nowhere"), (3, None)],
    )
