import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    records,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan
from tillhouse.llm import queries
from tillhouse.llm.sharding import assign_shards, write_shards


def validate_and_group_shards(rows):
    """Group rows by shard in slot order, asserting that slots and byte offsets are contiguous."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["shard"], row["slot"])):
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert [row["byte_offset"] for row in shard_rows] == list(
            accumulate((row["size"] for row in shard_rows[:-1]), initial=0)
        )
    return shards


def assert_balanced(rows, n_shards):
    target = sum(row["size"] for row in rows) / n_shards
    shards = validate_and_group_shards(rows)
    assert sorted(shards) == list(range(n_shards))
    tolerance = max(0.02 * target, *(row["size"] for row in rows))
    assert all(
        abs(sum(row["size"] for row in shard_rows) - target) <= tolerance
        for shard_rows in shards.values()
    )


def test_job_balances_shards_by_bytes_without_python_udfs(spark, medium_dir):
    sharded_df = queries.balanced_shards(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_executed_plan(sharded_df)
    )
    rows = records(sharded_df)
    assert_balanced(rows, 16)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_table(medium_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    columns = ("doc_id", "size", "text_crc32", "law", "grown_shard")
    assert sorted(tuple(row[column] for column in columns) for row in rows) == expected


def test_colocates_small_groups_and_splits_skewed_group(spark):
    texts = (
        [prose(10, i % 500) for i in range(2000)]
        + [prose(10, -1)] * 1000
        + [prose(70, 0)]
    )
    rows = records(assign_shards(documents(spark, list(enumerate(texts))), 12))
    assert_balanced(rows, 12)
    shards_per_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in rows}
    )
    assert shards_per_text.pop(prose(10, -1)) >= 3 and set(
        shards_per_text.values()
    ) == {1}


def test_sharding_by_id_matches_prefix_sum_and_writes_in_order(spark, tmp_path):
    texts = [prose(5 + i % 40, i) for i in range(300)]
    sharded_df = assign_shards(
        documents(spark, list(enumerate(texts))).repartition(5), 4, group=col("doc_id")
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    offsets = list(accumulate((len(text) + 1 for text in texts), initial=0))
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written = [
            text for file in files for text in pq.read_table(file)["text"].to_pylist()
        ]
        assert written == [
            text
            for i, text in enumerate(texts)
            if (offsets[i] + offsets[i + 1]) * 2 // offsets[-1] == shard
        ]


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "shard", "size", "row", "group", "part"
    )
    rows = records(assign_shards(docs, 16))
    assert set(validate_and_group_shards(rows)) <= set(range(16))
    expected = Counter(
        (doc_id, text, len((text or "").encode()) + 1, "mine")
        for doc_id, text, _ in make_edge_case_rows()
    )
    assert (
        Counter((row["doc_id"], row["text"], row["size"], row["part"]) for row in rows)
        == expected
    )


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, []), 16).count() == 0
