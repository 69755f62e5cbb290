"""A global index across archives, sorted by URL key and timestamp so that each URL's captures are contiguous.

This is an external merge sort. Captures are sorted within partitions to form runs. Every run is split at
the same range boundaries, and one task per key range merges that range's segments with a loser tree.
The boundaries are full sort keys, so a heavily captured URL spreads over many ranges instead of causing skew.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    lit,
    lower,
    lpad,
    max_by,
    min_by,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    sort_array,
    spark_partition_id,
    split,
    split_part,
    struct,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tillhouse.llm.rows import bind_once, counted, n_blocks, text_or_empty
from tillhouse.sources.scratch import Scratch, materialize

Item = TypeVar("Item")

_ADDED_COLUMNS = ("url_key", "timestamp", "position", "capture_no")
_SAMPLES_PER_RANGE = 100
# Skips the scheme and userinfo, then captures host, port, path and query.
_URL_PATTERN = r"(?s)^(?:(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?)?([^/?#:]*+)(:[^/?#]*+)?([^?#]*+)\??([^#]*+)"


def url_key(url: Column) -> Column:
    """The sort-friendly form of an address: `http://www.Example.com/a/?y=1&x=2#top` is `com,example)/a?x=2&y=1`.

    Scheme, user, `www`, default ports, case, a final slash, the fragment and the parameters' order don't count.
    """

    def build_key(normalized_url: Column) -> Column:
        host, port, path, query = (
            regexp_extract(normalized_url, _URL_PATTERN, group) for group in range(1, 5)
        )
        host_labels = split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
        return concat(
            array_join(reverse(host_labels), ","),
            when(port.isin(":", ":80", ":443"), "").otherwise(port),
            lit(")/"),
            regexp_replace(path, "^/|/$", ""),
            when(query == "", "").otherwise("?"),
            array_join(sort_array(split(query, "&")), "&"),
        )

    return bind_once(
        lower(regexp_replace(text_or_empty(url), r"[\x00-\x20]", "%20")), build_key
    )


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge k sorted runs with one comparison per item per tree level. The merge is stable: ties follow run order.

    Each internal node stores the loser of its comparison. When the winning run advances to its next item,
    only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    k = len(iterators)

    def read_next(run_index: int) -> tuple:
        for item in iterators[run_index]:
            return False, item, run_index
        return True, None, run_index

    winners = [None] * k + [read_next(run_index) for run_index in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    exhausted, item, run_index = winners[1] if k else (True, None, 0)
    while not exhausted:
        yield item
        winner = read_next(run_index)
        node = (k + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run_index = winner


def build_capture_histories(
    captures: DataFrame, captures_per_range: int = 50_000
) -> DataFrame:
    """Add `url_key`, `timestamp`, the global index `position` and the per-URL `capture_no` to each capture.

    Requires the `url`, `captured_at`, `record_id`, `file` and `offset` columns from `read_warc`; the last three
    break ties within the same second. `position` and `capture_no` are zero-based. Nulls are treated as empty and
    sort first, and duplicate rows each get their own position. Other columns pass through, but any that share
    a name with an added column are overwritten. Empty input produces an empty index.
    """
    timestamp = substring(
        regexp_replace(text_or_empty("captured_at"), r"\D", ""), 1, 14
    )
    tiebreaker = concat_ws(
        " ", "record_id", "file", lpad(col("offset").cast("string"), 19, "0")
    )
    entries = captures.select(
        concat_ws(" ", url_key(col("url")), timestamp, tiebreaker).alias("key"),
        struct("*").dropFields(*_ADDED_COLUMNS).alias("capture"),
    )
    with Scratch(captures.sparkSession) as scratch:
        entries, n_entries = counted(entries, scratch.keep)
        boundaries = _sample_range_boundaries(
            entries, n_entries, n_blocks(n_entries, captures_per_range)
        )
        merged = materialize(
            _merge_ranges(
                _split_sorted_runs(entries.sortWithinPartitions("key"), boundaries),
                entries.schema,
            )
        )

    capture_offset = when(
        col("capture_no") == col("position"), col("captures_before")
    ).otherwise(0)
    return merged.join(broadcast(_compute_range_offsets(merged)), "range").select(
        "capture.*",
        substring_index("key", " ", 1).alias("url_key"),
        split_part("key", lit(" "), lit(2)).alias("timestamp"),
        (col("entries_before") + col("position")).alias("position"),
        (col("capture_no") + capture_offset).alias("capture_no"),
    )


def _sample_range_boundaries(
    entries: DataFrame, n_entries: int, n_ranges: int
) -> list[str]:
    """Return the lower bound of each range after the first. Sampling only affects balance; every entry is merged."""
    sample = entries.select("key").sample(
        min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(n_entries, 1)), seed=0
    )
    ranges = sample.repartitionByRange(n_ranges, "key").withColumn(
        "range", spark_partition_id()
    )
    return sorted(
        min_key for _, min_key in ranges.groupBy("range").agg(F.min("key")).collect()
    )[1:]


def _split_sorted_runs(runs: DataFrame, boundaries: list[str]) -> DataFrame:
    """Split each sorted batch at the boundaries, emitting one row of `entries` per non-empty `range`."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in batches:
            range_ids = [
                bisect_right(boundaries, key) for key in run["key"].to_pylist()
            ]
            ranges, starts = np.unique(np.array(range_ids, np.int32), return_index=True)
            segments = pa.ListArray.from_arrays(
                np.append(starts, len(run)), run.to_struct_array()
            )
            yield pa.record_batch(
                [pa.array(ranges), segments], names=["range", "entries"]
            )

    return runs.mapInArrow(
        split_batches,
        StructType().add("range", "integer").add("entries", ArrayType(runs.schema)),
    )


def _merge_ranges(segments: DataFrame, entry_schema: StructType) -> DataFrame:
    """Merge each range's segments in key order, adding a `position` and `capture_no` relative to the range."""

    def merge_range(group: pa.Table) -> pa.Table:
        runs = group["entries"].combine_chunks()
        entries = pa.Table.from_struct_array(runs.flatten())
        keys = entries["key"].to_pylist()
        ends = np.cumsum(runs.value_lengths()).tolist()
        indexed_runs = [
            zip(keys[start:end], range(start, end))
            for start, end in zip([0, *ends], ends)
        ]
        order = [row for _, row in loser_tree_merge(indexed_runs)]
        url_groups = groupby(keys[row].partition(" ")[0] for row in order)
        merged = entries.take(order).append_column(
            "range", pa.repeat(group["range"][0], len(order))
        )
        merged = merged.append_column(
            "position", pa.array(range(len(order)), pa.int64())
        )
        return merged.append_column(
            "capture_no",
            pa.array(i for _, urls in url_groups for i, _ in enumerate(urls)),
        )

    schema = (
        StructType(list(entry_schema))
        .add("range", "integer")
        .add("position", "long")
        .add("capture_no", "long")
    )
    return segments.groupBy("range").applyInArrow(merge_range, schema)


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """Count the entries preceding each range, in total (`entries_before`) and for its first URL (`captures_before`)."""
    url_hash = sha2(substring_index("key", " ", 1), 256)
    last_url_aggs = (
        max_by(value, "position") for value in (url_hash, col("capture_no") + 1)
    )
    range_stats = merged.groupBy("range").agg(
        count("*"), min_by(url_hash, "position"), *last_url_aggs
    )

    offsets = []
    entries_before = 0
    prev_url_hash = None
    prev_url_count = 0
    for range_id, n_entries, first_url_hash, last_url_hash, last_url_count in sorted(
        range_stats.collect()
    ):
        captures_before = prev_url_count if first_url_hash == prev_url_hash else 0
        offsets.append(
            {
                "range": range_id,
                "entries_before": entries_before,
                "captures_before": captures_before,
            }
        )
        prev_url_count = last_url_count + (
            captures_before if last_url_hash == first_url_hash else 0
        )
        entries_before = entries_before + n_entries
        prev_url_hash = last_url_hash
    schema = pa.schema(
        {
            "range": pa.int32(),
            "entries_before": pa.int64(),
            "captures_before": pa.int64(),
        }
    )
    return merged.sparkSession.createDataFrame(pa.Table.from_pylist(offsets, schema))
