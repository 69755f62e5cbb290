import base64
import datetime
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    prose,
    records,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, settings
from tillhouse.llm import queries
from tillhouse.llm.capture_index import (
    build_capture_histories,
    loser_tree_merge,
    url_key,
)
from tillhouse.llm.warc import read_warc, resolve_revisits, write_warc

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic payload that mimics a WARC record boundary.
FORGED_RECORD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
LONG_TEXT = prose(200_000, 0)
EDGE_CASE_PAGES = [
    (1, "http://example.com/a", "same é"),
    (9, "http://example.com/b", "same é"),
    (None, "http://example.com/c", "same é"),
    (2, None, None),
    (3, "", ""),
    (4, "http://example.com/\r\nWARC-Type: revisit ü", FORGED_RECORD),
    (5, "http://example.com/long", LONG_TEXT),
    (6, "http://example.com/twice", "twice"),
    (6, "http://example.com/twice", "twice"),
    (0, "http://example.com/twice", "twice"),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def count_index_records(index):
    return Counter(
        (row["page_id"], row["record_type"], row["refers_to"]) for row in index
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("crawl") / "with space"
    write_warc(
        with_conflicting_columns(
            make_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA),
            "payload",
            "content",
            "original",
        ),
        str(folder),
    )
    return folder


def test_deduplicates_payloads_keeping_largest_page_id(spark, archives):
    index = records(resolve_revisits(read_warc(spark, str(archives))))
    responses = [(page_id, "response", None) for page_id in (9, 3, 4, 5, 6, 6)]
    revisits = [
        (1, "revisit", 9),
        (None, "revisit", 9),
        (2, "revisit", 3),
        (0, "revisit", 6),
    ]
    assert count_index_records(index) == Counter(responses + revisits)
    payloads = {
        (page_id, len((html or "").encode()), digest(html))
        for page_id, _, html in EDGE_CASE_PAGES
    }
    assert {
        (row["page_id"], row["payload_bytes"], row["payload_digest"]) for row in index
    } == payloads


def test_payloads_round_trip_and_records_are_readable_by_offset(spark, archives):
    payloads_by_id = {
        page_id: (text or "").encode() for page_id, _, text in EDGE_CASE_PAGES
    }
    for row in records(read_warc(spark, str(archives))):
        assert row["payload"] == (
            payloads_by_id[row["page_id"]] if row["record_type"] == "response" else None
        )
        compressed = Path(unquote(urlparse(row["file"]).path)).read_bytes()[
            row["offset"] :
        ][: row["stored_bytes"]]
        record = gzip.decompress(compressed)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            (row["payload"] or b"") + b"\r\n\r\n"
        )


def test_write_raises_if_output_directory_exists(spark, archives):
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), str(archives))


def test_read_raises_on_truncated_archive(spark, archives, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        next(archives.glob("*.warc.gz")).read_bytes()[:-9]
    )
    with pytest.raises(PythonException, match="ends within the record"):
        read_warc(spark, str(tmp_path)).collect()


def test_small_payloads_skip_deduplication_and_timestamps_are_utc(spark, tmp_path):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        captured_at = lit(datetime.datetime(2024, 3, 1, 12, tzinfo=datetime.UTC))
        write_warc(
            make_df(spark, EDGE_CASE_PAGES[:5], PAGES_SCHEMA),
            str(tmp_path / "crawl"),
            captured_at,
            min_revisit_bytes=1,
        )
    index = records(read_warc(spark, str(tmp_path / "crawl")))
    assert {row["page_id"] for row in index if row["record_type"] == "response"} == {
        9,
        2,
        3,
    }
    assert {row["captured_at"] for row in index} == {"2024-03-01T12:00:00Z"}


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected = {
        "http://www.Example.com/a/?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "https://user@example.com:443/a?x=2&y=1": "com,example)/a?x=2&y=1",
        "https://blog.example.com:8080": "com,example,blog:8080)/",
        "example.com/a b": "com,example)/a%20b",
        None: ")/",
    }
    assert (
        dict(
            make_df(spark, zip(expected), "url string")
            .select("url", url_key(col("url")))
            .collect()
        )
        == expected
    )


def test_histories_are_globally_sorted_when_skewed_key_spans_ranges(spark):
    rng = random.Random(0)
    hosts = ["busy"] * 40 + [f"host{i}" for i in range(60)]
    rows = [
        (
            f"http://{rng.choice(hosts)}.test/",
            f"2024-01-{rng.randint(1, 28):02d}T00:00:00Z",
            "id",
            "file",
            offset,
        )
        for offset in range(900)
    ]
    rows += [rows[0], (None,) * 5]
    captures_df = make_df(
        spark,
        rows,
        "url string, captured_at string, record_id string, file string, offset long",
    )
    index = build_capture_histories(
        with_conflicting_columns(captures_df, "key", "range", "position").repartition(
            7
        ),
        40,
    )
    index = sorted(records(index), key=lambda row: row["position"])
    assert [row["position"] for row in index] == list(range(902)) and index[0][
        "key"
    ] == "mine"
    sort_keys = [
        (row["url_key"], row["timestamp"], row["offset"] or 0) for row in index
    ]
    assert sort_keys == sorted(sort_keys)
    capture_counts = Counter()
    for row in index:
        assert row["capture_no"] == capture_counts[row["url_key"]]
        capture_counts[row["url_key"]] += 1


def test_capture_index_includes_every_page(spark, small_dir):
    index = records(queries.warc_capture_index(spark, small_dir))
    pages = read_sample_table(small_dir, "pages")
    expected = {
        (page["page_id"], len(page["html"].encode()), digest(page["html"]))
        for page in pages
    }
    assert sorted(
        (row["page_id"], row["payload_bytes"], row["payload_digest"]) for row in index
    ) == sorted(expected)


def test_empty_input_returns_empty_index(spark, tmp_path):
    make_df(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.warc_capture_index(spark, str(tmp_path)).count() == 0
