"""Tests for streaming jobs: crash recovery, late-arriving files and arrival order across streams."""

import datetime
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import make_arrow_table, make_df, collect_sorted
from tillhouse.schema import PRODUCTS, SALES, build_schema
from tillhouse.sources.extract import LINE_TYPES, feed_types
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import kpis, loads, replay
from tillhouse.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    CheckpointMismatchError,
    process_available_files,
)

JANUARY, FEBRUARY, MARCH = (datetime.date(2024, month, 1) for month in (1, 2, 3))


class LandingZone:
    def __init__(self, folder, types):
        self.folder = folder
        self.schema = build_schema(types)
        folder.mkdir()

    def land(self, *rows):
        pq.write_table(make_arrow_table(rows, self.schema), self.folder / ".incoming")
        return (self.folder / ".incoming").rename(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )


def run_with_injected_crash(monkeypatch, start_query, after_commit):
    """Run a streaming query and fail its next micro-batch just before or just after the commit."""
    original_commit = TableStore.commit

    def failing_commit(store, **changes):
        if after_commit or not changes.get("progress"):
            original_commit(store, **changes)
        if changes.get("progress"):
            raise ConnectionError("lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(TableStore, "commit", failing_commit)
        start_query().awaitTermination()


@pytest.mark.parametrize("after_commit", [False, True])
def test_new_and_quarantined_sales_are_written_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, after_commit
):
    sales = LandingZone(tmp_path / "sales", feed_types(SALES))
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    sales.land(
        (1, JANUARY, 1, 0, 0, 0, 1, "1"),
        (2, MARCH, 1, 0, 0, 0, 1, "2"),
        (3, MARCH, None, 0, 0, 0, 1, "3"),
    )
    run_with_injected_crash(
        monkeypatch, lambda: loads.add_new_sales(warehouse, sales.folder), after_commit
    )
    loads.add_new_sales(
        Warehouse(spark, tmp_path / "warehouse"), sales.folder
    ).awaitTermination()
    assert collect_sorted(warehouse.read(SALES)) == [(1, 0, 0, 0, 1, 1)]
    assert warehouse.quarantine().count() == 1


@pytest.mark.parametrize("after_commit", [False, True])
def test_weekly_state_recovers_from_crash_and_includes_late_file(
    spark, tmp_path, monkeypatch, no_broadcast, after_commit
):
    sales = LandingZone(tmp_path / "sales", SALES.types)
    store = TableStore(spark, tmp_path / "store")
    calendar = make_df(
        spark, [(1, "2021-1-3"), (2, "2024-1-1")], "dateid long, date string"
    )
    stores = make_df(spark, [(1, None)], "storeid long, region string")

    def start_query():
        return kpis.total_by_week(store, calendar, stores, sales.folder)

    sales.land((1, 1, 0, 1, 1, "1"), (2, 2, 0, 1, None, None))
    run_with_injected_crash(monkeypatch, start_query, after_commit)
    os.utime(sales.land((3, 1, 0, 1, 1, "2")), (10**9, 10**9))
    start_query().awaitTermination()
    expected = [
        (datetime.date(2020, 12, 28), None, 2, 3, 2),
        (JANUARY, None, 1, None, None),
    ]
    assert collect_sorted(store.read(kpis.WEEKLY_TOTALS)) == expected


def test_product_can_leave_and_reenter_top_n_across_batches(spark, tmp_path):
    sales = LandingZone(tmp_path / "sales", SALES.types)
    store = TableStore(spark, tmp_path / "store")
    products = make_df(
        spark, [(1, "Home"), (2, "Home")], "productid long, category string"
    )
    query = kpis.rank_products(
        store, products, sales.folder, n=1, trigger=PROCESSING_TIME_TRIGGER
    )
    try:
        for batch_no, (product_id, revenue, expected_top) in enumerate(
            [(1, "5", (1, 5)), (2, "9", (2, 9)), (2, "-6", (1, 5))]
        ):
            sales.land((0, 0, product_id, 0, 1, revenue))
            process_available_files(query)
            assert (
                store.progress(kpis.TOP_PRODUCTS),
                store.count(kpis.PRODUCT_TOTALS),
            ) == (batch_no, batch_no + 1)
            assert collect_sorted(store.read(kpis.TOP_PRODUCTS)) == [
                ("Home", 1, *expected_top)
            ]
    finally:
        query.stop()


@pytest.mark.parametrize("sales_first", [True, False])
def test_released_sales_are_independent_of_stream_arrival_order(
    spark, tmp_path, sales_first
):
    sales = LandingZone(tmp_path / "sales", feed_types(SALES))
    products = LandingZone(tmp_path / "new", feed_types(PRODUCTS))
    store = TableStore(spark, tmp_path / "store")
    known_products = make_df(spark, [(1,)], "productid long")
    product_deliveries = [(JANUARY, 2), (MARCH, 2), (MARCH, 3), (MARCH, 3)]
    file_writers = [
        lambda: sales.land(
            *(
                (product_id, FEBRUARY, None, 0, product_id, 0, 1, "1")
                for product_id in (1, 2, 3, 4)
            )
        ),
        lambda: products.land(
            *(
                (row_no, *delivery, *[None] * 5)
                for row_no, delivery in enumerate(product_deliveries)
            )
        ),
    ]
    for write_file in file_writers if sales_first else reversed(file_writers):
        write_file()
        loads.release_sales_with_products(
            store, known_products, sales.folder, products.folder
        ).awaitTermination()
    released = collect_sorted(
        store.read(loads.RELEASED_SALES).select("productid", "outcome", "released")
    )
    assert released == [
        (1, "at_once", FEBRUARY),
        (2, "at_once", FEBRUARY),
        (3, "held", MARCH),
    ]
    assert collect_sorted(store.read(loads.PENDING_SALES).select("productid")) == [(4,)]


def test_pending_sales_are_rewritten_only_when_their_product_arrives(spark, tmp_path):
    sales = LandingZone(tmp_path / "sales", feed_types(SALES))
    products = LandingZone(tmp_path / "new", feed_types(PRODUCTS))
    store = TableStore(spark, tmp_path / "store")
    known_products = make_df(spark, [], "productid long")

    def run_and_get_pending_paths():
        loads.release_sales_with_products(
            store, known_products, sales.folder, products.folder
        ).awaitTermination()
        return store.paths(loads.PENDING_SALES)

    sales.land((1, JANUARY, 1, 0, 7, 0, 1, "1"))
    initial_paths = run_and_get_pending_paths()
    sales.land((2, FEBRUARY, 2, 0, 8, 0, 1, "1"))
    assert run_and_get_pending_paths()[:-1] == initial_paths
    products.land((1, MARCH, 8, *[None] * 5))
    assert run_and_get_pending_paths() == initial_paths
    assert collect_sorted(
        store.read(loads.RELEASED_SALES).select("salesid", "outcome")
    ) == [(2, "held")]


def test_job_rejects_missing_or_mismatched_checkpoint(spark, tmp_path):
    sales = LandingZone(tmp_path / "sales", feed_types(SALES))
    sales.land((1, JANUARY, 1, 0, 0, 0, 1, "1"))
    for name in ("first", "other"):
        loads.add_new_sales(
            Warehouse(spark, tmp_path / name), sales.folder
        ).awaitTermination()
    copy_dir = shutil.copytree(
        tmp_path / "first", tmp_path / "copy", ignore=shutil.ignore_patterns("streams")
    )
    with pytest.raises(CheckpointMismatchError):
        loads.add_new_sales(Warehouse(spark, copy_dir), sales.folder)
    shutil.copytree(tmp_path / "other" / "streams", copy_dir / "streams")
    with pytest.raises(CheckpointMismatchError):
        loads.add_new_sales(Warehouse(spark, copy_dir), sales.folder)


def test_each_sales_file_is_ingested_once_using_its_own_header(spark, tmp_path):
    store = TableStore(spark, tmp_path / "store")
    partner_dir = tmp_path / "landing" / "a+b c"
    partner_dir.mkdir(parents=True)
    (partner_dir / "notes.txt").write_text("not sales\n")
    files = {
        "sales.csv": b"\r\nSalesID,DateID\r\n1,2\r\nx,2\r\n",
        "sales-2.csv": b"DATEID,SALESID\n4,3",
    }
    for name, content in files.items():
        (partner_dir / name).write_bytes(content)
        loads.ingest_sales_files(store, tmp_path / "landing").awaitTermination()
    assert [row[:3] for row in collect_sorted(store.read(loads.INGESTED_SALES))] == [
        ("a+b c", 1, 2),
        ("a+b c", 3, 4),
    ]
    (bad_line,) = store.read(loads.BAD_LINES).collect()
    assert bad_line.file_name.endswith("/a+b c/sales.csv") and bad_line[2:] == (
        "x,2",
        "bad_value",
        "salesid",
    )


def test_replay_splits_large_file_into_parts_with_same_header(spark):
    lines = [
        (line_id, "a", "sales.csv", line)
        for line_id, line in enumerate(["", "header", *map(str, range(100))])
    ]
    files = replay.replay_as_csv_files(
        make_df(spark, lines, build_schema(LINE_TYPES)), lines_per_part=30
    )
    for batch_no in range(replay.N_BATCHES):
        files.land(batch_no)
    file_contents = spark.read.text(
        files.landing.path, wholetext=True, recursiveFileLookup=True
    )
    parts = [row.value.splitlines() for row in file_contents.collect()]
    assert [part[0] for part in parts] == ["header"] * 4
    assert sorted(int(line) for part in parts for line in part[1:]) == list(range(100))
