"""Test that loading deliveries in one batch gives the same result as loading them sequentially."""

import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.odd_extract import write_extract
from tests.support import collect_sorted
from tillhouse.plans import deliveries, incremental
from tillhouse.plans.deliveries import Deliveries
from tillhouse.queries import loads
from tillhouse.queries.workspace import opening_warehouse
from tillhouse.schema import PRODUCTS, SALES
from tillhouse.sources.cleaned_zone import CleanedZone
from tillhouse.sources.extract import Extract

DAYS = [datetime.date(2024, 1, day) for day in range(1, 8)]


@pytest.fixture(scope="module")
def week_dir(tmp_path_factory):
    """Write seven deliveries. The second has a null sale ID, and the fourth references a product from the second."""
    products = [[10], [11], [], [], [], [11], []]
    sales = [
        [(2, 10, 2), (2, 10, 3), (8, 1, 2), (9, 1, 1)],
        [(3, 11, 1), (None, 1, 1)],
        [(2, 99, 1), (3, 10, 1), (1, 1, 2)],
        [(4, 11, 1), (5, 1, 1)],
        [(5, 1, 2)],
        [(4, 11, 3)],
        [(4, 1, 1), (6, 11, None)],
    ]

    def build_feed(daily_items, to_row):
        rows = [
            (day, *to_row(item))
            for day, items in zip(DAYS, daily_items)
            for item in items
        ]
        return [(row_no, *row) for row_no, row in enumerate(rows)]

    return write_extract(
        tmp_path_factory.mktemp("week"),
        base_products=[(1, "Tea", None, None, None, None)],
        base_stores=[(key, None, None, "North") for key in (1, 2, 3)],
        base_calendar=[(1, "2024-1-1", 2024, 1, 1, 1, "Monday")],
        base_sales=[(1, 1, 1, 1, 1, "1")],
        feed_products=build_feed(
            products, lambda key: (key, "Jam", None, None, None, None)
        ),
        feed_sales=build_feed(sales, lambda sale: (sale[0], 1, *sale[1:], 1, "1")),
    )


def test_rolls_back_only_rejected_deliveries(spark, week_dir, tmp_path):
    extract = Extract(spark, week_dir)
    zone = CleanedZone(spark, tmp_path)
    warehouse = opening_warehouse(extract)
    rejections = incremental.load_deliveries(
        warehouse, zone, Deliveries.from_feeds(extract.feeds())
    )

    assert {day.day: str(error) for day, error in rejections.items()} == {
        2: "factsales: null key in 1 rows",
        4: "factsales: unknown dimension id in 1 rows",
    }
    added_df = warehouse.added(SALES).selectExpr("salesid", "storeid", "day(delivered)")
    assert collect_sorted(added_df) == [
        (2, 3, 1),
        (3, 1, 3),
        (4, 3, 6),
        (5, 2, 5),
        (6, None, 7),
        (8, 2, 1),
        (9, 1, 1),
    ]
    assert collect_sorted(
        warehouse.added(PRODUCTS).selectExpr("productid", "day(delivered)")
    ) == [(10, 1), (11, 6)]
    assert collect_sorted(zone.read(SALES)) == collect_sorted(
        warehouse.added(SALES).select(SALES.columns)
    )

    log_df = (
        warehouse.load_log()
        .filter("table_name = 'factsales'")
        .selectExpr("version", "day(delivered)", "rows_after")
    )
    assert collect_sorted(log_df) == [
        (2, 1, 4),
        (3, 3, 5),
        (4, 5, 6),
        (5, 6, 7),
        (6, 7, 8),
    ]
    assert spark.table("v_top_region").collect() == [("North", 7)]

    written_df = spark.read.parquet(
        f"{warehouse.store.root}/tables/{SALES.name}", recursiveFileLookup=True
    )
    assert (written_df.count(), warehouse.store.unused_folders()) == (8, [])
    for file in added_df.inputFiles():
        store_ids = (
            pq.ParquetFile(file.removeprefix("file://")).read()["storeid"].to_pylist()
        )
        assert store_ids == sorted(store_ids)


def test_violations_match_between_single_and_batched_loads(spark, tmp_path):
    day1, day2 = DAYS[:2]
    sales = [(day1, None, 10), (day1, 2, 99), (day1, 3, 10), (day2, 3, 10)]
    extract_dir = write_extract(
        tmp_path,
        base_calendar=[(1, "2024-1-1", 2024, 1, 1, 1, "Monday")],
        feed_products=[
            (1, day1, 10, "x" * 101, *[None] * 4),
            (2, day2, 10, "Jam", *[None] * 4),
        ],
        feed_sales=[
            (row_no, day, key, 1, product, None, 1, "1")
            for row_no, (day, key, product) in enumerate(sales)
        ],
    )
    extract = Extract(spark, extract_dir)
    warehouse = opening_warehouse(extract)
    backlog = Deliveries.from_feeds(extract.feeds())
    for batch in (backlog.only([day1]), backlog):
        assert {
            day: str(error)
            for day, error in incremental.load_deliveries(
                warehouse, None, batch
            ).items()
        } == {
            day1: "dimproduct: bad value in 1 rows; factsales: null key in 1 rows; "
            "factsales: unknown dimension id in 1 rows"
        }
    assert collect_sorted(warehouse.added(SALES).select("salesid", "delivered")) == [
        (3, day2)
    ]


def test_audit_attributes_duration_to_slow_delivery(spark, week_dir, monkeypatch):
    original_stored_ids = Deliveries.stored_ids
    clock = [0]

    def delayed_stored_ids(self, table, stored):
        clock[0] += 60 * (table is SALES and list(self.days) == [DAYS[2]])
        return original_stored_ids(self, table, stored)

    monkeypatch.setattr(Deliveries, "stored_ids", delayed_stored_ids)
    monkeypatch.setattr(
        incremental, "time", SimpleNamespace(monotonic=lambda: clock[0])
    )
    slow_loads_df = loads.load_audit(spark, week_dir).filter("seconds > 0")
    assert collect_sorted(
        slow_loads_df.select("delivered", "table_name", "seconds")
    ) == [(DAYS[2], SALES.name, 60)]
