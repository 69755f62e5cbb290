"""Tests for warehouse dumps, change exports, relational mirroring and compaction. Data corruption is simulated."""

import datetime
import shutil

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted
from tillhouse.plans.change_export import export_changes
from tillhouse.plans.deliveries import Deliveries
from tillhouse.plans.dump import IncompleteDumpError, dump, restore
from tillhouse.plans.maintenance import compact
from tillhouse.plans.mirror import mirror
from tillhouse.queries.workspace import (
    create_temp_store,
    create_temp_warehouse,
    opening_warehouse,
)
from tillhouse.schema import SALES, STAR_TABLES, build_schema
from tillhouse.sources.extract import Extract, feed_types

DAYS = [datetime.date(2024, 1, day) for day in (1, 2, 3)]


def make_sale(sale_id, revenue):
    return sale_id, None, 1, None, 1, revenue


@pytest.fixture(scope="module")
def dumped(spark, odd_dir, tmp_path_factory):
    warehouse = opening_warehouse(Extract(spark, odd_dir))
    dump_dir = tmp_path_factory.mktemp("dump")
    dump(warehouse, dump_dir)
    return warehouse, dump_dir


def test_restore_recovers_all_data_and_views(spark, dumped):
    original, dump_dir = dumped
    restored = create_temp_warehouse(spark)
    restore(dump_dir, restored)
    assert all(
        collect_sorted(restored.read(table)) == collect_sorted(original.read(table))
        for table in STAR_TABLES
    )
    assert spark.table("v_top_region").count() == 1
    with pytest.raises(FileExistsError):
        dump(original, dump_dir)


@pytest.mark.parametrize("lost", ["contents.json", "dimstore", "a value"])
def test_restoring_incomplete_dump_leaves_target_unchanged(
    spark, dumped, tmp_path, lost
):
    corrupt_dir = shutil.copytree(
        dumped[1], tmp_path / "copy", ignore=shutil.ignore_patterns(lost, ".*")
    )
    if lost == "a value":
        part_file = next((corrupt_dir / "factsales").glob("part-*"))
        part_file.write_text(
            part_file.read_text().replace('"qtysold":1,', '"qtysold":2,', 1)
        )
    target = create_temp_warehouse(spark)
    with pytest.raises(IncompleteDumpError):
        restore(corrupt_dir, target)
    assert (target.store.version, target.store.unused_folders()) == (0, [])


def test_change_export_is_incremental_and_idempotent(spark):
    rows = [
        (0, 1, "5"),
        (0, 2, "5"),
        (1, 1, "6"),
        (1, 2, "5"),
        (1, None, "5"),
        (2, 1, "7"),
        (2, 1, "6"),
        (2, 2, None),
    ]
    feed = [
        (row_no, DAYS[day], *make_sale(key, revenue))
        for row_no, (day, key, revenue) in enumerate(rows)
    ]
    deliveries = Deliveries(
        DAYS, {SALES: make_df(spark, feed, build_schema(feed_types(SALES)))}
    )
    store = create_temp_store(spark)
    base_tables = {SALES: make_df(spark, [make_sale(1, "5")], SALES.schema)}
    for days in (DAYS[:2], DAYS[1:], DAYS[:1]):
        export_changes(store, base_tables, deliveries.only(days))
    actual = collect_sorted(
        store.read(SALES.name).select("delivered", "salesid", "operation", "revenue")
    )
    assert actual == [
        (DAYS[0], 2, "insert", 5),
        (DAYS[1], 1, "update", 6),
        (DAYS[2], 2, "update", None),
    ]


def test_compaction_targets_file_size_and_clusters_by_date(spark, small_dir):
    warehouse = create_temp_warehouse(spark)
    warehouse.adopt({SALES: Extract(spark, small_dir).base(SALES).repartition(20)})
    rows_before = collect_sorted(warehouse.read(SALES))
    compact(warehouse, file_bytes=40_000)
    file_stats_df = (
        warehouse.read(SALES)
        .groupBy("_metadata.file_name")
        .agg(F.min("dateid"), F.max("dateid"))
    )
    bounds = [
        day for _, *date_range in collect_sorted(file_stats_df) for day in date_range
    ]
    assert (
        4 <= len(bounds) <= 12
        and bounds == sorted(bounds)
        and collect_sorted(warehouse.read(SALES)) == rows_before
    )
