"""Tests for file-based load plans: publishing, validation failures and recovery.

The invalid records are synthetic test data.
"""

import datetime
import shutil
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import get_json_object, lit

from tests.shop import money, write_raw_files
from tests.support import assert_matches_sql, make_df, collect_sorted, settings
from tillhouse.operators.cleaning import clean
from tillhouse.plans import layers
from tillhouse.plans.checks import CheckMode, LoadRejectedError
from tillhouse.plans.deliveries import Deliveries
from tillhouse.plans.incremental import (
    commit_delivery,
    load_deliveries,
    stage_deliveries,
)
from tillhouse.plans.load_warnings import read_warnings
from tillhouse.plans.maintenance import compact
from tillhouse.plans.merge import merge_into
from tillhouse.plans.partners import (
    load_partner_extracts,
    read_bundle,
    replace_products,
)
from tillhouse.plans.preprocess import preprocess
from tillhouse.plans.publish import publish_views
from tillhouse.plans.quarantine import load_valid_rows
from tillhouse.plans.run import LoadMode, RunResult, read_delivery, run_etl
from tillhouse.plans.totals import IncrementalTotals, finalize_totals
from tillhouse.queries import loads, loads_sql
from tillhouse.schema import PRODUCTS, SALES, STAR_TABLES, build_schema
from tillhouse.sources.cleaned_zone import CleanedZone
from tillhouse.sources.csv_lines import read_lines
from tillhouse.sources.extract import feed_types
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.loads import add_new_sales

DAY = datetime.date(2024, 3, 1)
NEW_SALE = "6,20240102,4,1,1,20.00"
EXPECTED_VIEWS = {
    "v_sales_by_region ORDER BY 1": [("North", 24, 3), ("South", 416, 55)],
    "v_monthly_sales": [
        (2023, 1, 1, 52, 24, 3),
        (2023, 12, 52, 52, 400, 53),
        (2024, 1, 1, 1, 16, 2),
    ],
    "v_weekly_sales": [(2023, 1, 16, 2), (2023, 52, 408, 54), (2024, 1, 16, 2)],
    "v_weekend_sales_comparison": [
        (True, 1, 8, 1),
        (False, 1, 32, 4),
        (True, 12, 400, 53),
    ],
    "v_product_performance ORDER BY 1": [
        (1, "Tea", "Drinks", "Hot", 24, 3, money(0.13)),
        (2, "Sample", "Drinks", "Cold", 0, 3, None),
        (3, "Mug, large", "Home", "Kitchen", 416, 52, money(-0.13)),
    ],
    "v_monthly_sales_by_category ORDER BY ALL": [
        (2023, 1, "Drinks", "Hot", 24, 3),
        (2023, 12, "Drinks", "Cold", 0, 3),
        (2023, 12, "Home", "Kitchen", 400, 50),
        (2024, 1, "Home", "Kitchen", 16, 2),
    ],
    "v_top_region": [("South", 416)],
    "v_profit_margin_by_product ORDER BY 1": [
        (1, "Tea", money(0.13)),
        (2, "Sample", None),
        (3, "Mug, large", money(-0.13)),
        (4, "Lamp", money(0.5)),
    ],
}


class LoadEnvironment:
    """Test environment with a cleaned zone and a warehouse under one directory."""

    def __init__(self, spark, folder):
        self.folder, self.n_runs = folder, 0
        self.zone = CleanedZone(spark, folder / "cleaned")
        self.warehouse = Warehouse(spark, folder / "warehouse")

    def raw(self, **extra_lines):
        self.n_runs += 1
        return write_raw_files(self.folder / f"raw {self.n_runs}", **extra_lines)

    def run(self, raw, mode=LoadMode.AUTO, **options):
        return run_etl(
            self.zone.spark,
            raw,
            self.folder / "cleaned",
            self.folder / "warehouse",
            mode,
            **options,
        )

    def sale_ids(self):
        """Assert that the cleaned zone and warehouse hold the same sales, and return their IDs."""
        warehouse_rows = collect_sorted(self.warehouse.read(SALES))
        assert collect_sorted(self.zone.read(SALES)) == warehouse_rows
        return [row[0] for row in warehouse_rows]


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    site = LoadEnvironment(spark, tmp_path_factory.mktemp("site"))
    assert site.run(write_raw_files(site.folder / "opening")) == RunResult(
        LoadMode.FULL, reused_cleaned=False
    )
    return site.folder


@pytest.fixture
def site(spark, first_load, tmp_path):
    """Return an isolated copy of the environment after the initial full load."""
    return LoadEnvironment(spark, shutil.copytree(first_load, tmp_path / "my site"))


def feed(spark, table, rows):
    return make_df(
        spark,
        [(row_no, DAY, *row) for row_no, *row in rows],
        build_schema(feed_types(table)),
    )


def test_published_views_match_expected_totals(spark, site):
    publish_views(site.warehouse)
    for view, expected in EXPECTED_VIEWS.items():
        assert spark.sql(f"SELECT * FROM {view}").collect() == expected


def test_catalog_views_reflect_each_commit_across_sessions(spark, site):
    reader_session = spark.newSession()
    warehouse = Warehouse(spark, site.warehouse.store.root, "shop")
    site.run(site.raw(sales=["6,20240102,4,1,1,500.00"]), database="shop")
    assert reader_session.sql("FROM shop.v_top_region").collect() == [("North", 524)]
    merge_into(
        warehouse, SALES, feed(spark, SALES, [(1, 6, 20240102, 4, 1, 1, "5.00")])
    )
    assert reader_session.sql("FROM shop.v_top_region").collect() == [("South", 416)]
    warehouse.clear()
    publish_views(warehouse)
    assert reader_session.sql("FROM shop.v_top_region").collect() == []
    assert reader_session.table("shop.factsales").schema == SALES.schema


def test_preprocessing_warns_and_is_skipped_unless_forced(site, caplog):
    raw_dir = site.raw(sales=[NEW_SALE])
    assert not preprocess(raw_dir, site.zone) and site.zone.read(SALES).count() == 5
    assert (
        preprocess(raw_dir, site.zone, force=True)
        and site.zone.read(SALES).count() == 6
    )
    assert (
        "2 stores are left without a city" in caplog.text
        and "1 calendar dates are unreadable" in caplog.text
    )


def test_rejected_full_load_reports_violations_and_leaves_warehouse_unchanged(site):
    version = site.warehouse.store.version
    raw_dir = site.raw(
        sales=[
            "5,20230101,1,1,1,1",
            ",20230101,1,1,1,1",
            "7,20230101,99,1,1,1",
            "8,20230101,1,1,two,100000000",
        ],
        products=["5," + "x" * 101],
        cities_lookup=["ALTN,Alton"],
    )
    with pytest.raises(LoadRejectedError) as exc_info:
        site.run(raw_dir, LoadMode.FORCE)
    assert list(map(str, exc_info.value.violations)) == [
        "dimproduct: bad value of productname in 1 rows",
        "dimstore: repeated key in 2 rows",
        "factsales: bad value of qtysold,revenue in 1 rows",
        "factsales: null key in 1 rows",
        "factsales: repeated key in 2 rows",
        "factsales: unknown productid in 1 rows",
    ]
    assert (site.warehouse.store.version, site.warehouse.store.unused_folders()) == (
        version,
        [],
    )


def test_incremental_load_inserts_latest_row_per_new_id_idempotently(site):
    lines = ["1,20230101,1,1,9,99", "6,20230101,1,1,1,1", "6,20240102.0,5,1,2.5,2.675"]
    raw_dir = site.raw(sales=lines, products=["5,Jam"])
    for _ in range(2):
        assert site.run(raw_dir, delivered=DAY).mode is LoadMode.INCREMENTAL
        assert site.sale_ids() == [1, 2, 3, 4, 5, 6]
    sales = collect_sorted(site.warehouse.read(SALES))
    assert (sales[0], sales[5]) == (
        (1, 20230101, 1, 1, 1, 8),
        (6, 20240102, 5, 1, 3, money(2.68)),
    )
    log_df = (
        site.warehouse.load_log()
        .filter("table_name = 'factsales' AND rows_read > 0")
        .orderBy("version")
    )
    assert [row[3:9] for row in log_df.collect()] == [
        (8, 0, 6, 1, 1, 6),
        (8, 0, 8, 0, 0, 6),
    ]


@pytest.mark.parametrize(
    "lines, rule",
    [
        ({"sales": ["1,,1,1,1,1"]}, "null dateid"),
        ({"sales": ["6,20230101,1,9,1,1"]}, "unknown dimension id"),
        ({"sales": ["6,20230101,1,1,many,1"]}, "bad value"),
        ({"stores": [",North,Alton,S5"]}, "null key"),
    ],
)
def test_rejected_delivery_leaves_no_commits_or_staged_files(site, lines, rule):
    versions = site.warehouse.store.version, site.zone.store.version
    with pytest.raises(LoadRejectedError, match=rule):
        site.run(site.raw(products=["5,Jam"], **lines))
    assert (site.warehouse.store.version, site.zone.store.version) == versions
    assert site.warehouse.store.unused_folders() == []


def test_warn_mode_loads_orphan_rows(site, caplog):
    site.run(site.raw(sales=["6,20230101,1,9,1,1"]), checks=CheckMode.WARN)
    assert site.sale_ids()[-1] == 6 and "unknown dimension id" in caplog.text


def test_next_load_recovers_from_failure_before_or_after_commit(spark, site):
    raw_dir = site.raw(sales=[NEW_SALE])
    stage_deliveries(site.warehouse, read_delivery(spark, raw_dir))
    assert site.sale_ids() == [1, 2, 3, 4, 5]
    commit_delivery(
        site.warehouse, *stage_deliveries(site.warehouse, read_delivery(spark, raw_dir))
    )
    assert (site.warehouse.read(SALES).count(), site.zone.read(SALES).count()) == (6, 5)
    site.run(raw_dir)
    assert site.sale_ids() == [1, 2, 3, 4, 5, 6]


def test_existing_cleaned_zone_ids_are_not_duplicated(site):
    raw_dir = site.raw(sales=[NEW_SALE])
    preprocess(raw_dir, site.zone, force=True)
    site.run(raw_dir)
    assert site.sale_ids() == [1, 2, 3, 4, 5, 6]


def test_update_existing_upserts_rows_that_persist_after_full_load(site):
    site.run(site.raw(sales=["1,20230101,1,1,,7.00", NEW_SALE]), update_existing=True)
    assert site.run(site.folder / "no such folder", LoadMode.FULL).reused_cleaned
    assert site.sale_ids() == [1, 2, 3, 4, 5, 6]
    assert collect_sorted(site.warehouse.read(SALES))[0] == (1, 20230101, 1, 1, None, 7)


def test_updates_are_appended_to_cleaned_zone_until_it_is_overwritten(site):
    preprocess(site.raw(sales=["006.0,20240102,4,1,1,20.00"]), site.zone, force=True)
    initial_paths = site.zone.store.paths(SALES.dataset)
    for revenue in ("7.00", "9.00"):
        site.run(site.raw(sales=[f"6,20240102,4,1,1,{revenue}"]), update_existing=True)
    assert (
        site.sale_ids() == [1, 2, 3, 4, 5, 6]
        and collect_sorted(site.zone.read(SALES))[5][5] == 9
    )
    assert (
        site.zone.store.paths(SALES.dataset) == initial_paths
        and site.warehouse.store.count(SALES.name) == 6
    )
    preprocess(site.raw(), site.zone, force=True)
    assert site.zone.read(SALES).count() == 5


def test_merge_rewrites_only_affected_files(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    null_columns = {name: lit(None).cast(SALES.types[name]) for name in SALES.values}
    warehouse.adopt(
        {
            SALES: spark.range(400, numPartitions=4)
            .toDF("salesid")
            .withColumns(null_columns)
        }
    )
    initial_files = set(warehouse.read(SALES).inputFiles())
    batch_df = feed(
        spark,
        SALES,
        [
            (1, 399, 1, 1, 1, 1, "1"),
            (2, 400, 1, 1, 1, 1, "2"),
            (3, None, 1, 1, 1, 1, "3"),
        ],
    )
    for outcomes in (["updated", "inserted"], ["same", "same"]):
        merge_into(warehouse, SALES, batch_df)
        merged = collect_sorted(
            warehouse.read(SALES, lineage=True).select("salesid", "last_merge")
        )
        assert merged == [(key, None) for key in range(399)] + list(
            zip([399, 400], outcomes)
        )
        assert len(initial_files & set(warehouse.read(SALES).inputFiles())) == 3
    assert {(row.row_no, row.reason) for row in warehouse.quarantine().collect()} == {
        (3, "null_key")
    }


def test_merge_does_not_list_individual_files_in_table_metadata(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, "many_files")
    null_columns = {name: lit(None).cast(SALES.types[name]) for name in SALES.values}
    warehouse.adopt(
        {
            SALES: spark.range(300, numPartitions=300)
            .toDF("salesid")
            .withColumns(null_columns)
        }
    )
    with settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}
    ):
        for key in (123, 7):
            merge_into(
                warehouse, SALES, feed(spark, SALES, [(1, key, 1, 1, 1, 1, "2")])
            )
        assert spark.sql(
            "SELECT count(*), sum(revenue) FROM many_files.factsales"
        ).first() == (300, 4)
    assert len(warehouse.store.paths(SALES.name)) == 3
    assert len(spark.sql("SHOW CREATE TABLE many_files.factsales").first()[0]) < 800


def test_full_load_preserves_streamed_sale_compacted_before_cleaned_zone_sync(
    spark, site
):
    feed(spark, SALES, [(1, 6, 20240102, 4, 1, 1, "20")]).write.parquet(
        str(site.folder / "landing")
    )
    add_new_sales(site.warehouse, site.folder / "landing").awaitTermination()
    compact(site.warehouse)
    site.run(site.raw(sales=["7,20240102,4,1,1,1"]))
    assert site.run(site.raw(), LoadMode.FULL).reused_cleaned
    assert site.sale_ids() == [1, 2, 3, 4, 5, 6, 7]


def test_full_load_preserves_merged_rows(spark, site):
    batch_df = feed(
        spark, SALES, [(1, 1, 20230101, 1, 1, 1, "7"), (2, 6, 20240102, 4, 1, 1, "20")]
    )
    merge_into(site.warehouse, SALES, batch_df)
    site.run(site.raw(), LoadMode.FULL)
    assert (
        site.sale_ids() == [1, 2, 3, 4, 5, 6]
        and collect_sorted(site.warehouse.read(SALES))[0][5] == 7
    )


def test_full_load_prefers_newly_cleaned_values_and_preserves_committed_sales(site):
    site.run(site.raw(sales=[NEW_SALE]))
    raw_dir = site.raw()
    (raw_dir / "sales.csv").write_text(
        (raw_dir / "sales.csv").read_text().replace("8.00", "7.00")
    )
    preprocess(raw_dir, site.zone, force=True)
    site.run(raw_dir, LoadMode.FULL)
    assert (
        site.sale_ids() == [1, 2, 3, 4, 5, 6]
        and collect_sorted(site.warehouse.read(SALES))[0][5] == 7
    )


def test_retry_after_rejected_initial_load_reports_force_is_required(spark, tmp_path):
    site = LoadEnvironment(spark, tmp_path)
    with pytest.raises(LoadRejectedError, match="in 1 rows$"):
        site.run(site.raw(sales=["6,20230101,99,1,1,1"]))
    with pytest.raises(LoadRejectedError, match="no raw file was read.* force"):
        site.run(site.raw())
    site.run(site.raw(), LoadMode.FORCE)
    assert site.sale_ids() == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    "lines",
    [{"stores": ['5,West,Alton,"S5', "6,West"]}, {"cities_lookup": ['Zed,"Zed']}],
)
def test_unclosed_quote_in_last_column_fails_load(site, lines):
    version = site.warehouse.store.version
    with pytest.raises(Exception, match="malformed record"):
        site.run(site.raw(**lines), LoadMode.FORCE)
    assert site.warehouse.store.version == version


def test_ledger_identifies_deliveries_by_content_and_resets_with_warehouse(spark, site):
    def load_sales(*keys):
        sales = [(1 + key % 2, key, 20230101, 1, 1, 1, "8") for key in keys]
        feed_dfs = {
            table: feed(spark, table, sales * (table is SALES)) for table in STAR_TABLES
        }
        load_valid_rows(site.warehouse, Deliveries.one(DAY, clean(feed_dfs)))
        return collect_sorted(
            site.warehouse.ledger().select("id", "outcome")
        ), site.warehouse.store.count(SALES.name)

    assert load_sales(6) == ([(6, "loaded")], 6)
    assert load_sales(6, 8) == ([(6, "loaded"), (8, "loaded")], 7)
    site.warehouse.clear()
    site.run(site.raw())
    assert load_sales(6) == ([(6, "loaded")], 6)
    site.run(site.raw(), LoadMode.FORCE)
    assert site.warehouse.ledger().isEmpty()


def test_warnings_are_stored_once_even_for_rejected_loads(site):
    for _ in range(2):
        with pytest.raises(LoadRejectedError):
            site.run(site.raw(stores=[",West,Dale,S5"]), delivered=DAY)
    initial = [
        ("unmapped_city", 3, " brook "),
        ("unmapped_city", 4, "Cray"),
        ("unparsed_date", 20240230, "2024-02-30"),
    ]
    expected = [(None, *row) for row in initial] + [
        (DAY, *row) for row in [("unmapped_city", None, "Dale"), *initial]
    ]
    assert (
        collect_sorted(
            read_warnings(site.zone.notes).select(
                "delivered", "warning", "id", "raw_value"
            )
        )
        == expected
    )


def test_full_load_can_cluster_unsorted_sales_by_date(spark, site):
    days = (20240102, 20230101, 20231230, 20230102)
    raw_dir = site.raw(
        sales=[f"{key},{days[key % 4]},1,1,1,1" for key in range(6, 200)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        site.run(raw_dir, LoadMode.FORCE, cluster=True)
    file_stats_df = (
        site.warehouse.read(SALES)
        .groupBy("_metadata.file_name")
        .agg(F.min("dateid"), F.max("dateid"))
    )
    bounds = [day for _, *min_max in collect_sorted(file_stats_df) for day in min_max]
    assert len(bounds) == 16 and bounds == sorted(bounds)


def test_compaction_preserves_rows(site):
    site.run(site.raw(sales=[NEW_SALE]), delivered=DAY)
    rows_before = collect_sorted(site.warehouse.read(SALES, lineage=True))
    compact(site.warehouse)
    assert collect_sorted(site.warehouse.read(SALES, lineage=True)) == rows_before
    assert len(site.warehouse.read(SALES).inputFiles()) == 1
    site.run(site.raw(sales=[NEW_SALE, "7,20240102,4,1,1,1"]))
    assert site.sale_ids() == [1, 2, 3, 4, 5, 6, 7]


def test_recent_only_compaction_preserves_historical_files_and_syncs_cleaned_zone(
    spark, site
):
    historical_paths = site.warehouse.store.paths(SALES.name)
    for key in (6, 7):
        delivery = Deliveries.one(
            DAY, {SALES: feed(spark, SALES, [(1, key, 20230101, 1, 1, 1, "1")])}
        )
        load_deliveries(site.warehouse, None, delivery, CheckMode.SKIP)
    compact(site.warehouse, site.zone, recent_only=True)
    assert site.warehouse.store.paths(SALES.name)[:-1] == historical_paths
    assert site.sale_ids() == [1, 2, 3, 4, 5, 6, 7]


def test_sales_of_rejected_product_are_quarantined_with_their_values(spark, site):
    rows_by_table = {
        PRODUCTS: [(1, 5, "x" * 101, None, None, None, None)],
        SALES: [(1, 6, 20230101, 5, 1, 1, "2.50"), (2, 7, 20230101, 1, 1, 1, "8")],
    }
    feed_dfs = {
        table: feed(spark, table, rows_by_table.get(table, [])) for table in STAR_TABLES
    }
    load_valid_rows(site.warehouse, Deliveries.one(DAY, clean(feed_dfs)))
    rejected_df = site.warehouse.quarantine().select(
        "id", "reason", get_json_object("record", "$.qtysold")
    )
    assert collect_sorted(rejected_df) == [(5, "too_long", None), (6, "orphan", "1")]
    assert spark.sql("SELECT max(salesid), count(*) FROM factsales").first() == (7, 6)


def test_load_log_accounts_for_every_delivered_row(spark, odd_dir):
    log_df = loads.load_audit(spark, odd_dir)
    assert_matches_sql(log_df.drop("seconds"), loads_sql.LOAD_COUNTS, odd_dir)
    assert all(row.seconds >= 0 for row in log_df.collect())


@pytest.mark.parametrize("max_layers", [1, 16])
def test_incremental_totals_retract_previous_values_of_updated_sales(
    spark, tmp_path, max_layers
):
    base_df = make_df(
        spark,
        [(1, 0, 0, 1, 2, "5"), (2, 0, 0, 2, 1, "3"), (3, 0, 0, 2, None, None)],
        SALES.schema,
    )
    open_totals = partial(
        IncrementalTotals,
        TableStore(spark, tmp_path),
        "totals",
        base_df,
        ["storeid"],
        ["row_no"],
        max_layers,
    )
    updates_df = feed(
        spark, SALES, [(5, 1, 0, 0, None, 2, "6"), (6, 2, 0, 0, None, 1, "3")]
    )
    for batch_df in (
        updates_df,
        updates_df,
        feed(spark, SALES, [(4, 1, 0, 0, 9, 9, "9")]),
    ):
        open_totals().apply(batch_df)
        assert collect_sorted(finalize_totals(open_totals().sums(), ["storeid"])) == [
            (None, 2, 9, 3),
            (2, 1, None, None),
        ]


def test_layer_compaction_limits_directory_count(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    dir_counts = []
    for staged in store.stage_parts(
        "a", spark.range(40).selectExpr("id % 25 AS id", "id AS part_no"), 40
    ):
        store.commit(append=[staged])
        layers.compact_layers(store, "a", ["id"], lambda df: df.distinct())
        dir_counts.append(len(store.paths("a")))
    assert (max(dir_counts), dir_counts[-1]) == (11, 5)
    assert collect_sorted(store.read("a").distinct()) == [(key,) for key in range(25)]


def test_compacted_journal_retains_latest_version_per_sale(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "LAYERS_PER_FOLD", 2)
    store = TableStore(spark, tmp_path)
    totals = IncrementalTotals(
        store, "totals", make_df(spark, [], SALES.schema), ["storeid"], ["row_no"]
    )
    for row_no in (1, 3, 5, 7, 6):
        totals.apply(feed(spark, SALES, [(row_no, 1, 0, 0, row_no, 1, "5")]))
    assert (len(store.paths("totals_journal")), store.count("totals_journal")) == (1, 1)
    assert collect_sorted(finalize_totals(totals.sums(), ["storeid"])) == [(7, 1, 5, 1)]


def test_partner_extract_replaces_only_its_own_rows_and_only_if_valid(spark, tmp_path):
    store = TableStore(spark, tmp_path / "store")
    for partner in ("a", "b é", "c"):
        write_raw_files(tmp_path / "monday" / partner)
    write_raw_files(tmp_path / "tuesday" / "a", sales=[NEW_SALE])
    write_raw_files(tmp_path / "tuesday" / "c", sales=[NEW_SALE, "7,1,1,1,1,1"])
    load_partner_extracts(store, read_lines(spark, tmp_path / "monday"))
    statuses_df = load_partner_extracts(store, read_lines(spark, tmp_path / "tuesday"))
    assert collect_sorted(statuses_df) == [("a", "loaded"), ("c", "orphan")]
    assert collect_sorted(store.read(SALES.name).groupBy("folder").count()) == [
        ("a", 6),
        ("b é", 5),
        ("c", 5),
    ]


def test_malformed_file_is_excluded_from_bundle_and_replaces_no_rows(spark, site):
    write_raw_files(site.folder / "partners" / "a", products=['5,"Jam'])
    lines = read_lines(spark, site.folder / "partners")
    bundle = read_bundle(lines)
    assert (bundle.dataset("products").count(), bundle.dataset("sales").count()) == (
        0,
        5,
    )
    assert collect_sorted(replace_products(site.warehouse, lines)) == [
        ("a", "parse_error")
    ]
    assert site.warehouse.read(PRODUCTS).count() == 4
