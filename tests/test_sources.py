"""Tests for CSV sources, the table store, scratch storage and the warehouse. Malformed files are synthetic."""

import csv
import itertools
import shutil
from fnmatch import fnmatchcase
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from tests.odd_extract import NAMES
from tests.shop import write_raw_files
from tests.support import make_df, get_executed_plan, collect_sorted, settings
from tillhouse.functions.csv_fields import NULL_TOKENS
from tillhouse.operators.conform import conform
from tillhouse.schema import DATES, SALES, STORES
from tillhouse.sources.cleaned_zone import CleanedZone
from tillhouse.sources.csv_files import (
    UnreadableDatasetError,
    infer_types,
    read_csv,
    read_raw_dataset,
    read_raw_extract,
)
from tillhouse.sources.extract import Extract
from tillhouse.sources.part_files import find_longest_ranges, build_part_glob
from tillhouse.sources.scratch import Scratch, materialize, shared_folder
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse


def read_csv_content(spark, tmp_path, content, **options):
    (tmp_path / "data.csv").write_bytes(content.encode())
    return (
        read_csv(spark, tmp_path / "data.csv", **options)
        .orderBy("row_no")
        .drop("row_no")
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_preserves_whitespace_pads_short_rows_and_skips_empty_lines(
    spark, tmp_path, multiline
):
    df = read_csv_content(
        spark,
        tmp_path,
        '\ufeffID,Na.me\r\n1," a ""b"", c\\"\r\n\r\n2\r\n3, NULL \r\n',
        multiline=multiline,
    )
    assert df.columns == ["id", "na.me"]
    assert df.collect() == [("1", ' a "b", c\\'), ("2", None), ("3", " NULL ")]


def test_quoted_and_unquoted_null_tokens_parse_as_null(spark, tmp_path):
    df = read_csv_content(
        spark,
        tmp_path,
        "a,b\n" + "".join(f'{token},"{token}"\n' for token in NULL_TOKENS),
    )
    assert df.collect() == [(None, None)] * len(NULL_TOKENS)


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "line", ["1,2,3", "1,2,", '"1,2', '1,"2\n3,4', '1,"2\n3,"4', '1,2"x"']
)
def test_malformed_record_raises_on_count(spark, tmp_path, line, multiline):
    with pytest.raises(Exception, match="malformed record"):
        read_csv_content(
            spark, tmp_path, f"a,b\n0,0\n{line}\n", multiline=multiline
        ).count()


@pytest.mark.parametrize("multiline", [False, True])
def test_duplicate_header_names_keep_first_column(spark, tmp_path, multiline):
    df = read_csv_content(
        spark, tmp_path, 'City,"ID",CITY\n#Alton,\ufffe1,Brook\n', multiline=multiline
    )
    assert (df.columns, df.collect()) == (["city", "id"], [("#Alton", "\ufffe1")])


@pytest.mark.parametrize(
    "names", [["Tea", 'a "b", c'], ["Tea", 'a\r\n\n"b",\nc', "\n", "x\ry"]]
)
def test_large_file_is_read_in_parallel_and_preserves_line_breaks(
    spark, tmp_path, names
):
    products = [
        (str(key), names[key % len(names)], names[key // 3 % len(names)])
        for key in range(1500)
    ]
    with open(tmp_path / "products.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [("ProductID", "ProductName", "Category"), *products]
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        df = read_raw_dataset(spark, tmp_path, "products")
        assert df.select(spark_partition_id()).distinct().count() > 1
        assert [row[:3] for row in df.orderBy("row_no").collect()] == products


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, tmp_path).collect()


def test_row_order_is_preserved_across_file_splits(spark, tmp_path):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_csv_content(
            spark, tmp_path, "n\n" + "".join(f"{n}\n" for n in range(3000))
        )
        assert [int(row.n) for row in df.collect()] == list(range(3000))


def test_types_are_inferred_from_all_values(spark, tmp_path):
    typed_df = infer_types(
        read_csv_content(spark, tmp_path, "a,b,c,d\n1,1,1,\nNA,2.5,two,\n")
    )
    assert typed_df.dtypes == [
        ("a", "bigint"),
        ("b", "double"),
        ("c", "string"),
        ("d", "string"),
    ]
    typed_df = infer_types(
        read_csv_content(
            spark, tmp_path, "a,b,c,d\n1e3,.5,True,true\n-2E-1,5.,FALSE,1\n"
        )
    )
    assert typed_df.collect() == [(1000.0, 0.5, True, "true"), (-0.2, 5.0, False, "1")]


@pytest.mark.parametrize(
    "content, complaint", [("", "no header"), ("StoreID,Floor\n", "unknown columns")]
)
def test_unreadable_dataset_error_includes_file_name(
    spark, tmp_path, content, complaint
):
    raw_dir = write_raw_files(tmp_path / "raw")
    (raw_dir / "stores.csv").write_text(content)
    with pytest.raises(UnreadableDatasetError, match=f"stores.csv has {complaint}"):
        read_raw_extract(spark, raw_dir)


def test_strings_round_trip_through_cleaned_zone(spark, tmp_path):
    names = [name for name in NAMES if name] + [
        "\r",
        "\n",
        '""',
        "\0",
        "a\u2028b",
        "x" * 100_000,
    ]
    stores = make_df(
        spark,
        [(key, name, None, name) for key, name in enumerate(names)],
        STORES.schema,
    )
    zone = CleanedZone(spark, tmp_path)
    zone.store.commit(replace=[zone.stage(STORES, stores)])
    assert collect_sorted(zone.read(STORES)) == collect_sorted(stores)


def test_single_line_and_multiline_parsing_return_same_rows(spark, tmp_path):
    fields = [
        "",
        "1",
        " é ",
        "NA",
        "#",
        "\\",
        "\0x",
        "\ufffe",
        '""',
        '"NULL"',
        '"a,b"',
        '"c""d"',
        '",,"',
    ]
    lines = [
        ",".join(["0", *values])
        for width in (0, 1, 2)
        for values in itertools.product(fields, repeat=width)
    ]
    content = "\n".join(["A,b.c,D", *lines, ",,", ",", '1,"' + "," * 30_000 + '"'])
    single_line_rows, multiline_rows = (
        read_csv_content(spark, tmp_path, content, multiline=multiline).collect()
        for multiline in (False, True)
    )
    assert (
        single_line_rows == multiline_rows and len(single_line_rows) == len(lines) + 3
    )
    assert "ReadSchema: struct<A:string,b.c:string,D:string" in get_executed_plan(
        read_csv_content(spark, tmp_path, content)
    )


@pytest.mark.parametrize("repeats_header", [False, True])
def test_cleaned_sales_line_parsing_matches_per_column_casting(
    spark, tmp_path, repeats_header
):
    edge_cases = [
        None,
        "-0",
        "007",
        "-3",
        "+3",
        " 4 ",
        "\t4",
        "2.5",
        "2.675",
        "1.",
        ".5",
        "-",
        "1e2",
        "١",
        "1,2",
        '"1"',
    ]
    edge_cases += [
        "9" * digits + fraction
        for digits in (8, 9, 10, 18, 19)
        for fraction in ("", ".99", ".995")
    ]
    rows = [
        (*"1" * index, value, *"2" * (5 - index))
        for value in edge_cases
        for index in range(6)
    ] + [(None,) * 6]
    string_df = make_df(
        spark,
        rows + [SALES.columns] * repeats_header,
        ", ".join(f"{name} string" for name in SALES.columns),
    )
    zone = CleanedZone(spark, tmp_path / "zone")
    store = TableStore(spark, tmp_path / "store")
    plans = []
    zone.store.commit(replace=[zone.stage(SALES, string_df)])

    def stage(typed_df):
        plans.append(get_executed_plan(typed_df))
        return store.stage("sales", typed_df)

    assert collect_sorted(store.read_staged(zone.load(SALES, stage))) == collect_sorted(
        conform(string_df, SALES)
    )
    assert ["FileScan text" in plan for plan in plans] == [True] + [
        False
    ] * repeats_header


def test_staged_tables_become_visible_atomically_on_commit(spark, tmp_path):
    writer = TableStore(spark, tmp_path)
    reader = TableStore(spark, tmp_path)
    old_snapshot = writer.overwrite("a", spark.range(1))
    staged = writer.stage("a", spark.range(5, 7)), writer.stage("b", spark.range(3))
    assert (collect_sorted(reader.read("a")), reader.has("b")) == ([(0,)], False)
    writer.commit(replace=staged, progress={"job": 4})
    assert (
        collect_sorted(reader.read("a")),
        reader.read("b").count(),
        reader.progress("job"),
    ) == ([(5,), (6,)], 3, 4)
    assert collect_sorted(old_snapshot) == [(0,)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    stored_df = store.overwrite("a", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        store.overwrite(
            "a",
            stored_df.filter(
                when(col("id") == 2, raise_error("disk full")).otherwise(True)
            ),
        )
    assert collect_sorted(TableStore(spark, tmp_path).read("a")) == [(0,), (1,), (2,)]


def test_copied_store_resolves_latest_commit(spark, tmp_path):
    store = TableStore(spark, tmp_path / "first")
    store.overwrite("a", spark.range(2))
    for step in range(37):
        store.commit(progress={"step": step})
    copied_store = TableStore(
        spark, shutil.copytree(tmp_path / "first", tmp_path / "a copy")
    )
    assert (
        copied_store.version,
        copied_store.progress("step"),
        copied_store.read("a").count(),
    ) == (38, 36, 2)


def test_superseded_and_uncommitted_folders_are_listed_but_not_deleted(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    superseded = store.stage("a", spark.range(1))
    uncommitted = store.stage("b", spark.range(1))
    store.commit(replace=[superseded])
    store.overwrite("a", spark.range(2))
    assert store.unused_folders() == [superseded.folder.path, uncommitted.folder.path]
    assert superseded.folder.exists()


def test_split_paths_expands_only_folders_with_matching_keys(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a store")
    old, recent = (
        store.stage("a", spark.range(start, start + 30, numPartitions=3))
        for start in (0, 30)
    )
    store.commit(append=[old, recent])
    affected_paths, unaffected_paths = store.split_paths("a", spark.range(45, 46), "id")
    assert collect_sorted(store.read("a", paths=affected_paths)) == [
        (key,) for key in range(40, 50)
    ]
    assert old.path in unaffected_paths and (
        len(unaffected_paths),
        store.read("a", paths=unaffected_paths).count(),
    ) == (2, 50)


@pytest.mark.parametrize(
    "run",
    [
        range(1),
        range(7, 345),
        range(100, 1000),
        range(99_950, 100_123),
        range(13, 230_000),
    ],
)
def test_part_glob_matches_only_files_in_range(run):
    patterns = (
        build_part_glob("folder", [run]).partition("{")[2].partition("}")[0].split(",")
    )
    for part_no in [
        *range(1100),
        *range(99_900, 100_200),
        *range(0, 250_000, 999),
        run.stop,
    ]:
        assert sum(fnmatchcase(f"{part_no:05d}", pattern) for pattern in patterns) == (
            part_no in run
        )
    assert len(patterns) < 12 and find_longest_ranges([*run, run.stop + 1])[0] == run


def test_scattered_updates_also_rewrite_shortest_unaffected_file_ranges(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    store.overwrite("a", spark.range(140, numPartitions=140))
    affected_paths, unaffected_paths = store.split_paths(
        "a", spark.range(0, 140, 2), "id"
    )
    assert (len(affected_paths), len(unaffected_paths)) == (76, 1)
    assert collect_sorted(store.read("a", paths=affected_paths + unaffected_paths)) == [
        (key,) for key in range(140)
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        (file,) = scratch.keep(spark.range(3, numPartitions=1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file
        materialized_df = materialize(spark.range(3))
    assert not Path(file.removeprefix("file://")).exists()
    assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_clustered_fact_files_are_range_partitioned_by_date_and_sorted_by_store(
    spark, small_dir, tmp_path
):
    extract = Extract(spark, small_dir)
    warehouse = Warehouse(spark, tmp_path)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.store.commit(
            replace=[warehouse.stage(SALES, extract.base(SALES).dropna(), cluster=True)]
        )
    files = [
        pq.read_table(path).to_pydict()
        for path in sorted(tmp_path.rglob("part-*.parquet"))
    ]
    assert len(files) == 8
    assert all(file["storeid"] == sorted(file["storeid"]) for file in files)
    assert all(
        max(file["dateid"]) <= min(next_file["dateid"])
        for file, next_file in zip(files, files[1:])
    )


@pytest.mark.parametrize("n_days, pushed", [(5, True), (2500, False)])
def test_dimension_filter_pushes_down_small_key_sets_and_joins_large_ones(
    spark, tmp_path, n_days, pushed
):
    def make_table_df(table):
        columns = {
            name: lit(None).cast(data_type) for name, data_type in table.types.items()
        }
        return spark.range(3000).withColumns(
            columns | {table.key: col("id"), "dateid": col("id")}
        )

    warehouse = Warehouse(spark, tmp_path)
    warehouse.adopt({SALES: make_table_df(SALES), DATES: make_table_df(DATES)})
    filtered_sales = warehouse.sales_where(DATES, col("dateid") < n_days)
    assert (
        "In(dateid" in get_executed_plan(filtered_sales),
        filtered_sales.count(),
    ) == (pushed, n_days)
