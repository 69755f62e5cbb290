"""Tests that high-cardinality operations scale their partition count with input size without changing results."""

import re

import pytest

from tests.support import get_executed_plan, collect_sorted
from tillhouse.analytics.exploration import find_duplicate_sales
from tillhouse.analytics.products import top_products_by_region_month
from tillhouse.operators import partitions
from tillhouse.plans.totals import IncrementalTotals, finalize_totals
from tillhouse.sources.store import TableStore

ROWS_PER_TASK = 20


@pytest.fixture(params=[2, 3])
def n_tasks(request, spark):
    return request.param * spark.sparkContext.defaultParallelism + 1


def make_sales_df(spark, n_rows):
    keys = (
        "id AS salesid",
        "id % 2 AS dateid",
        "nullif(id % 13, 0) AS productid",
        "id % 3 AS storeid",
    )
    return spark.range(n_rows).selectExpr(
        *keys, "1 AS qtysold", "cast(nullif(id % 4, 0) AS decimal(10,2)) AS revenue"
    )


def get_repartition_counts(key, plan):
    return {
        int(count)
        for count in re.findall(
            rf"hashpartitioning\([^)]*{key}#[^)]*, (\d+)\), REPARTITION", plan
        )
    }


def test_top_products_by_region_month_repartitions_by_input_size(
    spark, monkeypatch, n_tasks
):
    sales_df = make_sales_df(spark, n_tasks * ROWS_PER_TASK)
    stores_df = spark.range(3).selectExpr(
        "id AS storeid", "if(id = 0, NULL, 'North') AS region"
    )
    calendar_df = spark.range(2).selectExpr(
        "id AS dateid", "2024 AS year", "int(id) + 1 AS month"
    )
    expected = collect_sorted(
        top_products_by_region_month(sales_df, stores_df, calendar_df)
    )
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)
    top_products_df = top_products_by_region_month(sales_df, stores_df, calendar_df)
    assert get_repartition_counts("productid", get_executed_plan(top_products_df)) == {
        n_tasks
    }
    assert collect_sorted(top_products_df) == expected != []


def test_incremental_totals_repartition_by_size_of_batch_and_replaced_rows(
    spark, tmp_path, monkeypatch, n_tasks
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)
    store = TableStore(spark, tmp_path)
    n_sales = n_tasks * ROWS_PER_TASK
    partition_counts = []
    base_df = make_sales_df(spark, n_sales)
    stage_parts = store.stage_parts

    def spy_stage_parts(table, rows, n_parts):
        partition_counts.extend(
            get_repartition_counts("salesid", get_executed_plan(rows))
        )
        return stage_parts(table, rows, n_parts)

    monkeypatch.setattr(store, "stage_parts", spy_stage_parts)
    totals = IncrementalTotals(store, "totals", base_df, ["storeid"], ["row_no"])
    for row_no in (7, 8):
        totals.apply(
            base_df.drop("storeid").selectExpr(
                "*", f"{row_no}L AS storeid", f"{row_no} AS row_no"
            )
        )
    assert partition_counts == [2 * n_tasks, 3 * n_tasks]
    assert collect_sorted(finalize_totals(totals.sums(), ["storeid"])) == [
        (8, n_sales, n_sales // 4 * 6, n_sales)
    ]


def test_find_duplicate_sales_repartitions_by_input_size_before_aggregating(
    spark, monkeypatch, n_tasks
):
    sales_df = make_sales_df(spark, n_tasks * ROWS_PER_TASK)
    sales_df = sales_df.union(sales_df)
    expected = collect_sorted(find_duplicate_sales(sales_df))
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)
    duplicates_df = find_duplicate_sales(sales_df)
    plan = get_executed_plan(duplicates_df)
    assert (
        get_repartition_counts("productid", plan) == {2 * n_tasks}
        and "Aggregate" not in plan.partition("Exchange")[2]
    )
    assert collect_sorted(duplicates_df) == expected != []
