"""Test that sketch-based estimates are within their error bounds of the exact results."""

import pytest

from tests.support import assert_matches_sql, connect_duckdb
from tillhouse.queries import exploration, profiling, reports


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_duckdb(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_distinct_values_per_column(spark, data_dir):
    for dataset, col_name, n_non_null, n_distinct in profiling.approx_profile_distinct(
        spark, data_dir
    ).collect():
        ((exact_non_null, exact_distinct),) = query_duckdb(
            data_dir,
            f"SELECT count({col_name}), count(DISTINCT {col_name}) FROM {dataset}",
        )
        assert n_distinct <= n_non_null == exact_non_null
        assert n_distinct == pytest.approx(exact_distinct, rel=0.03)


def test_distinct_products_per_region(spark, data_dir):
    expected_rows = query_duckdb(
        data_dir,
        """SELECT ['month', 'year', '', 'region'][grouping(year, month) + 1], region, year, month,
                  count(*), count(DISTINCT productid)
           FROM base_sales JOIN base_stores USING (storeid) JOIN base_calendar USING (dateid)
           WHERE productid IS NOT NULL GROUP BY region, ROLLUP (year, month)""",
    )
    actual = {
        row[:4]: row[4:]
        for row in reports.approx_distinct_products(spark, data_dir).collect()
    }
    assert actual == {
        row[:4]: (row[4], pytest.approx(row[5], rel=0.03)) for row in expected_rows
    }


def test_revenue_quantiles_per_store(spark, data_dir):
    from_clause = "FROM base_sales WHERE storeid IS NOT NULL AND revenue IS NOT NULL"
    revenues = dict(
        query_duckdb(
            data_dir, f"SELECT storeid, list(revenue) {from_clause} GROUP BY storeid"
        )
    )
    estimates = exploration.approx_revenue_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(revenues)
    for storeid, pct, n, estimate in estimates:
        values = revenues[storeid]
        assert n == len(values) and estimate in values
        assert sum(value < estimate for value in values) <= (pct / 100 + 0.002) * n + 1
        assert sum(value <= estimate for value in values) >= (pct / 100 - 0.002) * n - 1


def test_finds_all_heavy_hitters_with_exact_counts(spark, data_dir):
    heavy_hitters_sql = """
        SELECT column_name, id, (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS n_filled, count(*) AS n_sales
        FROM (UNPIVOT base_sales ON productid, storeid, dateid INTO NAME column_name VALUE id)
        GROUP BY column_name, id QUALIFY n_sales > 0.002 * n_filled"""
    assert_matches_sql(
        profiling.approx_busiest_keys(spark, data_dir), heavy_hitters_sql, data_dir
    )


def test_density_curves_per_category(spark, data_dir):
    expected_rows = query_duckdb(
        data_dir,
        """WITH amounts AS (
               SELECT category, revenue::DOUBLE AS v FROM base_sales JOIN base_products USING (productid)
               WHERE revenue IS NOT NULL),
           grid AS (
               SELECT category, unnest(range(200)) AS i, min(v) AS lo, (max(v) - min(v)) / 199 AS step,
                      stddev_samp(v) * count(*) ** (-0.2) AS h
               FROM amounts GROUP BY category HAVING min(v) < max(v))
           SELECT grid.category, i + 1, avg(exp(-0.5 * ((lo + i * step - v) / h) ** 2) / h) / sqrt(2 * pi()) AS density,
                  max(density) OVER (PARTITION BY grid.category)
           FROM grid JOIN amounts ON grid.category IS NOT DISTINCT FROM amounts.category GROUP BY grid.category, i""",
    )
    actual = {
        row[:2]: row.density
        for row in exploration.approx_revenue_kde(spark, data_dir).collect()
    }
    assert actual == {
        row[:2]: pytest.approx(row[2], abs=0.005 * row[3]) for row in expected_rows
    }
