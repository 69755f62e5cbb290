"""DuckDB reference queries for `queries.deliveries`."""

from tillhouse.queries.common_sql import (
    FIRST_DELIVERED_SALES,
    REVENUE_OR_ZERO,
    all_rows,
    base_over_feed,
    feed_over_base,
    for_each_table,
    last_delivered,
    last_rows,
    with_dates,
)
from tillhouse.schema import DATES, DIMENSIONS, PRODUCTS, SALES, STORES, Table

PRIMARY_KEY_CHECK = for_each_table("""
    SELECT '{name}' AS table_name, delivered, {key} AS id, sum(n)::BIGINT AS n_rows, count(*) AS n_versions
    FROM (SELECT * EXCLUDE (row_no), count(*) AS n FROM feed_{dataset} GROUP BY ALL)
    GROUP BY delivered, {key} HAVING {key} IS NULL OR n_rows > 1""")

FOREIGN_KEY_CHECK = " UNION ALL ".join(
    f"""
    SELECT row_no, '{table.key}' AS column_name, salesid, {table.key} AS missing_id, first_listed
    FROM feed_sales
    LEFT JOIN (SELECT {table.key}, min(delivered) AS first_listed FROM feed_{table.dataset} GROUP BY ALL)
        USING ({table.key})
    ANTI JOIN base_{table.dataset} USING ({table.key})
    WHERE {table.key} IS NOT NULL AND coalesce(first_listed > delivered, true)"""
    for table in DIMENSIONS
)

EXISTING_KEYS = "SELECT DISTINCT salesid FROM base_sales"

NEW_ROWS = "SELECT * FROM feed_sales ANTI JOIN base_sales USING (salesid)"


def _join_outcomes(label: str, *tables: Table) -> str:
    has_null_key = " OR ".join(f"{table.key} IS NULL" for table in tables)
    all_keys_exist = " AND ".join(
        f"{table.key} IN (SELECT {table.key} FROM {all_rows(table)})"
        for table in tables
    )
    return f"""
    SELECT '{label}' AS needs, outcome, count(salesid) AS n_sales, {REVENUE_OR_ZERO} AS total_revenue
    FROM (SELECT unnest(['null_reference', 'orphan', 'counted']) AS outcome)
    LEFT JOIN (
        SELECT *, CASE WHEN {has_null_key} THEN 'null_reference' WHEN {all_keys_exist} THEN 'counted' ELSE 'orphan' END AS outcome
        FROM sales) USING (outcome)
    GROUP BY outcome"""


KPI_RECONCILIATION = f"""
WITH sales AS {feed_over_base(SALES)}
{_join_outcomes("store", STORES)} UNION ALL {_join_outcomes("date", DATES)}
UNION ALL {_join_outcomes("product", PRODUCTS)} UNION ALL {_join_outcomes("date_product", DATES, PRODUCTS)}"""

_CHANGED_COLUMNS = ", ".join(
    f"if(old.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)"
    for name in SALES.values
)
IGNORED_CORRECTIONS = f"""
SELECT salesid, new.delivered, concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns,
       old.revenue AS stored_revenue, new.revenue AS latest_revenue,
       (coalesce(new.revenue, 0) - coalesce(old.revenue, 0))::DECIMAL(20,2) AS revenue_gap
FROM {last_rows(all_rows(SALES), "salesid", "delivered NULLS FIRST, row_no DESC")} old
JOIN {last_delivered(SALES)} new USING (salesid)
WHERE changed_columns <> ''"""

LATE_SALES_RESTATEMENT = f"""
SELECT delivered, month_start, count(*) AS n_sales, count(*) FILTER (lag > 28) AS n_late,
       {REVENUE_OR_ZERO} AS added_revenue, coalesce(sum(revenue) FILTER (lag > 28), 0)::DECIMAL(20,2) AS late_revenue,
       max(lag)::INT AS max_lag_days
FROM (
    SELECT s.delivered, revenue, date_trunc('month', date)::DATE AS month_start, s.delivered - date AS lag
    FROM {FIRST_DELIVERED_SALES} s JOIN {with_dates(base_over_feed(DATES))} USING (dateid)
    WHERE date IS NOT NULL AND salesid NOT IN (SELECT salesid FROM base_sales))
GROUP BY ALL"""

DELIVERY_DRIFT = " UNION ALL ".join(f"""
    SELECT delivered, '{name}' AS column_name, n_rows, null_share,
           (SELECT avg(({name} IS NULL)::INT) FROM base_sales) AS base_null_share,
           (SELECT max(gap) FROM (
                SELECT abs(sum(own) OVER (ORDER BY v) / nullif(sum(own) OVER (), 0)
                           - sum(base) OVER (ORDER BY v) / nullif(sum(base) OVER (), 0)) AS gap
                FROM (SELECT {name} AS v, count(*) AS own, 0 AS base FROM feed_sales f
                      WHERE f.delivered = d.delivered GROUP BY v
                      UNION ALL SELECT {name}, 0, count(*) FROM base_sales GROUP BY {name})
                WHERE v IS NOT NULL)) AS distance
    FROM (SELECT delivered, count(*) AS n_rows, avg(({name} IS NULL)::INT) AS null_share FROM feed_sales GROUP BY ALL) d
    """ for name in ("qtysold", "revenue"))

DIMENSION_CHANGES = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, delivered, '{name}' AS column_name,
           count(*) AS n_changed, count(*) - count({name}) AS n_emptied
    FROM (
        FROM {last_rows(f"{all_rows(table)} WHERE {table.key} IS NOT NULL", f"{table.key}, delivered")}
        WINDOW states AS (PARTITION BY {table.key} ORDER BY delivered NULLS FIRST)
        QUALIFY row_number() OVER states > 1 AND {name} IS DISTINCT FROM lag({name}) OVER states)
    GROUP BY delivered"""
    for table in DIMENSIONS
    for name in table.raw_types
    if name != table.key
)
