"""DuckDB reference SQL for the final results of `queries.streams`."""

from tillhouse.queries.common_sql import (
    DATED_SALES,
    FIRST_DELIVERED_SALES,
    PRODUCT,
    REVENUE_OR_ZERO,
    SALE,
    TOTALS,
    all_rows,
    base_over_feed,
    feed_over_base,
    over_limit,
)
from tillhouse.queries.partner_files_sql import CONFORMED_SALES
from tillhouse.schema import PRODUCTS, SALES, STORES

STREAM_CSV_INGEST = f"""
SELECT folder, count(*) FILTER (status = 'ok') AS n_stored, count(*) FILTER (status <> 'ok') AS n_quarantined,
       (sum(revenue) FILTER (status = 'ok'))::DECIMAL(20,2) AS total_revenue,
       (sum(qtysold) FILTER (status = 'ok'))::BIGINT AS total_quantity
FROM {CONFORMED_SALES} GROUP BY folder"""

STREAM_NEW_SALES = f"SELECT {SALE}, delivered FROM {FIRST_DELIVERED_SALES} ANTI JOIN base_sales USING (salesid)"

STREAM_UPSERT_PRODUCTS = f"""
SELECT {PRODUCT}, row_no AS source_row_no FROM {all_rows(PRODUCTS)}
WHERE row_no IS NULL OR productid IS NOT NULL AND NOT {over_limit(PRODUCTS)}
QUALIFY row_number() OVER (PARTITION BY productid ORDER BY row_no DESC NULLS LAST) = 1"""

STREAM_SALES_AWAITING_PRODUCTS = """
SELECT row_no, salesid, productid, outcome, if(outcome = 'at_once', delivered, first_listed) AS released
FROM (
    SELECT *, CASE
        WHEN productid IS NULL OR productid IN (SELECT productid FROM base_products) THEN 'at_once'
        WHEN first_listed <= delivered THEN 'at_once' WHEN first_listed > delivered THEN 'held'
        ELSE 'waiting' END AS outcome
    FROM feed_sales
    LEFT JOIN (SELECT productid, min(delivered) AS first_listed FROM feed_products GROUP BY ALL) USING (productid))"""

STREAM_SALES_BY_REGION = f"""
SELECT region, count(*) AS n_sales, {TOTALS}
FROM {feed_over_base(SALES)} JOIN {base_over_feed(STORES)} USING (storeid) GROUP BY ALL"""

STREAM_WEEKLY_SALES = f"""
SELECT date_trunc('week', sale_day)::DATE AS week_start, region, count(*) AS n_sales, {TOTALS}
FROM {DATED_SALES} JOIN base_stores USING (storeid) GROUP BY ALL"""

STREAM_TOP_PRODUCTS = f"""
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, productid))::INT AS place,
       productid, total_revenue
FROM (
    SELECT category, productid, {REVENUE_OR_ZERO} AS total_revenue
    FROM base_sales JOIN base_products USING (productid) GROUP BY ALL)
QUALIFY place <= 10"""
