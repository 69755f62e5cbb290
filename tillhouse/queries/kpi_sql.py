"""DuckDB reference queries for `queries.kpi`."""

from tillhouse.queries.common_sql import DIMDATE, SALE, TOTALS, feed_over_base
from tillhouse.schema import SALES

# DuckDB divides decimals in floating point, so the margin is rounded using integer arithmetic on cents instead.
_MARGIN = """(
    sign(saleprice - costprice) * sign(saleprice)
    * ((abs(saleprice - costprice) * 20000 + abs(saleprice) * 100)::BIGINT // nullif(abs(saleprice) * 200, 0)::BIGINT)
    * 0.01)::DECIMAL(14,2)"""

V_SALES_BY_REGION = f"SELECT region, {TOTALS} FROM base_sales JOIN base_stores USING (storeid) GROUP BY ALL"

V_MONTHLY_SALES = f"""
SELECT year, month, min(weeknumber) AS first_week_of_month, max(weeknumber) AS last_week_of_month, {TOTALS}
FROM base_sales JOIN {DIMDATE} USING (dateid) GROUP BY ALL"""

V_WEEKLY_SALES = f"SELECT year, weeknumber, {TOTALS} FROM base_sales JOIN {DIMDATE} USING (dateid) GROUP BY ALL"

V_WEEKEND_SALES_COMPARISON = f"""
SELECT isweekend, month, {TOTALS} FROM base_sales JOIN {DIMDATE} USING (dateid) GROUP BY ALL"""

V_PRODUCT_PERFORMANCE = f"""
SELECT productid, productname, category, subcategory, {TOTALS}, any_value({_MARGIN}) AS avg_profit_margin
FROM base_sales JOIN base_products USING (productid) GROUP BY ALL"""

V_MONTHLY_SALES_BY_CATEGORY = f"""
SELECT year, month, category, subcategory, {TOTALS}
FROM base_sales JOIN base_calendar USING (dateid) JOIN base_products USING (productid) GROUP BY ALL"""

V_TOP_REGION = f"""
SELECT region, total_revenue FROM ({V_SALES_BY_REGION})
ORDER BY total_revenue DESC NULLS FIRST, region NULLS LAST LIMIT 1"""

V_PROFIT_MARGIN_BY_PRODUCT = (
    f"SELECT productid, productname, {_MARGIN} AS profit_margin FROM base_products"
)

_VIEWS = {
    "v_sales_by_region": V_SALES_BY_REGION,
    "v_monthly_sales": V_MONTHLY_SALES,
    "v_weekly_sales": V_WEEKLY_SALES,
    "v_weekend_sales_comparison": V_WEEKEND_SALES_COMPARISON,
    "v_product_performance": V_PRODUCT_PERFORMANCE,
    "v_monthly_sales_by_category": V_MONTHLY_SALES_BY_CATEGORY,
    "v_top_region": V_TOP_REGION,
    "v_profit_margin_by_product": "SELECT NULL::DECIMAL(20,2) AS total_revenue FROM base_products",
}
KPI_VIEWS_PUBLISH = " UNION ALL ".join(
    f"""SELECT '{name}' AS view_name, count(*) AS n_rows, sum(total_revenue)::DECIMAL(20,2) AS total_revenue
        FROM ({query})"""
    for name, query in _VIEWS.items()
)

KPI_REFRESH_AFTER_UPSERT = f"""
SELECT dateid, storeid, count(*) AS n_sales, {TOTALS} FROM {feed_over_base(SALES)} GROUP BY ALL"""

STAR_JOIN = f"""
SELECT {SALE}, p.* EXCLUDE (productid), d.* EXCLUDE (dateid, date_text)
FROM base_sales JOIN base_products p USING (productid) JOIN {DIMDATE} d USING (dateid)"""

STAR_EXPORT = """
SELECT salesid, year, quarter, month, weekday, storename, region, productname, category, subcategory, qtysold, revenue
FROM base_sales JOIN base_products USING (productid) JOIN base_stores USING (storeid) JOIN base_calendar USING (dateid)
"""

DASHBOARD_CUBE = f"""
SELECT coalesce(nullif(concat_ws(',',
           if(grouping(year) = 0, 'year', NULL), if(grouping(month) = 0, 'month', NULL),
           if(grouping(region) = 0, 'region', NULL), if(grouping(category) = 0, 'category', NULL)
       ), ''), 'all') AS grain,
       year, month, region, category, count(*) AS n_sales, {TOTALS}
FROM base_sales
LEFT JOIN base_products USING (productid) LEFT JOIN base_stores USING (storeid) LEFT JOIN base_calendar USING (dateid)
GROUP BY ROLLUP (year, month), CUBE (region, category) HAVING count(*) > 0"""
