"""DuckDB reference SQL for the exact results of `queries.reports`."""

from tillhouse.queries.common_sql import (
    DATED_SALES,
    DIMDATE,
    REVENUE,
    REVENUE_OR_ZERO,
    TOTALS,
    all_rows,
    base_over_feed,
    last_delivered,
    last_rows,
    with_dates,
)
from tillhouse.schema import DATES, PRODUCTS, SALES, STORES

_STORE_DAILY_REVENUE = f"""(
    SELECT storeid, sale_day, {REVENUE_OR_ZERO} AS day_revenue
    FROM {DATED_SALES} WHERE storeid IS NOT NULL GROUP BY ALL)"""
_PRICE_VERSIONS = last_rows(
    f"{all_rows(PRODUCTS)} WHERE productid IS NOT NULL", "productid, delivered"
)


def _growth_rate_sql(lag_months: int) -> str:
    return f"""(
        SELECT (m.total_revenue - e.total_revenue) / e.total_revenue FROM months e
        WHERE e.category IS NOT DISTINCT FROM m.category AND e.total_revenue > 0
          AND e.month_start = m.month_start - INTERVAL {lag_months} MONTH)"""


MONTHLY_GROWTH_BY_CATEGORY = f"""
WITH months AS (
    SELECT category, date_trunc('month', sale_day)::DATE AS month_start, {REVENUE_OR_ZERO} AS total_revenue
    FROM {DATED_SALES} JOIN base_products USING (productid) GROUP BY ALL)
SELECT *, {_growth_rate_sql(1)} AS month_growth, {_growth_rate_sql(12)} AS year_growth,
       (sum(total_revenue) OVER so_far)::DECIMAL(20,2) AS year_to_date
FROM months m WINDOW so_far AS (PARTITION BY category, year(month_start) ORDER BY month_start)"""

WEEKEND_UPLIFT_BY_STORE = f"""
SELECT storeid, count(*) FILTER (weekend) AS weekend_days, count(*) FILTER (NOT weekend) AS other_days,
       avg(day_revenue) FILTER (weekend) AS weekend_average, avg(day_revenue) FILTER (NOT weekend) AS other_average,
       if(other_average > 0, weekend_average / other_average, NULL) AS uplift
FROM (SELECT *, isodow(sale_day) >= 6 AS weekend FROM {_STORE_DAILY_REVENUE}) GROUP BY storeid"""

STORE_ROLLING_REVENUE = f"""
SELECT *,
       (sum(day_revenue) OVER (days RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(20,2) AS revenue_7d,
       (sum(day_revenue) OVER (days RANGE INTERVAL 27 DAY PRECEDING))::DECIMAL(20,2) AS revenue_28d
FROM {_STORE_DAILY_REVENUE} WINDOW days AS (PARTITION BY storeid ORDER BY sale_day)"""

STORE_TRADING_GAPS = f"""
WITH known AS (
    SELECT DISTINCT date FROM {DIMDATE} WHERE date <= (SELECT max(sale_day) FROM {_STORE_DAILY_REVENUE})),
lives AS (
    SELECT storeid, count(*) AS n_sales, min(sale_day) AS opened, max(sale_day) AS closed
    FROM {DATED_SALES} WHERE storeid IS NOT NULL GROUP BY ALL),
days AS (
    SELECT l.*, date, sale_day IS NULL AS silent,
           count(sale_day) OVER (PARTITION BY l.storeid ORDER BY date) AS run_no,
           sum(if(date <= closed, 1, 0)) OVER (PARTITION BY l.storeid) AS span
    FROM lives l JOIN known ON date >= opened LEFT JOIN {_STORE_DAILY_REVENUE} s ON s.storeid = l.storeid AND sale_day = date)
SELECT storeid, min(date) AS first_day, max(date) AS last_day, count(*)::INT AS n_days,
       count(*) * n_sales / span AS missed_sales, min(date) > closed AS ongoing
FROM days WHERE silent GROUP BY storeid, run_no, n_sales, span, closed HAVING count(*) * n_sales >= 15 * span"""

LIKE_FOR_LIKE_GROWTH = f"""
WITH totals AS (
    SELECT storeid, region, date_trunc('month', sale_day)::DATE AS month_start, {REVENUE_OR_ZERO} AS amount,
           min(sale_day) AS first_sale, max(sale_day) AS last_sale
    FROM {DATED_SALES} JOIN base_stores USING (storeid) GROUP BY ALL),
closures AS (FROM ({STORE_TRADING_GAPS}) WHERE n_days >= 7),
months AS (
    SELECT *, min(first_sale) OVER store <= month_start AND max(last_sale) OVER store >= last_day(month_start)
              AND NOT EXISTS (
                  FROM closures c
                  WHERE c.storeid = t.storeid AND first_day <= last_day(month_start) AND c.last_day >= month_start
              ) AS whole
    FROM totals t WINDOW store AS (PARTITION BY storeid))
SELECT m.region, m.month_start, count(*) AS n_stores, count(e.storeid) AS n_comparable,
       sum(m.amount)::DECIMAL(20,2) AS total_revenue,
       sum(if(e.storeid IS NULL, 0, m.amount))::DECIMAL(20,2) AS comparable_revenue,
       coalesce(sum(e.amount), 0)::DECIMAL(20,2) AS year_before_revenue,
       if(year_before_revenue > 0, comparable_revenue / year_before_revenue - 1, NULL) AS growth
FROM months m LEFT JOIN months e
    ON e.storeid = m.storeid AND e.month_start = m.month_start - INTERVAL 1 YEAR AND e.whole AND m.whole
GROUP BY m.region, m.month_start"""

REVENUE_BRIDGE_BY_CATEGORY = f"""
WITH years AS (
    SELECT productid, year(sale_day)::INT AS year, sum(revenue) AS everything,
           sum(if(qtysold > 0, revenue, NULL)) AS r, sum(if(qtysold > 0, qtysold, NULL)) AS q,
           sum(if(qtysold > 0, 0, revenue)) AS other
    FROM {DATED_SALES} WHERE revenue IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT productid, category, year::INT AS year
    FROM base_products, (SELECT unnest(range(min(year) + 1, max(year) + 1)) AS year FROM years)
    WHERE productid IN (SELECT productid FROM years))
SELECT category, g.year, coalesce(sum(old.everything), 0)::DECIMAL(20,2) AS revenue_before,
       coalesce(sum(if(new.r IS NULL, old.r, 0)), 0)::DECIMAL(20,2) AS lost,
       coalesce(sum(if(old.r IS NULL, new.r, 0)), 0)::DECIMAL(20,2) AS gained,
       coalesce(sum((new.q - old.q) * (old.r / old.q)), 0) AS volume_effect,
       coalesce(sum(new.r - old.r - (new.q - old.q) * (old.r / old.q)), 0) AS price_effect,
       sum(coalesce(new.other, 0) - coalesce(old.other, 0))::DECIMAL(20,2) AS other_change,
       coalesce(sum(new.everything), 0)::DECIMAL(20,2) AS total_revenue
FROM grid g
LEFT JOIN years new ON new.productid = g.productid AND new.year = g.year
LEFT JOIN years old ON old.productid = g.productid AND old.year = g.year - 1
GROUP BY category, g.year"""

TOP_PRODUCTS_BY_REGION_MONTH = f"""
SELECT region, year, month,
       (row_number() OVER (PARTITION BY region, year, month ORDER BY total_revenue DESC, productid))::INT AS place,
       productid, total_revenue
FROM (
    SELECT region, year, month, productid, {REVENUE_OR_ZERO} AS total_revenue
    FROM base_sales JOIN base_stores USING (storeid) JOIN base_calendar USING (dateid)
    WHERE productid IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""

PRODUCT_ABC_CLASSES = f"""
SELECT *, row_number() OVER ranking AS place, (sum(total_revenue) OVER ranking)::DECIMAL(20,2) AS running_revenue,
       CASE WHEN running_revenue - total_revenue < 0.80 * sum(total_revenue) OVER () THEN 'A'
            WHEN running_revenue - total_revenue < 0.95 * sum(total_revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT productid, {REVENUE} AS total_revenue FROM base_sales WHERE productid IS NOT NULL
    GROUP BY ALL HAVING total_revenue > 0)
WINDOW ranking AS (ORDER BY total_revenue DESC, productid)"""

REALIZED_MARGIN_BY_CATEGORY = f"""
SELECT category, subcategory, {REVENUE} AS total_revenue,
       sum(qtysold * saleprice::DECIMAL(21,2))::DECIMAL(31,2) AS list_revenue,
       sum(qtysold * costprice::DECIMAL(21,2))::DECIMAL(31,2) AS total_cost,
       (total_revenue - total_cost) / nullif(total_revenue, 0) AS realized_margin,
       (list_revenue - total_cost) / nullif(list_revenue, 0) AS list_margin
FROM base_sales JOIN base_products USING (productid)
WHERE qtysold IS NOT NULL AND revenue IS NOT NULL AND saleprice IS NOT NULL AND costprice IS NOT NULL
GROUP BY category, subcategory"""

DORMANT_PRODUCTS = f"""
WITH sold AS (SELECT productid, max(sale_day) AS last_sold FROM {DATED_SALES} WHERE qtysold > 0 GROUP BY ALL)
FROM (
    SELECT productid, productname, category, last_sold,
           ((SELECT max(last_sold) FROM sold) - last_sold)::INT AS idle_days
    FROM base_products LEFT JOIN sold USING (productid))
WHERE last_sold IS NULL OR idle_days >= 90"""

PRODUCT_PRICE_HISTORY = f"""
SELECT productid, (row_number() OVER periods)::INT AS version_no, costprice, saleprice,
       delivered AS valid_from, lead(delivered) OVER periods AS valid_to
FROM (
    FROM {_PRICE_VERSIONS} WINDOW states AS (PARTITION BY productid ORDER BY delivered NULLS FIRST)
    QUALIFY row_number() OVER states = 1
         OR costprice IS DISTINCT FROM lag(costprice) OVER states
         OR saleprice IS DISTINCT FROM lag(saleprice) OVER states)
WINDOW periods AS (PARTITION BY productid ORDER BY delivered NULLS FIRST)"""

PROFIT_AT_COST_OF_DAY = f"""
SELECT productid, count(*) AS n_sales, count(profit) AS n_costed, sum(profit)::DECIMAL(31,2) AS gross_profit
FROM (
    SELECT s.productid, revenue - qtysold * costprice::DECIMAL(21,2) AS profit
    FROM {last_delivered(SALES)} s
    JOIN {with_dates(base_over_feed(DATES))} d USING (dateid)
    LEFT JOIN {_PRICE_VERSIONS} p ON p.productid = s.productid AND coalesce(p.delivered, DATE '-infinity') <= d.date
    WHERE d.date IS NOT NULL AND s.productid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY salesid ORDER BY p.delivered DESC NULLS LAST) = 1)
GROUP BY ALL"""

REVENUE_BY_REGION_OF_DAY = f"""
WITH states AS (
    SELECT storeid, region, coalesce(delivered, DATE '-infinity') AS since
    FROM {last_rows(all_rows(STORES), "storeid, delivered")})
SELECT region, first_region, count(*) AS n_sales, {TOTALS}
FROM (
    SELECT salesid, qtysold, revenue, arg_max_null(region, since) AS region, arg_min_null(region, since) AS first_region
    FROM {last_delivered(SALES)} JOIN {with_dates(base_over_feed(DATES))} USING (dateid) JOIN states USING (storeid)
    WHERE since <= date GROUP BY ALL)
GROUP BY ALL"""
