"""DuckDB reference queries for the jobs in `queries.exploration` that have exact results."""

from tillhouse.queries.common_sql import REVENUE_OR_ZERO, SALE

SALES_WITH_CITY = (
    f"SELECT {SALE}, city FROM base_sales LEFT JOIN base_stores USING (storeid)"
)

SALES_WITH_DATES = f"SELECT {SALE}, c.* EXCLUDE (dateid) FROM base_sales JOIN base_calendar c USING (dateid)"

REVENUE_BY_CITY = f"""
SELECT city, {REVENUE_OR_ZERO} AS total_revenue
FROM base_sales JOIN base_stores USING (storeid) WHERE city IS NOT NULL GROUP BY ALL"""

REVENUE_BY_MONTH = f"""
SELECT month, {REVENUE_OR_ZERO} AS total_revenue
FROM base_sales JOIN base_calendar USING (dateid) WHERE month IS NOT NULL GROUP BY ALL"""

TOP_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY total_revenue DESC, productid))::INT AS place, *
FROM (SELECT productid, {REVENUE_OR_ZERO} AS total_revenue FROM base_sales WHERE productid IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""

REVENUE_HISTOGRAM = """
WITH amounts AS (SELECT (revenue * 100)::BIGINT AS c, count(*) AS n FROM base_sales WHERE c IS NOT NULL GROUP BY ALL),
bins AS (
    SELECT unnest(range(1, 31)) AS bin,
           min(c) - if(count(*) = 1, 50, 0) AS lo, max(c) + if(count(*) = 1, 50, 0) AS hi
    FROM amounts HAVING count(*) > 0),
edges AS (SELECT bin, 30 * lo + (bin - 1) * (hi - lo) AS a, 30 * lo + bin * (hi - lo) AS b FROM bins)
SELECT bin::INT AS bin, a / 3000 AS lower_edge, b / 3000 AS upper_edge, coalesce(sum(n), 0)::BIGINT AS n_sales
FROM edges LEFT JOIN amounts ON 30 * c >= a AND (30 * c < b OR bin = 30) GROUP BY ALL"""

REVENUE_KDE = """
WITH amounts AS (SELECT revenue::DOUBLE AS v FROM base_sales WHERE revenue IS NOT NULL),
grid AS (
    SELECT unnest(range(200)) AS i, min(v) AS lo, max(v) - min(v) AS span, stddev_samp(v) * count(*) ** (-0.2) AS h
    FROM amounts HAVING min(v) < max(v)),
curve AS (
    SELECT i, lo + i * span / 199 AS x,
           sum(n * exp(-0.5 * ((lo + i * span / 199 - v) / h) ** 2)) / (h * sqrt(2 * pi())) * span / 30 AS height
    FROM grid JOIN (SELECT v, count(*) AS n FROM amounts GROUP BY v) ON v >= lo GROUP BY i, lo, span, h)
SELECT (i + 1)::INT AS point_no, x, if(height < 1e-9, 0, height) AS height FROM curve"""


def _with_fences(window_spec: str) -> str:
    return f"""(
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (
        SELECT *, box[1] AS q1, box[2] AS median, box[3] AS q3
        FROM (
            SELECT *, quantile_cont(qtysold::DOUBLE, [0.25, 0.5, 0.75]) OVER ({window_spec}) AS box
            FROM base_sales WHERE qtysold IS NOT NULL)))"""


_OUTLIER_CONDITION = "qtysold NOT BETWEEN lower_fence AND upper_fence"

QUANTITY_BOXPLOT = f"""
SELECT count(*) AS n, min(q1) AS q1, min(median) AS median, min(q3) AS q3,
       min(least(qtysold, q1)) FILTER (qtysold >= lower_fence) AS whisker_low,
       max(greatest(qtysold, q3)) FILTER (qtysold <= upper_fence) AS whisker_high,
       count(*) FILTER ({_OUTLIER_CONDITION}) AS n_outliers
FROM {_with_fences("")}"""

QUANTITY_OUTLIERS = f"SELECT {SALE}, if(qtysold < q1, 'low', 'high') AS side FROM {_with_fences('')} WHERE {_OUTLIER_CONDITION}"

QUANTITY_OUTLIERS_BY_PRODUCT = f"""
SELECT salesid, productid, qtysold, lower_fence, upper_fence
FROM {_with_fences("PARTITION BY productid")} WHERE productid IS NOT NULL AND {_OUTLIER_CONDITION}"""

EXPLORATION_REPORT = f"""
SELECT 'city' AS section, city AS label, total_revenue AS value FROM ({REVENUE_BY_CITY})
UNION ALL SELECT 'month', month::VARCHAR, total_revenue FROM ({REVENUE_BY_MONTH})
UNION ALL SELECT 'top_product', productid::VARCHAR, total_revenue FROM ({TOP_PRODUCTS})
UNION ALL SELECT 'histogram', bin::VARCHAR, n_sales::DECIMAL(20,2) FROM ({REVENUE_HISTOGRAM})
UNION ALL SELECT 'quantity', unnest(['q1', 'median', 'q3']), unnest([q1, median, q3])::DECIMAL(20,2)
          FROM ({QUANTITY_BOXPLOT}) WHERE n > 0"""

REPEATED_SALES = """
SELECT min(salesid) AS first_salesid, dateid, productid, storeid, qtysold, revenue, count(*) AS n_copies,
       (revenue * (count(*) - 1))::DECIMAL(20,2) AS surplus_revenue
FROM base_sales GROUP BY dateid, productid, storeid, qtysold, revenue HAVING count(*) > 1"""
