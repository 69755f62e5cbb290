"""DuckDB reference queries for `queries.cleaning`."""

from tillhouse.queries.common_sql import (
    DIMDATE,
    REVENUE_OR_ZERO,
    TOTALS,
    all_rows,
    strip_whitespace,
    with_standard_city,
)
from tillhouse.schema import STORES

STANDARDIZE_CITIES = """
SELECT s.row_no, storeid, storename, region, standardcity AS city
FROM feed_stores s LEFT JOIN cities_lookup ON s.city IS NOT DISTINCT FROM rawcity"""

UNMAPPED_STORES = f"""
SELECT storeid, storename, region, city AS raw_city, count(salesid) AS n_sales, {REVENUE_OR_ZERO} AS total_revenue
FROM (
    SELECT DISTINCT s.* FROM base_stores s LEFT JOIN cities_lookup ON city IS NOT DISTINCT FROM rawcity
    WHERE standardcity IS NULL)
LEFT JOIN base_sales USING (storeid) GROUP BY ALL"""

CITY_CONSISTENCY = f"""
SELECT lower({strip_whitespace("city")}) AS city FROM {all_rows(STORES)}
EXCEPT SELECT lower({strip_whitespace("rawcity")}) FROM cities_lookup"""

CITY_ALIAS_RESOLVE = """
WITH RECURSIVE
links AS (
    SELECT rawcity AS name, arg_max_null(standardcity, row_no) AS target
    FROM cities_lookup WHERE rawcity IS NOT NULL GROUP BY ALL),
walk AS (
    SELECT name AS rawcity, name AS here, [name] AS seen FROM links
    UNION ALL
    SELECT rawcity, target, list_append(seen, target) FROM walk JOIN links ON name = here
    WHERE NOT list_contains(seen, target)),
ends AS (
    SELECT rawcity, here, len(seen) - 1 AS hops,
           CASE WHEN name IS NULL OR target = name THEN 'resolved' WHEN target IS NULL THEN 'dead_end'
                ELSE 'cycle' END AS outcome
    FROM walk LEFT JOIN links ON name = here QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY rawcity))
SELECT rawcity, outcome, if(outcome = 'resolved', here, NULL) AS final_city,
       if(outcome = 'resolved', hops, NULL)::INT AS hops
FROM ends"""

# DuckDB's levenshtein operates on bytes, so edit distance 1 is implemented explicitly over code points.
CITY_SPELLING_GROUPS = f"""
WITH RECURSIVE
pairs AS (SELECT lower({strip_whitespace("rawcity")}) AS a, lower({strip_whitespace("standardcity")}) AS b FROM cities_lookup),
spellings AS (
    FROM (SELECT lower({strip_whitespace("city")}) AS s FROM {all_rows(STORES)} UNION SELECT unnest([a, b]) FROM pairs)
    WHERE s <> ''),
cuts AS (
    SELECT s, i, left(s, i - 1) || substr(s, i + 1) AS rest
    FROM (SELECT s, unnest(range(1, length(s) + 1)) AS i FROM spellings)),
one_way AS (
    SELECT a, b FROM pairs WHERE a <> '' AND b <> ''
    UNION SELECT x.s, y.s FROM cuts x JOIN cuts y USING (i, rest)
    UNION SELECT s, rest FROM cuts WHERE rest IN (FROM spellings)),
links AS (FROM one_way UNION SELECT b, a FROM one_way),
reach AS (SELECT s, s AS other FROM spellings UNION SELECT s, b FROM reach JOIN links ON other = a)
SELECT s AS spelling, min(other) AS group_name, count(*) AS group_size,
       s IN (SELECT a FROM pairs WHERE a IS NOT NULL) AS in_lookup
FROM reach GROUP BY s"""

CITY_LOOKUP_PROPOSALS = f"""
WITH groups AS ({CITY_SPELLING_GROUPS}),
names AS (
    SELECT group_name, standardcity, count(*) OVER (PARTITION BY group_name) AS n_candidates
    FROM cities_lookup JOIN groups ON spelling = lower({strip_whitespace("rawcity")})
    WHERE standardcity IS NOT NULL GROUP BY group_name, standardcity
    QUALIFY row_number() OVER (PARTITION BY group_name ORDER BY count(*) DESC, standardcity) = 1)
SELECT city AS rawcity, standardcity, n_candidates, count(*) AS n_store_rows
FROM {all_rows(STORES)} JOIN groups ON spelling = lower({strip_whitespace("city")}) JOIN names USING (group_name)
WHERE NOT EXISTS (FROM cities_lookup l WHERE l.rawcity = city) GROUP BY ALL"""

REVENUE_BY_STANDARD_CITY = f"""
SELECT city, count(DISTINCT storeid) AS n_stores, count(DISTINCT raw_city) AS n_spellings, {TOTALS}
FROM base_sales JOIN {with_standard_city("base_stores")} USING (storeid) GROUP BY ALL"""

CALENDAR_ENRICH = f"SELECT * EXCLUDE (date_text) FROM {DIMDATE}"
PARSE_DATES = f"SELECT dateid, date FROM {DIMDATE}"
ISO_WEEK = f"SELECT dateid, date, weeknumber FROM {DIMDATE}"
WEEKEND_FLAG = f"SELECT dateid, date, isweekend FROM {DIMDATE}"
UNPARSED_DATES = f"SELECT * FROM base_calendar WHERE dateid IN (SELECT dateid FROM {DIMDATE} WHERE date IS NULL)"

CALENDAR_AUDIT = f"""
SELECT dateid, problem, date_text, count(salesid) AS n_sales, {REVENUE_OR_ZERO} AS total_revenue
FROM (
    SELECT dateid, date_text, unnest(if(date IS NULL, ['unparsed'], [
        if(year IS DISTINCT FROM year(date), 'year', NULL),
        if(quarter IS DISTINCT FROM quarter(date), 'quarter', NULL),
        if(month IS DISTINCT FROM month(date), 'month', NULL),
        if(day IS DISTINCT FROM day(date), 'day', NULL),
        if(weekday IS DISTINCT FROM dayname(date), 'weekday', NULL)])) AS problem
    FROM {DIMDATE})
LEFT JOIN base_sales USING (dateid) WHERE problem IS NOT NULL GROUP BY ALL"""


def _normalize_text(expr: str) -> str:
    return f"nullif(nullif(nullif(lower({strip_whitespace(expr)}), ''), 'nan'), 'null')"


REVENUE_BY_STANDARD_CATEGORY = f"""
SELECT if(meaning IS NULL, NULL, first(category ORDER BY n_alike DESC, category)) AS category,
       count(DISTINCT category) AS n_spellings, count(DISTINCT productid) AS n_products, {TOTALS}
FROM (SELECT *, {_normalize_text("category")} AS meaning, count(*) OVER (PARTITION BY category) AS n_alike FROM base_products)
LEFT JOIN base_sales USING (productid) GROUP BY meaning"""

REPEATED_PRODUCTS = f"""
SELECT {_normalize_text("productname")} AS name, min(productid) AS first_productid, count(DISTINCT productid) AS n_products,
       count(DISTINCT saleprice) AS n_prices, count(salesid) AS n_sales, {REVENUE_OR_ZERO} AS total_revenue
FROM base_products LEFT JOIN base_sales USING (productid) WHERE name IS NOT NULL GROUP BY name HAVING n_products > 1"""
