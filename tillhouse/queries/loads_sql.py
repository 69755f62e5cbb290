"""DuckDB reference queries for the final results of `queries.loads`."""

from tillhouse.queries.common_sql import (
    REVENUE,
    SALE,
    all_rows,
    feed_over_base,
    for_each_table,
    last_delivered,
    last_rows,
    over_limit,
    csv_round_trip,
    with_dates,
    with_standard_city,
)
from tillhouse.schema import DATES, PRODUCTS, SALES, STAR_TABLES, STORES

_CLEANED_FILES_CTES = f"""
products AS {csv_round_trip("base_products", "productname", "category", "subcategory")},
stores AS (
    SELECT s.* REPLACE (standardcity AS city) FROM {csv_round_trip("base_stores", "storename", "city", "region")} s
    LEFT JOIN {csv_round_trip("cities_lookup", "rawcity", "standardcity")} ON s.city IS NOT DISTINCT FROM rawcity),
dates AS {with_dates(csv_round_trip("base_calendar", "weekday"))}"""

PREPROCESS = f"""
WITH {_CLEANED_FILES_CTES}
SELECT dataset, id, name, amount, city, date, weeknumber, isweekend FROM (
    SELECT 'sales' AS dataset, salesid AS id, revenue AS amount FROM base_sales
    UNION ALL BY NAME
    SELECT 'products' AS dataset, productid AS id, productname AS name, saleprice AS amount FROM products
    UNION ALL BY NAME SELECT 'stores' AS dataset, storeid AS id, storename AS name, city FROM stores
    UNION ALL BY NAME SELECT 'calendar' AS dataset, dateid AS id, weekday AS name, * FROM dates)"""

FULL_LOAD = f"""
WITH {_CLEANED_FILES_CTES}
SELECT {SALE}, productname, saleprice, city, region, date, weeknumber, isweekend
FROM base_sales LEFT JOIN products USING (productid) LEFT JOIN stores USING (storeid) LEFT JOIN dates USING (dateid)
WHERE NOT EXISTS (
    SELECT storeid FROM stores GROUP BY storeid HAVING count(*) > 1
    UNION ALL SELECT storeid FROM stores WHERE {over_limit(STORES)}
    UNION ALL SELECT productid FROM products WHERE {over_limit(PRODUCTS)}
    UNION ALL SELECT dateid FROM dates WHERE {over_limit(DATES)}
    UNION ALL SELECT salesid FROM base_sales ANTI JOIN products USING (productid) WHERE productid IS NOT NULL
    UNION ALL SELECT salesid FROM base_sales ANTI JOIN stores USING (storeid) WHERE storeid IS NOT NULL
    UNION ALL SELECT salesid FROM base_sales ANTI JOIN dates USING (dateid) WHERE dateid IS NOT NULL)"""

_CLEANERS = {STORES: with_standard_city, DATES: with_dates}
_CLEANED_ROWS = " UNION ALL BY NAME ".join(
    f"""SELECT '{table.name}' AS table_name, {table.key} AS id, {over_limit(table)} AS too_long, *
        FROM {_CLEANERS.get(table, str)(all_rows(table))}"""
    for table in STAR_TABLES
)

# Cleaned base and feed rows of all tables, plus one row per non-null foreign key of each sale.
_LOAD_ROWS_CTES = f"""
every_row AS ({_CLEANED_ROWS}),
opening AS (SELECT table_name, id FROM every_row WHERE row_no IS NULL),
feed AS (
    SELECT *, row_no = max(row_no) OVER (PARTITION BY table_name, id, delivered) AS wins,
           table_name = 'factsales' AND dateid IS NULL AS no_date
    FROM every_row WHERE row_no IS NOT NULL),
named AS (
    FROM (SELECT salesid, row_no, delivered, unnest(['dimdate', 'dimproduct', 'dimstore']) AS table_name,
                 unnest([dateid, productid, storeid]) AS id
          FROM every_row e WHERE e.table_name = 'factsales')
    WHERE id IS NOT NULL)"""

# A violation rejects its delivery unless an accepted delivery already loaded the row (`stored`), or the
# missing dimension row is in the current delivery or an accepted one (`lists`).
INCREMENTAL_LOAD = f"""
WITH RECURSIVE {_LOAD_ROWS_CTES},
days_of AS (SELECT table_name, id, list(DISTINCT delivered) AS days FROM feed GROUP BY ALL),
candidates AS (FROM feed ANTI JOIN opening USING (table_name, id) JOIN days_of USING (table_name, id) WHERE wins),
faults AS (
    SELECT delivered, []::DATE[] AS stored, []::DATE[] AS lists FROM feed WHERE id IS NULL OR no_date
    UNION SELECT delivered, days, [] FROM candidates WHERE too_long
    UNION SELECT c.delivered, c.days, coalesce(n.days, [])
          FROM (FROM named ANTI JOIN opening USING (table_name, id) LEFT JOIN days_of USING (table_name, id)) n
          JOIN candidates c ON c.table_name = 'factsales' AND c.row_no = n.row_no),
deliveries AS (SELECT DISTINCT delivered, dense_rank() OVER (ORDER BY delivered) AS n FROM feed),
walk AS (
    SELECT 0::BIGINT AS n, []::DATE[] AS accepted
    UNION ALL
    SELECT d.n, if(EXISTS (
        FROM faults f WHERE f.delivered = d.delivered AND NOT list_has_any(stored, accepted)
            AND NOT list_has_any(lists, list_append(accepted, d.delivered))
    ), accepted, list_append(accepted, d.delivered))
    FROM walk JOIN deliveries d ON d.n = walk.n + 1)
SELECT table_name, id, delivered, saleprice, city, weeknumber, qtysold, revenue
FROM candidates WHERE delivered IN (SELECT unnest(accepted) FROM walk)
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY delivered) = 1"""

INCREMENTAL_LOAD_QUARANTINE = f"""
WITH {_LOAD_ROWS_CTES},
listed AS (
    SELECT table_name, id, min(delivered) AS since
    FROM (SELECT *, DATE '-infinity' AS delivered FROM opening
          UNION ALL SELECT table_name, id, delivered FROM feed WHERE wins AND NOT too_long)
    GROUP BY ALL),
judged AS (
    SELECT *, table_name = 'factsales' AND row_no IN (
        SELECT row_no FROM named LEFT JOIN listed USING (table_name, id)
        WHERE row_no IS NOT NULL AND coalesce(since > delivered, true)) AS orphan
    FROM feed),
stored AS (
    SELECT table_name, id, min(delivered) AS since
    FROM (SELECT *, DATE '-infinity' AS delivered FROM opening
          UNION ALL SELECT table_name, id, delivered FROM judged WHERE wins AND NOT (too_long OR no_date OR orphan))
    GROUP BY ALL)
SELECT table_name, row_no, id,
       CASE WHEN id IS NULL THEN 'null_key' WHEN since < delivered THEN 'existing' WHEN NOT wins THEN 'superseded'
            WHEN too_long THEN 'too_long' WHEN no_date THEN 'no_date' WHEN orphan THEN 'orphan'
            ELSE 'loaded' END AS outcome
FROM judged LEFT JOIN stored USING (table_name, id)"""

_IDS = for_each_table("""
    SELECT '{name}' AS table_name, {key} AS id, delivered FROM feed_{dataset}
    UNION ALL SELECT '{name}', {key}, DATE '-infinity' FROM base_{dataset}""")

# The `load_audit` log, excluding durations.
LOAD_COUNTS = f"""
FROM (
    SELECT delivered, table_name, count(*) AS rows_read, count(*) - count(id) AS rows_null_key,
           count(id) FILTER (first_day < delivered) AS rows_skipped,
           count(id) - rows_skipped - count(DISTINCT id) FILTER (first_day = delivered) AS rows_repeated,
           count(id) - rows_skipped - rows_repeated AS rows_written,
           (sum(rows_written) OVER (PARTITION BY table_name ORDER BY delivered))::BIGINT AS rows_after
    FROM (SELECT *, min(delivered) OVER (PARTITION BY table_name, id) AS first_day FROM ({_IDS}))
    GROUP BY delivered, table_name)
WHERE isfinite(delivered)"""

INCREMENTAL_RESTART = f"""
SELECT {SALE}, 1::BIGINT AS warehouse_copies, 1::BIGINT AS cleaned_copies
FROM {last_rows(all_rows(SALES), "salesid", "delivered NULLS FIRST, row_no DESC")} WHERE salesid IS NOT NULL"""

ETL_RUN_MODES = f"""
WITH ids AS ({_IDS}),
runs AS (
    SELECT unnest(range(1, 6))::INT AS run_no, table_name, count(id) FILTER (NOT isfinite(delivered)) AS n_opening,
           count(DISTINCT id) AS n_extended, EXISTS (FROM base_products) AS has_products
    FROM (SELECT unnest({[table.name for table in STAR_TABLES]}) AS table_name)
    LEFT JOIN (
        FROM ids WHERE NOT isfinite(delivered) OR delivered = (SELECT min(delivered) FROM ids WHERE isfinite(delivered))
    ) USING (table_name)
    GROUP BY table_name)
SELECT run_no, table_name,
       ['full', if(has_products, 'incremental', 'full'), 'incremental', 'full', 'force'][run_no] AS mode,
       run_no > 1 AND mode = 'full' AS reused_cleaned,
       if(mode = 'incremental' OR run_no = 4, n_extended, n_opening) AS n_rows
FROM runs"""

FORCE_REBUILD = f"""
WITH {_LOAD_ROWS_CTES},
counted AS (
    FROM every_row
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY table_name, id ORDER BY row_no DESC NULLS LAST) = 1),
orphans AS (FROM named ANTI JOIN (FROM counted WHERE NOT too_long) USING (table_name, id))
SELECT table_name, outcome, count(*) AS n_rows, {REVENUE} AS total_revenue
FROM (
    SELECT *, CASE
        WHEN id IS NULL THEN 'null_key' WHEN too_long THEN 'too_long'
        WHEN EXISTS (FROM orphans o WHERE o.salesid = c.salesid AND o.row_no IS NOT DISTINCT FROM c.row_no)
            THEN 'orphan'
        ELSE 'loaded' END AS outcome
    FROM counted c)
GROUP BY ALL"""

_STORED_COLUMNS = ", ".join(
    dict.fromkeys(name for table in STAR_TABLES for name in table.columns)
)
CORRECTIONS_LOAD = f"""
WITH versions AS (SELECT table_name, id, row_no, revenue, row({_STORED_COLUMNS}) AS stored FROM ({_CLEANED_ROWS}))
SELECT table_name,
       CASE WHEN new.row_no IS NULL THEN 'untouched' WHEN old.id IS NULL THEN 'inserted'
            WHEN new.stored IS DISTINCT FROM old.stored THEN 'updated' ELSE 'same' END AS outcome,
       count(*) AS n_rows, sum(new.revenue)::DECIMAL(20,2) AS total_revenue
FROM {last_rows("versions WHERE id IS NOT NULL", "table_name, id", "row_no DESC NULLS LAST")} new
LEFT JOIN (FROM versions WHERE row_no IS NULL) old USING (table_name, id) GROUP BY ALL"""

UPSERT_SALES = f"""
SELECT {SALE},
       CASE WHEN row_no IS NULL THEN 'untouched' WHEN salesid NOT IN (SELECT salesid FROM base_sales) THEN 'inserted'
            WHEN salesid IN (SELECT salesid FROM (SELECT {SALE} FROM {last_delivered(SALES)} INTERSECT FROM base_sales))
            THEN 'same' ELSE 'updated' END AS outcome
FROM {feed_over_base(SALES)}"""

UPSERT_PRODUCT_PRICES = f"""
SELECT productid, old.productname, old.category, old.subcategory, new.costprice, new.saleprice
FROM {feed_over_base(PRODUCTS)} new LEFT JOIN base_products old USING (productid)"""

LOAD_WARNINGS = f"""
SELECT 'unmapped_city' AS warning, delivered, row_no, storeid AS id, city AS raw_value, storename, region
FROM {all_rows(STORES)}
WHERE NOT EXISTS (FROM cities_lookup WHERE rawcity IS NOT DISTINCT FROM city)
   OR EXISTS (FROM cities_lookup WHERE rawcity IS NOT DISTINCT FROM city AND standardcity IS NULL)
UNION ALL
SELECT 'unparsed_date', delivered, row_no, dateid, date_text, NULL, NULL
FROM {with_dates(all_rows(DATES))} WHERE date IS NULL"""
