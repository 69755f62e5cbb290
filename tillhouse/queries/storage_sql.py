"""DuckDB reference SQL for the results of `queries.storage`."""

from tillhouse.queries.common_sql import (
    DIMDATE,
    FIRST_DELIVERED_SALES,
    PRODUCT,
    SALE,
    TOTALS,
    all_rows,
    last_rows,
    csv_round_trip,
    with_dates,
    with_standard_city,
)
from tillhouse.schema import DATES, PRODUCTS, SALES, STAR_TABLES, STORES, Table

CSV_SCAN = f"""
SELECT * REPLACE (costprice::DOUBLE AS costprice, saleprice::DOUBLE AS saleprice)
FROM {csv_round_trip("base_products", "productname", "category", "subcategory")}"""

# CSV does not distinguish an empty string from null.
_PRODUCT_CSV_COLUMNS = """
    productid, nullif(productname, '') AS productname, nullif(category, '') AS category,
    nullif(subcategory, '') AS subcategory, costprice, saleprice"""

STAGE_OVERWRITE = f"SELECT {_PRODUCT_CSV_COLUMNS} FROM feed_products"

STAGE_APPEND = f"""
SELECT {_PRODUCT_CSV_COLUMNS}
FROM (FROM base_products UNION ALL SELECT {PRODUCT} FROM feed_products ANTI JOIN base_products USING (productid))"""

STAR_SCHEMA_CREATE = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, {column_no} AS column_no, '{name}' AS column_name,
           '{table.types[name].simpleString()}' AS data_type, count(*) AS n_rows
    FROM base_{table.dataset}"""
    for table in STAR_TABLES
    for column_no, name in enumerate(table.columns, 1)
)

TABLE_CLEAR = f"SELECT * REPLACE (if(table_name = 'factsales', 0, n_rows) AS n_rows) FROM ({STAR_SCHEMA_CREATE})"

LOAD_MODE_DETECT = """
SELECT 'loaded' AS state, count(*) AS n_products, if(count(*) > 0, 'incremental', 'full') AS mode FROM base_products
UNION ALL SELECT 'reset', 0, 'full'"""


def _most_frequent_key_filter(key: str) -> str:
    return f"""{key} = (
        SELECT {key} FROM base_sales WHERE {key} IS NOT NULL GROUP BY {key} ORDER BY count(*) DESC, {key} LIMIT 1)"""


_READ_FILTERS = {
    "all": "true",
    "store": _most_frequent_key_filter("storeid"),
    "date": _most_frequent_key_filter("dateid"),
    "region": "storeid IN (SELECT storeid FROM base_stores WHERE region = 'North')",
    "month": "dateid IN (SELECT dateid FROM base_calendar WHERE year = 2023 AND month = 12)",
    "week": f"dateid IN (SELECT dateid FROM {DIMDATE} WHERE weeknumber = 52)",
    "weekend": f"dateid IN (SELECT dateid FROM {DIMDATE} WHERE isweekend)",
}
WAREHOUSE_LAYOUT = " UNION ALL ".join(
    f"SELECT '{name}' AS read_name, count(*) AS n_sales, {TOTALS} FROM base_sales WHERE {condition}"
    for name, condition in _READ_FILTERS.items()
)

DATABASE_ROUNDTRIP = f"SELECT {SALE}, productname, saleprice FROM base_sales LEFT JOIN base_products USING (productid)"

# The file count per day depends on the storage layout, so only the totals are included.
COMPACTED_TOTALS = f"""
SELECT dateid, count(*) AS n_sales, {TOTALS}
FROM (FROM base_sales UNION ALL SELECT {SALE} FROM {FIRST_DELIVERED_SALES} ANTI JOIN base_sales USING (salesid))
GROUP BY dateid"""


def _table_changes_sql(table: Table, cleaned_sql: str, select_list: str) -> str:
    versions_sql = last_rows(
        f"{cleaned_sql} WHERE {table.key} IS NOT NULL", f"{table.key}, delivered"
    )
    change_condition = " OR ".join(
        f"{name} IS DISTINCT FROM lag({name}) OVER history" for name in table.values
    )
    return f"""(
    SELECT delivered, '{table.name}' AS table_name, {table.key} AS id, {select_list},
           CASE WHEN row_number() OVER history = 1 THEN 'insert' WHEN {change_condition} THEN 'update' END AS operation
    FROM {versions_sql} WINDOW history AS (PARTITION BY {table.key} ORDER BY delivered NULLS FIRST))"""


WAREHOUSE_CHANGE_EXPORT = f"""
SELECT delivered, table_name, id, operation, name, saleprice, city, date, qtysold, revenue FROM (
    {_table_changes_sql(PRODUCTS, all_rows(PRODUCTS), "productname AS name, saleprice")}
    UNION ALL BY NAME {_table_changes_sql(STORES, with_standard_city(all_rows(STORES)), "storename AS name, city")}
    UNION ALL BY NAME {_table_changes_sql(DATES, with_dates(all_rows(DATES)), "weekday AS name, date")}
    UNION ALL BY NAME {_table_changes_sql(SALES, all_rows(SALES), "qtysold, revenue")})
WHERE delivered IS NOT NULL AND operation IS NOT NULL"""

WAREHOUSE_DUMP_RESTORE = f"""
SELECT 'dimproduct' AS table_name, productid AS id, productname AS name, category, saleprice FROM base_products
UNION ALL BY NAME SELECT 'dimstore' AS table_name, storeid AS id, storename AS name, city FROM base_stores
UNION ALL BY NAME
SELECT 'dimdate' AS table_name, dateid AS id, weekday AS name, date, weeknumber, isweekend FROM {DIMDATE}
UNION ALL BY NAME SELECT 'factsales' AS table_name, salesid AS id, * EXCLUDE (salesid) FROM base_sales"""
