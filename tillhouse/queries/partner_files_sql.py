"""DuckDB reference queries for `queries.partner_files`."""

from pyspark.sql.types import NumericType

from tillhouse.queries.common_sql import (
    PRODUCT,
    SALE,
    TOTALS,
    last_rows,
    over_limit,
    nullify_tokens,
)
from tillhouse.schema import (
    CITY_LOOKUP,
    DATES,
    PRODUCTS,
    RAW_DATASETS,
    SALES,
    STAR_TABLES,
    STORES,
    Table,
)

_CSV_FIELD_PATTERN = """("([^"]|"")*"|[^,"]*)"""
_NUMBER_PATTERN = r" *[+-]?[0-9]+(\.[0-9]+)? *"

# Parse each file's header and data lines. `fields` is null for malformed lines.
_PARSED_FILES_CTES = f"""
split AS (
    SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id) AS line_no,
           CASE WHEN regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN},)+') THEN
               [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)]
           END AS parts
    FROM csv_lines WHERE line <> ''),
headers AS (
    SELECT folder, file_name, line AS header, [lower(name) FOR name IN parts] AS names
    FROM (SELECT DISTINCT folder, file_name FROM csv_lines)
    LEFT JOIN (FROM split WHERE line_no = 1) USING (folder, file_name)),
records AS (
    SELECT *, if(len(parts) <= len(names), parts, NULL) AS fields
    FROM split JOIN headers USING (folder, file_name) WHERE line_no > 1)"""


def _raw_records_sql(dataset: str) -> str:
    column_exprs = (
        nullify_tokens(f"fields[list_position(names, '{name}')]") + f" AS {name}"
        for name in RAW_DATASETS[dataset]
    )
    return f"""(
        SELECT folder, line_id, fields IS NULL AS malformed, {", ".join(column_exprs)}
        FROM records WHERE file_name = '{dataset}.csv')"""


def _parse_number_sql(table: Table, name: str) -> str:
    """Build SQL to parse a number. Three decimal places suffice for rounding and help it fit DuckDB's widest decimal."""
    decimal_expr = rf"try_cast(regexp_extract(t.{name}, '-?[0-9]+(\.[0-9]{{1,3}})?') AS DECIMAL(38,3))"
    value_expr = f"trunc({decimal_expr})" if name in table.truncated else decimal_expr
    cast_expr = f"try_cast({value_expr} AS {table.types[name].simpleString()})"
    return f"if(regexp_full_match(t.{name}, '{_NUMBER_PATTERN}'), {cast_expr}, NULL)"


def _typed_records_sql(table: Table, source_sql: str | None = None) -> str:
    numeric_columns = [
        name
        for name, data_type in table.raw_types.items()
        if isinstance(data_type, NumericType)
    ]
    cast_exprs = ", ".join(
        f"{_parse_number_sql(table, name)} AS {name}" for name in numeric_columns
    )
    invalid_column_exprs = ", ".join(
        f"if(t.{name} IS NOT NULL AND {_parse_number_sql(table, name)} IS NULL, '{name}', NULL)"
        for name in numeric_columns
    )
    return f"""(
        SELECT * REPLACE ({cast_exprs}), nullif(concat_ws(',', {invalid_column_exprs}), '') AS bad_columns,
               bad_columns IS NOT NULL OR {over_limit(table)} AS misfit
        FROM {source_sql or _raw_records_sql(table.dataset)} t)"""


RAW_BUNDLE_LOAD = f"""
WITH {_PARSED_FILES_CTES},
expected AS (SELECT folder, unnest({list(RAW_DATASETS)}) AS dataset FROM (SELECT DISTINCT folder FROM csv_lines)),
shapes AS (SELECT folder, file_name, count(*) AS n, count(fields) AS n_sound FROM records GROUP BY ALL)
SELECT e.folder, dataset,
       CASE WHEN h.folder IS NULL THEN 'missing' WHEN names IS NULL OR n_sound < n THEN 'parse_error'
            ELSE 'loaded' END AS status,
       if(status = 'loaded', coalesce(n, 0), NULL) AS n_rows, if(status = 'loaded', len(names), NULL)::INT AS n_cols
FROM expected e
LEFT JOIN headers h ON h.folder = e.folder AND h.file_name = dataset || '.csv'
LEFT JOIN shapes s ON s.folder = h.folder AND s.file_name = h.file_name"""

_HEADER_COLUMNS = """(
    SELECT folder, file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM headers WHERE ends_with(file_name, '.csv'))"""

LOWERCASE_COLUMNS = f"WITH {_PARSED_FILES_CTES} FROM {_HEADER_COLUMNS}"

PROFILE_COLUMN_TYPES = f"""
WITH {_PARSED_FILES_CTES}
SELECT folder, file_name, column_no, column_name, count(line_id) - count(v) AS n_null,
       count(*) FILTER (regexp_full_match(v, '{_NUMBER_PATTERN}') AND v NOT LIKE '%.%') AS n_whole,
       count(*) FILTER (regexp_full_match(v, '{_NUMBER_PATTERN}') AND v LIKE '%.%') AS n_fraction,
       count(v) - n_whole - n_fraction AS n_text,
       CASE WHEN n_text > 0 OR count(line_id) = 0 THEN 'text' WHEN n_whole = count(line_id) THEN 'integer'
            ELSE 'float' END AS inferred_type
FROM (
    SELECT c.*, line_id, {nullify_tokens("fields[column_no]")} AS v
    FROM {_HEADER_COLUMNS} c LEFT JOIN (FROM records WHERE fields IS NOT NULL) USING (folder, file_name))
GROUP BY folder, file_name, column_no, column_name"""

PROFILE_SAMPLE = f"""
WITH {_PARSED_FILES_CTES}
SELECT folder, file_name, (line_no - 1)::INT AS record_no, header, line
FROM records WHERE line_no <= 4 AND ends_with(file_name, '.csv')"""

CONFORMED_SALES = f"""(
    WITH {_PARSED_FILES_CTES}
    SELECT *, CASE WHEN malformed THEN 'malformed' WHEN misfit THEN 'bad_value'
                   WHEN salesid IS NULL OR dateid IS NULL THEN 'null_key' ELSE 'ok' END AS status
    FROM {_typed_records_sql(SALES)})"""

SALES_CSV_CONFORM = (
    f"SELECT line_id, {SALE}, bad_columns, status FROM {CONFORMED_SALES}"
)

CAST_DATE_KEY = f"""
WITH {_PARSED_FILES_CTES} SELECT line_id, t.dateid AS written, {_parse_number_sql(SALES, "dateid")} AS dateid FROM {_raw_records_sql(SALES.dataset)} t"""

PRODUCT_TABLE_REPLACE = f"""
WITH {_PARSED_FILES_CTES},
products AS {_typed_records_sql(PRODUCTS)},
accepted AS (
    SELECT folder FROM headers WHERE file_name = 'products.csv' AND list_has_all({PRODUCTS.columns}, names)
    EXCEPT
    SELECT folder FROM products GROUP BY folder
    HAVING bool_or(malformed OR misfit) OR count(DISTINCT productid) < count(*))
SELECT {PRODUCT} FROM {last_rows("products SEMI JOIN accepted USING (folder)", "productid", "line_id DESC")}
UNION ALL SELECT {PRODUCT} FROM base_products WHERE NOT EXISTS (FROM accepted)"""

_STANDARDIZED_STORES = f"""(
    SELECT s.* REPLACE (standardcity AS city) FROM {_raw_records_sql(STORES.dataset)} s
    LEFT JOIN {_raw_records_sql(CITY_LOOKUP)} l ON s.folder = l.folder AND s.city IS NOT DISTINCT FROM l.rawcity)"""
_EXPECTED_FILE_COLUMNS = ", ".join(
    f"('{dataset}.csv', {columns})" for dataset, columns in RAW_DATASETS.items()
)
_IDS = " UNION ALL ".join(
    f"SELECT folder, '{table.key}' AS kind, {table.key} AS id, misfit FROM {table.dataset}"
    for table in STAR_TABLES
)

PARTNER_FILES_FULL_LOAD = f"""
WITH {_PARSED_FILES_CTES},
files AS (FROM headers JOIN (VALUES {_EXPECTED_FILE_COLUMNS}) expected(file_name, allowed) USING (file_name)),
products AS {_typed_records_sql(PRODUCTS)}, stores AS {_typed_records_sql(STORES, _STANDARDIZED_STORES)},
calendar AS {_typed_records_sql(DATES)}, sales AS {_typed_records_sql(SALES)},
ids AS ({_IDS}),
named AS (UNPIVOT sales ON dateid, productid, storeid INTO NAME kind VALUE id),
statuses AS (
    SELECT folder, CASE
        WHEN folder NOT IN (SELECT folder FROM files GROUP BY folder HAVING count(*) = 5) THEN 'missing_file'
        WHEN folder IN (SELECT folder FROM files WHERE names IS NULL) THEN 'parse_error'
        WHEN folder IN (SELECT folder FROM records SEMI JOIN files USING (file_name) WHERE fields IS NULL)
            THEN 'parse_error'
        WHEN folder IN (SELECT folder FROM files WHERE NOT list_has_all(allowed, names)) THEN 'unknown_column'
        WHEN folder IN (SELECT folder FROM ids WHERE misfit) THEN 'bad_value'
        WHEN folder IN (SELECT folder FROM ids GROUP BY folder, kind HAVING count(DISTINCT id) < count(*))
            THEN 'bad_key'
        WHEN folder IN (SELECT folder FROM named ANTI JOIN ids USING (folder, kind, id)) THEN 'orphan'
        ELSE 'loaded' END AS status
    FROM (SELECT DISTINCT folder FROM csv_lines)),
sizes AS (
    SELECT s.folder, status,
           count(*) FILTER (kind = 'productid') AS n_products, count(*) FILTER (kind = 'storeid') AS n_stores,
           count(*) FILTER (kind = 'dateid') AS n_dates, count(*) FILTER (kind = 'salesid') AS n_sales
    FROM statuses s LEFT JOIN (SELECT *, 'loaded' AS status FROM ids) USING (folder, status) GROUP BY ALL)
FROM sizes LEFT JOIN (SELECT folder, 'loaded' AS status, {TOTALS} FROM sales GROUP BY folder) USING (folder, status)"""
