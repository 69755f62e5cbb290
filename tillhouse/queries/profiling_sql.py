"""DuckDB reference queries for the exact results of `queries.profiling`."""

from tillhouse.queries.common_sql import strip_whitespace
from tillhouse.schema import CITY_LOOKUP, CITY_LOOKUP_TYPES, STAR_TABLES

_DATASETS = {f"feed_{table.dataset}": table.raw_types for table in STAR_TABLES} | {
    CITY_LOOKUP: CITY_LOOKUP_TYPES
}

PROFILE_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{name}' AS column_name, {column_no} AS column_no,
           '{types[name].simpleString()}' AS data_type, count(*) AS n_rows, {len(types)} AS n_cols,
           count(*) - count({name}) AS n_null,
           count(*) FILTER ({strip_whitespace(name + "::VARCHAR")} IN ('', 'NaN', 'NULL')) AS n_hidden_null,
           count(*) - count(DISTINCT row({", ".join(types)})) AS n_duplicate_rows
    FROM {dataset}"""
    for dataset, types in _DATASETS.items()
    for column_no, name in enumerate(types, 1)
)

PROFILE_SHAPE = f"SELECT dataset, column_name, column_no, data_type, n_rows, n_cols FROM ({PROFILE_REPORT})"
PROFILE_NULLS = f"SELECT dataset, column_name, n_null FROM ({PROFILE_REPORT})"
PROFILE_HIDDEN_NULLS = f"SELECT dataset, column_name, n_hidden_null FROM ({PROFILE_REPORT}) WHERE n_hidden_null > 0"
PROFILE_DUPLICATES = (
    f"SELECT DISTINCT dataset, n_rows, n_duplicate_rows FROM ({PROFILE_REPORT})"
)
