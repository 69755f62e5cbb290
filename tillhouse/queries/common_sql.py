"""Shared SQL fragments for the DuckDB reference queries. They favour clarity over performance."""

from tillhouse.functions.csv_fields import NULL_TOKENS
from tillhouse.schema import STAR_TABLES, Table

REVENUE = "sum(revenue)::DECIMAL(20,2)"
REVENUE_OR_ZERO = "coalesce(sum(revenue), 0)::DECIMAL(20,2)"
TOTALS = f"{REVENUE} AS total_revenue, sum(qtysold)::BIGINT AS total_quantity"
SALE = "salesid, dateid, productid, storeid, qtysold, revenue"
PRODUCT = "productid, productname, category, subcategory, costprice, saleprice"


def strip_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')"


def nullify_tokens(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {NULL_TOKENS!r} THEN {expr} END"


def csv_round_trip(source: str, *text_cols: str) -> str:
    """Build a subquery that simulates a CSV round trip by converting null tokens in `text_cols` to null."""
    return f"(SELECT * REPLACE ({', '.join(f'{nullify_tokens(name)} AS {name}' for name in text_cols)}) FROM {source})"


def last_rows(source: str, keys: str, order_by: str = "row_no DESC") -> str:
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def last_delivered(table: Table) -> str:
    return last_rows(f"feed_{table.dataset} WHERE {table.key} IS NOT NULL", table.key)


def all_rows(table: Table) -> str:
    return f"(FROM feed_{table.dataset} UNION ALL BY NAME FROM base_{table.dataset})"


def feed_over_base(table: Table) -> str:
    return last_rows(
        f"{all_rows(table)} WHERE {table.key} IS NOT NULL",
        table.key,
        "row_no DESC NULLS LAST",
    )


def base_over_feed(table: Table) -> str:
    return last_rows(
        f"{all_rows(table)} WHERE {table.key} IS NOT NULL",
        table.key,
        "row_no DESC NULLS FIRST",
    )


def with_dates(calendar: str) -> str:
    """Build a calendar subquery with the parsed `date`, the raw `date_text`, `weeknumber` and `isweekend`."""
    return f"""(
        SELECT *, week(date)::INT AS weeknumber, coalesce(isodow(date) >= 6, false) AS isweekend
        FROM (
            SELECT * REPLACE (
                CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?') AND date NOT LIKE '0000%'
                     THEN try_cast(date AS DATE) END AS date
            ), raw.date AS date_text
            FROM {calendar} raw))"""


def with_standard_city(stores: str) -> str:
    """Build a stores subquery with `city` from the last matching lookup row and the original in `raw_city`."""
    return f"""(
        SELECT s.* REPLACE (l.standardcity AS city), s.city AS raw_city
        FROM {stores} s LEFT JOIN {last_rows("cities_lookup", "rawcity")} l ON s.city IS NOT DISTINCT FROM l.rawcity)"""


def over_limit(table: Table) -> str:
    conditions = [
        f"length(rtrim({name}, ' ')) > {limit}"
        for name, limit in table.text_limits.items()
    ]
    return f"coalesce({' OR '.join(conditions) or 'false'}, false)"


def for_each_table(template: str) -> str:
    """Fill in `{name}`, `{dataset}` and `{key}` for each of the four tables and union the resulting queries."""
    queries = (
        template.format(name=table.name, dataset=table.dataset, key=table.key)
        for table in STAR_TABLES
    )
    return " UNION ALL BY NAME ".join(f"({query})" for query in queries)


DIMDATE = with_dates("base_calendar")
DATED_SALES = f"""(
    SELECT s.*, d.date AS sale_day FROM base_sales s JOIN {DIMDATE} d USING (dateid) WHERE d.date IS NOT NULL)"""
FIRST_DELIVERED_SALES = last_rows(
    "feed_sales WHERE salesid IS NOT NULL", "salesid", "delivered, row_no DESC"
)
