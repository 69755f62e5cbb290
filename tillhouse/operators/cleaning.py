"""Cleaning rules that standardize store city names and parse calendar dates."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every

from tillhouse.functions.dates import is_weekend, iso_week, parse_date
from tillhouse.operators.frames import lowercase_columns
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import latest_per_key
from tillhouse.schema import DATES, STORES, Table

logger = logging.getLogger(__name__)

# Per table: the column that cleaning may leave null, and the warning to log for those rows.
_NULL_WARNINGS = {
    STORES: ("city", "stores are left without a city"),
    DATES: ("date", "calendar dates are unreadable"),
}


def standardize_cities(stores: DataFrame, cities: DataFrame) -> DataFrame:
    """Replace each store's city with its `standardcity`, using an exact, null-safe match on `rawcity`.

    Unmatched cities become null so they can't be mistaken for standardized names. A duplicate `rawcity` in
    the lookup yields one store row per match, which then fails the primary key check. Apply
    `deduplicate_city_lookup` first to use the last matching row instead.
    """
    stores = lowercase_columns(stores)
    lookup = cities.select(col("rawcity").alias("city"), "standardcity")
    other_cols = [name for name in stores.columns if name != "city"]
    return lookup_join(stores, lookup, "city", match_nulls=True).select(
        *other_cols, col("standardcity").alias("city")
    )


def deduplicate_city_lookup(cities: DataFrame) -> DataFrame:
    """Keep the lookup row with the highest `row_no` for each `rawcity`."""
    return latest_per_key(cities.select("row_no", "rawcity", "standardcity"), "rawcity")


def unmapped_cities(stores: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the raw store rows whose city is missing from the lookup or maps to a null `standardcity`."""
    lookup = cities.groupBy(col("rawcity").alias("city")).agg(
        every(col("standardcity").isNotNull()).alias("mapped")
    )
    return (
        lookup_join(stores, lookup, "city", match_nulls=True)
        .filter(~col("mapped").eqNullSafe(True))
        .drop("mapped")
    )


def enrich_calendar(calendar: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Parse `date` and add `weeknumber` and `isweekend`, preserving all rows and all other columns."""
    date_col = col("date")
    parsed = lowercase_columns(calendar).withColumn(
        "date", parse_date(date_col, date_pattern)
    )
    return parsed.withColumns(
        {"weeknumber": iso_week(date_col), "isweekend": is_weekend(date_col)}
    )


def unparsed_dates(calendar: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Return the raw calendar rows whose date is missing or can't be parsed."""
    return calendar.filter(parse_date(col("date"), date_pattern).isNull())


def clean(
    tables: Mapping[Table, DataFrame],
    cities: DataFrame | None = None,
    date_pattern: str | None = None,
) -> dict[Table, DataFrame]:
    """Apply the cleaning rules to the given tables. Without `cities`, store cities are left unchanged."""
    cleaned = dict(tables)
    if STORES in tables and cities is not None:
        cleaned[STORES] = standardize_cities(tables[STORES], cities)
    if DATES in tables:
        cleaned[DATES] = enrich_calendar(tables[DATES], date_pattern)
    return cleaned


def warn_on_nulls(table: Table, cleaned: DataFrame) -> None:
    """Log how many stores have a null city, or calendar rows a null date, after cleaning."""
    if table not in _NULL_WARNINGS:
        return
    column, message = _NULL_WARNINGS[table]
    n_rows, example_key = (
        cleaned.filter(col(column).isNull()).agg(count("*"), F.min(table.key)).first()
    )
    if n_rows:
        logger.warning(
            "%d %s, for example %s %s", n_rows, message, table.key, example_key
        )
