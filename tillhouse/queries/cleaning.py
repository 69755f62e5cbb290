"""Store and calendar cleaning jobs, with data quality reports on the remaining issues."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import cities, product_list
from tillhouse.analytics.calendar import audit_calendar
from tillhouse.operators import cleaning
from tillhouse.operators.frames import union_all
from tillhouse.schema import DATES, PRODUCTS, SALES, STORES
from tillhouse.sources.extract import Extract


def standardize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize city names in the store feed, returning one row per matching lookup row."""
    extract = Extract(spark, data_dir)
    stores_df = cleaning.standardize_cities(
        extract.feed(STORES).drop("delivered"), extract.city_lookup()
    )
    cleaning.warn_on_nulls(STORES, stores_df)
    return stores_df


def unmapped_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores whose city is null after standardization, with their sales totals."""
    extract = Extract(spark, data_dir)
    return cities.find_unmapped_stores(
        extract.base(STORES), extract.city_lookup(), extract.base(SALES)
    )


def city_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store cities missing from the lookup, ignoring case and surrounding whitespace."""
    extract = Extract(spark, data_dir)
    return cities.find_unknown_cities(_all_store_rows(extract), extract.city_lookup())


def city_alias_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve alias chains in the city lookup to their final names and flag cycles."""
    return cities.resolve_aliases(Extract(spark, data_dir).city_lookup())


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spellings that likely refer to the same city."""
    extract = Extract(spark, data_dir)
    return cities.cluster_spellings(_all_store_rows(extract), extract.city_lookup())


def city_lookup_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest lookup rows that map new spellings of known cities to their standard names."""
    extract = Extract(spark, data_dir)
    return cities.suggest_lookup_rows(_all_store_rows(extract), extract.city_lookup())


def revenue_by_standard_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by standardized city name."""
    extract = Extract(spark, data_dir)
    return cities.revenue_by_standard_city(
        extract.base(SALES), extract.base(STORES), extract.city_lookup()
    )


def revenue_by_standard_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by standardized product category."""
    extract = Extract(spark, data_dir)
    return product_list.revenue_by_standard_category(
        extract.base(SALES), extract.base(PRODUCTS)
    )


def repeated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return possible duplicate products listed under multiple ids, with their combined sales."""
    extract = Extract(spark, data_dir)
    return product_list.find_duplicate_products(
        extract.base(PRODUCTS), extract.base(SALES)
    )


def calendar_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension by enriching the calendar with parsed dates, ISO weeks and weekend flags."""
    dates_df = _build_date_dimension(Extract(spark, data_dir))
    cleaning.warn_on_nulls(DATES, dates_df)
    return dates_df


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar row's parsed date, or null if parsing fails."""
    return _build_date_dimension(Extract(spark, data_dir)).select("dateid", "date")


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar row's ISO week number."""
    return _build_date_dimension(Extract(spark, data_dir)).select(
        "dateid", "date", "weeknumber"
    )


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag calendar rows that fall on a Saturday or Sunday."""
    return _build_date_dimension(Extract(spark, data_dir)).select(
        "dateid", "date", "isweekend"
    )


def unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw calendar rows whose date is missing or unparseable."""
    return cleaning.unparsed_dates(Extract(spark, data_dir).base(DATES))


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calendar rows with unparseable dates or inconsistent attributes, and the sales affected."""
    extract = Extract(spark, data_dir)
    return audit_calendar(extract.base(DATES), extract.base(SALES))


def _build_date_dimension(extract: Extract) -> DataFrame:
    return cleaning.enrich_calendar(extract.base(DATES))


def _all_store_rows(extract: Extract) -> DataFrame:
    return union_all([extract.base(STORES), extract.feed(STORES)])
