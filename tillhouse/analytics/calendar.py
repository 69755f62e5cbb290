"""Sale date lookups and data quality checks for the calendar dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_format,
    dayofmonth,
    explode,
    lit,
    month,
    quarter,
    when,
    year,
)

from tillhouse.analytics.subtotals import with_sales_totals
from tillhouse.functions.dates import parse_date
from tillhouse.operators.joins import lookup_join


def get_valid_dates(calendar: DataFrame) -> DataFrame:
    """Return `dateid` and `sale_day` for rows with a parseable date. Accepts a raw or cleaned calendar."""
    parsed_dates = calendar.select(
        "dateid", parse_date(col("date").cast("string")).alias("sale_day")
    )
    return parsed_dates.filter(col("sale_day").isNotNull())


def with_sale_day(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `sale_day` from the calendar, dropping sales without a matching, parseable date."""
    return lookup_join(sales, get_valid_dates(calendar), "dateid", "inner")


def audit_calendar(calendar: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per raw calendar row and `problem`, with totals for the affected sales.

    `problem` is "unparsed", or the name of a column that is null or inconsistent with the parsed date.
    """
    parsed_date = col("parsed")
    expected_values = {
        "year": year(parsed_date),
        "quarter": quarter(parsed_date),
        "month": month(parsed_date),
        "day": dayofmonth(parsed_date),
        "weekday": date_format(parsed_date, "EEEE"),
    }
    mismatches = array(
        *(
            when(~col(name).eqNullSafe(value), name)
            for name, value in expected_values.items()
        )
    )
    problems = when(parsed_date.isNull(), array(lit("unparsed"))).otherwise(
        array_compact(mismatches)
    )
    invalid_rows = calendar.withColumn("parsed", parse_date(col("date"))).select(
        "dateid", explode(problems).alias("problem"), col("date").alias("date_text")
    )
    return with_sales_totals(invalid_rows, sales, "dateid")
