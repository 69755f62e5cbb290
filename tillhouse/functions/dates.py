"""Date parsing and derived calendar attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    lit,
    month,
    trunc,
    try_to_date,
    weekday,
    weekofyear,
    when,
    year,
)

_YEAR_MONTH_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_SATURDAY = 5


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a string as a date, returning null for invalid input instead of failing the job.

    By default the whole string must match yyyy-M-d, because a plain cast would also accept "2024",
    surrounding whitespace and trailing text. Pass a Spark datetime `pattern` for extracts in another format.
    """
    if pattern:
        return try_to_date(text, pattern)
    return when(text.rlike(_YEAR_MONTH_DAY), text.try_cast("date"))


def iso_week(date: Column) -> Column:
    """Return the ISO 8601 week number, 1 to 53. Early January dates can fall in week 52 or 53."""
    return weekofyear(date)


def is_weekend(date: Column) -> Column:
    """Return true for Saturday and Sunday, and false for other days or a null date."""
    return coalesce(weekday(date) >= _SATURDAY, lit(False))


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date, weekday(date))


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_index(date: Column) -> Column:
    """Return a sequential month number that is continuous across years."""
    return year(date) * 12 + month(date)
