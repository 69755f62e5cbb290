"""String cleaning helpers for whitespace, case and null placeholders."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    rtrim,
    when,
)

# Values treated as missing after trimming.
NULL_PLACEHOLDERS = ("", "NaN", "NULL")

# The lookbehind keeps matching linear on strings with long runs of internal whitespace.
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. `trim` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def normalize(text: Column) -> Column:
    """Trim and lowercase a string, preserving internal spaces and accents."""
    return lower(strip(text))


def is_placeholder(text: Column) -> Column:
    """Check whether a non-null string is blank or a null placeholder (case-sensitive)."""
    return strip(text).isin(*NULL_PLACEHOLDERS)


def stored_length(text: Column) -> Column:
    """Return the length counted against a VARCHAR limit: code points excluding trailing spaces, or 0 for null."""
    return coalesce(length(rtrim(text)), lit(0))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, or null if there are none."""
    names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(names, lit(""))


def first_matching_name(conditions: dict[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def quoted(column_name: str) -> str:
    """Quote a column name as a SQL identifier. Names from file headers may contain dots or backticks."""
    return "`" + column_name.replace("`", "``") + "`"


def named(column_name: str) -> Column:
    """Reference a column by its literal name."""
    return expr(quoted(column_name))
