"""Column expressions for parsing RFC 4180 records whose columns vary from file to file.

`from_csv` requires one schema for all rows and tolerates malformed quoting, so it can neither map
columns by each file's header nor flag corrupt records. These expressions do both.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Null markers written by spreadsheets and data tools (the pandas defaults).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED, _PLAIN = r'(?:[^"]++|"")*+', r'[^,"]*+'
_FIELD = f'(?:"{_QUOTED}"|{_PLAIN})'
_CONTENT_AFTER_COMMA = f',"?+((?<="){_QUOTED}|{_PLAIN})"?+'


def has_valid_quoting(line: Column) -> Column:
    """Check that every field either has no quotes or is fully quoted with its inner quotes doubled."""
    return ~line.contains('"') | line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def is_valid_record(line: Column, max_fields: int) -> Column:
    """Check that a line has valid quoting and at most `max_fields` fields."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{0,{max_fields - 1}}}+\z")


def has_unbalanced_quotes(line: Column) -> Column:
    """Check for an odd number of quotes, which means the line opens or closes a multiline field."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def parse_header(line: Column) -> Column:
    """Parse a header line into lowercase column names, or null if its quoting is malformed."""
    return when(
        has_valid_quoting(line),
        transform(split_fields(line), lambda name: lower(unquote(name))),
    )


def split_fields(line: Column) -> Column:
    """Split a validly quoted line into fields, leaving inner quotes escaped. Lines without quotes use a plain split."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_CONTENT_AFTER_COMMA), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Unescape the doubled quotes in a field from `split_fields`. Whitespace is preserved."""
    return replace(field, lit('""'), lit('"'))


def null_if_token(text: Column) -> Column:
    """Replace exact matches of `NULL_TOKENS` with null."""
    # Only the "1.#" tokens start with a digit, so numbers can skip the lookup.
    has_numeric_prefix = (text >= "0") & (text < ":") & ~text.startswith("1.#")
    return when(has_numeric_prefix | ~text.isin(*_null_token_literals()), text)


@cache
def _null_token_literals() -> tuple[Column, ...]:
    return tuple(map(lit, NULL_TOKENS))
