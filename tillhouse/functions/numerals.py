"""Strict numeric parsing: no scientific notation, special values such as NaN, or silent overflow."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType

_NUMERIC_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"
_SAFE_DIGITS = {IntegerType(): 9, LongType(): 18}


def is_numeric(text: Column) -> Column:
    """Check that a string consists of ASCII digits with an optional sign, fraction and surrounding spaces."""
    return text.rlike(_NUMERIC_PATTERN)


def lossless_cast_pattern(data_type: DataType) -> str:
    """Build a regex for trimmed numeric strings that cast to `data_type` without rounding or overflow."""
    if not isinstance(data_type, DecimalType):
        return f"-?+[0-9]{{1,{_SAFE_DIGITS[data_type]}}}+"
    fraction = rf"(?:\.[0-9]{{1,{data_type.scale}}}+)?+" if data_type.scale else ""
    return f"-?+[0-9]{{1,{data_type.precision - data_type.scale}}}+{fraction}"


def to_number(text: Column, data_type: DataType, truncate: bool = False) -> Column:
    """Parse a string as `data_type`, rounding half away from zero. Return null on invalid input or overflow.

    With `truncate`, integer types drop the fractional part instead of rounding.
    """
    if isinstance(data_type, DecimalType):
        number = text.try_cast(data_type)
    elif truncate:
        number = substring_index(text, ".", 1).try_cast(data_type)
    else:
        rounded = text.try_cast(DecimalType(38, 0)).try_cast(data_type)
        number = when(text.contains("."), rounded).otherwise(text.try_cast(data_type))
    return when(is_numeric(text), number)
