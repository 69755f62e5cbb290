"""Monetary aggregates and ratios. Amounts stay exact; only ratios are returned as floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(20, 2)
# Sums of quantity times price need higher precision than sums of revenue.
WIDE_TOTAL_TYPE = DecimalType(31, 2)


def to_cents(amount: Column) -> Column:
    """Convert a price or a single sale's revenue to integer cents.

    Casting through double is exact for ten digits and much faster than decimal arithmetic.
    Do not use this for totals, which have too many digits.
    """
    return rint(amount.cast("double") * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a `TOTAL_TYPE` amount."""
    return (cents * Decimal("0.01")).cast(TOTAL_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Cast an amount to `TOTAL_TYPE`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def sum_money_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return zero_if_null(F.sum(amount))


def sales_totals() -> list[Column]:
    """Return the `total_revenue` and `total_quantity` aggregates for sales, or subtotals with the same columns."""
    return [
        sum_money("revenue").alias("total_revenue"),
        F.sum("qtysold").alias("total_quantity"),
    ]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
