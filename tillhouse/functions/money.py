"""Exact arithmetic on monetary amounts stored as doubles.

Floating-point sums depend on the order of their terms, and therefore on partitioning. Amounts are
converted to integer cents, summed as 38-digit decimals and converted back only at the end.
Amounts of 10 ** 33 or more risk decimal overflow when summed and are treated as infinite.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

CENTS_TYPE = "decimal(38,0)"


def is_finite(amount: Column) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above every number."""
    return F.abs(amount) < float("inf")


def _is_far_from_rounding_tie(amount: Column) -> Column:
    """Check whether the amount can be safely rounded to cents without slow decimal arithmetic."""
    scaled = amount * 100
    return (F.abs(scaled - rint(scaled)) < 0.49) & (F.abs(amount) < 1e11)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding half-up. Return null if it is not finite."""
    fast_path = rint(amount * 100).cast("bigint").cast(CENTS_TYPE)
    decimal_path = (amount.try_cast("decimal(35,2)") * 100).cast(CENTS_TYPE)
    return when(_is_far_from_rounding_tie(amount), fast_path).otherwise(decimal_path)


def from_cents(cents: Column) -> Column:
    """Convert integer cents back to an amount as a double."""
    return cents.cast("double") / 100


def ratio(numerator_cents: Column, denominator_cents: Column) -> Column:
    """Divide one amount by another, or return null if the denominator is zero."""
    return try_divide(numerator_cents.cast("double"), denominator_cents.cast("double"))


def nearest_cent(amount: Column) -> Column:
    """Round an amount half-up to two decimal places, preserving NaN and infinite values."""
    fast_path = rint(amount * 100) / 100
    return when(_is_far_from_rounding_tie(amount), fast_path).otherwise(
        F.round(amount, 2)
    )


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Return quantity times unit price, rounded to the nearest cent."""
    return nearest_cent(quantity * unit_price)


def sum_cents(amount: Column) -> Column:
    """Aggregate finite amounts into an exact sum in cents, or 0 if there are none."""
    return coalesce(F.sum(to_cents(amount)), lit(0).cast(CENTS_TYPE))
