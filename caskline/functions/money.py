"""Order-independent aggregation of monetary amounts.

Amounts are stored as doubles, and a naive floating-point sum varies with partitioning and batch size.
Whole cents are integers, which doubles add exactly up to 90 trillion dollars, without the overhead of
high-precision decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when

# Amounts are summed in units of 128 cents. A power of two keeps whole cents exact, and a unit larger than
# a dollar ensures that scaling a finite amount cannot overflow to infinity.
_CENTS_PER_UNIT = 128
UNITS_PER_DOLLAR = 100 / _CENTS_PER_UNIT


def units(amount: Column | str) -> Column:
    """Convert dollars to summation units: exact for up to two decimal places, otherwise unrounded."""
    amount = col(amount) if isinstance(amount, str) else amount
    cents = rint(amount * 100)
    return when(cents / 100 == amount, cents / _CENTS_PER_UNIT).otherwise(
        amount * UNITS_PER_DOLLAR
    )


def dollars(summed_units: Column) -> Column:
    """Convert summation units back to dollars; the inverse of :func:`units`."""
    return summed_units / UNITS_PER_DOLLAR


def total(amount: Column | str) -> Column:
    """Return the unrounded sum of the non-null amounts; null if there are none."""
    return dollars(F.sum(units(amount)))


def rounded(amount: Column | str) -> Column:
    """Round to cents, half away from zero. The inner round removes floating-point error near half a cent."""
    return F.round(F.round(amount, 7), 2)


def rounded_total(amount: Column | str) -> Column:
    """Return the sum of the non-null amounts, rounded to cents; null if there are none."""
    return rounded(total(amount))


def rounded_total_or_zero(amount: Column | str) -> Column:
    """Return the sum of the amounts, rounded to cents, treating null as 0."""
    return coalesce(rounded_total(amount), lit(0.0))
