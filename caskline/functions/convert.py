"""Strict parsing of strings into column types. Invalid input returns null instead of raising an error.

Spark's casts alone are too permissive for ingestion: they accept ``2024`` as a date and ``NaN`` or ``1d``
as a number, yet reject ``6.0`` as an integer. The format is therefore validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, when
from pyspark.sql.types import DataType

from caskline.schema import DATE, DOUBLE, LONG, TEXT

# Accepted formats for ISO dates, month-first dates, numbers, and integers guaranteed to fit in 64 bits.
_ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_MONTH_FIRST_DATE_PATTERN = r"\A *([0-9]{2})/([0-9]{2})/([0-9]{4}) *\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_SHORT_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"


def to_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, allowing surrounding spaces."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_double(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, fraction, exponent and surrounding spaces."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def to_long(text: Column) -> Column:
    """Parse a decimal number as a 64-bit integer, rounding half away from zero; null on overflow.

    Rounding uses a decimal cast to avoid losing precision. The magnitude is checked first, so that an
    exponent such as ``1e-999999999`` is never expanded.
    """
    magnitude = F.abs(text.try_cast("double"))
    return (
        when(text.rlike(_SHORT_INTEGER_PATTERN), text.try_cast("long"))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(magnitude < 0.25, 0)
        .when(magnitude < 1e19, text.try_cast("decimal(20,0)").try_cast("long"))
    )


_CONVERTERS = {TEXT: lambda text: text, DATE: to_date, DOUBLE: to_double, LONG: to_long}


def convert(text: Column, data_type: DataType, month_first: bool = False) -> Column:
    """Convert ``text`` to ``data_type``. String columns are returned unchanged, including padding.

    With ``month_first``, dates in ``MM/dd/yyyy`` format are also accepted.
    """
    if month_first and data_type == DATE:
        text = regexp_replace(text, _MONTH_FIRST_DATE_PATTERN, "$3-$1-$2")
    if data_type not in _CONVERTERS:
        raise TypeError(
            f"text cannot be loaded into a column of type {data_type.simpleString()}"
        )
    return _CONVERTERS[data_type](text)
