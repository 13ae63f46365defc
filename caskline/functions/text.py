"""String helpers for splitting delimited lines, converting case and escaping HTML."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    translate,
    when,
)


def split_plain(line: Column, delimiter: str = ",") -> Column:
    """Split a line on ``delimiter``, keeping empty fields and treating quotes as literal text."""
    return split(line, re.escape(delimiter))


def split_quoted(line: Column, delimiter: str, quote: str) -> Column:
    """Split a line into fields, preserving their quotes; null if the quoting is malformed.

    A field that starts with ``quote`` extends to its closing quote, which must end the field. Quotes
    elsewhere are literal text. The patterns use possessive quantifiers, so they run in linear time.
    """
    sep_re = re.escape(delimiter)
    quote_re = re.escape(quote)
    field_re = f"(?>{quote_re}(?:[^{quote_re}]++|{quote_re}{quote_re})*+{quote_re}|(?!{quote_re})[^{sep_re}]*+)"
    terminated = concat(line, lit(delimiter))
    return when(
        terminated.rlike(rf"\A(?:{field_re}{sep_re})++\z"),
        regexp_extract_all(terminated, lit(rf"\G({field_re}){sep_re}"), 1),
    )


def unquote(field: Column, quote: str) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_quoted`."""
    content = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith(quote), replace(content, lit(quote * 2), lit(quote))
    ).otherwise(field)


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Convert ASCII letters to lowercase, leaving other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def escape_html(text: Column) -> Column:
    """Escape text for use as the content of an HTML element."""
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = replace(text, lit(char), lit(entity))
    return text
