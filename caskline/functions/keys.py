"""Parse and normalize invoice line keys: an invoice number followed by a five-digit line number."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import left, lit, right, trim, when

from caskline.functions.text import ascii_upper
from caskline.schema import KEY

LINE_NUMBER_LENGTH = 5


def invoice() -> Column:
    """Extract the invoice number from the key; null if the key is too short to contain one."""
    length = F.length(KEY) - LINE_NUMBER_LENGTH
    return when(length > 0, left(KEY, length))


def extract_line_number() -> Column:
    """Extract the trailing line number from the key; null if there is none."""
    digits = right(KEY, lit(LINE_NUMBER_LENGTH))
    return when(digits.rlike(f"[0-9]{{{LINE_NUMBER_LENGTH}}}"), digits).cast("int")


def line_key() -> Column:
    """Normalize inconsistently formatted source keys by trimming spaces and uppercasing ASCII letters."""
    return ascii_upper(trim(KEY))
