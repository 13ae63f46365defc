"""Parse text lines into typed rows, recording the error for each invalid row."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    format_string,
    lit,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from caskline.functions import clock
from caskline.functions.convert import convert
from caskline.functions.text import split_plain, split_quoted, unquote
from caskline.schema import (
    LOAD_FAILED,
    LOADED,
    PARTIALLY_LOADED,
    QUARANTINE_SCHEMA,
    SALE_SCHEMA,
    TEXT,
)


@dataclass(frozen=True)
class CsvFormat:
    """CSV parsing options. Multiline records are not supported.

    ``quote`` is the character that may enclose a field; if unset, quotes are treated as literal text. With
    ``allow_ragged``, missing fields are null and extra ones are dropped; otherwise such a row is invalid.
    ``month_first`` also accepts ``MM/dd/yyyy`` dates. If ``line_end`` is unset, CR, LF and CRLF all end a line.
    """

    delimiter: str = ","
    header_lines: int = 1
    quote: str | None = None
    allow_ragged: bool = True
    month_first: bool = False
    line_end: str | None = None

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1:
            raise ValueError("the delimiter must be one character")
        if self.quote is not None and (
            len(self.quote) != 1 or self.quote == self.delimiter
        ):
            raise ValueError("the quote must be one character other than the delimiter")
        if self.header_lines < 0:
            raise ValueError("the number of header lines cannot be negative")


def is_blank() -> Column:
    """Return a predicate that is true when ``line_text`` is empty or contains only spaces."""
    return trim("line_text") == ""


def data_lines(lines: DataFrame, csv_format: CsvFormat = CsvFormat()) -> DataFrame:
    """Filter header and blank lines out of the numbered ``lines``."""
    return lines.filter((col("line_no") > csv_format.header_lines) & ~is_blank())


def split_fields(
    lines: DataFrame,
    csv_format: CsvFormat = CsvFormat(),
    schema: StructType = SALE_SCHEMA,
) -> DataFrame:
    """Split ``line_text`` into string columns, named by position from ``schema``. Empty fields become null.

    ``field_count`` is the number of fields on the line, or null if its quoting is malformed.
    """
    line = col("line_text")
    delimiter = csv_format.delimiter
    quote = csv_format.quote
    if quote:
        fields = transform(
            split_quoted(line, delimiter, quote), lambda field: unquote(field, quote)
        )
    else:
        fields = split_plain(line, delimiter)
    tokenized = _with_computed_once(lines, "fields", fields)
    return tokenized.selectExpr(
        *lines.columns,
        "array_size(fields) AS field_count",
        *(
            f"nullif(get(fields, {index}), '') AS `{name}`"
            for index, name in enumerate(schema.names)
        ),
    )


def convert_fields(
    df: DataFrame,
    structural_error: Column,
    schema: StructType,
    month_first: bool = False,
) -> DataFrame:
    """Convert string columns to their types in ``schema`` and record any conversion errors.

    ``error_column`` and ``error_value`` identify the first invalid field, and ``bad_fields`` counts all invalid
    fields. ``error`` is null for a valid row; a non-null ``structural_error`` takes precedence over field errors.
    """
    typed_columns = [field.name for field in schema if field.dataType != TEXT]
    conversions = [
        convert(col(name), schema[name].dataType, month_first).alias(name)
        for name in typed_columns
    ]
    converted = _with_computed_once(df, "typed", struct(*conversions))
    error_conditions = {
        name: f"`{name}` IS NOT NULL AND typed.`{name}` IS NULL"
        for name in typed_columns
    }
    error_exprs = [
        f"IF({condition}, array('{name}', `{name}`), NULL)"
        for name, condition in error_conditions.items()
    ]
    first_error = F.expr(
        f"coalesce({', '.join([*error_exprs, 'CAST(NULL AS array<string>)'])})"
    )
    validated = _with_computed_once(converted, "fault", first_error)
    column = col("fault")[0]
    value = col("fault")[1]
    value_error = concat(lit("column "), column, lit(" cannot take '"), value, lit("'"))
    output_columns = {
        **{name: col(f"typed.`{name}`") for name in typed_columns},
        "bad_fields": F.expr(
            " + ".join(
                ["0", *(f"int({condition})" for condition in error_conditions.values())]
            )
        ),
        "error_column": column,
        "error_value": value,
        "error": coalesce(structural_error, value_error),
    }
    return validated.withColumns(output_columns).drop("typed", "fault")


def _with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column by exploding a single-element array, so it is evaluated only once.

    A projection would be inlined into every downstream filter and collapsed with adjacent projections into a
    method too large for the JIT compiler, which makes parsing several times slower. A generator prevents both.
    """
    return df.withColumn(name, explode(array(expr)))


def parse_lines(
    lines: DataFrame,
    csv_format: CsvFormat = CsvFormat(),
    schema: StructType = SALE_SCHEMA,
) -> DataFrame:
    """Add the typed columns of ``schema``, and the error columns of :func:`convert_fields`, to each line."""
    structural_error = when(
        col("field_count").isNull(), "a quoted field is not closed properly"
    )
    if not csv_format.allow_ragged:
        structural_error = coalesce(
            structural_error, _field_count_error(col("field_count"), schema)
        )
    return convert_fields(
        split_fields(lines, csv_format, schema),
        structural_error,
        schema,
        csv_format.month_first,
    )


def parse_entries(entries: DataFrame, schema: StructType = SALE_SCHEMA) -> DataFrame:
    """Map the ``literals`` of manual entries to columns by position and convert them with :func:`convert_fields`.

    This is stricter than a file load: an entry needs exactly one value per column, and an empty string is
    not treated as null.
    """
    value_exprs = [
        f"get(literals, {index}) AS `{name}`" for index, name in enumerate(schema.names)
    ]
    count_error = _field_count_error(zeroifnull(array_size("literals")), schema)
    return convert_fields(entries.selectExpr("*", *value_exprs), count_error, schema)


def _field_count_error(count: Column, schema: StructType) -> Column:
    return when(
        count != len(schema),
        format_string(f"%d values for {len(schema)} columns", count),
    )


def compute_line_offsets(scanned: DataFrame) -> DataFrame:
    """Compute, for each file split, the offset that converts a ``position`` to its line number.

    Only one row per split is shuffled, however many lines a file has.
    """
    splits = scanned.groupBy("file_name", "split_start").agg(
        F.min("position").alias("first_position"), F.count("*").alias("lines")
    )
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = (
        zeroifnull(F.sum("lines").over(preceding_splits)) + 1 - col("first_position")
    )
    return splits.select("file_name", "split_start", offset.alias("line_offset"))


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows that parsed without errors."""
    return parsed.filter("error IS NULL")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source location and first invalid field."""
    return parsed.filter("error IS NOT NULL").select(*QUARANTINE_SCHEMA.names)


def build_load_history(parsed: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Build one load history row per file from all its parsed lines; ``is_row`` flags the data lines.

    A file is loaded if it has no invalid rows (including a header-only file), and failed if all rows are invalid.
    """
    is_invalid = col("is_row") & col("error").isNotNull()
    counts = parsed.groupBy("file_name").agg(
        count_if("is_row").alias("rows_parsed"),
        count_if(col("is_row") & ~is_invalid).alias("rows_loaded"),
    )
    first_errors = (
        parsed.filter(is_invalid)
        .groupBy("file_name")
        .agg(
            F.min(struct("line_no", "error_column", "error_value", "error")).alias(
                "first"
            )
        )
    )
    status = (
        when(col("rows_loaded") == col("rows_parsed"), LOADED)
        .when(col("rows_loaded") == 0, LOAD_FAILED)
        .otherwise(PARTIALLY_LOADED)
    )
    return counts.join(first_errors, "file_name", "left").select(
        "file_name",
        clock.at(as_of).alias("last_load_time"),
        status.alias("status"),
        "rows_parsed",
        "rows_loaded",
        col("first.error_column").alias("first_error_column"),
        col("first.error_value").alias("first_error_value"),
        F.expr("concat('line ', first.line_no, ': ', first.error)").alias(
            "first_error_message"
        ),
    )
