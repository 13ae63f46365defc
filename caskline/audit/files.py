"""Audit staged files for problems missed by positional column mapping and file-name deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    nullifzero,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    trim,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from caskline.functions.text import ascii_lower, split_plain
from caskline.operators.joins import join_hot_keys_apart
from caskline.operators.parsing import data_lines, is_blank
from caskline.schema import SALE_SCHEMA
from caskline.session import materialize

HASH_FAN_IN = 8_192
# Delimiters used by upstream sources, with the most common first.
CANDIDATE_DELIMITERS = ",;|\t"


def validate_file_layout(
    lines: DataFrame, schema: StructType = SALE_SCHEMA
) -> DataFrame:
    """Compare each file's header with ``schema`` and count rows with too few or too many fields.

    Header names may differ in ASCII case and use spaces for underscores. ``first_mismatch`` is 1-based,
    equals ``len(schema) + 1`` for extra trailing fields, and is null for a matching header.
    """
    line = col("line_text")
    is_header = col("line_no") == 1
    header_names = transform(
        split_plain(regexp_replace(line, r"\A\uFEFF", "")),
        lambda name: translate(ascii_lower(trim(name)), " ", "_"),
    )
    name_matches = zip_with(
        header_names,
        lit(schema.names),
        lambda actual, expected: actual.eqNullSafe(expected),
    )
    line_stats = lines.select(
        "file_name",
        is_header.alias("is_header"),
        (~is_header & ~is_blank()).alias("is_row"),
        (_count_occurrences(",") + 1).alias("fields"),
        when(is_header, array_position(name_matches, False)).alias("mismatch"),
    )
    is_row = col("is_row")
    field_count = col("fields")
    return line_stats.groupBy("file_name").agg(
        F.max(when(col("is_header"), field_count)).alias("header_fields"),
        nullifzero(F.max("mismatch")).cast("int").alias("first_mismatch"),
        count_if(is_row).alias("data_rows"),
        count_if(is_row & (field_count < len(schema))).alias("short_rows"),
        count_if(is_row & (field_count > len(schema))).alias("long_rows"),
    )


def infer_format_hints(lines: DataFrame) -> DataFrame:
    """Infer CSV format hints for each file that has data rows.

    ``delimiter`` is the most frequent candidate. ``quoted_rows`` counts rows with a double-quoted field,
    and ``month_first_rows`` counts rows with a field that looks like ``MM/dd/yyyy``.
    """

    def count_rows_with_field(pattern: str) -> Column:
        return count_if(
            col("line_text").rlike(
                rf"(?:\A|[{CANDIDATE_DELIMITERS}]){pattern}(?:[{CANDIDATE_DELIMITERS}]|\z)"
            )
        )

    delimiter_counts = array(
        *(F.sum(_count_occurrences(delimiter)) for delimiter in CANDIDATE_DELIMITERS)
    )
    most_frequent_position = array_position(
        delimiter_counts, array_max(delimiter_counts)
    ).cast("int")
    return (
        data_lines(lines)
        .groupBy("file_name")
        .agg(
            substring(lit(CANDIDATE_DELIMITERS), most_frequent_position, 1).alias(
                "delimiter"
            ),
            count("*").alias("data_rows"),
            count_rows_with_field('"(?:[^"]++|"")*+"').alias("quoted_rows"),
            count_rows_with_field('"? *+[0-9]{2}/[0-9]{2}/[0-9]{4} *+"?').alias(
                "month_first_rows"
            ),
        )
    )


def _count_occurrences(char: str) -> Column:
    return octet_length("line_text") - octet_length(replace("line_text", lit(char)))


def compute_content_digests(lines: DataFrame, fan_in: int = HASH_FAN_IN) -> DataFrame:
    """Return an order-sensitive SHA-256 ``digest`` and line count for each file, excluding the header.

    The digest is the root of a Merkle tree ordered by line number, so no task needs a whole file: lines
    are hashed before the shuffle, and ``fan_in`` adjacent hashes are combined at a time.
    """
    nodes = lines.filter("line_no > 1").select(
        "file_name",
        col("line_no").alias("place"),
        unhex(sha2("line_text", 256)).alias("digest"),
        lit(1).alias("data_lines"),
    )
    child_hashes = sort_array(
        collect_list(struct("place", F.hex("digest").alias("hex")))
    )["hex"]
    parent_aggs = (
        unhex(sha2(array_join(child_hashes, ""), 256)).alias("digest"),
        F.sum("data_lines").alias("data_lines"),
    )
    for _ in range(2):
        nodes = nodes.groupBy(
            "file_name", expr(f"place DIV {fan_in:d}").alias("place")
        ).agg(*parent_aggs)
    return nodes.groupBy("file_name").agg(*parent_aggs)


def find_duplicate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier upload, ignoring headers, along with the original's name."""
    digests = materialize(
        compute_content_digests(lines).join(files, "file_name"), "file-digests"
    )
    earliest_file = F.min(struct("modified_at", "file_name"))["file_name"]
    originals = digests.groupBy("digest").agg(earliest_file.alias("original_file"))
    duplicates = join_hot_keys_apart(digests, originals, "digest").filter(
        "file_name <> original_file"
    )
    return duplicates.select("file_name", "original_file", "data_lines")
