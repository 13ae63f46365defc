"""Normalisation of names and codes, so that variants of the same value aggregate together."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lpad,
    nullif,
    regexp_replace,
    trim,
    upper,
    when,
)

from caskline.operators.joins import join_adaptive
from caskline.operators.picking import get_mode_per_key
from caskline.session import materialize

NAME_COLUMNS = ("store_name", "address", "city", "county")
CODE_COLUMNS = ("zip_code", "county_number", "category")
ZIP_DIGITS = 5


def clean_sales(sales: DataFrame) -> DataFrame:
    """Normalise names and codes, and fill missing county numbers with the most frequent value for the county.

    Amounts are unchanged and the operation is idempotent.
    """
    cleaned = sales.withColumns(
        {name: _normalize_name(name) for name in NAME_COLUMNS}
        | {name: _normalize_code(name) for name in CODE_COLUMNS}
    )
    is_short_zip = col("zip_code").rlike(rf"\A[0-9]{{1,{ZIP_DIGITS - 1}}}\z")
    cleaned = cleaned.withColumn(
        "zip_code",
        when(is_short_zip, lpad("zip_code", ZIP_DIGITS, "0")).otherwise(
            cleaned.zip_code
        ),
    )
    county_modes = get_mode_per_key(
        cleaned.dropna(subset=["county", "county_number"]), ["county"], "county_number"
    )
    joined = join_adaptive(
        cleaned,
        materialize(county_modes.toDF("county", "usual_number"), "counties"),
        "county",
        "left",
    )
    return joined.withColumn(
        "county_number", coalesce("county_number", "usual_number")
    ).select(*sales.columns)


def _normalize_name(col_name: str) -> Column:
    return nullif(upper(regexp_replace(trim(col_name), " {2,}", " ")), lit(""))


def _normalize_code(col_name: str) -> Column:
    """Trim a code and strip the ``.0`` suffix that spreadsheets add (306.0 becomes 306). Empty codes become null."""
    return nullif(regexp_replace(trim(col_name), r"\A([0-9]+)\.0\z", "$1"), lit(""))
