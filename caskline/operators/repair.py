"""Repair the duplicates and missed updates that an insert-only merge leaves in the target."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from caskline.functions.clock import sold_in_years
from caskline.operators.joins import KeySet, find_duplicate_keys
from caskline.operators.merge import with_audit_timestamps
from caskline.operators.picking import latest_deliveries
from caskline.schema import KEY, SALE_COLUMNS, VALUE_COLUMNS


def deduplicate_target(target: DataFrame) -> DataFrame:
    """Deduplicate the target by key, or by sale values for rows with a null key.

    The oldest row is kept, ordering by creation time, update time and then sale values, with nulls first.
    """
    null_key_values = when(col(KEY).isNull(), struct(*VALUE_COLUMNS)).alias(
        "keyless_values"
    )
    oldest = F.min(struct("created_time", "updated_time", *SALE_COLUMNS)).alias(
        "oldest"
    )
    return (
        target.groupBy(KEY, null_key_values)
        .agg(oldest)
        .select("oldest.*")
        .select(*target.columns)
    )


def resync_keys(
    target: DataFrame, landing: DataFrame, keys: KeySet, as_of: datetime | None = None
) -> DataFrame:
    """Replace the target rows for each of ``keys`` with its latest landing row, or drop them if there is none.

    Rows whose key is unique in landing are used directly. Only rows with duplicate keys are shuffled and compared.
    """
    incoming = keys.matching(landing.filter(col(KEY).isNotNull()))
    duplicate_keys = KeySet(find_duplicate_keys(incoming, KEY))
    unique_rows = duplicate_keys.others(incoming).select(*SALE_COLUMNS)
    latest = unique_rows.unionByName(
        latest_deliveries(duplicate_keys.matching(incoming))
    )
    return keys.others(target).unionByName(with_audit_timestamps(latest, as_of))


def rebuild_year_from_landing(
    landing: DataFrame, year: int, as_of: datetime | None = None
) -> DataFrame:
    """Rebuild target rows from the sales dated in ``year``: the latest row per key, plus all null-key rows."""
    sales = landing.filter(sold_in_years(year))
    null_key_rows = sales.filter(col(KEY).isNull()).select(*SALE_COLUMNS)
    return with_audit_timestamps(
        latest_deliveries(sales).unionByName(null_key_rows), as_of
    )
