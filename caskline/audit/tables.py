"""Reconciliation checks across the landing, target and archive tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from caskline.functions import keys, money
from caskline.functions.clock import sale_year
from caskline.operators.joins import (
    KeySet,
    get_distinct_keys,
    join_hot_keys_apart,
    join_per_key,
)
from caskline.operators.picking import latest_deliveries
from caskline.schema import KEY, SALE_COLUMNS, VALUE_COLUMNS
from caskline.session import materialize


def reconcile(landing: DataFrame, target: DataFrame) -> DataFrame:
    """Compare row counts and revenue per sale year, and count rows whose key is missing from the other table.

    Rows are pre-aggregated by key and year, so each window partition holds one row per year.
    """
    required_columns = (KEY, "date", "sale_dollars")
    combined = landing.select(*required_columns, lit(True).alias("landed")).union(
        target.select(*required_columns, lit(False))
    )
    is_landing = col("landed")
    amount = col("sale_dollars")
    key_year_totals = combined.groupBy(KEY, sale_year()).agg(
        count_if(is_landing).alias("in_landing"),
        count_if(~is_landing).alias("in_target"),
        money.total(when(is_landing, amount)).alias("landing_sales"),
        money.total(when(~is_landing, amount)).alias("target_sales"),
    )
    key_window = Window.partitionBy(KEY)
    state = (
        when(col(KEY).isNull(), "keyless")
        .when(F.max("in_target").over(key_window) == 0, "unmerged")
        .when(F.max("in_landing").over(key_window) == 0, "target only")
    )
    return (
        key_year_totals.withColumn("state", state)
        .groupBy("yearly")
        .agg(
            F.sum("in_landing").alias("landing_rows"),
            F.sum("in_target").alias("target_rows"),
            money.rounded_total_or_zero("landing_sales").alias("landing_sales"),
            money.rounded_total_or_zero("target_sales").alias("target_sales"),
            expr("sum(IF(state = 'unmerged', in_landing, 0))").alias("unmerged_rows"),
            expr("sum(IF(state = 'target only', in_target, 0))").alias(
                "target_only_rows"
            ),
            expr("sum(IF(state = 'keyless', in_landing, 0))").alias(
                "landing_null_keys"
            ),
            expr("sum(IF(state = 'keyless', in_target, 0))").alias("target_null_keys"),
        )
    )


def find_redelivered_lines(landing: DataFrame) -> DataFrame:
    """Return invoice lines loaded more than once, ignoring ASCII case and surrounding spaces in the key.

    ``versions`` counts distinct sets of values, and ``extra_sales`` is the revenue of all deliveries after
    the first. Duplicate keys are detected using four columns; only their rows are compared in full.
    """
    keyed_rows = landing.withColumn("line_key", keys.line_key()).filter(
        "line_key <> ''"
    )
    amount = zeroifnull(money.units("sale_dollars"))
    extra_units = F.sum(amount) - min_by(amount, struct("loaded_at", "row_id"))
    delivery_stats = keyed_rows.groupBy("line_key").agg(
        count("*").alias("deliveries"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        money.rounded(money.dollars(extra_units)).alias("extra_sales"),
    )
    duplicates = materialize(delivery_stats.filter("deliveries > 1"), "redelivered")
    distinct_versions = (
        KeySet(duplicates.select("line_key"))
        .narrow(keyed_rows)
        .select("line_key", *VALUE_COLUMNS)
        .distinct()
    )
    version_counts = distinct_versions.groupBy("line_key").agg(
        count("*").alias("versions")
    )
    return duplicates.join(version_counts, "line_key").select(
        "line_key",
        "deliveries",
        "versions",
        "first_loaded",
        "last_loaded",
        "extra_sales",
    )


def find_missed_corrections(landing: DataFrame, target: DataFrame) -> DataFrame:
    """Return each key and column whose latest landing value matches none of that key's target rows."""
    latest = latest_deliveries(landing, ["row_id", *VALUE_COLUMNS])
    joined = join_hot_keys_apart(
        target,
        latest.select(KEY, "row_id", struct(*VALUE_COLUMNS).alias("latest")),
        KEY,
    )
    mismatch_exprs = [
        expr(f"IF(bool_or({name} <=> latest.{name}), NULL, '{name}')")
        for name in VALUE_COLUMNS
    ]
    mismatches = joined.groupBy(KEY, "row_id").agg(
        array(*mismatch_exprs).alias("missed")
    )
    return mismatches.select(
        KEY, explode("missed").alias("column_name"), "row_id"
    ).filter("column_name IS NOT NULL")


def find_removed_rows(archive: DataFrame, landing: DataFrame) -> DataFrame:
    """Return distinct archived sales that are no longer in landing, with their number of archived copies.

    One aggregation over both tables replaces a 24-column join, so duplicates are combined before the shuffle.
    """
    archived = archive.select(*SALE_COLUMNS, lit(True).alias("archived"))
    candidates = KeySet(
        materialize(archive.select(KEY).distinct(), "archived-keys")
    ).narrow(landing)
    grouped = archived.union(candidates.select(*SALE_COLUMNS, lit(False))).groupBy(
        *SALE_COLUMNS
    )
    sales = grouped.agg(
        count("*").alias("archived_copies"), bool_and("archived").alias("gone")
    )
    return sales.filter("gone").drop("gone")


def find_invoice_gaps(sales: DataFrame) -> DataFrame:
    """Return invoices with gaps in their 1-based line numbers, for example due to a rejected row."""
    lines = sales.select(
        keys.invoice().alias("invoice"), keys.extract_line_number().alias("line")
    )
    invoices = (
        lines.filter("invoice IS NOT NULL AND line > 0")
        .groupBy("invoice")
        .agg(
            F.max("line").alias("last_line"),
            (F.max("line") - count_distinct("line")).alias("missing_lines"),
        )
    )
    return invoices.filter("missing_lines > 0")


def preview_deletes(
    requests: DataFrame, landing: DataFrame, target: DataFrame
) -> DataFrame:
    """Count the rows each delete request would remove and the near misses it would leave.

    A near miss differs from the requested key only in ASCII case or surrounding spaces.
    """
    requested_keys = requests.select(
        "request_id", KEY, keys.line_key().alias("line_key")
    )
    combined = landing.select(KEY, lit(True).alias("landed")).union(
        target.select(KEY, lit(False))
    )
    candidates = KeySet(get_distinct_keys(requested_keys, "line_key")).matching(
        combined.withColumn("line_key", keys.line_key())
    )
    exact_counts = candidates.groupBy(KEY).agg(
        count_if("landed").alias("landing_rows"),
        count_if(~col("landed")).alias("target_rows"),
    )
    delete_count = zeroifnull(col("landing_rows") + col("target_rows"))
    normalized_counts = exact_counts.groupBy(keys.line_key().alias("line_key")).agg(
        F.sum(delete_count).alias("similar_rows")
    )
    return join_per_key(
        join_per_key(requested_keys, exact_counts, KEY, "left"),
        normalized_counts,
        "line_key",
        "left",
    ).select(
        "request_id",
        KEY,
        zeroifnull("landing_rows").alias("landing_rows"),
        zeroifnull("target_rows").alias("target_rows"),
        (zeroifnull("similar_rows") - delete_count).alias("near_misses"),
    )
