"""Streaming annual revenue, deduplicated to the earliest delivery of each invoice line.

An earlier delivery can arrive out of order and must then supersede a later one, which ``dropDuplicates``
cannot do. State is therefore stored in a ledger table, which also keeps per-line state out of executor memory.
Each batch appends entries for the earliest deliveries and reversals for superseded ones, then applies only
those to the totals. Entries are sorted by key, so a batch reads only the ledger pages near its own keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from caskline.analytics.revenue import REVENUE_GROUP_KEYS
from caskline.functions import money
from caskline.functions.clock import sale_year
from caskline.operators.joins import (
    KeySet,
    get_distinct_keys,
    is_hot_key,
    join_hot_keys_apart,
    join_per_key,
)
from caskline.schema import DOUBLE, INT, KEY, LONG, TEXT, TIMESTAMP, columns
from caskline.session import cached
from caskline.sources.table import Table
from caskline.sources.warehouse import Warehouse
from caskline.streaming.runner import start_stream

LANDED_COLUMNS = (KEY, "loaded_at", "store_name", "city", "date", "sale_dollars")
_GROUP_TYPES = {"store_name": TEXT, "city": TEXT, "yearly": INT}
_MEASURES = {"line_count": LONG, "amount_count": LONG, "units": DOUBLE}
LEDGER_SCHEMA = columns(**{KEY: TEXT}, loaded_at=TIMESTAMP, **_GROUP_TYPES, **_MEASURES)
LIVE_REVENUE_SCHEMA = columns(**_GROUP_TYPES, **_MEASURES, sales=DOUBLE)


def live_revenue(warehouse: Warehouse) -> Table:
    """Return the table of running revenue totals."""
    return warehouse.table("live_revenue", LIVE_REVENUE_SCHEMA)


def get_ledger_table(warehouse: Warehouse) -> Table:
    """Return the ledger table of counted deliveries and their reversals."""
    return warehouse.table("live_revenue_ledger", LEDGER_SCHEMA)


def start_live_revenue(
    landing: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Update the revenue totals after each batch of streamed landing rows, which may arrive out of order."""
    ledger = get_ledger_table(warehouse)
    totals = live_revenue(warehouse)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(deliveries(batch_df)) as incoming, cached(
            _get_ledger_candidates(incoming, ledger)
        ) as candidates:
            entries = build_ledger_entries(candidates).unionByName(
                incoming.filter(col(KEY).isNull())
            )
            ledger_write = ledger.append(entries.sortWithinPartitions(KEY), label)
        totals.replace(
            apply_ledger_entries(totals.read(), ledger.scan(ledger_write)), label
        )

    return start_stream(
        landing.select(*LANDED_COLUMNS),
        warehouse,
        "live_revenue",
        process_batch,
        interval,
    )


def deliveries(landing: DataFrame) -> DataFrame:
    """Aggregate landing rows by key, load time and revenue group."""
    return landing.groupBy(KEY, "loaded_at", "store_name", "city", sale_year()).agg(
        count("*").alias("line_count"),
        count("sale_dollars").alias("amount_count"),
        zeroifnull(F.sum(money.units("sale_dollars"))).alias("units"),
    )


def _get_ledger_candidates(incoming: DataFrame, ledger: Table) -> DataFrame:
    """Return incoming deliveries with non-null keys, flagged ``is_new``, and the ledger entries for those keys.

    Deliveries with a null key are not deduplicated and are counted immediately.
    """
    keyed_deliveries = incoming.filter(col(KEY).isNotNull()).withColumn(
        "is_new", lit(True)
    )
    if not ledger.writes():
        return keyed_deliveries
    incoming_keys = KeySet(get_distinct_keys(keyed_deliveries, KEY))
    existing_entries = incoming_keys.matching(
        incoming_keys.within_ranges(ledger.read())
    )
    return keyed_deliveries.unionByName(
        existing_entries.withColumn("is_new", lit(False))
    )


def build_ledger_entries(candidates: DataFrame) -> DataFrame:
    """Build the ledger entries to append for the new deliveries in ``candidates``.

    A new delivery is counted if no row with its key was loaded earlier. Previously counted entries are
    reversed when an earlier delivery for their key arrives.
    """
    is_new = col("is_new")
    loaded_at = col("loaded_at")
    key_stats = candidates.groupBy(KEY).agg(
        F.min(loaded_at).alias("first_now"),
        F.min(when(~is_new, loaded_at)).alias("first_before"),
        count("*").alias("rivals"),
    )
    join_fn = (
        join_per_key
        if key_stats.filter(is_hot_key("rivals")).isEmpty()
        else join_hot_keys_apart
    )
    is_new_earliest = is_new & (loaded_at == col("first_now"))
    is_superseded = (
        ~is_new & (loaded_at == col("first_before")) & (loaded_at > col("first_now"))
    )
    entries = join_fn(candidates, key_stats, KEY).filter(
        is_new_earliest | is_superseded
    )
    signed_measures = {
        name: when(is_new, col(name)).otherwise(-col(name)) for name in _MEASURES
    }
    return entries.withColumns(signed_measures).select(*LEDGER_SCHEMA.names)


def apply_ledger_entries(totals: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ledger entries to the totals, dropping groups whose lines have all been reversed."""
    combined = totals.select(*REVENUE_GROUP_KEYS, *_MEASURES).union(
        entries.select(*REVENUE_GROUP_KEYS, *_MEASURES)
    )
    updated_totals = combined.groupBy(*REVENUE_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
    sales = when(col("amount_count") > 0, money.rounded(money.dollars(col("units"))))
    return updated_totals.filter("line_count > 0").withColumn("sales", sales)
