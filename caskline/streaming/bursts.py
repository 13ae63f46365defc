"""Incremental sessionization of failed loads into bursts, including arbitrarily late events.

Time is bucketed into slots the length of the session gap, so a slot never contains two bursts and a failure
can only link to its own slot and the two adjacent ones. Each batch appends its failure counts per slot and
file, reads only the slots of the affected bursts, and appends the recomputed bursts with retractions of their
previous versions. Spark's state store is not used, and no data is rewritten until compaction.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from caskline.functions import clock
from caskline.operators.asof import with_next_timestamp
from caskline.operators.joins import KeySet, join_adaptive
from caskline.schema import INT, LOAD_FAILED, LONG, TEXT, TIMESTAMP, columns
from caskline.session import cached
from caskline.sources.table import Table
from caskline.sources.warehouse import Warehouse
from caskline.streaming.runner import start_stream

BURST_GAP_MINUTES = 30

FILE_SLOTS_SCHEMA = columns(
    slot=LONG, file_name=TEXT, earliest=TIMESTAMP, latest=TIMESTAMP, failures=LONG
)
BURST_LOG_SCHEMA = columns(
    first_slot=LONG,
    last_slot=LONG,
    burst_start=TIMESTAMP,
    burst_end=TIMESTAMP,
    failures=LONG,
    files=LONG,
    sign=INT,
)


def failure_slots(history: DataFrame) -> DataFrame:
    """Count failed loads per file and time slot."""
    load_time = col("last_load_time")
    return (
        history.filter((col("status") == LOAD_FAILED) & load_time.isNotNull())
        .groupBy(
            clock.interval_index(load_time, BURST_GAP_MINUTES).alias("slot"),
            "file_name",
        )
        .agg(
            F.min(load_time).alias("earliest"),
            F.max(load_time).alias("latest"),
            count("*").alias("failures"),
        )
    )


def compute_burst_ends(file_slots: DataFrame) -> DataFrame:
    """Return each ``slot`` with the ``burst_end`` of the burst it belongs to.

    A session window over all files would sort every failure in a single task. Instead, a slot ends a burst
    unless the next slot's first failure is within the gap, and each slot is assigned the first such end at
    or after it.
    """
    slots = file_slots.groupBy("slot").agg(
        F.min("earliest").alias("opens"), F.max("latest").alias("closes")
    )
    burst_ends = (
        slots.join(
            slots.selectExpr("slot - 1 AS slot", "opens AS next_opens"), "slot", "left"
        )
        .filter(
            isnull("next_opens")
            | (col("next_opens") > col("closes") + clock.minutes(BURST_GAP_MINUTES))
        )
        .select(col("closes").alias("burst_end"))
    )
    return with_next_timestamp(
        slots.select("slot", "opens"), "opens", burst_ends, "burst_end"
    ).drop("opens")


class BurstMonitor:
    """Tracks bursts of two or more failures, each within the session gap of the previous one."""

    name = "failure_burst_log"

    def start(
        self, history: DataFrame, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start processing a stream of load history rows, which may arrive out of order."""
        return start_stream(
            history, warehouse, self.name, partial(self._post, warehouse), interval
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the bursts detected so far."""
        return _get_unretracted_bursts(self._log(warehouse).read()).drop(
            "first_slot", "last_slot", "sign"
        )

    def compact(self, warehouse: Warehouse) -> None:
        """Compact the slot table and burst log into time-ordered files, dropping retracted bursts."""
        burst_log = self._log(warehouse)
        if len(burst_log.current()) > 1:
            self._slots(warehouse).compact(order_by="slot")
            burst_log.replace(
                _get_unretracted_bursts(burst_log.read()).orderBy("first_slot")
            )

    def _post(self, warehouse: Warehouse, batch_df: DataFrame, label: str) -> None:
        slot_table = self._slots(warehouse)
        burst_log = self._log(warehouse)
        new_slots = slot_table.scan(
            slot_table.append(
                failure_slots(batch_df).sortWithinPartitions("slot"), label
            )
        )
        nearby_slots = _explode_slot_range(
            new_slots, col("slot") - 1, col("slot") + 1
        ).distinct()
        min_slot, max_slot = nearby_slots.agg(F.min("slot"), F.max("slot")).first()
        if min_slot is None or burst_log.find(label):
            return
        bursts = _get_unretracted_bursts(
            burst_log.read().filter(
                f"last_slot >= {min_slot} AND first_slot <= {max_slot}"
            )
        )
        affected = _explode_slot_range(
            bursts, bursts.first_slot, bursts.last_slot, "*"
        ).join(nearby_slots, "slot", "left_semi")
        with (
            cached(affected.drop("slot").distinct()) as stale_bursts,
            cached(
                _explode_slot_range(stale_bursts, col("first_slot"), col("last_slot"))
                .union(nearby_slots)
                .distinct()
            ) as dirty_slots,
            cached(KeySet(dirty_slots).matching(slot_table.read())) as file_slots,
            cached(compute_burst_ends(file_slots)) as burst_ends,
        ):
            new_bursts = (
                join_adaptive(file_slots, burst_ends, "slot")
                .groupBy("burst_end")
                .agg(
                    F.min("slot").alias("first_slot"),
                    F.max("slot").alias("last_slot"),
                    F.min("earliest").alias("burst_start"),
                    F.sum("failures").alias("failures"),
                    count_distinct("file_name").alias("files"),
                    lit(1).alias("sign"),
                )
            )
            entries = new_bursts.filter("failures > 1").unionByName(
                stale_bursts.withColumn("sign", lit(-1))
            )
            burst_log.append(entries.sortWithinPartitions("first_slot"), label)

    def _slots(self, warehouse: Warehouse) -> Table:
        return warehouse.table("failure_slots", FILE_SLOTS_SCHEMA)

    def _log(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.name, BURST_LOG_SCHEMA)


def _get_unretracted_bursts(entries: DataFrame) -> DataFrame:
    """Return the bursts that have not been retracted."""
    return (
        entries.groupBy(*BURST_LOG_SCHEMA.names[:-1])
        .agg(F.sum("sign").cast("int").alias("sign"))
        .filter("sign > 0")
    )


def _explode_slot_range(
    df: DataFrame, first_slot: Column, last_slot: Column, *keep_columns: str
) -> DataFrame:
    return df.select(
        *keep_columns, explode(sequence(first_slot, last_slot)).alias("slot")
    )


FAILURE_BURSTS = BurstMonitor()
