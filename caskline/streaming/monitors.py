"""Streaming aggregations over the change log and load history, persisted after every batch.

Spark's state store holds one small row per group. There is no watermark, so late data is never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, to_date, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caskline.functions import money
from caskline.functions.clock import sale_year
from caskline.schema import (
    DATE,
    DOUBLE,
    INSERT,
    INT,
    LOAD_FAILED,
    LOAD_STATUSES,
    LOADED,
    LONG,
    PARTIALLY_LOADED,
    TEXT,
    columns,
)
from caskline.session import overridden
from caskline.sources.table import Table
from caskline.sources.warehouse import Warehouse
from caskline.streaming.runner import start_stream


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation materialized in a table."""

    name: str
    schema: StructType
    aggregate: Callable[[DataFrame], DataFrame]

    def table(self, warehouse: Warehouse) -> Table:
        """Return the output table."""
        return warehouse.table(self.name, self.schema)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the latest aggregation result."""
        return self.table(warehouse).read()

    def start(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start aggregating ``stream_df``, replacing the output table after each batch.

        Every state partition writes a file per batch, and the partition count is fixed on the first run. It
        defaults to the number of cores, since the session's shuffle partition count is tuned for large tables.
        """
        spark = stream_df.sparkSession
        num_partitions = state_partitions or spark.sparkContext.defaultParallelism
        write_batch = partial(self._store, warehouse)
        with overridden(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            return start_stream(
                self.aggregate(stream_df),
                warehouse,
                self.name,
                write_batch,
                interval,
                "complete",
            )

    def _store(self, warehouse: Warehouse, totals: DataFrame, label: str) -> None:
        output_table = self.table(warehouse)
        if output_table.find(label):
            # Force evaluation of a retried batch, since Spark only commits state for batches it computes.
            totals.write.format("noop").mode("append").save()
        output_table.replace(totals, label)


def store_deltas(changes: DataFrame) -> DataFrame:
    """Compute the net change in yearly totals per store name, adding inserts and subtracting deletes."""
    sign = when(col("change_action") == INSERT, 1).otherwise(-1)
    return (
        changes.filter(col("date").isNotNull())
        .groupBy(sale_year("sale_year"), "store_name")
        .agg(
            F.sum(sign).alias("net_rows"),
            money.rounded_total_or_zero(sign * col("sale_dollars")).alias("net_sales"),
            zeroifnull(F.sum(sign * col("bottles_sold"))).alias("net_bottles"),
        )
    )


def load_health(history: DataFrame) -> DataFrame:
    """Compute daily load counts by status, and the row reject rate for loads that report both row counts."""
    status = col("status")
    has_row_counts = col("rows_parsed").isNotNull() & col("rows_loaded").isNotNull()
    daily_stats = (
        history.filter(col("last_load_time").isNotNull())
        .groupBy(to_date("last_load_time").alias("load_day"))
        .agg(
            count_if(status == LOADED).alias("loaded"),
            count_if(status == PARTIALLY_LOADED).alias("partially_loaded"),
            count_if(status == LOAD_FAILED).alias("failed"),
            count_if(~status.isin(*LOAD_STATUSES)).alias("other_status"),
            F.sum(when(has_row_counts, col("rows_parsed")).otherwise(0)).alias(
                "total_parsed"
            ),
            F.sum(when(has_row_counts, col("rows_loaded")).otherwise(0)).alias(
                "total_loaded"
            ),
        )
    )
    return daily_stats.withColumn(
        "reject_rate", expr("try_divide(total_parsed - total_loaded, total_parsed)")
    )


STORE_DELTAS = Monitor(
    "store_deltas",
    columns(
        sale_year=INT,
        store_name=TEXT,
        net_rows=LONG,
        net_sales=DOUBLE,
        net_bottles=LONG,
    ),
    store_deltas,
)
LOAD_HEALTH = Monitor(
    "load_health",
    columns(
        load_day=DATE,
        loaded=LONG,
        partially_loaded=LONG,
        failed=LONG,
        other_status=LONG,
        total_parsed=LONG,
        total_loaded=LONG,
        reject_rate=DOUBLE,
    ),
    load_health,
)
