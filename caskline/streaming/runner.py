"""Helpers for starting streaming queries and replaying stored rows as a stream."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from caskline.functions import clock
from caskline.session import new_scratch_path
from caskline.sources.folder import escape_glob
from caskline.sources.warehouse import Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handle_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handle_batch(batch_df, label)`` for each micro-batch, checkpointing in the warehouse.

    A batch retried after a failure gets the same label, so writes that use it are idempotent. With an
    ``interval`` such as ``"3 minutes"``, the query runs until stopped; otherwise it processes all available
    data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handle_batch(batch_df, f"{name}-{batch_id}")

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
        .trigger(**_trigger(interval))
        .foreachBatch(process_batch)
        .start()
    )


def start_timer(
    warehouse: Warehouse, name: str, job: Callable[[], object], interval: str | None
) -> StreamingQuery:
    """Call ``job`` every ``interval``, or once if no interval is given.

    The job tracks its own progress in the warehouse, so the timer has no state to resume and uses a new
    checkpoint in the scratch directory.
    """
    spark = warehouse.spark
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    writer = ticks.writeStream.option(
        "checkpointLocation", new_scratch_path(spark, name)
    )
    return writer.trigger(**_trigger(interval)).foreachBatch(lambda *_: job()).start()


def _trigger(interval: str | None) -> dict[str, str | bool]:
    return {"processingTime": interval} if interval else {"availableNow": True}


def split_into_time_batches(
    df: DataFrame, time_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split ``df`` into consecutive ``time_col`` ranges with similar row counts. Nulls go in the first batch."""
    quantiles = percentile_approx(
        time_col, [index / num_batches for index in range(1, num_batches)], 100
    )
    boundaries = df.agg(quantiles).first()[0] if num_batches > 1 else None
    return split_at_boundaries(df, time_col, sorted(set(boundaries or [])))


def split_at_boundaries(
    df: DataFrame, time_col: str, boundaries: list[datetime]
) -> list[DataFrame]:
    """Split ``df`` on ``time_col`` at the ascending ``boundaries``, each the inclusive start of a new batch."""
    batches, remaining = [], df
    for boundary in boundaries:
        batches.append(
            remaining.filter(
                (col(time_col) < clock.at(boundary)) | col(time_col).isNull()
            )
        )
        remaining = df.filter(col(time_col) >= clock.at(boundary))
    return [*batches, remaining]


def replay(
    batches: list[DataFrame],
    input_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Backfill a streaming job from stored rows.

    Each batch is appended to ``input_dir`` as Parquet files. The job is then started on a stream of that
    directory, resumes from its checkpoint, and must terminate once it has processed all available data.
    """
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        start_query(
            batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(
                escape_glob(input_dir)
            )
        ).awaitTermination()
