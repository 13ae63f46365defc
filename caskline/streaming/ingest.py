"""Incremental ingestion of files as they arrive."""

from datetime import datetime
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from caskline.plans.cycle import Run, run_if_changed
from caskline.plans.ingest import FILES_PER_LOAD, Loader
from caskline.sources.stage import Stage
from caskline.sources.table import Table
from caskline.sources.warehouse import Warehouse
from caskline.streaming.runner import start_timer


def start_ingest(
    stage: Stage,
    warehouse: Warehouse,
    destination: Table | None = None,
    interval: str | None = None,
    as_of: datetime | None = None,
    files_per_batch: int = FILES_PER_LOAD,
) -> StreamingQuery:
    """Poll the stage and load each new path once into ``destination`` (default: the landing table).

    Each trigger compares the stage with the load history, so neither a retried batch nor a lost checkpoint
    loads a file twice. Spark's file source would mark a still-empty file as processed and never load it.
    """
    loader = Loader(warehouse, destination)
    load_files = partial(
        loader.load, stage, as_of=as_of, files_per_load=files_per_batch
    )
    return start_timer(
        warehouse, f"watch-{loader.destination.name}", load_files, interval
    )


def catch_up(
    stage: Stage,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    dashboard_url: str | None = None,
) -> Run | None:
    """Ingest the backlog of staged files, run one cycle if there are pending changes, then stop."""
    start_ingest(stage, warehouse, as_of=as_of).awaitTermination()
    return run_if_changed(warehouse, as_of, dashboard_url)
