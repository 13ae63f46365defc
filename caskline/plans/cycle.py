"""Scheduled tasks: the full cycle, the merge with parallel downstream steps, and the standalone merge.

Each run checkpoints its task, id, timestamp and change feed end offset before writing, and tags every write
with the run's label. After a failure, the next task to start resumes that run with its original steps, without
duplicating writes. Capturing the end offset before the merge also ensures that a change is only archived if
the merge saw its row.
"""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from caskline.functions import clock
from caskline.operators import status
from caskline.plans.merging import merge_landing
from caskline.plans.publish import refresh_revenue
from caskline.sources.table import Write, new_label
from caskline.sources.warehouse import Warehouse

MergeFn = Callable[[Warehouse, datetime, str], Write]

CYCLE_TASK = "cycle"
GRAPH_TASK = "graph"
MERGE_TASK = "merge"
MERGE_AND_NOTIFY_TASK = "notify"

# Steps each task runs between the merge and the run log entry. Steps in the same group run concurrently.
_TASK_STEPS = {
    CYCLE_TASK: [["revenue"], ["archive"], ["report"]],
    GRAPH_TASK: [["revenue", "archive"]],
    MERGE_TASK: [],
    MERGE_AND_NOTIFY_TASK: [["count"]],
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Run metadata, fixed before the first write."""

    run_id: int
    run_time: datetime
    label: str
    feed_start: int
    feed_end: int
    task: str = CYCLE_TASK
    dashboard_url: str | None = None


def get_incomplete_run(warehouse: Warehouse) -> Run | None:
    """Return the run that started but did not complete, if any."""
    state = warehouse.bookmark("run").load()
    if "label" not in state:
        return None
    return Run(**state | {"run_time": datetime.fromisoformat(state["run_time"])})


def _log_step(step: str) -> None:
    log.info("finished step %s", step)


def run_task(
    warehouse: Warehouse,
    task: str,
    as_of: datetime | None = None,
    dashboard_url: str | None = None,
    merge: MergeFn = merge_landing,
    on_step: Callable[[str], None] = _log_step,
    if_changed: bool = False,
    label: str | None = None,
) -> Run | None:
    """Run a task at ``as_of`` (default: now). With ``if_changed``, skip it unless a net change is pending.

    An interrupted run is resumed first. If it belongs to the same task, this call counts as its retry and no
    new run starts. A replay passes a custom ``merge`` that reads an earlier snapshot of landing, and a ``label``
    to look the run up later. ``on_step`` is called with the name of each completed step.
    """
    warehouse = warehouse.pinned()
    if (
        resumed_run := resume_incomplete_run(warehouse, merge, on_step)
    ) and resumed_run.task == task:
        return resumed_run
    if if_changed and not warehouse.feed.has_changes():
        return None
    run_id = get_next_run_id(warehouse)
    feed = warehouse.feed
    label = label or new_label(f"run-{run_id}")
    run = Run(
        run_id,
        clock.resolve_as_of(as_of),
        label,
        feed.consumed(),
        feed.position(),
        task,
        dashboard_url,
    )
    warehouse.bookmark("run").save(
        **asdict(run) | {"run_time": run.run_time.isoformat()}
    )
    _execute_run(warehouse, run, merge, on_step)
    return run


def resume_incomplete_run(
    warehouse: Warehouse,
    merge: MergeFn = merge_landing,
    on_step: Callable[[str], None] = _log_step,
) -> Run | None:
    """Complete the interrupted run, if any, and return it."""
    if run := get_incomplete_run(warehouse):
        log.info("resuming run %d", run.run_id)
        # A pinned warehouse must list the change log before landing, or a later run would archive unmerged rows.
        warehouse.feed.position()
        _execute_run(warehouse, run, merge, on_step)
    return run


def run_cycle(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    dashboard_url: str | None = None,
    on_step: Callable[[str], None] = _log_step,
) -> Run:
    """Merge, refresh annual revenue, archive the changes, enqueue a status report and log the run."""
    return run_task(warehouse, CYCLE_TASK, as_of, dashboard_url, on_step=on_step)


def run_if_changed(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    dashboard_url: str | None = None,
) -> Run | None:
    """Run a cycle if a net change is pending or a cycle is incomplete; otherwise write nothing."""
    return run_task(warehouse, CYCLE_TASK, as_of, dashboard_url, if_changed=True)


def run_fan_out(warehouse: Warehouse, as_of: datetime | None = None) -> Run:
    """Merge and, on success, refresh revenue and archive the changes concurrently."""
    return run_task(warehouse, GRAPH_TASK, as_of)


def run_merge(
    warehouse: Warehouse, as_of: datetime | None = None, notify: bool = False
) -> Run:
    """Merge unconditionally and log the number of rows written, even if it is zero.

    With ``notify``, also append the count to the outbox as plain text and Markdown.
    """
    return run_task(warehouse, MERGE_AND_NOTIFY_TASK if notify else MERGE_TASK, as_of)


def consume_changes(warehouse: Warehouse) -> DataFrame:
    """Archive and return the pending changes without merging. The next merge still picks up their rows."""
    warehouse = warehouse.pinned()
    resume_incomplete_run(warehouse)
    start = warehouse.feed.consumed()
    end = warehouse.feed.position()
    warehouse.feed.consume(warehouse.archive, end)
    return warehouse.archive.scan(
        *warehouse.feed.archived(warehouse.archive, start, end)
    )


def enqueue_status_message(
    warehouse: Warehouse,
    run_id: int,
    merge_metrics_df: DataFrame,
    as_of: datetime | None = None,
    dashboard_url: str | None = None,
    label: str | None = None,
) -> None:
    """Append a run's HTML status message to the outbox without sending it."""
    digest = status.build_status_digest(
        merge_metrics_df, warehouse.history.read(), as_of
    )
    warehouse.outbox.append(
        status.render_status_message(digest, dashboard_url).withColumn(
            "run_id", lit(run_id)
        ),
        label,
    )


def get_next_run_id(warehouse: Warehouse) -> int:
    """Return the maximum id in the run log plus one."""
    last_id = warehouse.bookmark("run").load().get("last_logged")
    if last_id is None:
        last_id = warehouse.run_log.read().agg(F.max("run_id")).first()[0] or 0
    return last_id + 1


def _execute_run(
    warehouse: Warehouse, run: Run, merge: MergeFn, on_step: Callable[[str], None]
) -> None:
    merge_write = merge(warehouse, run.run_time, run.label)
    merge_metrics_df = warehouse.spark.range(0, 1, 1, 1).select(
        warehouse.target.row_count(merge_write).alias("rows_inserted")
    )
    on_step("merge")

    def enqueue_count_messages() -> None:
        warehouse.outbox.append(
            status.build_count_messages(merge_metrics_df).withColumn(
                "run_id", lit(run.run_id)
            ),
            run.label,
        )

    actions = {
        "revenue": lambda: refresh_revenue(warehouse, run.label),
        "archive": lambda: warehouse.feed.consume(warehouse.archive, run.feed_end),
        "report": lambda: enqueue_status_message(
            warehouse,
            run.run_id,
            merge_metrics_df,
            run.run_time,
            run.dashboard_url,
            run.label,
        ),
        "count": enqueue_count_messages,
    }
    for group in _TASK_STEPS[run.task]:
        with ThreadPoolExecutor(len(group)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(warehouse.spark)(actions[step]))
                for step in group[1:]
            ]
            actions[group[0]]()
        for future in futures:
            future.result()
        for step in group:
            on_step(step)
    _log_run(warehouse, run, merge_metrics_df, merge_write)
    on_step("log")


def _count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()


def _count_target_rows(warehouse: Warehouse, merge_write: Write) -> Column:
    """Return the target row count, adding later appends to the last logged or pre-merge count where possible."""
    target = warehouse.target
    state = warehouse.bookmark("target-rows").load()
    if (appends := target.appends_since(state.get("target"))) is not None:
        logged_count_df = warehouse.run_log.scan(
            warehouse.run_log.find(state["label"])
        ).select("target_rows")
        return logged_count_df.scalar() + target.row_count(*appends)
    if (appends := target.appends_since(merge_write.number - 1)) is not None:
        return _count(target.read(merge_write.number - 1)) + target.row_count(*appends)
    return _count(target.read())


def _log_run(
    warehouse: Warehouse, run: Run, merge_metrics_df: DataFrame, merge_write: Write
) -> None:
    """Append a run log entry with the persisted row counts and mark the run complete."""
    if not warehouse.run_log.find(run.label):
        archive_writes = warehouse.feed.archived(
            warehouse.archive, run.feed_start, run.feed_end
        )
        log_columns = {
            "run_id": lit(run.run_id),
            "run_time": clock.at(run.run_time),
            "task": lit(run.task),
            "changes_archived": warehouse.archive.row_count(*archive_writes),
            "target_rows": _count_target_rows(warehouse, merge_write),
        }
        warehouse.run_log.append(merge_metrics_df.withColumns(log_columns), run.label)
        warehouse.bookmark("target-rows").save(
            target=warehouse.target.position(), label=run.label
        )
    warehouse.bookmark("run").save(last_logged=run.run_id)
