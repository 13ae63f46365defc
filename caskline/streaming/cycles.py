"""Run scheduled tasks on a trigger, either live or by replaying a recorded change log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, least
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caskline.functions import clock
from caskline.operators.changes import get_keyless_or_later_rows, get_landing_as_of
from caskline.plans.cycle import (
    CYCLE_TASK,
    GRAPH_TASK,
    MERGE_TASK,
    resume_incomplete_run,
    run_if_changed,
    run_task,
)
from caskline.plans.merging import merge_small_batch, merge_unseen, refresh_known_keys
from caskline.schema import KEY, SALE_SCHEMA, TIMESTAMP, columns
from caskline.session import cached
from caskline.sources.table import Write
from caskline.sources.warehouse import Warehouse
from caskline.streaming.runner import start_stream, start_timer

CYCLE_MINUTES = 3
_MINUTE = timedelta(minutes=1)
_ROW_VALIDITY_SCHEMA = StructType(
    [*SALE_SCHEMA, *columns(inserted_at=TIMESTAMP, deleted_at=TIMESTAMP)]
)
_KEY_SCHEMA = StructType([SALE_SCHEMA[KEY]])


def start_cycles(
    warehouse: Warehouse,
    interval: str = f"{CYCLE_MINUTES} minutes",
    dashboard_url: str | None = None,
) -> StreamingQuery:
    """Run a cycle every ``interval`` if the change feed has pending changes."""
    return start_timer(
        warehouse,
        "cycles",
        lambda: run_if_changed(warehouse, None, dashboard_url),
        interval,
    )


def start_merges(
    warehouse: Warehouse, interval: str = "1 minute", task: str = MERGE_TASK
) -> StreamingQuery:
    """Run ``task`` (default: merge) every ``interval``, even without changes. Use instead of :func:`start_cycles`."""
    return start_timer(warehouse, "merges", lambda: run_task(warehouse, task), interval)


def start_tasks(
    warehouse: Warehouse, dashboard_url: str | None = None
) -> StreamingQuery:
    """Run both schedules until stopped. They share one streaming query, so the tables have a single writer."""

    def on_tick() -> None:
        tick = clock.resolve_as_of().replace(second=0, microsecond=0)
        for task in get_due_tasks(tick):
            run_task(
                warehouse, task, tick, dashboard_url, if_changed=task == CYCLE_TASK
            )

    return start_timer(warehouse, "tasks", on_tick, "1 minute")


def get_due_tasks(tick: datetime) -> list[str]:
    """Return the due tasks: the merge task graph every minute, preceded by the conditional cycle every third."""
    return [GRAPH_TASK] if tick.minute % CYCLE_MINUTES else [CYCLE_TASK, GRAPH_TASK]


class CycleReplay:
    """Replays a recorded change log, running the cycles that the live trigger would have run.

    ``landing`` already reflects all of ``changes``; each cycle reads it as of that cycle's tick.
    A change is assigned to the first tick at or after it. A tick is complete once a later change has arrived,
    so the result does not depend on batch boundaries.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing: DataFrame,
        changes: DataFrame,
        dashboard_url: str | None = None,
        tick_minutes: int = CYCLE_MINUTES,
    ):
        self._warehouse = warehouse
        self._landing = landing
        self._changes = changes
        self._dashboard_url = dashboard_url
        self._tick = clock.ceil_time(col("changed_at"), tick_minutes)
        self._open_tick = warehouse.bookmark("replay-tick")

    def start(self, changes: DataFrame) -> StreamingQuery:
        """Process all available changes in the stream, then stop. Batches must arrive in ``changed_at`` order."""
        return start_stream(
            changes.withColumn("tick", self._tick),
            self._warehouse,
            "replay",
            self._receive,
        )

    def finish(self) -> None:
        """Run the remaining ticks that no later change has completed. Call this after the stream terminates."""
        self._run_ticks_before(datetime.max)

    def _run_ticks_before(self, cutoff: datetime) -> None:
        if state := self._open_tick.load():
            self._run(CYCLE_TASK, datetime.fromisoformat(state["tick"]))

    def _run(self, task: str, tick: datetime) -> None:
        """Run ``task`` at ``tick`` unless that run has already completed."""
        warehouse = self._warehouse.pinned()
        label = f"{task}-{tick:%Y%m%dT%H%M}"
        resume_incomplete_run(warehouse, self._merge)
        if not warehouse.run_log.find(label):
            run_task(
                warehouse,
                task,
                tick,
                self._dashboard_url,
                self._merge,
                if_changed=task == CYCLE_TASK,
                label=label,
            )

    def _merge(self, warehouse: Warehouse, tick: datetime, label: str) -> Write:
        """Merge the landing snapshot as of ``tick`` into the target.

        After a full merge, an append-only target can only be missing null-key rows and rows inserted since.
        The first merge stages those rows, along with their matching target keys. Later merges skip the
        landing table and read only the target rows appended after the first merge.
        """
        target = warehouse.target
        bookmark = warehouse.bookmark("replay-merge")
        state = bookmark.load()
        staging_table = warehouse.table("replay_rows", _ROW_VALIDITY_SCHEMA)
        known_keys = warehouse.table("replay_keys", _KEY_SCHEMA)
        base_version = state.get("compared")
        if (appends := target.appends_since(base_version)) is None:
            write = merge_unseen(
                get_landing_as_of(self._landing, self._changes, tick),
                target,
                tick,
                label,
            )
            staging_table.replace(
                get_keyless_or_later_rows(self._landing, self._changes, tick), label
            )
            refresh_known_keys(staging_table.read(), target, known_keys, label)
            base_version = write.number
        else:
            as_of = clock.at(tick)
            last_tick = clock.at(datetime.fromisoformat(state["tick"]))
            inserted_at = col("inserted_at")
            deleted_at = col("deleted_at")
            active_rows = staging_table.read().filter(
                (inserted_at.isNull() | (inserted_at <= as_of))
                & (deleted_at.isNull() | (deleted_at > as_of))
            )
            target_keys = known_keys.read().union(target.scan(*appends).select(KEY))
            write = merge_small_batch(
                active_rows.filter(isnull(KEY) | (inserted_at > last_tick)),
                target,
                tick,
                label,
                target_keys,
            )
        bookmark.save(compared=base_version, tick=tick.isoformat())
        return write

    def _receive(self, batch_df: DataFrame, batch_label: str) -> None:
        change_log = self._warehouse.changes
        with cached(batch_df):
            for tick in sorted(
                row.tick for row in batch_df.select("tick").distinct().collect()
            ):
                label = f"{batch_label}-{tick:%Y%m%dT%H%M}"
                if change_log.find(label):
                    continue
                if tick.isoformat() > self._open_tick.load().get("tick", ""):
                    self._run_ticks_before(tick)
                    self._open_tick.save(tick=tick.isoformat())
                change_log.append(batch_df.filter(col("tick") == clock.at(tick)), label)


class TaskReplay(CycleReplay):
    """Replays both schedules for every minute from ``first_tick`` through ``last_tick``.

    Earlier changes are all pending at the first tick, and later ones are still pending at the end.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing: DataFrame,
        changes: DataFrame,
        first_tick: datetime,
        last_tick: datetime,
        dashboard_url: str | None = None,
    ):
        if (
            any(tick.second or tick.microsecond for tick in (first_tick, last_tick))
            or last_tick < first_tick
        ):
            raise ValueError(
                "ticks fall on whole minutes, the last not before the first"
            )
        super().__init__(warehouse, landing, changes, dashboard_url, tick_minutes=1)
        self._first_tick = first_tick
        self._end = last_tick + _MINUTE
        self._tick = least(
            greatest(self._tick, clock.at(first_tick)), clock.at(self._end)
        )

    def _run_ticks_before(self, cutoff: datetime) -> None:
        state = self._open_tick.load()
        tick = datetime.fromisoformat(state["tick"]) if state else self._first_tick
        while tick < min(cutoff, self._end):
            for task in get_due_tasks(tick):
                self._run(task, tick)
            tick += _MINUTE
