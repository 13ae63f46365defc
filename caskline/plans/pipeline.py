"""End-to-end pipeline entry points, from staged files to published revenue."""

from datetime import datetime

from caskline.functions import clock
from caskline.plans.cycle import Run, run_cycle, run_if_changed
from caskline.plans.ingest import Loader
from caskline.schema import KEY
from caskline.sources.stage import Stage
from caskline.sources.warehouse import Warehouse
from caskline.streaming.bursts import FAILURE_BURSTS
from caskline.streaming.revenue import get_ledger_table


def create_tables(warehouse: Warehouse) -> None:
    """Create empty landing, target and archive tables, replacing any existing ones.

    Related metadata and derived data are also cleared, so staged files will be reloaded and incomplete
    jobs are discarded. The run log and the outbox are preserved.
    """
    for table in (warehouse.landing, warehouse.target):
        Loader(warehouse, table).forget()
    for job in ("run", "recovery", "delete"):
        warehouse.bookmark(job).clear()
    for table in (warehouse.changes, warehouse.revenue):
        if table.writes():
            table.create()
    for table in (warehouse.landing, warehouse.target, warehouse.archive):
        table.create()


def compact_tables(warehouse: Warehouse) -> None:
    """Compact each table's small appends into larger files. Stop all other jobs first.

    The change log is only compacted when no changes are pending.
    """
    for table in (warehouse.landing, warehouse.target, warehouse.archive):
        table.compact(by_year=True)
    for table in (
        warehouse.history,
        warehouse.quarantine,
        warehouse.outbox,
        warehouse.run_log,
    ):
        if len(table.current()) > 1:
            table.compact()
    warehouse.feed.fold()
    if len((ledger := get_ledger_table(warehouse)).current()) > 1:
        ledger.compact(order_by=KEY)
    FAILURE_BURSTS.compact(warehouse)


def initial_load(
    stage: Stage,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    dashboard_url: str | None = None,
) -> Run:
    """Create the tables, load every staged file and run one cycle."""
    create_tables(warehouse)
    return incremental_run(stage, warehouse, as_of, dashboard_url)


def incremental_run(
    stage: Stage,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    dashboard_url: str | None = None,
) -> Run:
    """Load new staged files and run one cycle.

    If that cycle only resumed an interrupted run and newer changes are still pending, run a second cycle.
    """
    as_of = clock.resolve_as_of(as_of)
    Loader(warehouse).load(stage, as_of=as_of)
    run = run_cycle(warehouse, as_of, dashboard_url)
    return run_if_changed(warehouse, as_of, dashboard_url) or run
