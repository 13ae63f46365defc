"""Check random sequences of jobs, crashes and table maintenance against a pure-Python model of the pipeline."""

import random
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, field

import pytest

from caskline import Loader, Warehouse, run_if_changed
from caskline.plans.edits import delete_lines
from caskline.plans.pipeline import compact_tables
from caskline.schema import KEY
from tests.faults import Crash, crash_after_write, crash_before_write
from tests.support import (
    make_csv_line,
    remove_superseded_files,
    upload_to_stage,
    values,
)

TABLES_WRITTEN_BY_OPERATION = {
    "load": ["liquor_landing", "landing_changes", "copy_history"],
    "delete": ["landing_changes", "liquor_landing", "liquor_target"],
    "cycle": ["liquor_target", "sales_final", "liquor_archive", "outbox", "cycle_runs"],
}


@dataclass
class ReferenceModel:
    """In-memory pipeline model with (key, amount) rows. Amounts are unique, so they also identify rows."""

    landing: list = field(default_factory=list)
    target: list = field(default_factory=list)
    archive: list = field(default_factory=list)
    pending: set = field(default_factory=set)
    inserted: list = field(default_factory=list)

    def load(self, rows: list) -> None:
        self.landing += rows
        self.pending |= set(rows)

    def delete(self, key: str) -> None:
        self.pending ^= {row for row in self.landing if row[0] == key}
        self.landing = [row for row in self.landing if row[0] != key]
        self.target = [row for row in self.target if row[0] != key]

    def cycle(self) -> None:
        if self.pending:
            existing_keys = {key for key, _ in self.target if key}
            new_rows = [row for row in self.landing if row[0] not in existing_keys]
            self.target += new_rows
            self.inserted.append(len(new_rows))
            self.archive += self.pending
            self.pending = set()


@pytest.mark.parametrize("seed", [1])
def test_tables_match_reference_model(spark, warehouse, stage, seed):
    rng, model = random.Random(seed), ReferenceModel()

    def crash_and_retry(operation: str, job: Callable[[Warehouse], object]) -> None:
        """Inject a crash at a random write, sometimes compact and vacuum before recovery, then rerun the job."""
        with rng.choice([crash_before_write, crash_after_write])(
            rng.choice(TABLES_WRITTEN_BY_OPERATION[operation])
        ), suppress(Crash):
            job(Warehouse(spark, warehouse.root))
        if rng.random() < 0.4:
            compact_tables(warehouse)
            remove_superseded_files(warehouse)
        job(Warehouse(spark, warehouse.root))

    for day in range(4):
        rows = [(rng.choice([None, *"ABCDE"]), float(10 * day + i)) for i in range(4)]
        lines = (
            make_csv_line(
                key or "", date=f"202{day % 3}-01-01", sale_dollars=str(amount)
            )
            for key, amount in rows
        )
        upload_to_stage(stage, f"{day}.csv", *lines)
        crash_and_retry("load", lambda wh: Loader(wh).load(stage))
        model.load(rows)
        if rng.random() < 0.6:
            key = rng.choice("ABCDE")
            crash_and_retry("delete", lambda wh: delete_lines(wh, key))
            model.delete(key)
        crash_and_retry("cycle", run_if_changed)
        model.cycle()

    for table_name in ("landing", "target", "archive"):
        actual_rows = values(getattr(warehouse, table_name).read(), KEY, "sale_dollars")
        assert sorted(actual_rows, key=repr) == sorted(
            getattr(model, table_name), key=repr
        ), table_name
    assert values(warehouse.run_log.read(), "run_id", "rows_inserted") == list(
        enumerate(model.inserted, start=1)
    )
    assert warehouse.outbox.read().count() == len(model.inserted)
    assert sum(values(warehouse.revenue.read(), "sales")) == sum(
        amount for _, amount in model.target
    )
