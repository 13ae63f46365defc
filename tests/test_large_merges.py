"""Test that jobs write the target without a shuffle join of sales rows, even when keys are too large to broadcast."""

from datetime import timedelta

import pytest

from caskline.operators import joins
from caskline.queries.catalog import discover_queries
from caskline.schema import INSERT, KEY
from caskline.session import overridden
from caskline.sources.table import Table
from tests.awkward import write_snapshot
from tests.support import HEADER, NOW, make_csv_line, get_physical_plan, sale, values

EARLIER = NOW - timedelta(hours=1)
TABLES = {
    "liquor_landing": [
        sale(key, row_id=i, loaded_at=EARLIER)
        for i, key in enumerate(["A", "B", "B", "C", None])
    ],
    "liquor_target": [sale("A"), sale("D")],
    "landing_changes": [
        sale("C", change_id=1, row_id=3, change_action=INSERT, changed_at=NOW)
    ],
    "staged_files": [{"file_name": "new.csv", "modified_at": EARLIER}],
    "staged_lines": [
        {"file_name": "new.csv", "line_no": i, "line_text": line}
        for i, line in enumerate([HEADER, make_csv_line("E")], 1)
    ],
}
NEW_KEYS = [None, "B", "B", "C"]
# The keys of each job's first write to the target.
EXPECTED_FIRST_WRITE_KEYS = {
    "sync_target_from_changes": ["A", "C", "D"],
    "merge_insert_only": NEW_KEYS,
    "cycle_restart": NEW_KEYS,
    "elt_cycle": NEW_KEYS,
    "fan_out_sinks": NEW_KEYS,
    "annual_revenue_incremental": NEW_KEYS,
    "revenue_after_merge": NEW_KEYS,
    "run_log": NEW_KEYS,
    "merge_count_message": NEW_KEYS,
    "elt_incremental_run": [*NEW_KEYS, "E"],
    "merge_insert_audited": NEW_KEYS,
    "sales_star_schema": NEW_KEYS,
    "scheduled_tasks": [None, "B", "B"],
    "cycle_after_edits": NEW_KEYS,
}


@pytest.mark.parametrize("job", EXPECTED_FIRST_WRITE_KEYS)
def test_first_target_write_avoids_sort_merge_join(spark, tmp_path, monkeypatch, job):
    captured_writes, original_write = [], Table._write

    def intercept_target_write(table, df, *args):
        if table.name != "liquor_target":
            return original_write(table, df, *args)
        captured_writes.append(
            ("SortMergeJoin" in get_physical_plan(df), values(df, KEY))
        )
        raise InterruptedError("reached the target")

    monkeypatch.setattr(joins, "_BYTES_PER_ROW", joins.BROADCAST_BYTES)
    monkeypatch.setattr(Table, "_write", intercept_target_write)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        with pytest.raises(Exception, match="reached the target"):
            discover_queries()[job](spark, write_snapshot(tmp_path, TABLES))
    assert captured_writes == [(False, EXPECTED_FIRST_WRITE_KEYS[job])]
