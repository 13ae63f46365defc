"""Ingestion tests using files on disk. All malformed lines and corrupt files are synthetic."""

import gzip
import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from caskline import CsvFormat, Loader, Stage, Warehouse
from caskline.audit.loads import summarize_backlog
from caskline.operators.parsing import parse_lines
from caskline.plans.ingest import recover_quarantined_rows
from caskline.plans.pipeline import create_tables
from caskline.schema import KEY, STAGED_FILES_SCHEMA, STAGED_LINES_SCHEMA
from caskline.session import overridden
from caskline.sources.folder import Folder
from caskline.sources.restore import create_empty_stage, restore_files
from caskline.streaming.ingest import catch_up, start_ingest
from tests.faults import Crash, crash_after_write
from tests.support import (
    HEADER,
    NOW,
    make_csv_line,
    make_df,
    list_table_files,
    upload_to_stage,
    values,
)


def get_load_outcomes(warehouse: Warehouse) -> dict:
    cols = ("file_name", "status", "rows_parsed", "rows_loaded", "first_error_column")
    return {
        name: tuple(rest) for name, *rest in values(warehouse.history.read(), *cols)
    }


def test_load_records_outcome_per_file(warehouse, stage):
    upload_to_stage(
        stage, "sound.csv", make_csv_line("A"), "", "   ", make_csv_line("A")
    )
    upload_to_stage(stage, "ragged.csv", "B,2021-06-01", make_csv_line("C") + ",x,y")
    upload_to_stage(
        stage,
        "partial.csv",
        make_csv_line("D"),
        make_csv_line(date="2021-02-30", pack="x"),
        make_csv_line(pack="y"),
    )
    upload_to_stage(
        stage,
        "failed.csv",
        make_csv_line(sale_dollars="$1"),
        make_csv_line(sale_dollars=" "),
    )
    upload_to_stage(stage, "header only.csv")
    upload_to_stage(
        stage, "no header.csv", make_csv_line("lost"), make_csv_line("E"), header=None
    )
    upload_to_stage(stage, "blank first line.csv", make_csv_line("F"), header="")
    upload_to_stage(stage, "zero bytes.csv", header=None)
    upload_to_stage(stage, "_uploading.csv", make_csv_line("early"))

    assert Loader(warehouse).load(stage, as_of=NOW) == 7
    assert get_load_outcomes(warehouse) == {
        "sound.csv": ("Loaded", 2, 2, None),
        "ragged.csv": ("Loaded", 2, 2, None),
        "partial.csv": ("Partially loaded", 3, 1, "date"),
        "failed.csv": ("Load failed", 2, 0, "sale_dollars"),
        "header only.csv": ("Loaded", 0, 0, None),
        "no header.csv": ("Loaded", 1, 1, None),
        "blank first line.csv": ("Loaded", 1, 1, None),
    }
    assert values(warehouse.landing.read(), KEY) == list("AABCDEF")
    assert values(warehouse.feed.pending(), "row_id", KEY) == values(
        warehouse.landing.read(), "row_id", KEY
    )
    assert values(
        warehouse.quarantine.read(), "file_name", "line_no", "error_value", "bad_fields"
    ) == [
        ("failed.csv", 2, "$1", 1),
        ("failed.csv", 3, " ", 1),
        ("partial.csv", 3, "2021-02-30", 2),
        ("partial.csv", 4, "y", 1),
    ]


def test_load_applies_csv_format_options(warehouse, stage):
    rows = [
        make_csv_line("A", address="'1 MAIN ST, UNIT 2'"),
        make_csv_line("B", address="'open"),
        "C,2021-06-01",
    ]
    upload_to_stage(
        stage, "a.csv", "second header", *(row.replace(",", ";") for row in rows)
    )
    Loader(warehouse).load(
        replace(
            stage,
            csv_format=CsvFormat(";", header_lines=2, quote="'", allow_ragged=False),
        )
    )
    assert values(warehouse.landing.read(), KEY, "address") == [
        ("A", "1 MAIN ST; UNIT 2")
    ]
    assert values(warehouse.quarantine.read(), "line_no") == [4, 5]
    assert values(warehouse.history.read(), "first_error_message") == [
        "line 4: a quoted field is not closed properly"
    ]


@pytest.mark.parametrize(
    "options", [{"delimiter": ""}, {"quote": ","}, {"header_lines": -1}]
)
def test_csv_format_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        CsvFormat(**options)


def test_line_numbers_are_correct_across_file_splits(spark, warehouse, stage):
    line_numbers = range(2, 2002)
    upload_to_stage(
        stage,
        "large.csv",
        *(
            make_csv_line(f"K{n}", pack="x" if n % 97 == 0 else "6")
            for n in line_numbers
        ),
    )
    upload_to_stage(stage, "small.csv", make_csv_line("S", pack="x"))
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert stage.lines(["large.csv"]).select("split_start").distinct().count() > 5
        Loader(warehouse).load(stage)
    assert values(warehouse.quarantine.read(), "line_no") == [
        2,
        *(n for n in line_numbers if n % 97 == 0),
    ]
    assert values(warehouse.landing.read(), KEY) == sorted(
        f"K{n}" for n in line_numbers if n % 97
    )


def test_load_tolerates_crlf_and_invalid_utf8(warehouse, stage):
    content = f"{HEADER}\r\n{make_csv_line('A', city='@', volume_sold_gallons='1.5')}\r\n".encode()
    Path(stage.path, "a.csv").write_bytes(content.replace(b"@", b"\xff"))
    Loader(warehouse).load(stage)
    assert values(warehouse.landing.read(), KEY, "volume_sold_gallons") == [("A", 1.5)]


def test_corrupt_or_missing_file_does_not_fail_other_files(spark, warehouse, stage):
    compressed = gzip.compress(
        "\n".join([HEADER, *(make_csv_line(f"K{n}") for n in range(3000))]).encode()
    )
    Path(stage.path, "whole.csv.gz").write_bytes(compressed)
    Path(stage.path, "cut off.csv.gz").write_bytes(compressed[:-200])
    files_df = make_df(
        spark,
        STAGED_FILES_SCHEMA,
        (
            {"file_name": name}
            for name in ("whole.csv.gz", "cut off.csv.gz", "gone.csv")
        ),
    )
    Loader(warehouse).load(stage, files_df)
    assert get_load_outcomes(warehouse) == {
        "whole.csv.gz": ("Loaded", 3000, 3000, None),
        "cut off.csv.gz": ("Load failed", 0, 0, None),
        "gone.csv": ("Load failed", 0, 0, None),
    }
    assert warehouse.landing.read().count() == 3000


def test_load_handles_missing_and_corrupt_compressed_files_together(
    spark, warehouse, stage
):
    upload_to_stage(stage, "sound.csv", make_csv_line("A"))
    upload_to_stage(stage, "damaged.csv.gz", "not compressed")
    names = ("sound.csv", "damaged.csv.gz", "gone.csv.gz")
    Loader(warehouse).load(
        stage,
        make_df(spark, STAGED_FILES_SCHEMA, ({"file_name": name} for name in names)),
    )
    assert [get_load_outcomes(warehouse)[name][0] for name in names] == [
        "Loaded",
        "Load failed",
        "Load failed",
    ]


def test_compressed_files_are_checked_for_corruption_in_batches(
    warehouse, stage, monkeypatch
):
    monkeypatch.setattr("caskline.plans.ingest._PARALLEL_PROBES", 3)
    for number in range(26):
        Path(stage.path, f"{number}.csv.gz").write_bytes(
            gzip.compress(f"{HEADER}\n{make_csv_line()}".encode())
        )
    upload_to_stage(stage, "13b.csv.gz", "not compressed")
    with patch.object(
        Stage, "lines", autospec=True, side_effect=Stage.lines
    ) as lines_spy:
        Loader(warehouse).load(stage)
    assert lines_spy.call_count == 2 + 3 * 3
    assert [
        name
        for name, outcome in get_load_outcomes(warehouse).items()
        if outcome[0] != "Loaded"
    ] == ["13b.csv.gz"]
    assert warehouse.landing.read().count() == 26


def test_load_completes_when_all_files_are_corrupt(warehouse, stage):
    Path(stage.path, "a.csv.gz").write_text("not compressed")
    Loader(warehouse).load(stage)
    assert get_load_outcomes(warehouse) == {"a.csv.gz": ("Load failed", 0, 0, None)}


def test_each_file_name_loads_once_and_row_ids_are_unique(warehouse, stage):
    for name in "abc":
        upload_to_stage(
            stage, f"{name}.csv", make_csv_line("same"), make_csv_line("same")
        )
    assert Loader(warehouse).load(stage, files_per_load=2) == 3
    files_before = list_table_files(warehouse)
    upload_to_stage(stage, "a.csv", make_csv_line("new content"))
    assert Loader(warehouse).load(stage) == 0
    assert list_table_files(warehouse) == files_before
    assert len(set(values(warehouse.landing.read(), "row_id"))) == 6


def test_stage_opens_only_requested_files(stage):
    upload_to_stage(stage, "wanted.csv")
    Path(stage.path, "unreadable.csv.gz").write_text("not compressed")
    assert values(stage.lines(["wanted.csv"]), "line_text") == [HEADER]


@pytest.mark.parametrize(
    "table", ["liquor_landing", "landing_changes", "rejected_lines", "copy_history"]
)
def test_interrupted_load_resumes_without_duplicates(spark, warehouse, stage, table):
    upload_to_stage(stage, "a.csv", make_csv_line("A"), make_csv_line(pack="x"))
    with crash_after_write(table), pytest.raises(Crash):
        Loader(warehouse).load(stage)
    upload_to_stage(stage, "b.csv", make_csv_line("B"))
    restarted = Warehouse(spark, warehouse.root)
    Loader(restarted).load(stage)
    assert (
        values(restarted.landing.read(), KEY)
        == values(restarted.feed.pending(), KEY)
        == ["A", "B"]
    )
    assert values(restarted.history.read(), "file_name") == ["a.csv", "b.csv"]
    assert restarted.quarantine.read().count() == 1


@pytest.mark.parametrize("table", ["liquor_landing", "rejected_lines"])
def test_recovery_moves_parseable_quarantined_rows_to_landing_exactly_once(
    warehouse, stage, table
):
    quoted = make_csv_line("B", address='"1, MAIN"', item_description="GIN")
    upload_to_stage(
        stage,
        "a.csv",
        make_csv_line("A"),
        quoted,
        make_csv_line("C", date="12/31/2023"),
        make_csv_line("D", date="31/12/2023"),
    )
    Loader(warehouse).load(stage)
    assert recover_quarantined_rows(warehouse, CsvFormat(delimiter=";")).isEmpty()
    with crash_after_write(table), pytest.raises(Crash):
        recover_quarantined_rows(warehouse, CsvFormat(quote='"'))
    assert values(
        recover_quarantined_rows(warehouse, CsvFormat(month_first=True)), KEY, "date"
    ) == [("C", date(2023, 12, 31))]
    assert (
        values(warehouse.landing.read(), KEY)
        == values(warehouse.feed.pending(), KEY)
        == ["A", "B", "C"]
    )
    assert values(warehouse.quarantine.read(), "line_no", "error_value") == [
        (5, "31/12/2023")
    ]


def test_micro_batch_replay_is_idempotent(warehouse, stage):
    upload_to_stage(stage, "a.csv", make_csv_line("A"))
    with crash_after_write("landing_changes"), pytest.raises(Exception, match="Crash"):
        start_ingest(stage, warehouse).awaitTermination()
    upload_to_stage(stage, "b.csv", make_csv_line("B"))
    upload_to_stage(stage, "old.csv", make_csv_line("C"))
    os.utime(Path(stage.path, "old.csv"), (1e9, 1e9))
    start_ingest(stage, warehouse, files_per_batch=1).awaitTermination()
    assert (
        values(warehouse.landing.read(), KEY)
        == values(warehouse.feed.pending(), KEY)
        == ["A", "B", "C"]
    )


def test_stream_reloads_files_into_recreated_tables(warehouse, stage):
    upload_to_stage(stage, "a.csv", make_csv_line("A"))
    for reset in (
        lambda: None,
        warehouse.history.compact,
        lambda: create_tables(warehouse),
    ):
        reset()
        start_ingest(stage, warehouse).awaitTermination()
        assert values(warehouse.landing.read(), KEY) == ["A"]


def test_streaming_into_target_bypasses_landing(warehouse, stage):
    upload_to_stage(stage, "a.csv", make_csv_line("A"), make_csv_line("A"))
    for _ in range(2):
        start_ingest(stage, warehouse, warehouse.target).awaitTermination()
    assert values(warehouse.target.read(), KEY, "created_time") == [("A", None)] * 2
    assert not (
        warehouse.landing.writes()
        or warehouse.changes.writes()
        or warehouse.history.writes()
    )


def test_catch_up_runs_cycle_only_when_new_rows_are_loaded(warehouse, stage):
    upload_to_stage(stage, "bad.csv", make_csv_line(pack="x"))
    assert catch_up(stage, warehouse) is None
    upload_to_stage(stage, "good.csv", make_csv_line("A"))
    assert catch_up(stage, warehouse).run_id == 1
    files_before = list_table_files(warehouse)
    assert catch_up(stage, warehouse) is None
    assert list_table_files(warehouse) == files_before


def test_listing_and_backlog_include_empty_files(warehouse, stage):
    upload_to_stage(stage, "empty.csv", header=None)
    upload_to_stage(stage, "a & b%20.csv", "é", header=None)
    for path in Path(stage.path).iterdir():
        os.utime(path, (86_400, 86_400))
    modified_at = datetime(1970, 1, 2)
    assert values(stage.listing()) == [
        ("a & b%20.csv", 3, modified_at),
        ("empty.csv", 0, modified_at),
    ]
    assert values(summarize_backlog(stage.listing(), warehouse.history.read())) == [
        (2, 0, 1, 1, 3, modified_at, None)
    ]


@pytest.mark.parametrize("streamed", [False, True])
def test_nested_files_load_exactly_once_even_if_initially_empty(
    warehouse, stage, streamed
):
    def load():
        return (
            start_ingest(stage, warehouse).awaitTermination()
            if streamed
            else Loader(warehouse).load(stage)
        )

    paths = [
        "2024/01 a/b/in.csv",
        "city=X/in.csv",
        "date=2020-01-01/in.csv",
        "in.csv",
        "late/in.csv",
    ]
    for path in [*paths[:-1], "_temporary/in.csv", "_day=1/in.csv"]:
        upload_to_stage(stage, path, make_csv_line(path))
    upload_to_stage(stage, paths[-1], header=None)
    load()
    assert values(stage.listing(), "file_name") == paths
    upload_to_stage(stage, paths[-1], make_csv_line(paths[-1]))
    load()
    assert values(warehouse.history.read(), "file_name") == paths
    landing_rows = values(warehouse.landing.read(), "file_name", KEY, "city", "date")
    assert landing_rows == [(path, path, None, date(2021, 6, 1)) for path in paths]


def test_load_lists_stage_once_and_retries_once_for_all_corrupt_files(warehouse, stage):
    upload_to_stage(stage, "sound.csv", make_csv_line("A"))
    for name in "abc":
        upload_to_stage(stage, f"{name}/in.csv.gz", "not compressed")
    with (
        patch.object(
            Stage, "files", autospec=True, side_effect=Stage.files
        ) as files_spy,
        patch("caskline.operators.parsing.parse_lines", wraps=parse_lines) as parse_spy,
    ):
        Loader(warehouse).load(stage)
    assert (files_spy.call_count, parse_spy.call_count) == (1, 2)
    assert values(warehouse.history.read(), "status") == ["Load failed"] * 3 + [
        "Loaded"
    ]


@pytest.fixture(params=["mounted", "remote", "Hadoop only"])
def store(request, spark, tmp_path, monkeypatch) -> str:
    """Return a local path or cluster-style viewfs URI. Executors do all file I/O unless access is Hadoop-only."""
    if request.param == "Hadoop only":
        monkeypatch.setattr(Folder, "arrow_uri", lambda folder: None)
    else:
        for per_file_method in ("files", "rename"):
            monkeypatch.delattr(Folder, per_file_method)
    if request.param == "mounted":
        return str(tmp_path)
    cluster = request.param.split()[0].lower()
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{cluster}.link./store", tmp_path.as_uri()
    )
    return f"viewfs://{cluster}/store"


def test_restored_files_match_source_lines_exactly(spark, tmp_path, store):
    texts = [f"é{'x' * (number % 7)}{number}" for number in range(200)]
    lines = [
        {"file_name": "big.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, 1)
    ]
    files_df = make_df(
        spark,
        STAGED_FILES_SCHEMA,
        ({"file_name": name, "modified_at": NOW} for name in ("big.csv", "../up")),
    )
    stage = create_empty_stage(spark, f"{store}/restored")
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        restore_files(
            stage,
            files_df,
            make_df(spark, STAGED_LINES_SCHEMA, reversed(lines)),
            block_lines=9,
        )
    assert (tmp_path / "restored" / "big.csv").read_bytes() == "".join(
        f"{text}\n" for text in texts
    ).encode()
    restore_files(
        stage,
        files_df.selectExpr("*", "'a/day=1' AS folder"),
        make_df(spark, STAGED_LINES_SCHEMA, lines[:1]),
    )
    assert (tmp_path / "restored/a/day=1/big.csv").read_text() == f"{texts[0]}\n"
    assert values(stage.listing(), "file_name") == [
        "../up",
        "a/day=1/../up",
        "a/day=1/big.csv",
        "big.csv",
    ]
