from datetime import timedelta
from xml.etree import ElementTree

import pytest

from caskline.operators import status
from caskline.queries import reporting
from caskline.schema import LOAD_FAILED, LOAD_HISTORY_SCHEMA, LOADED
from tests.support import NOW, get_data_dir, make_df, values

CUTOFF = NOW - timedelta(days=1)


def make_load_history_df(spark, *loads):
    columns = ("file_name", "status", "last_load_time", "first_error_message")
    return make_df(
        spark, LOAD_HISTORY_SCHEMA, (dict(zip(columns, load)) for load in loads)
    )


def parse_html_tables(body: str) -> list[list[tuple]]:
    tables = ElementTree.fromstring(body).iter("table")
    return [
        sorted(tuple(cell.text or "" for cell in row) for row in table.find("tbody"))
        for table in tables
    ]


def test_recent_loads_have_exclusive_cutoff_and_no_upper_bound(spark):
    history_df = make_load_history_df(
        spark,
        ("at cutoff", LOADED, CUTOFF),
        ("just in", LOADED, CUTOFF + timedelta(microseconds=1)),
        ("later", LOADED, NOW + timedelta(days=9, hours=13)),
        ("running", LOADED, None),
        ("other status", "loaded", NOW),
    )
    assert values(status.get_recent_loads(history_df, LOADED, NOW)) == [
        ("just in", "30-01-2024 00:00:00", LOADED),
        ("later", "09-02-2024 13:00:00", LOADED),
    ]
    assert status.get_recent_loads(history_df, LOADED).isEmpty()
    with pytest.raises(ValueError, match="status"):
        status.get_recent_loads(history_df, "Load skipped")


def test_status_message_is_well_formed_with_special_characters(spark):
    # Synthetic file names and errors that would break HTML or a format string if left unescaped.
    failed_load = ("<b> & %s.csv", LOAD_FAILED, NOW, "</table>&amp;" + "x" * 5000)
    history_df = make_load_history_df(
        spark, failed_load, failed_load, ("quiet.csv", LOAD_FAILED, NOW, None)
    )
    digest_df = status.build_status_digest(
        spark.sql("SELECT 1234567L AS rows_inserted"), history_df, NOW
    )
    body = (
        status.render_status_message(digest_df, 'https://example.org/?a=1&b="2"')
        .first()
        .body
    )

    expected_row = (failed_load[0], "31-01-2024 00:00:00", LOAD_FAILED, failed_load[3])
    assert parse_html_tables(body) == [
        [("1234567",)],
        [],
        [],
        [expected_row, expected_row, ("quiet.csv", *expected_row[1:3], "")],
    ]
    root = ElementTree.fromstring(body)
    assert len(root.findall(".//h3")) == 4
    link = root.find("body")[-1].find("a")
    assert (link.text, link.get("href")) == (
        "Analytics Dashboard",
        'https://example.org/?a=1&b="2"',
    )


def test_outbox_message_matches_digest_rows(spark):
    data_dir = get_data_dir("sf0.01")
    (message,) = reporting.notification_outbox(spark, data_dir).collect()
    digest = reporting.status_digest(spark, data_dir).collect()
    assert [row.section for row in digest] == sorted(row.section for row in digest)

    def get_section(section, num_columns):
        return sorted(
            tuple(value or "" for value in row[2 : 2 + num_columns])
            for row in digest
            if row.section == section
        )

    assert parse_html_tables(message.body) == [
        [(str(digest[0].rows_inserted),)],
        get_section(2, 3),
        get_section(3, 4),
        get_section(4, 4),
    ]
    assert (
        message.run_id
        == max(values(spark.read.parquet(f"{data_dir}/cycle_runs.parquet"), "run_id"))
        + 1
    )
    assert (message.subject, message.mime_type) == (status.STATUS_SUBJECT, "text/html")
