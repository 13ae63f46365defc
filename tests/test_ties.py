"""Test tie-breaking and boundary conditions against hand-computed results."""

from datetime import date, timedelta

from caskline.analytics import products, stores
from caskline.audit import files, loads
from caskline.schema import (
    LOAD_FAILED,
    LOAD_HISTORY_SCHEMA,
    LOADED,
    PARTIALLY_LOADED,
    STAGED_FILES_SCHEMA,
    STAGED_LINES_SCHEMA,
)
from tests.support import NOW, make_df, sale, make_target_df, values

EARLIER = NOW - timedelta(hours=1)


def january_date(day: int) -> date:
    return date(2024, 1, day)


def test_duplicate_files_select_original_by_earliest_upload_then_name(spark):
    upload_times = {"A": NOW, "z": EARLIER, "Z": EARLIER}
    files_df = make_df(
        spark,
        STAGED_FILES_SCHEMA,
        ({"file_name": name, "modified_at": ts} for name, ts in upload_times.items()),
    )
    lines_df = make_df(
        spark,
        STAGED_LINES_SCHEMA,
        (
            {"file_name": name, "line_no": line_no, "line_text": "same"}
            for name in upload_times
            for line_no in (1, 2)
        ),
    )
    assert values(files.find_duplicate_files(files_df, lines_df)) == [
        ("A", "Z", 1),
        ("z", "Z", 1),
    ]


def test_latest_load_breaks_timestamp_ties_by_most_successful_status(spark):
    attempts = [
        ("mended", NOW, LOAD_FAILED),
        ("mended", NOW, LOADED),
        ("open", EARLIER, LOADED),
        ("open", NOW, LOAD_FAILED),
        ("open", NOW, PARTIALLY_LOADED),
        ("open", NOW, PARTIALLY_LOADED),
        ("open", None, LOADED),
    ]
    history_df = make_df(
        spark,
        LOAD_HISTORY_SCHEMA,
        (dict(zip(LOAD_HISTORY_SCHEMA.names, attempt)) for attempt in attempts),
    )
    assert values(loads.find_unresolved_files(history_df)) == [
        ("open", PARTIALLY_LOADED, NOW, 3, EARLIER)
    ]


def test_store_lapses_only_when_inactivity_exceeds_three_times_median_gap(spark):
    order_days = {"at the limit": [1, 2, 5], "beyond": [1, 2, 4], "one order": [1, 1]}
    orders = (
        sale(store_number=store, date=january_date(day), bottles_sold=1)
        for store in order_days
        for day in order_days[store]
    )
    frequency_df = stores.compute_order_frequency(
        make_target_df(spark, *orders), today=january_date(11)
    )
    assert values(
        frequency_df, "store_number", "median_gap_days", "silent_days", "lapsed"
    ) == [
        ("at the limit", 2.0, 6, False),
        ("beyond", 1.5, 7, True),
        ("one order", None, 10, False),
    ]


def test_reverting_to_previous_store_name_starts_new_period(spark):
    names = [(1, "A"), (2, "B"), (2, "A"), (5, "B"), (5, "B"), (5, "A"), (9, "A")]
    sales_df = make_target_df(
        spark,
        *(
            sale(store_number="1", date=january_date(day), store_name=name)
            for day, name in names
        )
    )
    assert values(stores.build_name_history(sales_df)) == [
        ("1", january_date(1), january_date(5), "A", 2),
        ("1", january_date(5), january_date(9), "B", 1),
        ("1", january_date(9), None, "A", 1),
    ]


def test_vendor_margin_uses_latest_vendor_name(spark):
    names = [
        (1, "ONLY EARLY"),
        (1, "KEPT"),
        (2, "BETWEEN"),
        (3, "KEPT"),
        (3, "TIED"),
        (4, None),
    ]
    amounts = {"sale_dollars": 2.0, "bottles_sold": 3, "state_bottle_cost": 0.5}
    sales_df = make_target_df(
        spark,
        *(
            sale(date=january_date(day), vendor_name=name, **amounts)
            for day, name in names
        )
    )
    assert values(products.vendor_margin(sales_df)) == [
        (2024, None, "KEPT", 12.0, 9.0, 3.0, 0.25)
    ]
