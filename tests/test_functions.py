import random
import re
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, transform

from caskline.functions import clock, convert, money, text
from caskline.schema import DATE, DOUBLE, TEXT, TIMESTAMP, columns
from caskline.session import overridden
from tests.support import make_df


def evaluate(spark, function, data_type, inputs) -> list:
    df = make_df(
        spark, columns(given=data_type), ({"given": value} for value in inputs)
    )
    return [row[0] for row in df.select(function(F.col("given"))).collect()]


def assert_maps_inputs(spark, function, data_type, expected: dict):
    assert (
        dict(zip(expected, evaluate(spark, function, data_type, expected))) == expected
    )


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_to_date_accepts_only_valid_iso_dates(spark, any_ansi_mode):
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024",
        "2024-1-1",
        "2024-01-01 00:00",
        "01/02/2024",
        "",
        " ",
    ]
    valid = {"2024-02-29": date(2024, 2, 29), "  0001-01-01 ": date(1, 1, 1)}
    assert_maps_inputs(
        spark,
        convert.to_date,
        TEXT,
        valid | dict.fromkeys([*invalid, "2024-01-01\n", None]),
    )


def test_to_double_accepts_only_finite_ascii_numbers(spark, any_ansi_mode):
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1,000",
        "1_0",
        "٣",
        "\t1",
        "1\n",
        ".",
        "1e",
        "",
        " ",
    ]
    valid = {" -1.5 ": -1.5, "+.5": 0.5, "5.": 5.0, "1.2E1": 12.0, "1e-999": 0.0}
    assert_maps_inputs(spark, convert.to_double, TEXT, valid | dict.fromkeys(invalid))


def test_to_long_rounds_half_away_from_zero_and_returns_null_on_overflow(
    spark, any_ansi_mode
):
    expected = {
        "6.0": 6,
        " +6 ": 6,
        "2.5": 3,
        "-2.5": -3,
        "1.2e1": 12,
        "0.49999999999999999999999999999999999999999": 0,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807.4": 2**63 - 1,
        "9223372036854775807.5": None,
        "-9223372036854775808": -(2**63),
        "-9223372036854775809": None,
        "0" * 60 + "7": 7,
        "0e99": 0,
        "1e-999999999": 0,
        "1e999999999": None,
        "six": None,
    }
    assert_maps_inputs(spark, convert.to_long, TEXT, expected)


def test_to_long_matches_decimal_reference_on_random_strings(spark):
    def reference_to_long(raw_value: str) -> int | None:
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d{1,3})? *", raw_value):
            return None
        value = int(Decimal(raw_value).to_integral_value(ROUND_HALF_UP))
        return value if -(2**63) <= value < 2**63 else None

    rng = random.Random(5)
    samples = {
        "".join(rng.choices("00145599..e+- ", k=rng.randint(1, 8))) for _ in range(5000)
    }
    samples = [sample for sample in samples if not re.search(r"e[+-]?\d{4}", sample)]
    assert_maps_inputs(
        spark,
        convert.to_long,
        TEXT,
        {sample: reference_to_long(sample) for sample in samples},
    )


def test_convert_rejects_unsupported_column_types():
    with pytest.raises(TypeError, match="timestamp_ntz"):
        convert.convert(None, TIMESTAMP)


def reference_split_quoted(line: str) -> list[str] | None:
    """Parse a line character by character using the ``split_quoted`` rules, returning None if it is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


def quoted_values(line):
    return transform(
        text.split_quoted(line, ",", '"'), lambda field: text.unquote(field, '"')
    )


def test_split_quoted_matches_reference_parser(spark):
    rng = random.Random(7)
    lines = {
        "".join(rng.choices('"",,a \\\U0001f943', k=rng.randint(0, 10)))
        for _ in range(5000)
    }
    assert_maps_inputs(
        spark,
        quoted_values,
        TEXT,
        {line: reference_split_quoted(line) for line in lines},
    )


def test_split_quoted_handles_very_long_lines(spark):
    lines = ['"' + 'a""' * 200_000 + '",b', "a," * 200_000, '"' + "a," * 200_000]
    assert evaluate(
        spark, lambda line: array_size(quoted_values(line)), TEXT, lines
    ) == [2, 200_001, None]


@pytest.mark.parametrize("delimiter", ["|", "\t", "^", "]", "\\"])
def test_split_supports_special_character_delimiters(spark, delimiter):
    line = delimiter.join(["a", "'b", "c'", ""])
    assert evaluate(
        spark, lambda col: text.split_plain(col, delimiter), TEXT, [line]
    ) == [["a", "'b", "c'", ""]]
    quoted = evaluate(
        spark, lambda col: text.split_quoted(col, delimiter, "'"), TEXT, [line]
    )
    assert quoted == [["a", f"'b{delimiter}c'", ""]]


def test_ascii_upper_and_escape_html(spark):
    assert_maps_inputs(spark, text.ascii_upper, TEXT, {"inv-é": "INV-é"})
    assert_maps_inputs(
        spark, text.escape_html, TEXT, {"<a> &lt;": "&lt;a&gt; &amp;lt;", None: None}
    )


def test_totals_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(3)
    cents = [rng.randint(-(10**11), 10**11) for _ in range(3000)]
    amounts_df = make_df(
        spark, columns(amount=DOUBLE), ({"amount": value / 100} for value in cents)
    )
    totals = {
        amounts_df.repartition(partitions).agg(money.total("amount")).first()[0]
        for partitions in (1, 3, 7)
    }
    assert totals == {sum(cents) / 100}


def test_totals_preserve_sub_cent_precision(spark):
    amounts_df = make_df(spark, columns(amount=DOUBLE), [{"amount": 0.001}] * 5)
    total, rounded = amounts_df.agg(
        money.total("amount"), money.rounded_total("amount")
    ).first()
    assert (total, rounded) == (pytest.approx(0.005), 0.01)


def test_money_rounds_half_away_from_zero(spark):
    assert_maps_inputs(
        spark,
        money.rounded,
        DOUBLE,
        {2.675: 2.68, -2.675: -2.68, 0.015 - 0.01: 0.01, 0.0049: 0.0},
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    in_daylight_saving_gap = datetime(2023, 3, 12, 2, 30, 9, 999_999)
    with overridden(spark, {"spark.sql.session.timeZone": "America/Chicago"}):
        expected = {
            in_daylight_saving_gap: "12-03-2023 02:30:09",
            datetime(2024, 4, 11, 15, 37): "11-04-2024 15:37:00",
        }
        assert_maps_inputs(spark, clock.format_time, TIMESTAMP, expected | {None: None})
        day_before = {
            in_daylight_saving_gap + timedelta(days=1): in_daylight_saving_gap
        }
        assert_maps_inputs(
            spark, lambda ts: clock.add_days(ts, -1), TIMESTAMP, day_before
        )
        assert (
            spark.range(1).select(clock.at(in_daylight_saving_gap)).first()[0]
            == in_daylight_saving_gap
        )


@pytest.mark.parametrize(
    "tick", [datetime(2024, 1, 30, 23, 45), datetime(1969, 12, 31, 23, 45)]
)
def test_floor_and_ceil_time_round_to_interval_boundaries(spark, tick):
    step = timedelta(minutes=3)
    epsilon = timedelta(microseconds=1)
    inputs = [tick - epsilon, tick, tick + epsilon]
    assert evaluate(spark, lambda ts: clock.floor_time(ts, 3), TIMESTAMP, inputs) == [
        tick - step,
        tick,
        tick,
    ]
    assert evaluate(spark, lambda ts: clock.ceil_time(ts, 3), TIMESTAMP, inputs) == [
        tick,
        tick,
        tick + step,
    ]


def test_resolve_as_of_defaults_to_now_and_normalizes_to_utc():
    assert abs(
        clock.resolve_as_of() - datetime.now(UTC).replace(tzinfo=None)
    ) < timedelta(seconds=5)
    assert clock.resolve_as_of(
        datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2024, 1, 1)


def test_sold_in_years_uses_inclusive_calendar_year_bounds(spark):
    days = [
        date(2020, 12, 31),
        date(2021, 1, 1),
        date(2021, 12, 31),
        date(2022, 1, 1),
        None,
    ]
    df = make_df(spark, columns(date=DATE), ({"date": day} for day in days))
    assert [row[0] for row in df.select(clock.sold_in_years(2021)).collect()] == [
        False,
        True,
        True,
        False,
        None,
    ]
