"""Boundary-value tests for the column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lotledger.domain import STANDARD_TARIFF, Tariff
from lotledger.functions import clock, labels, pricing
from lotledger.functions.plates import clean_plate, deletion_hashes
from tests.support import T0, collect_dicts, make_df


@pytest.fixture
def check(spark):
    def assert_column_results(column_fn, data_type, expected):
        input_df = make_df(
            spark, f"value {data_type}", [(value,) for value in expected]
        )
        actual = collect_dicts(
            input_df.select("value", column_fn(F.col("value")).alias("result"))
        )
        assert {row["value"]: row["result"] for row in actual} == expected

    return assert_column_results


def test_billing_blocks_round_up_without_a_minimum(check):
    expected = {-1000: -1, -1: 0, 0: 0, 1: 1, 600: 1, 601: 2, 930: 2}
    check(
        lambda seconds: pricing.billing_blocks(seconds, STANDARD_TARIFF),
        "long",
        expected,
    )


def test_board_charges_at_least_one_block(check):
    expected = {None: 0, -60: 1, 0: 1, 600: 1, 601: 2}
    check(
        lambda seconds: pricing.board_blocks(seconds, STANDARD_TARIFF), "long", expected
    )


def test_costs_do_not_overflow_with_many_blocks(check):
    expected = {6_000_000: 60_000_000_000}
    check(lambda blocks: pricing.parking_cost(blocks, STANDARD_TARIFF), "int", expected)


def test_tariff_rejects_zero_block_duration():
    with pytest.raises(ValueError):
        Tariff(block_seconds=0)


def test_camera_timestamp_requires_exact_format_and_valid_datetime(check):
    invalid_timestamps = [
        "2025-03-04T00:00:00",
        " 2025-03-04 00:00:00",
        "2025-03-04 00:00:00\n",
        "2025-3-4 00:00:00",
        "2025-02-29 00:00:00",
        "2025-03-04 00:00:60",
        "２０２５-03-04 00:00:00",
        None,
    ]
    check(
        clock.wall_clock_time,
        "string",
        {"2025-03-04 00:00:00": T0} | dict.fromkeys(invalid_timestamps),
    )


def test_event_time_prefers_in_range_epoch_over_timestamp_string(check):
    expected = {1: 1, 4_000_000_000: 4_000_000_000, 0: T0, 4_000_000_001: T0, None: T0}
    check(
        lambda unix: clock.resolve_event_time(unix, F.lit("2025-03-04 00:00:00")),
        "long",
        expected,
    )


def test_result_timestamp_accepts_optional_utc_offset(check):
    expected = {
        "2025-03-04 00:00:00": T0,
        "2025-03-04T00:00:00.9999999999+07:00": T0,
        "2025-03-03T17:00:00Z": T0,
        "2025-03-03 13:30:00-03:30": T0,
        "2025-03-04T00:00:00+0700": None,
        "2025-03-04T00:00:00.": None,
        "2025-13-40T10:00:00.000+07:00": None,
    }
    check(clock.result_text_time, "string", expected)
    expected_wall_clock = {"2025-03-03T17:00:00.5Z": "2025-03-03 17:00:00", "NaT": None}
    check(clock.result_wall_clock, "string", expected_wall_clock)


def test_timestamps_are_formatted_with_local_utc_offset(check):
    # The second timestamp falls in a daylight saving gap in the session time zone.
    expected = {
        T0: "2025-03-04T00:00:00.000+07:00",
        T0 + 441_000: "2025-03-09T02:30:00.000+07:00",
    }
    check(clock.iso_text, "long", expected)
    check(
        lambda unix: clock.iso_text(unix, -12_600),
        "long",
        {T0: "2025-03-03T13:30:00.000-03:30"},
    )
    check(clock.local_date, "long", {T0 - 1: date(2025, 3, 3), T0: date(2025, 3, 4)})


def test_clean_plate_strips_tuple_syntax_and_quotes(check):
    raw_plates = [
        "('30B-55555',)",
        '("30B-55555",)',
        "(30B-55555,)",
        "30B-55555",
        "''30B-55555'",
    ]
    expected = dict.fromkeys(raw_plates, "30B-55555") | {
        None: "",
        "('',)": "",
        " a ": " a ",
    }
    check(clean_plate, "string", expected)


def test_plates_within_one_substitution_share_a_deletion_hash(check):
    expected = {
        "abc": True,
        "a😀c": True,
        "xbc": True,
        "acb": False,
        "ab": False,
        "abcd": False,
    }
    check(
        lambda plate: F.arrays_overlap(
            deletion_hashes(plate), deletion_hashes(F.lit("abc"))
        ),
        "string",
        expected,
    )


def test_money_labels(check):
    check(
        labels.money_label, "long", {0: "0", 1_230_000: "1,230,000", -10_000: "-10,000"}
    )
    check(
        lambda amount: labels.money_label(amount, "."), "long", {1_230_000: "1.230.000"}
    )


def test_duration_labels(check):
    expected = {
        4.5: "5",
        59.6: "60",
        60.0: "1h 0",
        119.6: "1h 60",
        -0.4: "0",
        -1.5: "-1",
    }
    check(
        labels.duration_label,
        "double",
        {minutes: f"{text} phút" for minutes, text in expected.items()},
    )


def test_minutes_labels_match_python_float_rounding(check):
    values = [0.15, 0.25, -0.04, 12345.65, *(seconds / 60 for seconds in range(2000))]
    check(labels.minutes_label, "double", {value: f"{value:.1f}" for value in values})


def test_slot_labels(check):
    def build_label(is_occupied):
        return labels.slot_label(is_occupied, F.lit(None), F.lit(65.0), F.lit(70_000))

    check(
        build_label, "boolean", {True: "N/A - 1h 5 phút - 70.000 VNĐ", False: "Trống"}
    )
