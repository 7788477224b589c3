"""Billing rule tests: example scenarios and exhaustive checks against a reference state machine."""

from itertools import product

import pytest

from lotledger import Ledger, Tariff
from lotledger.operators.events import EVENT_SCHEMA
from lotledger.operators.expiry import forced_exits, write_offs
from lotledger.operators.ledger import BALANCE_SCHEMA, ignored_events
from lotledger.plans import inputs
from lotledger.sources.scratch import materialize
from tests.brute_force import Billing
from tests.support import (
    STATUS_BY_CODE,
    T0,
    assert_same_rows,
    collect_dicts,
    events,
    make_df,
    to_utc_datetime,
    to_sorted_tuples,
)


def format_changelog(changelog_df):
    """Format a changelog as `action(seconds,blocks)` entries in event order."""
    rows = sorted(
        collect_dicts(changelog_df), key=lambda row: (row["event_unix"], row["seq"])
    )
    return " ".join(
        f"{row['action'].split('_')[1]}({row['parked_duration_minutes'] * 60:.0f},"
        f"{row['parked_blocks']})"
        for row in rows
    )


SCENARIOS = {
    "usual visit": (
        "E@0 P@60 P@990 M@1300 X@1900",
        "entered(0,0) parked(0,1) updated(930,2) moving(1240,2) exiting(1840,4)",
    ),
    "never parks": ("E@0 M@10 X@30", "entered(0,0) moving(0,0) exiting(0,0)"),
    "block edges": (
        "P@0 P@1 P@600 P@601",
        "parked(0,1) updated(1,1) updated(600,1) updated(601,2)",
    ),
    "same second": ("P@0 P@0 X@0", "parked(0,1) updated(0,0) exiting(0,0)"),
    "parks twice": (
        "P@0 M@1500 P@1600 X@1900",
        "parked(0,1) moving(1500,1) parked(0,1) exiting(300,1)",
    ),
    "orphans": ("M@0 X@10 ?@20", ""),
    "repeated entry": (
        "E@0 E@5 P@10 E@20 P@700",
        "entered(0,0) parked(0,1) updated(690,2)",
    ),
    "second visit": (
        "P@0 X@700 E@800 X@900",
        "parked(0,1) exiting(700,2) entered(0,0) exiting(0,0)",
    ),
    "lost exit": ("P@0 M@100 E@5000 P@5060", "parked(0,1) moving(100,1) parked(0,1)"),
}


@pytest.mark.parametrize(("script", "expected"), SCENARIOS.values(), ids=SCENARIOS)
def test_scenario(spark, script, expected):
    assert format_changelog(Ledger.of(events(spark, script)).changelog()) == expected


@pytest.mark.parametrize(
    ("script", "as_of", "seconds"),
    [
        ("P@0", 180, [60, 120, 180]),
        ("P@0 X@120", 600, [60]),
        ("P@0 X@500", 119, [60]),
        ("P@9", 0, []),
    ],
)
def test_ticks_stop_before_exit_or_at_as_of(spark, script, as_of, seconds):
    ticks_df = Ledger.of(events(spark, script)).ticks(T0 + as_of)
    assert to_sorted_tuples(ticks_df, "event_unix") == [
        (T0 + second,) for second in seconds
    ]


def test_move_event_uses_latest_tick_price(spark):
    ledger = Ledger.of(events(spark, "P@0 M@700"))
    assert format_changelog(ledger.changelog()).endswith("moving(700,1)")
    assert format_changelog(ledger.full_changelog(T0 + 700)).endswith(
        "update(660,2) moving(700,2)"
    )


def test_custom_tariff(spark):
    ledger = Ledger.of(
        events(spark, "P@0 X@4000"), Tariff(3600, 45_000, tick_seconds=1800)
    )
    assert to_sorted_tuples(ledger.exit_bills(), "parked_blocks", "total_cost") == [
        (2, 90_000)
    ]
    assert ledger.ticks(T0 + 9000).count() == 2


def test_move_event_preserves_recorded_slot(spark):
    state_df = Ledger.of(
        events(spark, "P@0:a:A1 P@700:a:A2 M@900:a:B1 E@950:a:B2")
    ).vehicle_state()
    assert to_sorted_tuples(state_df) == [
        (
            "a",
            1,
            "A2",
            "MOVING",
            to_utc_datetime(T0),
            to_utc_datetime(T0 + 900),
            2,
            20_000,
        )
    ]


def test_ignored_events_include_reason(spark):
    ignored_df = ignored_events(events(spark, "M@0 X@1 E@2 E@3 ?@4 P@5"))
    reasons = [
        (1, "orphan_move"),
        (2, "orphan_exit"),
        (4, "repeated_entry"),
        (5, "unknown_status"),
    ]
    assert to_sorted_tuples(ignored_df, "seq", "reason") == reasons


@pytest.fixture(scope="module")
def all_histories():
    """Build one plate's events per six-status sequence, with tied times and block boundaries."""
    return [
        {
            "seq": history_index * 6 + index,
            "site_id": index,
            "event_unix": T0 + (0, 120, 120, 600, 720, 1381)[index],
            "license_plate": "".join(codes),
            "location": f"A{index}",
            "status_code": STATUS_BY_CODE[code],
        }
        for history_index, codes in enumerate(product("EPMX", repeat=6))
        for index, code in enumerate(codes)
    ]


def test_all_histories_match_reference_with_and_without_ticks(spark, all_histories):
    ledger = Ledger.of(make_df(spark, EVENT_SCHEMA, all_histories))
    as_of = T0 + 1320
    assert_same_rows(ledger.changelog(), Billing().run(all_histories).results)
    expected_with_ticks = Billing(tick_until=as_of).run(all_histories)
    assert_same_rows(ledger.full_changelog(as_of), expected_with_ticks.results)


@pytest.mark.parametrize("cut", [T0 + 121, T0 + 720, T0 + 721])
def test_all_histories_can_resume_from_balances(spark, all_histories, cut):
    events_df = materialize(make_df(spark, EVENT_SCHEMA, all_histories))
    as_of = T0 + 1500
    initial_ledger = Ledger.of(events_df.where(events_df.event_unix < cut))
    balances_df = materialize(initial_ledger.with_tick_prices(cut - 1).balances())
    resumed_ledger = Ledger.of(
        events_df.where(events_df.event_unix >= cut), balances=balances_df
    )
    actual = collect_dicts(initial_ledger.full_changelog(cut - 1)) + collect_dicts(
        resumed_ledger.full_changelog(as_of, since=cut)
    )
    assert_same_rows(actual, Billing(tick_until=as_of).run(all_histories).results)


@pytest.mark.parametrize("limit", [119, 480, 600, 700])
def test_all_histories_match_reference_with_expiry(spark, all_histories, limit):
    events_df = materialize(make_df(spark, EVENT_SCHEMA, all_histories))
    expire_before = T0 + 1981
    exits_df = forced_exits(
        events_df, make_df(spark, BALANCE_SCHEMA, []), limit, expire_before
    )
    ledger = Ledger.of(events_df.unionByName(exits_df, allowMissingColumns=True))
    expected = Billing(expire_before=expire_before, expiry_seconds=limit).run(
        all_histories
    )
    assert_same_rows(write_offs(ledger), expected.write_offs)


@pytest.mark.parametrize("kept", ["true", "status_code != 'EXITING'"])
def test_hot_keys_match_reference_with_and_without_exits(spark, odd_dir, sliced, kept):
    events_df = inputs.events(spark, odd_dir).where(kept)
    as_of = T0 + 300_000
    ledger = Ledger.of(events_df)
    assert ledger.entries.is_sliced
    expected = Billing(tick_until=as_of).run(collect_dicts(events_df))
    assert_same_rows(ledger.full_changelog(as_of), expected.results)
    assert to_sorted_tuples(ledger.vehicle_state(), "license_plate") == sorted(
        zip(expected.inside)
    )


def test_hot_key_sliced_at_exits_matches_reference(spark, all_histories, sliced):
    hot_key_events = [
        row
        | {
            "license_plate": "NOREAD",
            "event_unix": row["event_unix"] + row["seq"] // 6 * 1400,
        }
        for row in all_histories
    ]
    events_df = materialize(make_df(spark, EVENT_SCHEMA, hot_key_events))
    as_of = T0 + 1_000_000
    ledger = Ledger.of(events_df)
    assert ledger.entries.is_sliced and not ledger.entries.needs_summaries
    assert_same_rows(
        ledger.full_changelog(as_of),
        Billing(tick_until=as_of).run(hot_key_events).results,
    )
