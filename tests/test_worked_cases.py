"""Test audits and reports against small, hand-calculated cases."""

from collections import Counter
from datetime import date

import pytest

from lotledger.domain import Status
from lotledger.plans.catalog import discover_queries
from lotledger.sources.tables import SCHEMAS
from tests.odd_tables import write_table
from tests.support import (
    ACTION_BY_CODE,
    STATUS_BY_CODE,
    T0,
    to_multiset,
    to_utc_datetime,
    parse_steps,
)

E, P, M, X = Status.ALL
TUESDAY = date(2025, 3, 4)
WEDNESDAY = date(2025, 3, 5)

# Query name -> (camera event script, columns to compare, expected rows).
EVENT_CASES = {
    "transition_audit": (
        "E@0 P@1 P@2 X@3",
        "previous_status current_status legal transitions",
        [(None, E, True, 1), (E, P, True, 1), (P, P, True, 1), (P, X, False, 1)],
    ),
    "absent_vehicles": (
        "P@0:a P@0:b X@50:b ?@70:b",
        "license_plate last_seen_unix",
        [("b", T0 + 70), ("c", None)],
    ),
    "feed_statistics": (
        "P@0:a E@60:b X@120:b P@5:c:A1:2",
        "site_id event_count elapsed_seconds events_per_minute active_vehicles",
        [(1, 3, 120, 1.5, 1), (2, 1, 0, None, 1)],
    ),
    "arrival_delay_report": (
        "P@100 P@0+601 P@200+10 P@50+600:b",
        "event_count late_events median_delay p99_delay max_delay out_of_order",
        [(4, 1, 10, 601, 601, 1)],
    ),
    "plate_at_two_sites": (
        "P@0 P@600:a:A1:2 P@1201 P@1300:a:A1:3 P@0:NOREAD P@1:NOREAD:A1:2",
        "license_plate jumps sites_involved shortest_gap_seconds first_jump_unix",
        [("a", 2, 3, 99, T0 + 600)],
    ),
    "latest_event_per_batch": (
        "E@0 P@20 M@10+30 X@5+60",
        "seq superseded",
        [(2, 2), (4, 0)],
    ),
    "billing_latest_only": (
        "E@0 P@20 M@10+30 P@700 X@710",
        "seq action total_cost",
        [(2, "vehicle_parked", 10_000), (5, "vehicle_exiting", 20_000)],
    ),
    "unbilled_spells": (
        "P@0 M@601 P@700 M@800 X@900 P@0:b M@10:b",
        "spell_seq reason unbilled_cost",
        [(1, "clock_restarted", 20_000), (6, "no_exit", 10_000)],
    ),
    "late_event_corrections": (
        "P@0+601:b P@600:b X@700:b P@0:c X@50+601:c X@700:c",
        "seq kind correction",
        [(3, "repriced", 10_000), (5, "added", 10_000), (6, "withdrawn", -20_000)],
    ),
    "bills_after_plate_repair": (
        "P@0:aaa P@500:aaa X@700:aab P@0:zzz:A2 X@5:zzz:A2",
        "license_plate total_cost read_plate original_cost",
        [("aaa", 20_000, "aab", None), ("zzz", 10_000, "zzz", 10_000)],
    ),
    "revenue_rollup": (
        "P@0 X@601 E@0:b:Z9 X@5:b:Z9 P@86000 X@86400",
        "grain exit_date floor_code bills paying_plates revenue",
        [
            ("floor", TUESDAY, "A", 1, 1, 20_000),
            ("floor", TUESDAY, "unknown", 1, 0, 0),
            ("floor", WEDNESDAY, "A", 1, 1, 10_000),
            ("day", TUESDAY, None, 2, 1, 20_000),
            ("day", WEDNESDAY, None, 1, 1, 10_000),
            ("site", None, None, 3, 1, 30_000),
            ("all", None, None, 3, 1, 30_000),
        ],
    ),
    "blocks_histogram": (
        "E@0 X@1 P@2 X@602 P@700 X@701 P@800 X@1401",
        "parked_blocks bills revenue cumulative_share",
        [(0, 1, 0, 0.25), (1, 2, 20_000, 0.75), (2, 1, 20_000, 1.0)],
    ),
    "top_paying_plates": (
        "P@0:z X@1:z P@2:z X@3:z P@0:b X@601:b P@0:a X@1:a P@0:NOREAD X@9000:NOREAD",
        "plate_rank license_plate bills revenue is_listed",
        [
            (1, "b", 1, 20_000, True),
            (2, "z", 2, 20_000, False),
            (3, "a", 1, 10_000, True),
        ],
    ),
    "tariff_what_if": (
        "E@0 X@1 P@2 X@902 P@1000 X@1901",
        "tariff_id current_revenue new_revenue dearer_bills cheaper_bills",
        [(1, 40_000, 56_000, 2, 1)],
    ),
    "daily_open_charges": (
        "P@85799 P@86000:b X@86400:b P@86400:c ?@172800:d",
        "business_date parked_vehicles open_charges",
        [(TUESDAY, 1, 20_000), (WEDNESDAY, 2, 2_900_000)],
    ),
    "slot_utilization": (
        "P@0:a X@300:a P@200:b M@400:b P@900:c ?@1000:d",
        "location spells busy_seconds utilization",
        [("A1", 3, 500, 0.5), ("B1", 0, 0, 0.0)],
    ),
    "entry_to_park_stream": (
        "E@0 E@1 P@601 E@0:b P@5:b:A1:2",
        "seq park_seq search_seconds",
        [(1, None, None), (2, 3, 600), (4, None, None)],
    ),
}

# Same format, with result record scripts. Each record reports a cost of 1000 times its `seq`.
RESULT_CASES = {
    "ghost_slots": (
        "P@0:a:A1 P@10:a:B1 X@20:a:B1 P@0:NOREAD:C1 P@5:NOREAD:C2 P@0:b:D1",
        "location license_plate latest_location latest_op",
        [("A1", "a", "B1", "delete")],
    ),
    "tick_gaps": (
        "P@0 T@119 U@200 T@239 T@500",
        "seq gap_seconds missed_ticks",
        [(4, 120, 1), (5, 261, 3)],
    ),
    "receipt_reconciliation": (
        "X@0 P@10:b X@20:c P@30 X@631 M@640 M@641 M@642 P@700 X@701",
        "seq difference outcome",
        [
            (1, None, "no_receipt"),
            (3, 7000, "other_plate"),
            (5, 15_000, "cost_differs"),
            (10, 0, "equal"),
        ],
    ),
    "board_arrival_order_errors": (
        "P@0+50:a:A1 X@10:a:A1 P@0:b:B1",
        "location true_plate shown_plate",
        [("A1", None, "a")],
    ),
    "slot_tenancies": (
        "P@0:a T@60:b E@70:c X@80:c T@90:d",
        "first_plate last_plate end_unix ended_by",
        [
            ("a", "b", T0 + 70, "enter"),
            ("c", "c", T0 + 80, "delete"),
            ("d", "d", None, None),
        ],
    ),
    "lot_statistics_timeline": (
        "E@0:a:A1 P@1:b:B1 P@2:a:A1 X@3:b:B1 X@4:b:B1",
        "seq occupied_count reported_revenue",
        [(1, 1, 0), (2, 2, 2000), (3, 2, 5000), (4, 1, 3000), (5, 1, 3000)],
    ),
}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that checks selected columns of a query result. Omitted feeds are empty."""
    reference_tables = {
        "sites": [{"site_id": 1, "floors": "AB", "per_floor": 1}],
        "known_plates": [{"license_plate": plate, "site_id": 1} for plate in "abbc"],
        "tariffs": [
            {
                "tariff_id": 1,
                "block_seconds": 900,
                "block_price": 14_000,
                "min_blocks": 1,
            },
            {"tariff_id": 2, "block_seconds": 0, "block_price": 1, "min_blocks": 1},
        ],
    }

    def assert_query_result(query, columns, expected, **tables):
        for table_name in SCHEMAS:
            write_table(
                tmp_path, table_name, (reference_tables | tables).get(table_name, [])
            )
        actual_df = discover_queries()[query](spark, str(tmp_path))
        assert to_multiset(actual_df, *columns.split()) == Counter(expected)

    return assert_query_result


@pytest.mark.parametrize("query", EVENT_CASES)
def test_reports_on_events(check, query):
    script, columns, expected = EVENT_CASES[query]
    rows = [
        row | {"status_code": STATUS_BY_CODE[code]} for code, row in parse_steps(script)
    ]
    check(query, columns, expected, camera_events=rows)


@pytest.mark.parametrize("query", RESULT_CASES)
def test_reports_on_results(check, query):
    script, columns, expected = RESULT_CASES[query]
    rows = [
        row | {"action": ACTION_BY_CODE[code], "total_cost": 1000 * row["seq"]}
        for code, row in parse_steps(script)
    ]
    check(query, columns, expected, result_records=rows)


def test_clock_offset_audit_ignores_malformed_timestamps(check):
    timestamp_texts = [
        "2025-03-04 00:00:00",
        "2025-03-04 00:00:00",
        "2025-03-03 17:00:00",
        "2025-3-4 0:0:0",
    ]
    rows = [
        {"site_id": 1, "timestamp_unix": T0, "timestamp_text": text}
        for text in timestamp_texts
    ]
    expected = [(25_200, 2, True), (0, 1, False)]
    columns = "offset_seconds event_count is_expected"
    check("clock_offset_audit", columns, expected, camera_events=rows)


def test_price_audit_reports_first_failed_check(check):
    reported_measures = [
        (10.0, 1, 10_000),
        (None, 1, 1),
        (-1.0, 5, 1),
        (10.5, 1, 1),
        (10.5, 2, 10_000),
    ]
    rows = [
        dict(zip(("parked_duration_minutes", "parked_blocks", "total_cost"), measures))
        | {"seq": seq, "action": "periodic_update"}
        for seq, measures in enumerate(reported_measures)
    ]
    expected_faults = enumerate(
        ["missing_measure", "negative_duration", "wrong_blocks", "wrong_cost"], 1
    )
    check(
        "result_price_audit",
        "seq fault",
        list(expected_faults),
        result_records=rows * 2,
    )


def test_partition_with_offset_gap_and_three_consumer_groups(check):
    topic_partition = {"site_id": 1, "topic": "processed-results", "partition_no": 0}
    messages = [
        topic_partition
        | {
            "seq": offset,
            "offset_no": offset,
            "payload": payload,
            "received_at": to_utc_datetime(T0 + offset),
        }
        for offset, payload in ((5, "{}"), (6, "[]"), (9, None))
    ]
    committed_offsets = [("desk", 10), ("desk", 6), ("web", 4), ("kiosk", 4)]
    commits = [
        topic_partition
        | {
            "group_name": f"board-{group}",
            "next_offset": offset,
            "committed_at": to_utc_datetime(T0 + n),
        }
        for n, (group, offset) in enumerate(committed_offsets)
    ]
    tables = {"result_messages": messages, "consumer_commits": commits}
    report_columns = "first_offset high_water_mark messages unparsable"
    check("topic_offsets_report", report_columns, [(5, 10, 3, 2)], **tables)
    check(
        "offset_gaps", "first_missing last_missing missing_count", [(7, 8, 2)], **tables
    )
    expected_lags = [("board-desk", 4, 2), ("board-web", 6, 3), ("board-kiosk", 6, 3)]
    check(
        "consumer_lag", "group_name offset_lag unread_messages", expected_lags, **tables
    )
    expected_unread = [
        ("board-desk", 6),
        ("board-desk", 9),
        *(("board-web", offset) for offset in (5, 6, 9)),
    ]
    check("resume_from_commits", "group_name offset_no", expected_unread, **tables)
