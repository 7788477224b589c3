"""Scenario tests for boards built from billing results, and for their snapshot documents."""

import json
import random
from datetime import datetime

from lotledger import SlotHistory
from lotledger.jobs.documents import DocumentStore
from lotledger.operators import boards, layout, slots
from lotledger.operators.results import get_slot_changes
from lotledger.plans import boards as board_queries
from lotledger.plans import boards_sql
from lotledger.sources.tables import SITES_SCHEMA
from tests.support import (
    T0,
    assert_same_rows,
    changes,
    collect_dicts,
    query_duckdb,
    make_df,
    results,
    to_sorted_tuples,
)


def make_single_site_df(spark):
    return make_df(spark, SITES_SCHEMA, [{"site_id": 1}])


def statistics(spark, scenario, as_of=0):
    valid_df = results(spark, scenario)
    slot_map_df = SlotHistory.of(get_slot_changes(valid_df)).slot_map()
    counts_df = boards.message_counts(valid_df)
    return to_sorted_tuples(
        boards.lot_statistics(
            make_single_site_df(spark), slot_map_df, counts_df, T0 + as_of
        )
    )[0][1:]


def test_empty_site_has_all_slots_free(spark):
    assert statistics(spark, "") == (60, 0, 60, 0, 0, 0)


def test_entry_occupies_slot_unbilled_and_move_only_increments_message_count(spark):
    assert statistics(spark, "E@0 M@10", as_of=5000) == (60, 1, 59, 0, 0, 2)


def test_vehicle_reported_in_two_slots_occupies_both(spark):
    assert statistics(spark, "P@0:a:A1 U@100:a:A2", as_of=700) == (
        60,
        2,
        58,
        3000,
        30_000,
        2,
    )


def test_location_outside_layout_does_not_reduce_free_slots(spark):
    slot_map_df = slots.build_reported_slot_map(changes(spark, "P@0:a:Z9 P@0:b:a1"))
    assert (
        boards.free_slots(
            layout.slot_dimension(make_single_site_df(spark)), slot_map_df
        ).count()
        == 60
    )


def test_receipt_is_billed_from_entry_time(spark):
    receipts_df = SlotHistory.of(changes(spark, "E@0 P@300 X@700 X@701")).receipts()
    assert to_sorted_tuples(receipts_df, "seq", "final_blocks", "final_cost") == [
        (3, 2, 20_000)
    ]


def test_previous_occupant_exit_clears_slot_and_bills_new_occupant_from_original_start(
    spark,
):
    changes_df = changes(spark, "P@0:a P@100:b X@700:a")
    history = SlotHistory.of(changes_df)
    assert collect_dicts(history.slot_map()) == []
    assert to_sorted_tuples(history.receipts(), "license_plate", "final_blocks") == [
        ("b", 2)
    ]
    assert to_sorted_tuples(history.registry(), "license_plate") == [("a",)]
    assert to_sorted_tuples(
        slots.build_vehicle_registry(changes_df), "license_plate"
    ) == [("b",)]


def test_vehicle_table_sorts_locations_lexicographically(spark):
    slot_map_df = slots.build_reported_slot_map(
        changes(spark, "P@0:a:A2 P@0:b:A10 P@0:c:A1")
    )
    vehicles_df = boards.vehicle_table(slot_map_df)
    assert to_sorted_tuples(vehicles_df, "row_no", "location") == [
        (1, "A1"),
        (2, "A10"),
        (3, "A2"),
    ]


def test_slot_history_sliced_at_exits_matches_reference_implementation(spark, sliced):
    rng = random.Random(1)
    steps = [(rng.choice("EPTTX"), i * 100, rng.choice("abc")) for i in range(2000)]
    changes_df = changes(
        spark, " ".join(f"{code}@{seconds}:{plate}" for code, seconds, plate in steps)
    )
    history = SlotHistory.of(changes_df.union(changes_df))
    assert history.changes.is_sliced and not history.changes.needs_summaries

    slot_state, expected_receipts = {}, []
    for code, seconds, plate in steps:
        if code == "X" and slot_state:
            expected_receipts.append(
                (
                    T0 + seconds,
                    slot_state["plate"],
                    (seconds - slot_state["start"]) / 60,
                )
            )
        start = seconds if code == "E" else slot_state.get("start", seconds)
        slot_state = {} if code == "X" else {"plate": plate, "start": start}
    columns = ("exit_unix", "license_plate", "final_duration_minutes")
    assert to_sorted_tuples(history.receipts(), *columns) == expected_receipts


def test_documents_contain_snapshot_and_statistics(spark, odd_dir):
    entries, totals = [], []
    for row in collect_dicts(board_queries.board_snapshot_documents(spark, odd_dir)):
        document = json.loads(row["document"])
        stats = document["statistics"]
        assert list(document) == ["parking_lot_map", "statistics"]
        assert row["occupied_count"] == stats["occupied_count"]
        assert row["occupied_count"] == len(document["parking_lot_map"])
        assert row["total_revenue"] == stats["total_revenue"]
        totals.append({"site_id": row["site_id"]} | stats)
        for location, entry in document["parking_lot_map"].items():
            timestamps = {
                name: datetime.fromisoformat(entry.pop(name)).timestamp()
                for name in ("parked_start_time", "last_update")
            }
            entries.append(
                {"site_id": row["site_id"], "location": location} | entry | timestamps
            )

    snapshot_query = f"""
        SELECT * EXCLUDE (start_unix, last_update_unix), start_unix, last_update_unix
        FROM ({boards_sql.LIVE_SNAPSHOT}) SEMI JOIN sites USING (site_id)
    """
    stats = f"SELECT * EXCLUDE (reported_revenue) FROM ({boards_sql.LOT_STATISTICS})"
    assert_same_rows(entries, query_duckdb(odd_dir, snapshot_query).to_pylist())
    assert_same_rows(totals, query_duckdb(odd_dir, stats).to_pylist())


def test_fetches_document_by_site_id(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path))
    assert store.fetch(1) is None
    store.publish(
        make_df(spark, "site_id long, document string", [(2, "{}"), (1, "[]")]), T0
    )
    assert [store.fetch(site_id) for site_id in (1, 2, 3)] == ["[]", "{}", None]
