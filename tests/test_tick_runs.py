"""Test that run-length encoded ticks produce the same board as individual ticks."""

import random

import pytest
from pyspark.sql import functions as F

from lotledger.operators.results import get_slot_changes, get_valid_results
from lotledger.operators.slots import SlotHistory
from lotledger.operators.tick_runs import (
    get_effective_changes,
    deduplicate_into_runs,
    run_length,
)
from lotledger.sources.scratch import materialize
from lotledger.sources.stored import AppendOnlyTable
from lotledger.sources.tables import CAMERA_EVENTS_SCHEMA, RESULT_RECORDS_SCHEMA
from lotledger.streaming.billing import BillingStream
from lotledger.streaming.boards import ReceiptStream
from lotledger.streaming.system import EventsToBoardPipeline
from tests.support import (
    ACTION_BY_CODE,
    T0,
    assert_same_rows,
    make_df,
    to_utc_datetime,
    make_raw_events,
    to_sorted_tuples,
)


def result(seq, offset_seconds, action_code, plate="a", location="A1"):
    return {
        "seq": seq,
        "site_id": 1,
        "received_at": to_utc_datetime(T0),
        "timestamp_unix": T0 + offset_seconds,
        "license_plate": plate,
        "location": location,
        "action": ACTION_BY_CODE[action_code],
        "event_type": "timer_event" if action_code == "T" else "vehicle_event",
        "total_cost": offset_seconds,
    }


@pytest.mark.parametrize("period", [60, 20])
def test_runs_with_gaps_conflicts_and_duplicates_produce_same_board(spark, period):
    rng, rows, cutoff = random.Random(period), [], T0 + 9000
    for seq in range(300):
        start, plate_and_slot = 20 * rng.randrange(500), (
            str(rng.randrange(40)),
            f"A{rng.randrange(30)}",
        )
        rows.append(result(seq, start, rng.choice("EPMXXX"), *plate_and_slot))
        ticks = [n for n in range(1, rng.choice([1, 1, 5, 150])) if rng.random() < 0.95]
        rows += [result(seq, start + period * n, "T", *plate_and_slot) for n in ticks]
    unique_df, duplicated_df = (
        get_valid_results(make_df(spark, RESULT_RECORDS_SCHEMA, r))
        for r in (rows, rows + rows[::3])
    )
    runs_df = materialize(
        deduplicate_into_runs(duplicated_df, period, F.col("event_unix") < cutoff)
    )
    assert to_sorted_tuples(runs_df.agg(F.sum(run_length()))) == [(len(rows),)]

    effective_df = materialize(get_effective_changes(get_slot_changes(runs_df), period))
    assert effective_df.count() < 0.7 * len(rows)
    actual, expected = (
        SlotHistory.of(df, ReceiptStream.order)
        for df in (effective_df, get_slot_changes(unique_df))
    )
    for view in (SlotHistory.slot_map, SlotHistory.receipts, SlotHistory.registry):
        assert_same_rows(view(actual), view(expected))
        assert_same_rows(view(actual.before(cutoff)), view(expected.before(cutoff)))


def test_deduplicates_by_seq_and_event_time_regardless_of_payload(spark):
    rows = [result(1, offset_seconds, "T") for offset_seconds in (60, 120, 180)]
    rows += [result(1, 120, "U"), result(1, 180, "T", "b"), result(2, 180, "T", "b")]
    runs_df = deduplicate_into_runs(
        get_valid_results(make_df(spark, RESULT_RECORDS_SCHEMA, rows)), 60, F.lit(True)
    )
    expected_keys = [(1, T0 + 60), (1, T0 + 120), (1, T0 + 180), (2, T0 + 180)]
    assert (
        to_sorted_tuples(get_effective_changes(runs_df, 60), "seq", "event_unix")
        == expected_keys
    )


def test_board_avoids_sorting_every_tick_of_long_stay(
    spark, locations, tmp_path, monkeypatch
):
    sorted_row_counts = []
    original_history_of = SlotHistory.of

    def history_of_spy(changes_df, *args):
        sorted_row_counts.append(changes_df.count())
        return original_history_of(changes_df, *args)

    monkeypatch.setattr(SlotHistory, "of", history_of_spy)
    feed = AppendOnlyTable(spark, str(tmp_path / "feed"), CAMERA_EVENTS_SCHEMA)
    feed.append(make_raw_events(spark, "P@0 E@30000:b X@30010:b X@60030"))
    billing_job = BillingStream(spark, f"{tmp_path}/results", f"{tmp_path}/billing")
    billing_job.finish(feed.read_stream())
    board = ReceiptStream(spark, *locations)
    board.run(billing_job.feed.read_stream(spark))
    receipts = to_sorted_tuples(
        board.result(), "exit_unix", "license_plate", "final_cost"
    )
    assert receipts == [(T0 + 30010, "a", 10_000), (T0 + 60030, "a", 500_000)]
    assert billing_job.result().count() == 1004
    assert sum(sorted_row_counts) < 50


def test_pipeline_counts_every_tick_but_stores_few_rows(spark, locations, tmp_path):
    sites_df = make_df(
        spark, "site_id long, floors string, per_floor int", [(1, "A", 2)]
    )
    feed = AppendOnlyTable(spark, str(tmp_path / "feed"), CAMERA_EVENTS_SCHEMA)
    feed.append(make_raw_events(spark, "P@0 ?@60060:b"))
    pipeline = EventsToBoardPipeline(spark, *locations, sites_df)
    pipeline.finish(feed.read_stream())
    assert to_sorted_tuples(pipeline.result()) == [
        (1, 2, 1, 1, 1_010_000, 1_010_000, 1002)
    ]
    assert spark.read.parquet(f"{pipeline.board.checkpoint}/inbox").count() < 20
