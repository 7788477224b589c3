"""Test streaming jobs with an open input stream, across restarts, and after failures."""

import json
import time
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lotledger import SlotHistory, Tariff, read_table
from lotledger.operators import boards as views
from lotledger.operators import events, results, slots
from lotledger.plans import inputs, streams, streams_sql
from lotledger.sources.stored import AppendOnlyTable
from lotledger.sources.tables import CAMERA_EVENTS_SCHEMA, MESSAGES_SCHEMA, SITES_SCHEMA
from lotledger.streaming import accounts, billing, boards, traffic
from lotledger.streaming.job import run_queries
from lotledger.streaming.playback import replay_archive
from tests.brute_force import Billing, VehicleState
from tests.support import (
    T0,
    assert_same_rows,
    to_multiset,
    collect_dicts,
    query_duckdb,
    make_df,
    make_raw_events,
    result_messages,
    to_sorted_tuples,
)


@pytest.fixture
def feed(spark, tmp_path):
    return AppendOnlyTable(spark, str(tmp_path / "feed"), CAMERA_EVENTS_SCHEMA)


@pytest.fixture
def send(spark, feed):
    """Return a helper that appends events to the open feed, runs a job and returns its output."""

    def append_and_run(job, script):
        feed.append(make_raw_events(spark, script).coalesce(1))
        job.run(feed.read_stream())
        return job.result()

    return append_and_run


def get_max_received_unix(df):
    return df.agg(F.unix_seconds(F.max("received_at"))).first()[0]


def test_billing_buffers_out_of_order_events_and_drops_late_events(
    spark, locations, send
):
    job = billing.BillingStream(spark, *locations)
    assert collect_dicts(send(job, "P@100 X@200 P@9000+-8800:ahead")) == []
    output_df = send(job, "E@0+600 M@150+601 ?@801")
    actions = [
        "vehicle_entered",
        "vehicle_parked",
        "periodic_update",
        "vehicle_exiting",
    ]
    assert [
        action for _, action in to_sorted_tuples(output_df, "event_unix", "action")
    ] == actions
    assert collect_dicts(job.balances.read()) == []
    assert {row["message_key"] for row in collect_dicts(job.feed.read(spark))} == {"a"}


def test_inactive_vehicle_raises_one_overstay_alert(spark, locations, send):
    job = accounts.OverstayAlertStream(spark, *locations)
    assert collect_dicts(send(job, "P@0 ?@15000:other")) == []
    for script in ("?@15001:other", "P@20000"):
        assert to_sorted_tuples(send(job, script), "license_plate", "alert_unix") == [
            ("a", T0 + 14_400)
        ]


def test_feed_silence_is_reported_before_feed_resumes(spark, locations, feed):
    job = traffic.FeedSilenceStream(spark, *locations)
    for script, expected in (("?@0:1 ?@1801:2", None), ("?@2000:1", T0 + 2000)):
        site_id = F.col("license_plate").cast("long")
        feed.append(make_raw_events(spark, script).withColumn("site_id", site_id))
        job.run(feed.read_stream())
        assert to_sorted_tuples(job.result(), "site_id", "resumed_unix") == [
            (1, expected)
        ]


def test_dedupe_evicts_state_only_when_no_duplicate_can_arrive(spark, locations, send):
    job = traffic.DedupeStream(spark, *locations)
    send(job, "P@0 P@0+1 P@9000+-8990:ahead ?@600")
    deduped_df = send(job, "P@0+600 E@0+600 P@9000+-4000:ahead")
    assert [unix - T0 for (unix,) in to_sorted_tuples(deduped_df, "event_unix")] == [
        0,
        0,
        600,
        9000,
    ]
    assert to_sorted_tuples(job.waiting(), "license_plate") == [("ahead",)]


def test_new_checkpoint_rejects_existing_output(spark, locations, send, feed):
    output, checkpoint = locations
    send(billing.ArrivalOrderBillingStream(spark, output, checkpoint), "P@0")
    new_job = billing.ArrivalOrderBillingStream(spark, output, f"{checkpoint}-new")
    with pytest.raises(ValueError, match="new checkpoint"):
        new_job.run(feed.read_stream())


class FailAndRestartRunner:
    """Fail each micro-batch once after its writes, then resume with a new job instance."""

    def __init__(self, make_job):
        self.make_job = make_job

    def run(self, source):
        self._fail_and_resume("run", source)

    def finish(self, source):
        self._fail_and_resume("finish", source)

    def _fail_and_resume(self, method_name, source):
        failing_job = self.make_job()
        original_process = failing_job.process

        def process_and_fail(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise RuntimeError("lost before the batch was committed")

        failing_job.process = process_and_fail
        with pytest.raises(StreamingQueryException, match="lost before"):
            getattr(failing_job, method_name)(source)
        getattr(self.make_job(), method_name)(source)

    def result(self):
        return self.make_job().result()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (accounts.SettledRevenueStream, streams_sql.SETTLED_REVENUE_STREAM),
        (traffic.TrafficWindowStream, streams_sql.TRAFFIC_WINDOWS_STREAM),
    ],
    ids=["revenue", "traffic"],
)
def test_retried_batches_are_not_double_counted(
    spark, odd_dir, locations, job, statement
):
    archive_df = read_table(spark, odd_dir, "camera_events")
    output_df = replay_archive(
        FailAndRestartRunner(lambda: job(spark, *locations)), archive_df
    )
    assert_same_rows(output_df, query_duckdb(odd_dir, statement).to_pylist())


def test_billing_does_not_depend_on_batch_boundaries(spark, odd_dir, locations):
    messages_df = read_table(spark, odd_dir, "event_messages")
    output_df = replay_archive(
        billing.BillingStream(spark, *locations), messages_df, legs=5
    )
    assert_same_rows(
        output_df, query_duckdb(odd_dir, streams_sql.BILLING_STREAM_JOB).to_pylist()
    )


def test_live_board_writes_are_idempotent_on_batch_retry(spark, odd_dir, locations):
    messages_df = read_table(spark, odd_dir, "result_messages")
    sites_df = read_table(spark, odd_dir, "sites")
    runner = FailAndRestartRunner(
        lambda: boards.LiveBoardStream(spark, *locations, sites_df)
    )
    replay_archive(runner, messages_df)
    board = runner.make_job()
    valid_df = results.get_valid_results(results.decode_results(messages_df))

    on_time_df = results.get_slot_changes(valid_df).where(
        "unix_seconds(received_at) - event_unix <= 600"
    )
    history = SlotHistory.of(on_time_df)
    counts_df = views.message_counts(valid_df)
    statistics_df = views.lot_statistics(
        sites_df, history.slot_map(), counts_df, get_max_received_unix(messages_df)
    )
    assert_same_rows(board.receipts.read(), history.receipts())
    assert_same_rows(board.registry.read(), history.registry())
    assert_same_rows(board.statistics.read(), statistics_df)


def test_live_board_shows_results_immediately_but_defers_receipts(spark, locations):
    board = boards.LiveBoardStream(
        spark, *locations, make_df(spark, SITES_SCHEMA, [{"site_id": 1}])
    )
    topic = AppendOnlyTable(spark, f"{locations[0]}-feed", MESSAGES_SCHEMA)

    def append_and_run(script):
        topic.append(result_messages(spark, script))
        board.run(topic.read_stream())
        return to_sorted_tuples(board.result(), "location"), to_sorted_tuples(
            board.receipts.read(), "license_plate"
        )

    assert append_and_run("P@0:a:A1 P@0:b:A2 T@60:b:A2 X@100:a:A1") == ([("A2",)], [])
    assert append_and_run("P@50+600:c:A1 T@120+581:b:A2") == ([("A2",)], [("c",)])


def test_reported_board_handles_out_of_order_messages(spark, odd_dir, locations):
    messages_df = read_table(spark, odd_dir, "result_messages")
    sites_df = read_table(spark, odd_dir, "sites")
    board = boards.ReportedBoardStream(spark, *locations, sites_df)
    out_of_order_feed = AppendOnlyTable(
        spark, f"{locations[0]}-feed", messages_df.schema.toDDL()
    )
    for parity in (0, 1):
        out_of_order_feed.append(messages_df.where(F.col("seq") % 2 == parity))
        board.run(out_of_order_feed.read_stream())

    valid_df = results.get_valid_results(results.decode_results(messages_df))
    slot_map_df = slots.build_reported_slot_map(results.get_slot_changes(valid_df))
    statistics_df = views.lot_statistics(
        sites_df, slot_map_df, views.message_counts(valid_df)
    )
    assert_same_rows(board.statistics.read(), statistics_df)
    assert_same_rows(board.details.read(), views.vehicle_table(slot_map_df))


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_billing_resumes_from_saved_states(spark, data_dir):
    reference, saved_at = Billing(), {}
    for state in collect_dicts(read_table(spark, data_dir, "saved_states")):
        plate = state["license_plate"]
        start = state["parked_start_time"]
        if state["status"] in ("ENTERING", "MOVING") or (
            state["status"] == "PARKED" and start
        ):
            reference.inside[plate] = VehicleState(
                state, start and int(start.timestamp())
            )
            saved_at[plate] = int(state["last_update_time"].timestamp())
    on_time_rows = collect_dicts(events.filter_on_time(inputs.events(spark, data_dir)))
    new_rows = [
        row
        for row in on_time_rows
        if row["event_unix"] >= saved_at.get(row["license_plate"], 0)
    ]
    assert_same_rows(
        streams.billing_resume_job(spark, data_dir), reference.run(new_rows).results
    )


def test_inactive_vehicles_are_written_off(spark, data_dir):
    as_of = get_max_received_unix(read_table(spark, data_dir, "camera_events"))
    on_time_rows = collect_dicts(events.filter_on_time(inputs.events(spark, data_dir)))
    expected = Billing(expire_before=as_of).run(on_time_rows).write_offs
    assert expected
    assert_same_rows(streams.state_expiry_stream(spark, data_dir), expected)


def test_dedupe_keeps_one_row_per_event_key(spark, small_dir):
    on_time = events.filter_on_time(
        events.usable_events(read_table(spark, small_dir, "event_messages"))
    )
    on_time = collect_dicts(on_time)
    deduped = collect_dicts(streams.dedupe_events_stream(spark, small_dir))
    assert to_sorted_tuples(deduped, *events.EVENT_KEY) == sorted(
        to_multiset(on_time, *events.EVENT_KEY)
    )
    assert to_multiset(deduped) < to_multiset(on_time, *events.EVENT_COLUMNS)


def test_wall_clock_billing_applies_events_on_arrival(spark, odd_dir):
    input_rows = collect_dicts(
        events.usable_events(read_table(spark, odd_dir, "event_messages"))
    )
    output_df = streams.billing_stream_wall_clock(spark, odd_dir, tick_seconds=20)
    expected = Billing().run(input_rows, order=("received_at", "seq")).results
    assert_same_rows(output_df.where(~results.is_tick()), expected)
    latest_status = {row["license_plate"]: row["status"] for row in expected}
    parked_plates = {
        (plate,) for plate, status in latest_status.items() if status == "PARKED"
    }
    assert (
        parked_plates
        and set(to_sorted_tuples(output_df.where(results.is_tick()), "license_plate"))
        == parked_plates
    )


def test_wall_clock_ticks_fire_without_input_and_stop_when_vehicle_moves(
    spark, locations, feed, send
):
    job = billing.WallClockBillingStream(spark, *locations, Tariff(tick_seconds=1))
    test_start_unix = int(time.time())
    feed.append(make_raw_events(spark, f"P@{test_start_unix - T0 - 700} E@0:entering"))
    (output_table,) = job.outputs
    run_queries(
        lambda: job.start(feed.read_stream(), 1),
        until=lambda: 2 in output_table.versions(),
    )
    job.run(feed.read_stream())

    output_rows = collect_dicts(send(job, f"M@{test_start_unix - T0 + 100}"))
    ticks = [row for row in output_rows if row["action"] == "periodic_update"]
    assert len(ticks) >= 2
    assert {(row["license_plate"], row["parked_blocks"]) for row in ticks} == {("a", 2)}
    assert all(test_start_unix <= row["event_unix"] <= time.time() for row in ticks)
    assert [
        row["parked_blocks"] for row in output_rows if row["status"] == "MOVING"
    ] == [2]
    assert len(collect_dicts(send(job, "?@0"))) == len(output_rows)


def test_refreshed_documents_are_priced_at_wall_clock_time(spark, small_dir):
    test_start_unix = int(time.time())
    documents = collect_dicts(streams.live_board_refresh(spark, small_dir))
    slot_map = query_duckdb(small_dir, streams_sql.LIVE_BOARD_JOB).to_pylist()
    assert len(documents) == read_table(spark, small_dir, "sites").count()
    for row in documents:
        site_slots = [slot for slot in slot_map if slot["site_id"] == row["site_id"]]
        start_times = [
            slot["start_unix"] for slot in site_slots if slot["status"] == "PARKED"
        ]
        assert test_start_unix <= row["priced_unix"] <= time.time()
        assert len(json.loads(row["document"])["parking_lot_map"]) == len(site_slots)
        blocks = sum(-((start - row["priced_unix"]) // 600) for start in start_times)
        assert row["total_revenue"] == blocks * 10_000


def test_documents_are_refreshed_every_two_seconds(spark, locations):
    board = boards.LiveBoardStream(
        spark, *locations, make_df(spark, SITES_SCHEMA, [{"site_id": 1}])
    )
    refresher = boards.BoardRefresher(
        board, *(f"{path}-documents" for path in locations)
    )
    refresher.process = lambda batch_df, batch_id: None
    query = refresher.start_refreshing()
    run_queries(lambda: query, until=lambda: len(query.recentProgress) >= 5)
    previous, latest = (
        datetime.fromisoformat(progress.timestamp)
        for progress in query.recentProgress[3:5]
    )
    assert (latest - previous).total_seconds() == pytest.approx(2, abs=0.5)
