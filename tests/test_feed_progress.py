"""Streaming tests for rate limits, lag, idle and ended feeds, batch retries, and chained jobs."""

import json
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lotledger import read_table
from lotledger.jobs.topics import publish_events
from lotledger.operators import events, results
from lotledger.operators.ledger import Ledger
from lotledger.plans import inputs, streams, streams_sql
from lotledger.sources.feeds import FolderFeed, KafkaFeed
from lotledger.sources.stored import AppendOnlyTable
from lotledger.sources.tables import CAMERA_EVENTS_SCHEMA, MESSAGES_SCHEMA
from lotledger.streaming import billing, boards, traffic
from lotledger.streaming.job import run_concurrently
from lotledger.streaming.playback import ArchiveReplay
from lotledger.streaming.progress import DeliveryPolicy, Progress
from tests import support
from tests.brute_force import Billing
from tests.support import (
    T0,
    assert_same_rows,
    to_multiset,
    collect_dicts,
    query_duckdb,
    make_raw_events,
    to_sorted_tuples,
)


@pytest.fixture
def feed(spark, tmp_path):
    return AppendOnlyTable(spark, str(tmp_path / "feed"), CAMERA_EVENTS_SCHEMA)


def collect_actions(job):
    return [
        action for _, action in to_sorted_tuples(job.result(), "event_unix", "action")
    ]


def test_watermark_tracks_slowest_partition_until_it_is_idle(spark):
    def advance_progress(progress, script, now=None):
        batch_df = make_raw_events(spark, script).withColumn(
            "partition_no", F.col("license_plate")
        )
        policy = DeliveryPolicy(clock=now and (lambda: T0 + now))
        return Progress(
            **json.loads(json.dumps(vars(progress.after(batch_df, 600, policy, False))))
        )

    progress = advance_progress(Progress(), "?@5000:0 ?@5100:1")
    assert (progress.clock, progress.until) == (T0 + 5100, 0)
    progress = advance_progress(progress, "?@1400:2")
    assert progress.until == T0 + 800
    progress = advance_progress(progress, "?@5200:0 ?@999999:1 ?@1500:2", now=5200)
    assert progress.until == T0 + 900
    assert advance_progress(progress, "?@5259:0", now=5259).until == T0 + 900
    assert advance_progress(progress, "", now=5300).until == T0 + 5300 - 60 - 600


def test_one_file_per_trigger_matches_unthrottled_results(spark, small_dir, tmp_path):
    feed = FolderFeed(str(tmp_path / "raw + events"), max_per_trigger=1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    publish_events(read_table(session, small_dir, "camera_events"), feed)
    assert len(feed.read(spark).inputFiles()) > 1

    job_classes = (
        billing.ChangelogStream,
        billing.ArrivalOrderBillingStream,
        traffic.DedupeStream,
    )
    job_classes += traffic.TrafficWindowStream, traffic.FeedSilenceStream
    jobs = [
        cls(spark, f"{tmp_path}/{i}", f"{tmp_path}/at{i}")
        for i, cls in enumerate(job_classes)
    ]

    def run_to_completion(job):
        job.run(feed.read_stream(spark))
        job.finish(feed.read_stream(spark))

    run_concurrently(spark, *(lambda job=job: run_to_completion(job) for job in jobs))
    changelog_job, arrival_order_job, dedupe_job, traffic_job, silence_job = jobs
    assert len(changelog_job.changelog.versions()) > 2
    on_time_df = events.filter_on_time(inputs.events(spark, small_dir))
    assert_same_rows(changelog_job.result(), Ledger.of(on_time_df).changelog())
    assert to_sorted_tuples(dedupe_job.result(), *events.EVENT_KEY) == sorted(
        to_multiset(on_time_df, *events.EVENT_KEY)
    )
    for job, statement in (
        (arrival_order_job, streams_sql.BILLING_ARRIVAL_ORDER_STREAM),
        (traffic_job, streams_sql.TRAFFIC_WINDOWS_STREAM),
        (silence_job, streams_sql.FEED_SILENCE_STREAM),
    ):
        assert_same_rows(job.result(), query_duckdb(small_dir, statement).to_pylist())


def test_one_hour_partition_lag_drops_no_receipts(spark, small_dir, locations):
    job = boards.ReceiptStream(spark, *locations)
    lag_hours = (F.col("partition_no") == 2).cast("int")
    with ArchiveReplay(
        read_table(spark, small_dir, "result_messages"), 4, 3600 * lag_hours
    ) as replay:
        replay.play(job)
    assert_same_rows(
        job.result(),
        query_duckdb(small_dir, streams_sql.EXIT_RECEIPT_STREAM).to_pylist(),
    )


def test_on_time_row_behind_watermark_is_stored_and_raises_once(spark, locations, feed):
    job = traffic.EntryToParkStream(spark, *locations)
    feed.append(make_raw_events(spark, "?@3000"))
    job.run(feed.read_stream())
    feed.append(make_raw_events(spark, "E@1500:behind"))
    with pytest.raises(StreamingQueryException, match="MissedRowsError"):
        job.run(feed.read_stream())
    job.run(feed.read_stream())
    assert to_sorted_tuples(job.missed.read(), "license_plate") == [("behind",)]


def test_idle_feed_emits_ticks_and_finish_flushes_without_new_input(
    spark, locations, feed
):
    job = billing.BillingStream(spark, *locations)
    feed.append(make_raw_events(spark, "E@0 P@10 X@150"))
    job.run(feed.read_stream())
    assert collect_actions(job) == []
    job.run(feed.read_stream(), pace=DeliveryPolicy(clock=lambda: T0 + 71 + 660))
    assert collect_actions(job) == [
        "vehicle_entered",
        "vehicle_parked",
        "periodic_update",
    ]
    job.finish(feed.read_stream())
    assert collect_actions(job)[3:] == ["periodic_update", "vehicle_exiting"]


def test_state_writes_are_incremental_and_batch_retry_is_idempotent(
    spark, locations, feed
):
    job = billing.BillingStream(spark, *locations)
    feed.append(
        make_raw_events(
            spark, " ".join(f"P@0:{plate}" for plate in range(2000)) + " ?@601"
        )
    )
    job.run(feed.read_stream())

    def fail_on_send(results, step):
        raise RuntimeError("lost between state and output")

    feed.append(
        make_raw_events(spark, "X@50+590:7 ?@661").withColumn(
            "seq", F.col("seq") + 5000
        )
    )
    failing_job = billing.BillingStream(spark, *locations)
    failing_job.send = fail_on_send
    with pytest.raises(StreamingQueryException, match="lost between"):
        failing_job.run(feed.read_stream())
    job.run(feed.read_stream())
    assert spark.read.parquet(job.balances.version_folder(1).path).count() == 1
    assert job.balances.read().count() == 1999
    action_counts = Counter(
        json.loads(row["payload"])["action"]
        for row in collect_dicts(job.feed.read(spark))
    )
    assert action_counts == {
        "vehicle_parked": 2000,
        "periodic_update": 1999,
        "vehicle_exiting": 1,
    }


def test_redelivered_results_are_deduplicated_on_read(
    spark, locations, feed, monkeypatch
):
    monkeypatch.setattr(FolderFeed, "may_repeat", KafkaFeed.may_repeat)
    job = billing.BillingStream(spark, *locations)
    feed.append(make_raw_events(spark, "P@0 X@70"))
    job.finish(feed.read_stream())
    (output_table,) = job.outputs
    output_table.append(output_table.read())
    assert collect_actions(job) == [
        "vehicle_parked",
        "periodic_update",
        "vehicle_exiting",
    ]


def test_board_deduplicates_redelivered_billing_batches(spark, locations, tmp_path):
    kafka_feed = KafkaFeed("a:9092", "processed-results")
    topic = AppendOnlyTable(
        spark, str(tmp_path / "topic"), f"{MESSAGES_SCHEMA}, settled_unix long"
    )
    sites_df = support.make_df(
        spark, "site_id long, floors string, per_floor int", [(1, "A", 2)]
    )
    board = boards.LiveBoardStream(spark, *locations, sites_df)
    changelog_df = Ledger.of(
        support.events(spark, "P@0 X@100 P@200:b X@1000:b E@2000:c")
    ).changelog()
    time_ranges = [
        range(0, T0 + 150),
        range(T0 + 150, T0 + 1500),
        range(T0 + 1500, T0 + 2500),
    ]
    for batch_ids in ([0, 0], [0, 1], [0, 1, 2]):
        for time_range in (time_ranges[batch_id] for batch_id in batch_ids):
            batch_df = changelog_df.where(
                F.col("event_unix").between(time_range.start, time_range.stop - 1)
            )
            records_df = kafka_feed.to_records(
                results.encode_results(batch_df), time_range
            )
            metadata_exprs = (
                "'t' AS topic",
                "0 AS partition",
                "0L AS offset",
                "now() AS timestamp",
            )
            topic.append(
                kafka_feed.from_records(records_df.selectExpr("*", *metadata_exprs))
            )
        board.run(topic.read_stream(), pace=DeliveryPolicy(partitions=1))
    receipts = to_sorted_tuples(board.receipts.read(), "license_plate", "final_cost")
    assert receipts == [("a", 10_000), ("b", 20_000)]
    assert to_sorted_tuples(
        board.statistics.read(), "occupied_count", "messages_processed"
    ) == [(1, 5)]


def test_timers_fire_while_the_feed_is_idle(spark, medium_dir):
    messages_df = read_table(spark, medium_dir, "event_messages")
    last_received_by_site = dict(
        to_sorted_tuples(
            messages_df.groupBy("site_id").agg(F.unix_seconds(F.max("received_at")))
        )
    )
    as_of = max(last_received_by_site.values())
    on_time_df = events.filter_on_time(events.usable_events(messages_df))
    end_unix = as_of + 7200
    ledger = Ledger.of(on_time_df)
    expected = [
        ("silence", site, None, received_unix + 1800, None)
        for site, received_unix in last_received_by_site.items()
    ]
    for row in (
        Billing(expire_before=end_unix).run(collect_dicts(on_time_df)).write_offs
    ):
        _, plate, site, _, cost, expiry_unix = row.values()
        expected.append(("expiry", site, plate, expiry_unix, cost))
    expected = [row for row in expected if row[3] >= as_of]
    ticks_df = ledger.ticks(end_unix, as_of + 1).withColumn("kind", F.lit("tick"))
    expected += to_sorted_tuples(
        ticks_df, "kind", "site_id", "license_plate", "event_unix", "total_cost"
    )
    for spell in collect_dicts(ledger.spells()):
        alert_unix = spell["start_unix"] + 14_400
        if as_of < alert_unix <= end_unix and alert_unix < (
            spell["end_unix"] or end_unix + 1
        ):
            expected.append(
                ("overstay", spell["site_id"], spell["license_plate"], alert_unix, None)
            )
    assert len({kind for kind, *_ in expected}) >= 3
    assert to_multiset(streams.idle_feed_timers_job(spark, medium_dir)) == Counter(
        expected
    )


def test_sent_since_filters_results_by_send_time(spark, locations, feed):
    job = billing.BillingStream(spark, *locations)
    feed.append(make_raw_events(spark, "P@0 ?@750"))
    job.run(feed.read_stream())
    job.finish(feed.read_stream(), DeliveryPolicy(clock=lambda: T0 + 840))
    event_times = [(T0 + second,) for second in range(0, 841, 60)]
    assert (
        to_sorted_tuples(job.result(sent_since=T0 + 750), "event_unix") == event_times
    )
    assert (
        to_sorted_tuples(job.result(sent_since=T0 + 751), "event_unix")
        == event_times[3:]
    )
