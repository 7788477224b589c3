"""Test that ticks, alerts and write-offs share one read of the feed and match standalone jobs."""

from functools import partial

from pyspark.sql import functions as F

from lotledger.plans import streams
from lotledger.sources.stored import AppendOnlyTable
from lotledger.sources.tables import CAMERA_EVENTS_SCHEMA
from lotledger.streaming import accounts, billing
from lotledger.streaming.job import run_concurrently
from lotledger.streaming.progress import DeliveryPolicy
from lotledger.streaming.timers import VehicleTimersStream
from tests.support import T0, assert_same_rows, make_raw_events, count_rows_read


def test_idle_feed_timers_decode_each_batch_once(spark, small_dir, monkeypatch):
    decoded_batches = []
    original_usable_events = billing.usable_events

    def usable_events_spy(batch_df):
        decoded_batches.append(batch_df)
        return original_usable_events(batch_df)

    monkeypatch.setattr(billing, "usable_events", usable_events_spy)
    streams.idle_feed_timers_job(spark, small_dir)
    assert len(decoded_batches) == 3


def test_combined_job_matches_standalone_jobs_with_nulls_duplicates_and_idle_batches(
    spark, tmp_path
):
    feed = AppendOnlyTable(spark, f"{tmp_path}/feed", CAMERA_EVENTS_SCHEMA)
    script = "P@0 P@1: P@2:none P@3+900:late E@9:b P@5000:c M@5700:c P@80000:d P@80000:e M@80700:e"
    raw_df = make_raw_events(spark, f"{script} P@89900:f X@90000")
    raw_df = raw_df.withColumn(
        "license_plate", F.nullif("license_plate", F.lit("none"))
    )
    feed.append(raw_df.union(raw_df))
    job_classes = (
        billing.BillingStream,
        accounts.OverstayAlertStream,
        accounts.StateExpiryStream,
    )
    job_classes += (VehicleTimersStream,)
    jobs = [
        job_class(spark, f"{tmp_path}/{n}", f"{tmp_path}/at{n}")
        for n, job_class in enumerate(job_classes)
    ]

    def run_to_completion(job):
        job.run(feed.read_stream())
        job.finish(feed.read_stream(), DeliveryPolicy(clock=lambda: T0 + 97_200))

    run_concurrently(spark, *(partial(run_to_completion, job) for job in jobs))
    *standalone_jobs, combined_job = jobs
    for actual, expected in zip(
        (combined_job, combined_job.overstays, combined_job.expiries),
        standalone_jobs,
        strict=True,
    ):
        assert expected.result().count() >= 3
        assert_same_rows(actual.result(), expected.result())

    full_df = combined_job.result()
    for since_unix in (T0 + 89_341, T0 + 89_400):
        recent_df = combined_job.result(timed_since=since_unix)
        assert_same_rows(recent_df, full_df.where(F.col("event_unix") >= since_unix))
    assert (
        count_rows_read(spark, recent_df.collect)
        == recent_df.count()
        < full_df.count() / 4
    )
