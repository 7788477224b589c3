"""Run the streaming jobs over archived feeds, stopping and resuming each one midway."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.domain import HOUR, STANDARD_TARIFF, Tariff
from lotledger.operators.results import is_tick
from lotledger.sources.scratch import new_folder
from lotledger.sources.tables import read_table
from lotledger.streaming import accounts, billing, boards, traffic
from lotledger.streaming.job import StreamingJob, run_queries, run_concurrently
from lotledger.streaming.partitions import PartitionMetricsBillingStream
from lotledger.streaming.playback import ArchiveReplay, replay_archive
from lotledger.streaming.progress import DeliveryPolicy
from lotledger.streaming.system import EventsToBoardPipeline
from lotledger.streaming.timers import VehicleTimersStream


def billing_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming billing on the raw topic and return its results, including minute ticks."""
    job = billing.BillingStream(spark, *_new_job_paths(spark))
    return replay_archive(job, read_table(spark, data_dir, "event_messages"))


def billing_stream_wall_clock(
    spark: SparkSession, data_dir: str, tick_seconds: int = STANDARD_TARIFF.tick_seconds
) -> DataFrame:
    """Bill the raw topic in processing time, then keep running until parked vehicles get a tick."""
    tariff = Tariff(tick_seconds=tick_seconds)
    job = billing.WallClockBillingStream(spark, *_new_job_paths(spark), tariff)
    with ArchiveReplay(read_table(spark, data_dir, "event_messages"), legs=2) as replay:
        replay.play(job)
        next_tick_unix = job.priced_at + tick_seconds
        start_job = partial(job.start, replay.stream(), max(tick_seconds // 12, 1))
        run_queries(start_job, until=lambda: job.priced_at >= next_tick_unix)
    return job.result()


def partition_progress_job(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Return per-partition billing metrics, with each site's partition 2 lagging by an hour."""
    job = PartitionMetricsBillingStream(spark, *_new_job_paths(spark))
    lag = F.when(F.col("partition_no") == 2, HOUR).otherwise(0)
    with ArchiveReplay(read_table(spark, data_dir, "event_messages"), 3, lag) as replay:
        replay.play(job, max_files)
    return job.accounts.read()


def idle_feed_timers_job(
    spark: SparkSession, data_dir: str, idle_seconds: int = 2 * HOUR
) -> DataFrame:
    """Return ticks, overstays, expiries and silences due within `idle_seconds` of no messages."""
    messages = read_table(spark, data_dir, "event_messages")
    (as_of,) = messages.agg(F.zeroifnull(F.unix_seconds(F.max("received_at")))).first()
    timers_job = VehicleTimersStream(spark, *_new_job_paths(spark))
    silence_job = traffic.FeedSilenceStream(spark, *_new_job_paths(spark))

    def run_through_idle_period(job: StreamingJob) -> None:
        job.run(replay.stream(), pace=DeliveryPolicy(clock=lambda: as_of))
        job.run(
            replay.stream(),
            pace=DeliveryPolicy(clock=lambda: as_of + idle_seconds // 2),
        )
        job.finish(replay.stream(), DeliveryPolicy(clock=lambda: as_of + idle_seconds))

    with ArchiveReplay(messages, legs=1) as replay:
        replay.deliver()
        jobs = timers_job, silence_job
        run_concurrently(
            spark, *(partial(run_through_idle_period, job) for job in jobs)
        )

    def select_timers(
        kind: str, df: DataFrame, due_unix: Column, min_due_unix: int
    ) -> DataFrame:
        due_df = df.withColumns({"kind": F.lit(kind), "due_unix": due_unix}).where(
            due_unix >= min_due_unix
        )
        return due_df.select(*(name for name in columns if name in due_df.columns))

    # Ticks and alerts fire at their due time; expiries and silences fire strictly after it.
    columns = ("kind", "site_id", "license_plate", "due_unix", "total_cost")
    silence_deadline = F.col("last_heard_unix") + silence_job.limit_seconds
    # Filtering on send time is safe because a tick is never sent before it is due.
    idle_results = timers_job.result(sent_since=as_of + 1, timed_since=as_of + 1)
    timer_dfs = [
        select_timers(
            "tick", idle_results.where(is_tick()), F.col("event_unix"), as_of + 1
        ),
        select_timers(
            "overstay", timers_job.overstays.result(), F.col("alert_unix"), as_of + 1
        ),
        select_timers(
            "expiry", timers_job.expiries.result(), F.col("expired_unix"), as_of
        ),
        select_timers("silence", silence_job.result(), silence_deadline, as_of),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), timer_dfs
    )


def billing_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming billing on the camera feed, resuming from the saved vehicle states."""
    saved_states = read_table(spark, data_dir, "saved_states")
    job = billing.ResumedBillingStream(spark, *_new_job_paths(spark), saved_states)
    return replay_archive(job, read_table(spark, data_dir, "camera_events"))


def billing_arrival_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill the camera feed in arrival order without buffering, treating late events as new."""
    job = billing.ArrivalOrderBillingStream(spark, *_new_job_paths(spark))
    return replay_archive(job, read_table(spark, data_dir, "camera_events"))


def live_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export on-site vehicles from the billing checkpoint as saved states for another job."""
    job = billing.ChangelogStream(spark, *_new_job_paths(spark))
    replay_archive(job, read_table(spark, data_dir, "event_messages"))
    return job.saved_states()


def settled_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming aggregate of hourly revenue per site."""
    job = accounts.SettledRevenueStream(spark, *_new_job_paths(spark))
    return replay_archive(job, read_table(spark, data_dir, "camera_events"))


def overstay_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each vehicle that has been parked for four hours."""
    job = accounts.OverstayAlertStream(spark, *_new_job_paths(spark))
    return replay_archive(job, read_table(spark, data_dir, "camera_events"))


def state_expiry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles whose billing state expired after a day without events."""
    job = accounts.StateExpiryStream(spark, *_new_job_paths(spark))
    return replay_archive(job, read_table(spark, data_dir, "camera_events"))


def dedupe_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw topic's on-time events, dropping duplicates caused by retries."""
    job = traffic.DedupeStream(spark, *_new_job_paths(spark))
    return replay_archive(job, read_table(spark, data_dir, "event_messages"))


def traffic_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's events by status in ten-minute tumbling windows."""
    job = traffic.TrafficWindowStream(spark, *_new_job_paths(spark))
    return replay_archive(job, read_table(spark, data_dir, "camera_events"))


def entry_to_park_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry event with the time its vehicle took to park, if it parked."""
    job = traffic.EntryToParkStream(spark, *_new_job_paths(spark))
    return replay_archive(job, read_table(spark, data_dir, "camera_events"))


def feed_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps of more than 30 minutes in each site's feed."""
    job = traffic.FeedSilenceStream(spark, *_new_job_paths(spark))
    return replay_archive(job, read_table(spark, data_dir, "camera_events"))


def exit_receipt_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exit receipts streamed from the result topic, each issued exactly once."""
    job = boards.ReceiptStream(spark, *_new_job_paths(spark))
    return replay_archive(job, read_table(spark, data_dir, "result_messages"))


def live_board_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the result topic and return the web board's slot map, priced as of the topic's end."""
    job = boards.LiveBoardStream(
        spark, *_new_job_paths(spark), read_table(spark, data_dir, "sites")
    )
    return replay_archive(job, read_table(spark, data_dir, "result_messages"))


def live_board_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the result topic and return the per-site statistics stored by the web board."""
    job = boards.LiveBoardStream(
        spark, *_new_job_paths(spark), read_table(spark, data_dir, "sites")
    )
    replay_archive(job, read_table(spark, data_dir, "result_messages"))
    return job.statistics.read()


def live_board_refresh(
    spark: SparkSession, data_dir: str, refreshes: int = 2
) -> DataFrame:
    """Return the web board documents republished on wall-clock time once the topic is idle."""
    board = boards.LiveBoardStream(
        spark, *_new_job_paths(spark), read_table(spark, data_dir, "sites")
    )
    replay_archive(board, read_table(spark, data_dir, "result_messages"), legs=1)
    refresher = boards.BoardRefresher(board, *_new_job_paths(spark))
    run_queries(
        refresher.start_refreshing, until=lambda: refresher.refreshes >= refreshes
    )
    return refresher.result()


def reported_board_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the result topic and return the desk boards' grid with the last reported charges."""
    sites = read_table(spark, data_dir, "sites")
    job = boards.ReportedBoardStream(spark, *_new_job_paths(spark), sites)
    return replay_archive(job, read_table(spark, data_dir, "result_messages"))


def events_to_board_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw topic through the billing and board stages and return per-site totals."""
    pipeline = EventsToBoardPipeline(
        spark, *_new_job_paths(spark), read_table(spark, data_dir, "sites")
    )
    return replay_archive(pipeline, read_table(spark, data_dir, "event_messages"))


def _new_job_paths(spark: SparkSession) -> tuple[str, str]:
    """Return unused output and checkpoint paths."""
    folder = new_folder(spark, "stream")
    return f"{folder}/output", f"{folder}/checkpoint"
