"""Ingestion and export queries that decode, validate, publish, archive and inspect the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.clock import local_date
from lotledger.jobs import topics as topic_jobs
from lotledger.jobs.event_archive import EventArchive
from lotledger.operators import events, results, topics
from lotledger.plans import inputs
from lotledger.sources import jsonl
from lotledger.sources.feeds import FolderFeed
from lotledger.sources.scratch import new_folder
from lotledger.sources.tables import last_arrival, read_table
from lotledger.streaming.ingest import JsonlIngestStream


def decode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw message into five typed event fields, with nulls for malformed data."""
    decoded = events.decode_events(read_table(spark, data_dir, "event_messages"))
    return decoded.select(*events.RAW_COLUMNS)


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the camera events valid for billing, with event time and arrival delay."""
    return inputs.events(spark, data_dir).select(
        "seq",
        "site_id",
        "event_unix",
        "event_time",
        "license_plate",
        "location",
        "status_code",
        "delay_seconds",
        "is_late",
    )


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined raw messages with their validation verdict, partition and offset."""
    messages = read_table(spark, data_dir, "event_messages")
    return topic_jobs.quarantine_messages(
        messages, new_folder(spark, "quarantine")
    ).read()


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that fail validation and count all raw messages by site and verdict."""
    messages = read_table(spark, data_dir, "event_messages")
    return topic_jobs.build_quality_report(
        messages, quarantined_messages(spark, data_dir)
    )


def publish_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the camera archive as JSON messages keyed by plate and read them back."""
    feed = FolderFeed(new_folder(spark, "raw-events"))
    topic_jobs.publish_events(read_table(spark, data_dir, "camera_events"), feed)
    return feed.read(spark).select("seq", "site_id", "message_key", "payload")


def partitioned_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a feed in two batches, audit it and return messages with partitions and offsets."""
    archive = read_table(spark, data_dir, "camera_events")
    output_dir = new_folder(spark, "topic")
    is_before_last_day = local_date(F.unix_seconds("received_at")) < local_date(
        last_arrival(archive)
    )
    feed = FolderFeed(f"{output_dir}/messages")
    for batch in (
        archive.where(is_before_last_day),
        archive.where(~is_before_last_day),
    ):
        topic_jobs.publish_events(batch, feed)
    messages = feed.read(spark)
    topics.build_offsets_report(messages).write.parquet(f"{output_dir}/partitions")
    topic_jobs.quarantine_messages(messages, f"{output_dir}/quarantine")
    return messages


def jsonl_event_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the camera archive as JSON Lines and re-ingest it as a stream."""
    output_dir = new_folder(spark, "jsonl")
    jsonl.write_events(
        read_table(spark, data_dir, "camera_events"), f"{output_dir}/lines"
    )
    ingest = JsonlIngestStream(
        spark, f"{output_dir}/events", f"{output_dir}/checkpoint"
    )
    ingest.run(jsonl.read_events(spark, f"{output_dir}/lines", streaming=True))
    return ingest.result()


def event_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw topic into the deduplicated event archive and return the updated archive."""
    archive = EventArchive(spark, new_folder(spark, "event-archive"))
    archive.merge(inputs.events(spark, data_dir), from_topic=False)
    messages = read_table(spark, data_dir, "event_messages")
    archive.merge(events.usable_events(messages), from_topic=True)
    return archive.read()


def decode_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed result messages, filling missing fields with defaults."""
    messages = read_table(spark, data_dir, "result_messages")
    return results.decode_results(messages).drop("received_at")


def result_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each archived result's event time from its epoch, timestamp text or arrival time."""
    records = read_table(spark, data_dir, "result_records")
    timestamps = records.select(
        "seq", "received_at", "timestamp_text", "timestamp_unix"
    ).distinct()
    resolved_times = results.with_result_time(timestamps)
    return resolved_times.select(
        "seq", "text_unix", "wall_clock", "event_unix", "time_source"
    )


def normalize_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize archived results to the fixed schema, filling null strings and missing numbers."""
    return results.normalize_results(
        read_table(spark, data_dir, "result_records")
    ).distinct()


def encode_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the billing changelog as JSON messages for the dashboards, keyed by plate."""
    return results.encode_results(inputs.ledger(spark, data_dir).changelog()).drop(
        "send_order"
    )


def topic_offsets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offsets, message counts and parse failures for each partition of both topics."""
    return topics.build_offsets_report(inputs.messages(spark, data_dir))


def topic_first_messages(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the first `count` retained messages of each site's result topic."""
    return topics.get_first_messages(
        read_table(spark, data_dir, "result_messages"), count
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the event and result topics."""
    return topics.offset_gaps(inputs.messages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-partition lag for the billing and dashboard consumer groups."""
    commits = read_table(spark, data_dir, "consumer_commits")
    return topics.consumer_lag(commits, inputs.messages(spark, data_dir))


def resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result messages each dashboard must consume after a restart."""
    commits = read_table(spark, data_dir, "consumer_commits")
    return topics.get_messages_after_restart(
        commits, read_table(spark, data_dir, "result_messages")
    )
