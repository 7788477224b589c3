"""Inspect message topics: offset ranges, first messages, offset gaps and consumer offsets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.payloads import with_parsed_body
from lotledger.operators.relational import (
    get_latest_per_key,
    salted_join,
    get_top_n_per_key,
)
from lotledger.operators.timeline import NearestNonNull, Timeline
from lotledger.sources.scratch import materialize_as_parquet

PARTITION_KEYS = ["site_id", "topic", "partition_no"]

# Each board's offset reset policy, used when it has no valid committed offset.
BOARD_OFFSET_RESETS = {
    "board-web": "earliest",
    "board-desk": "latest",
    "board-kiosk": "latest",
}


def build_offsets_report(messages: DataFrame) -> DataFrame:
    """Report each partition's offset range and its counts of retained and unparsable messages."""
    return (
        with_parsed_body(messages)
        .groupBy(PARTITION_KEYS)
        .agg(
            F.min("offset_no").alias("first_offset"),
            (F.max("offset_no") + 1).alias("high_water_mark"),
            F.count("*").alias("messages"),
            F.count_if(F.isnull("body")).alias("unparsable"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def get_first_messages(messages: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` retained messages per site and topic, as a liveness check."""
    order = ["offset_no", "partition_no", "seq"]
    first_messages = get_top_n_per_key(
        messages, ["site_id", "topic"], order, limit, "message_rank"
    )
    return with_parsed_body(first_messages).select(
        "site_id",
        "topic",
        "message_rank",
        "partition_no",
        "offset_no",
        "payload",
        F.isnotnull("body").alias("is_json_object"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the offset ranges missing between retained messages, which consumers silently skip."""
    offset = F.col("offset_no")
    previous_offset = F.col("previous_offset")
    timeline = Timeline.of(messages, PARTITION_KEYS, ["offset_no"], has_copies=True)
    return (
        timeline.before(previous_offset=NearestNonNull(offset))
        .rows.where(offset - previous_offset > 1)
        .select(
            *PARTITION_KEYS,
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous_offset - 1).alias("missing_count"),
        )
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each consumer group's latest committed offset per partition, even after a rewind."""
    latest_commits = get_latest_per_key(
        commits, ["group_name", *PARTITION_KEYS], ["committed_at", "next_offset"]
    )
    return latest_commits.select("group_name", *PARTITION_KEYS, "next_offset")


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each consumer group's lag in every partition where it has a committed offset."""
    committed_offsets = get_committed_offsets(commits)
    is_unread = F.col("offset_no") >= F.col("next_offset")
    backlog = (
        salted_join(messages, committed_offsets, PARTITION_KEYS)
        .groupBy("group_name", *PARTITION_KEYS)
        .agg(
            (F.max("offset_no") + 1).alias("high_water_mark"),
            F.count_if(is_unread).alias("unread_messages"),
            F.min(F.when(is_unread, F.col("received_at"))).alias("oldest_unread_at"),
        )
    )
    offset_lag = F.col("high_water_mark") - F.col("next_offset")
    return committed_offsets.join(
        backlog, ["group_name", *PARTITION_KEYS], "left"
    ).select(
        *committed_offsets.columns,
        "high_water_mark",
        F.when(offset_lag < 0, 0).otherwise(offset_lag).alias("offset_lag"),
        F.zeroifnull("unread_messages").alias("unread_messages"),
        "oldest_unread_at",
    )


def get_messages_after_restart(
    commits: DataFrame,
    messages: DataFrame,
    reset_policies: Mapping[str, str] = BOARD_OFFSET_RESETS,
) -> DataFrame:
    """Return the messages that each consumer group receives after a restart.

    A group resumes at its committed offset. If that is missing or has expired, it starts at the
    `earliest` message or after the `latest`, according to `reset_policies`.
    """
    partitions = (
        messages.groupBy(PARTITION_KEYS)
        .agg(F.min("offset_no").alias("first_offset"))
        .withColumn("group_name", F.explode(F.lit(list(reset_policies))))
    )
    earliest_groups = [
        name for name, policy in reset_policies.items() if policy == "earliest"
    ]
    from_earliest = F.col("group_name").isin(earliest_groups)
    first_offset = F.col("first_offset")
    next_offset = F.col("next_offset")
    resume_offset = F.when(next_offset >= first_offset, next_offset).when(
        from_earliest, first_offset
    )
    consumer_offsets = partitions.join(
        get_committed_offsets(commits), ["group_name", *PARTITION_KEYS], "left"
    ).select("group_name", *PARTITION_KEYS, resume_offset.alias("resume_at"))
    return (
        salted_join(messages, materialize_as_parquet(consumer_offsets), PARTITION_KEYS)
        .where(F.col("offset_no") >= F.col("resume_at"))
        .select("group_name", "seq", *PARTITION_KEYS, "offset_no", "payload")
    )
