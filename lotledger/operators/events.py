"""Decoding, encoding, validation and per-batch deduplication of camera events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.domain import (
    ARRIVAL_ORDER,
    LATENESS,
    MINUTE,
    PLATE_KEY,
    UTC_OFFSET,
    Status,
)
from lotledger.functions.clock import resolve_event_time
from lotledger.functions.payloads import to_json_object, with_parsed_body
from lotledger.operators.relational import get_latest_per_key

# Schema of an event's JSON payload.
WIRE_SCHEMA = """
    timestamp string, timestamp_unix long, license_plate string, location string, status_code string
"""
_PASSTHROUGH_WIRE_FIELDS = (
    "timestamp_unix",
    "license_plate",
    "location",
    "status_code",
)

RAW_COLUMNS = ("seq", "site_id", "timestamp_text", *_PASSTHROUGH_WIRE_FIELDS)
EVENT_COLUMNS = (
    "seq",
    "site_id",
    "event_unix",
    "license_plate",
    "location",
    "status_code",
)
EVENT_SCHEMA = """
    seq long, site_id long, event_unix long,
    license_plate string, location string, status_code string
"""

# Deduplication key: events that match on all of these columns are duplicates.
EVENT_KEY = ("site_id", "license_plate", "location", "status_code", "event_unix")


def decode_events(messages: DataFrame) -> DataFrame:
    """Add each payload's five event fields and `is_json_object`. Malformed data yields nulls."""
    return with_parsed_body(messages, WIRE_SCHEMA).select(
        *messages.columns,
        F.col("body").isNotNull().alias("is_json_object"),
        F.col("body.timestamp").alias("timestamp_text"),
        *(f"body.{name}" for name in _PASSTHROUGH_WIRE_FIELDS),
    )


def wire_fields() -> list[Column | str]:
    """Return the five event fields under their wire-format names."""
    return [F.col("timestamp_text").alias("timestamp"), *_PASSTHROUGH_WIRE_FIELDS]


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each raw event as a JSON message, keyed by its plate if it has one."""
    return events.select(
        "seq",
        "site_id",
        "received_at",
        F.nullif("license_plate", F.lit("")).alias("message_key"),
        to_json_object(*wire_fields()).alias("payload"),
        F.struct(*ARRIVAL_ORDER).alias("send_order"),
    )


def with_event_time(events: DataFrame, utc_offset: int = UTC_OFFSET) -> DataFrame:
    """Add each raw event's event time (null if unavailable), arrival delay and lateness flag."""
    event_unix = resolve_event_time(
        F.col("timestamp_unix"), F.col("timestamp_text"), utc_offset
    )
    delay = F.unix_seconds("received_at") - F.col("event_unix")
    return events.withColumn("event_unix", event_unix).withColumns(
        {
            "event_time": F.timestamp_seconds("event_unix"),
            "delay_seconds": delay,
            "is_late": delay > LATENESS,
        }
    )


def valid_events(
    events: DataFrame, utc_offset: int = UTC_OFFSET, kept: Sequence[str] = ()
) -> DataFrame:
    """Return the raw events with a non-null plate, location, status and event time.

    Empty strings, unknown statuses, late events and duplicates are all retained. `kept` lists
    extra columns to pass through.
    """
    has_required_fields = (
        F.isnotnull("license_plate")
        & F.isnotnull("location")
        & F.isnotnull("status_code")
    )
    return (
        with_event_time(events.where(has_required_fields), utc_offset)
        .where(F.isnotnull("event_unix"))
        .select(
            *EVENT_COLUMNS,
            "event_time",
            "received_at",
            "delay_seconds",
            "is_late",
            *kept,
        )
    )


def usable_events(feed: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Return the valid events from a feed of either raw events or encoded messages."""
    return valid_events(
        decode_events(feed) if "payload" in feed.columns else feed, kept=kept
    )


def filter_on_time(events: DataFrame) -> DataFrame:
    """Keep the valid events that arrived within the allowed lateness for live jobs."""
    return events.where(~F.col("is_late"))


def with_verdict(messages: DataFrame) -> DataFrame:
    """Add `verdict`: the first live-billing validation check that a message fails, or `ok`."""
    verdict = (
        F.when(~F.col("is_json_object"), "malformed")
        .when(F.isnull("license_plate"), "null_plate")
        .when(F.isnull("location"), "null_location")
        .when(F.isnull("status_code"), "null_status")
        .when(F.isnull("event_unix"), "no_time")
        .when(~F.col("status_code").isin(*Status.ALL), "unknown_status")
        .when(F.col("is_late"), "late")
        .otherwise("ok")
    )
    events = with_event_time(decode_events(messages))
    return events.select(*messages.columns, verdict.alias("verdict"))


def latest_per_batch(events: DataFrame, batch_seconds: int = MINUTE) -> DataFrame:
    """Return each plate's latest event per arrival-time batch, with a count of superseded events."""
    batch_no = F.floor(F.unix_seconds("received_at") / batch_seconds).alias("batch_no")
    return get_latest_per_key(
        events.select(*EVENT_COLUMNS, batch_no, "received_at"),
        keys=[*PLATE_KEY, "batch_no"],
        order=["event_unix", *ARRIVAL_ORDER],
        superseded=F.count("*") - 1,
    ).drop("received_at")
