"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The collector adds a sequence number, site ID and ingestion timestamp to every message.
_INGESTION_FIELDS = "seq long, site_id long, received_at timestamp_ltz"

CAMERA_EVENTS_SCHEMA = f"""
    {_INGESTION_FIELDS}, timestamp_text string, timestamp_unix long,
    license_plate string, location string, status_code string
"""
RESULT_RECORDS_SCHEMA = f"""
    {_INGESTION_FIELDS}, timestamp_text string, timestamp_unix long,
    license_plate string, location string, status string, action string,
    parked_duration_minutes double, parked_blocks int, total_cost long, event_type string
"""
MESSAGES_SCHEMA = f"""
    {_INGESTION_FIELDS}, topic string, partition_no int, offset_no long,
    message_key string, payload string
"""
SAVED_STATES_SCHEMA = """
    license_plate string, site_id long, location string, status string,
    parked_start_time timestamp_ltz, last_update_time timestamp_ltz,
    parked_blocks int, total_cost long
"""
CONSUMER_COMMITS_SCHEMA = """
    site_id long, topic string, partition_no int,
    group_name string, next_offset long, committed_at timestamp_ltz
"""
SITES_SCHEMA = (
    "site_id long, site_name string, site_kind string, floors string, per_floor int"
)
KNOWN_PLATES_SCHEMA = "license_plate string, site_id long, listed_at timestamp_ltz"
TARIFFS_SCHEMA = "tariff_id long, tariff_name string, block_seconds int, block_price long, min_blocks int"

SCHEMAS = {
    "camera_events": CAMERA_EVENTS_SCHEMA,
    "event_messages": MESSAGES_SCHEMA,
    "result_records": RESULT_RECORDS_SCHEMA,
    "result_messages": MESSAGES_SCHEMA,
    "saved_states": SAVED_STATES_SCHEMA,
    "consumer_commits": CONSUMER_COMMITS_SCHEMA,
    "sites": SITES_SCHEMA,
    "known_plates": KNOWN_PLATES_SCHEMA,
    "tariffs": TARIFFS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def first_arrival(feed: DataFrame) -> Column:
    """Return an archived feed's earliest arrival time in epoch seconds, as a scalar subquery."""
    return feed.agg(F.unix_seconds(F.min("received_at"))).scalar()


def last_arrival(feed: DataFrame) -> Column:
    """Return an archived feed's latest arrival time in epoch seconds, which jobs use as "now"."""
    return feed.agg(F.unix_seconds(F.max("received_at"))).scalar()
