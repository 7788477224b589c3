"""Batch jobs for the raw event topic: publishing, quarantining invalid messages and rebilling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.domain import STANDARD_TARIFF, Tariff
from lotledger.functions.clock import local_date
from lotledger.operators.events import (
    EVENT_COLUMNS,
    encode_events,
    usable_events,
    with_verdict,
)
from lotledger.operators.ledger import Ledger
from lotledger.operators.results import CHANGELOG_SCHEMA
from lotledger.sources.feeds import Feed
from lotledger.sources.scratch import materialize
from lotledger.sources.stored import DatePartitionedTable, SnapshotTable
from lotledger.sources.tables import MESSAGES_SCHEMA


def publish_events(raw_events: DataFrame, feed: Feed) -> None:
    """Publish raw events as JSON messages keyed by plate, preserving arrival order per key."""
    feed.write(encode_events(raw_events))


def quarantine_messages(messages: DataFrame, output_path: str) -> SnapshotTable:
    """Quarantine every message that live billing cannot use, unmodified and with its verdict."""
    quarantine_table = SnapshotTable(
        messages.sparkSession, output_path, f"{MESSAGES_SCHEMA}, verdict string"
    )
    quarantine_table.replace(with_verdict(messages).where(F.col("verdict") != "ok"))
    quarantine_table.hide_superseded()
    return quarantine_table


def build_quality_report(messages: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count messages by site and verdict. `ok` is total minus quarantined, to avoid revalidating."""
    totals = messages.groupBy("site_id").count().withColumn("verdict", F.lit("ok"))
    invalid_counts = quarantined.groupBy("site_id", "verdict").count()
    ok_adjustments = invalid_counts.withColumns(
        {"verdict": F.lit("ok"), "count": -F.col("count")}
    )
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy("site_id"))
    return (
        invalid_counts.unionByName(totals)
        .unionByName(ok_adjustments)
        .groupBy("site_id", "verdict")
        .agg(F.sum("count").alias("messages"))
        .where(F.col("messages") > 0)
        .withColumn("share", share)
    )


def rebuild_results(
    messages: DataFrame, output_path: str, tariff: Tariff = STANDARD_TARIFF
) -> DatePartitionedTable:
    """Recompute billing from all retained messages, including late ones, and overwrite the results."""
    schema = f"{CHANGELOG_SCHEMA}, result_date date"
    results = DatePartitionedTable(
        messages.sparkSession, output_path, schema, "result_date"
    )
    events = materialize(usable_events(messages).select(*EVENT_COLUMNS))
    changelog = Ledger.of(events, tariff).changelog()
    results.replace(
        changelog.withColumn("result_date", local_date(F.col("event_unix")))
    )
    results.hide_superseded()
    return results
