"""The deduplicated event archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.clock import local_date
from lotledger.operators.events import EVENT_KEY
from lotledger.sources.scratch import materialize
from lotledger.sources.stored import DatePartitionedTable

_SCHEMA = """
    site_id long, license_plate string, location string, status_code string, event_unix long,
    first_received_at timestamp_ltz, last_received_at timestamp_ltz,
    in_archive boolean, in_topic boolean, event_date date
"""


class EventArchive:
    """Stores one row per distinct event, regardless of how often it was sent or loaded.

    Duplicates are merged using only min and max aggregates, so loads are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DatePartitionedTable(spark, path, _SCHEMA, "event_date")

    def merge(self, events: DataFrame, from_topic: bool) -> None:
        """Upsert valid events, rewriting only the affected date partitions."""
        updates = _merge_duplicates(
            events.select(
                *EVENT_KEY,
                local_date(F.col("event_unix")).alias("event_date"),
                F.col("received_at").alias("first_received_at"),
                F.col("received_at").alias("last_received_at"),
                F.lit(not from_topic).alias("in_archive"),
                F.lit(from_topic).alias("in_topic"),
            )
        )
        if not self.table.versions():
            self.table.replace(updates)
            return
        updates = materialize(updates)
        days = self.table.days_of(updates)
        self.table.replace_days(
            _merge_duplicates(self.table.read(days).unionByName(updates)), days
        )

    def read(self) -> DataFrame:
        """Return each event with its first and last arrival times and its origin."""
        single_origin = F.when(~F.col("in_topic"), "archive").when(
            ~F.col("in_archive"), "topic"
        )
        origin = single_origin.otherwise("both").alias("origin")
        return self.table.read().select(
            *EVENT_KEY, "first_received_at", "last_received_at", origin
        )


def _merge_duplicates(events: DataFrame) -> DataFrame:
    return events.groupBy(*EVENT_KEY, "event_date").agg(
        F.min("first_received_at").alias("first_received_at"),
        *(
            F.max(name).alias(name)
            for name in ("last_received_at", "in_archive", "in_topic")
        ),
    )
