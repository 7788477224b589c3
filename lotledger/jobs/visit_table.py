"""Persisted visits table, updated incrementally from each day's events."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.domain import EVENT_ORDER, PLATE_KEY, STANDARD_TARIFF, Tariff
from lotledger.functions.clock import local_date
from lotledger.operators.events import EVENT_COLUMNS
from lotledger.operators.ledger import Ledger
from lotledger.operators.relational import salted_join
from lotledger.sources.scratch import materialize_as_parquet
from lotledger.sources.stored import DatePartitionedTable

_SCHEMA = """
    visit_seq long, license_plate string, site_id long, location string, start_unix long,
    spells long, parked_unix long, exit_unix long, parked_blocks int, total_cost long,
    exit_date date
"""
_MIN_LONG = -(2**63)
# Sentinel partition date for open visits (those without an exit).
_OPEN_VISIT_END_DATE = date.max


class VisitTable:
    """A table with one row per visit, partitioned by exit date."""

    def __init__(
        self, spark: SparkSession, path: str, tariff: Tariff = STANDARD_TARIFF
    ) -> None:
        self.table = DatePartitionedTable(spark, path, _SCHEMA, "exit_date")
        self.tariff = tariff

    def build(self, events: DataFrame) -> None:
        """Overwrite the table with visits computed from the given valid events."""
        self.table.replace(self._visits(events))

    def load_day(self, events: DataFrame, load_date: Column | date) -> DataFrame:
        """Merge valid events received on or after a local date and return the `merge` report.

        If the table does not exist yet, it is first backfilled from events received earlier.
        """
        received_date = local_date(F.unix_seconds("received_at"))
        if not self.table.versions():
            self.build(events.where(received_date < load_date))
        return self.merge(events, load=events.where(received_date >= load_date))

    def merge(self, events: DataFrame, load: DataFrame) -> DataFrame:
        """Merge a `load` of valid events and return every old or new visit with its `change_kind`.

        `events` is the full history, including the load. A visit that ended before its vehicle's
        earliest event in the load cannot change and leaves the vehicle outside the lot, so billing
        is replayed only from that point. Partitions before the load's earliest event are read only
        for the report, and only partitions with a changed visit are rewritten.
        """
        existing = self.table.read()
        earliest = materialize_as_parquet(
            load.groupBy(*PLATE_KEY).agg(F.min("event_unix").alias("event_unix"))
        )
        may_change = F.isnull("exit_unix") | (F.col("exit_unix") >= F.col("event_unix"))
        min_date = (
            earliest.agg(local_date(F.min("event_unix"))).first()[0]
            or _OPEN_VISIT_END_DATE
        )
        recent_visits = self.table.read(
            [day for day in self.table.days() if day >= min_date]
        )
        affected = salted_join(
            recent_visits, earliest, PLATE_KEY, spread_by=["visit_seq"]
        )
        reopened = materialize_as_parquet(
            affected.where(may_change).select(*existing.columns)
        )

        replay_from = materialize_as_parquet(
            earliest.withColumn("seq", F.lit(_MIN_LONG))
            .union(reopened.select(*PLATE_KEY, "start_unix", "visit_seq"))
            .groupBy(*PLATE_KEY)
            .agg(F.min(F.struct(*EVENT_ORDER)).alias("replay_from"))
        )
        needs_replay = F.struct(*EVENT_ORDER) >= F.col("replay_from")
        (min_replay_unix,) = replay_from.agg(F.min("replay_from.event_unix")).first()
        events = events.where(F.col("event_unix") >= F.lit(min_replay_unix))
        replay_events = salted_join(events, replay_from, PLATE_KEY).where(needs_replay)
        recomputed = self._visits(
            materialize_as_parquet(replay_events.select(*EVENT_COLUMNS))
        )
        changes = materialize_as_parquet(_diff_visits(reopened, recomputed))

        stale_visits = reopened.join(changes, "visit_seq", "semi")
        changed_dates = self.table.days_of(
            changes.drop("change_kind").unionByName(stale_visits)
        )
        if changed_dates:
            retained = self.table.read(changed_dates).join(
                changes, "visit_seq", "left_anti"
            )
            upserts = changes.where(F.col("change_kind") != "deleted").drop(
                "change_kind"
            )
            self.table.replace_days(retained.unionByName(upserts), changed_dates)
        unchanged = existing.join(changes, "visit_seq", "left_anti")
        report = changes.unionByName(
            unchanged.withColumn("change_kind", F.lit("unchanged"))
        )
        return report.drop("exit_date")

    def read(self) -> DataFrame:
        """Read the stored visits, without the partition column."""
        return self.table.read().drop("exit_date")

    def _visits(self, events: DataFrame) -> DataFrame:
        visits = Ledger.of(events, self.tariff).visits()
        exit_date = F.coalesce(
            local_date(F.col("exit_unix")), F.lit(_OPEN_VISIT_END_DATE)
        )
        return visits.withColumn("exit_date", exit_date)


def _diff_visits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserted, updated and deleted visits, each with its latest values."""
    payload = F.struct(*(name for name in old.columns if name != "visit_seq"))
    change_kind = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    return (
        old.select("visit_seq", payload.alias("old"))
        .join(new.select("visit_seq", payload.alias("new")), "visit_seq", "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "visit_seq",
            change_kind.alias("change_kind"),
            F.coalesce("new", "old").alias("last"),
        )
        .select("visit_seq", "change_kind", "last.*")
    )
