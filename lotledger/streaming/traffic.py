"""Non-billing jobs on the live camera feed: deduplication, counts, search times and feed gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.domain import MINUTE, PLATE_KEY, Status
from lotledger.functions.clock import local_date, period_start
from lotledger.operators.events import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    EVENT_KEY,
    filter_on_time,
    usable_events,
)
from lotledger.operators.timeline import NearestNonNull, Timeline
from lotledger.sources.scratch import materialize
from lotledger.sources.stored import (
    DatePartitionedTable,
    AppendOnlyTable,
    SnapshotTable,
)
from lotledger.streaming.job import StreamingJob
from lotledger.streaming.ordered import EventTimeOrderedJob, MicroBatchStep
from lotledger.streaming.progress import Progress

_TRAFFIC_SCHEMA = """
    site_id long, window_unix long, entering long, parked long, moving long, exiting long,
    other_status long, net_inflow long, day date
"""
_SEARCH_SCHEMA = """
    seq long, site_id long, license_plate string, entry_unix long,
    park_seq long, park_location string, search_seconds long
"""
_SILENCE_SCHEMA = "site_id long, last_heard_unix long, resumed_unix long"


class DedupeStream(EventTimeOrderedJob):
    """Deduplicates events, emitting the first occurrence immediately.

    An event is retained until no duplicate can still arrive on time. That is exactly how long it
    stays buffered in the inbox, so the job needs no other state.
    """

    row_schema = f"{EVENT_SCHEMA}, received_at timestamp_ltz"

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        self.events = AppendOnlyTable(spark, output, EVENT_SCHEMA)
        super().__init__(spark, checkpoint, self.events)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        min_exprs = (F.min(name).alias(name) for name in ("seq", "received_at"))
        return (
            filter_on_time(usable_events(batch_df)).groupBy(*EVENT_KEY).agg(*min_exprs)
        )

    def admit(
        self, df: DataFrame, buffered_df: DataFrame, since: int, progress: Progress
    ) -> DataFrame:
        return super().admit(
            df.join(buffered_df, list(EVENT_KEY), "anti"), buffered_df, since, progress
        )

    def apply(self, step: MicroBatchStep) -> None:
        new_df = step.arrived.where(F.col("event_unix") >= step.since)
        self.events.append(new_df.select(*EVENT_COLUMNS), step.number)

    def result(self) -> DataFrame:
        return self.events.read()


class TrafficWindowStream(StreamingJob):
    """Maintains event counts per site and status in tumbling event-time windows.

    Lateness depends only on an event's own delay, and counts can be summed in any order. The job
    therefore needs no watermark, which could otherwise drop events from a lagging partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        period_seconds: int = 10 * MINUTE,
    ) -> None:
        self.counts = DatePartitionedTable(spark, output, _TRAFFIC_SCHEMA, "day")
        self.period_seconds = period_seconds
        super().__init__(spark, checkpoint, self.counts)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        status = F.col("status_code")
        window_start = F.unix_seconds("window.start")
        counts = {code.lower(): F.count_if(status == code) for code in Status.ALL}
        counts["other_status"] = F.count_if(~status.isin(*Status.ALL))
        counts["net_inflow"] = counts["entering"] - counts["exiting"]
        increments_df = (
            filter_on_time(usable_events(batch_df))
            .groupBy(
                "site_id", F.window("event_time", f"{self.period_seconds} seconds")
            )
            .agg(*(count.alias(name) for name, count in counts.items()))
            .select(
                "site_id",
                window_start.alias("window_unix"),
                *counts,
                local_date(window_start).alias("day"),
            )
        )
        self.counts.add(increments_df, ["site_id", "window_unix", "day"], batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().drop("day")


class EntryToParkStream(EventTimeOrderedJob):
    """Matches each entry to the vehicle's next parking event at the site within `limit_seconds`.

    A stream-stream join would produce a cross product of entries and parking events for unreadable
    plates. An ordered scan finds only the next event, and only pending entries are kept as state.
    """

    row_schema = f"{EVENT_SCHEMA}, received_at timestamp_ltz"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        limit_seconds: int = 10 * MINUTE,
    ) -> None:
        self.searches = AppendOnlyTable(spark, output, _SEARCH_SCHEMA)
        self.limit_seconds = limit_seconds
        super().__init__(spark, checkpoint, self.searches)
        self._searching = self.state_table("searching", EVENT_SCHEMA)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        is_relevant = F.col("status_code").isin(Status.ENTERING, Status.PARKED)
        return (
            usable_events(batch_df)
            .where(is_relevant)
            .select(*EVENT_COLUMNS, "received_at")
        )

    def apply(self, step: MicroBatchStep) -> None:
        event_unix = F.col("event_unix")
        is_parked = F.col("status_code") == Status.PARKED
        prev_pending_df = self._searching.read(before=step.number)
        events_df = step.due.select(*EVENT_COLUMNS).unionByName(prev_pending_df)
        timeline = Timeline.of(
            events_df.withColumn("parks", is_parked),
            ["site_id", *PLATE_KEY],
            ["event_unix", "parks", "seq"],
        ).after(
            park=NearestNonNull(
                F.when(is_parked, F.struct("seq", "location", event_unix))
            )
        )
        entries_df = materialize(timeline.rows.where(~is_parked))

        deadline = event_unix + self.limit_seconds
        is_resolved = F.isnotnull("park") | (deadline < step.until)
        match = F.when(F.col("park.event_unix") <= deadline, F.col("park"))
        resolved_df = entries_df.where(is_resolved).select(
            "seq",
            "site_id",
            *PLATE_KEY,
            event_unix.alias("entry_unix"),
            match["seq"].alias("park_seq"),
            match["location"].alias("park_location"),
            (match["event_unix"] - event_unix).alias("search_seconds"),
        )
        pending_df = entries_df.where(~is_resolved).select(*EVENT_COLUMNS)
        self.together(
            lambda: self.searches.append(resolved_df, step.number),
            lambda: self._searching.replace(pending_df, step.number),
        )

    def result(self) -> DataFrame:
        return self.searches.read()


class FeedSilenceStream(EventTimeOrderedJob):
    """Detects per-site feed gaps longer than `limit_seconds`. Any message counts as activity.

    `ended` holds the closed gaps and `ongoing` those still open as of each batch.
    """

    lateness = None
    row_schema = "seq long, site_id long, event_unix long, received_at timestamp_ltz"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        limit_seconds: int = 30 * MINUTE,
    ) -> None:
        schema = f"{_SILENCE_SCHEMA}, silent_seconds long"
        self.ended = AppendOnlyTable(spark, f"{output}/ended", schema)
        self.ongoing = SnapshotTable(spark, f"{output}/ongoing", schema)
        self.limit_seconds = limit_seconds
        super().__init__(spark, checkpoint, self.ended, self.ongoing)
        self._last_heard = self.state_table("last_heard", _SILENCE_SCHEMA)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        # No reportable gap fits in a `limit_seconds` window, so keep only its first and last arrival.
        arrival_unix = F.unix_seconds("received_at")
        arrival = F.struct("received_at", "seq")
        grouped = batch_df.groupBy(
            "site_id", period_start(arrival_unix, self.limit_seconds)
        )
        bounds_df = grouped.agg(F.array(F.min(arrival), F.max(arrival)).alias("ends"))
        return bounds_df.select("site_id", F.inline("ends")).withColumn(
            "event_unix", arrival_unix
        )

    def apply(self, step: MicroBatchStep) -> None:
        batch_id = step.number
        arrivals_df = step.due.select(
            "site_id", F.col("event_unix").alias("unix")
        ).union(
            self._last_heard.read(before=batch_id).select("site_id", "last_heard_unix")
        )
        period = period_start(F.col("unix"), self.limit_seconds).alias("period")
        resumed_unix = F.lead("first_unix").over(
            Window.partitionBy("site_id").orderBy("period")
        )
        gaps_df = materialize(
            arrivals_df.groupBy("site_id", period)
            .agg(
                F.min("unix").alias("first_unix"),
                F.max("unix").alias("last_heard_unix"),
            )
            .select("site_id", "last_heard_unix", resumed_unix.alias("resumed_unix"))
        )
        as_of = F.lit(step.as_of)
        long_gaps_df = gaps_df.withColumn(
            "silent_seconds",
            F.coalesce("resumed_unix", as_of) - F.col("last_heard_unix"),
        ).where(F.col("silent_seconds") > self.limit_seconds)
        is_open = F.isnull("resumed_unix")
        self.together(
            lambda: self.ended.append(long_gaps_df.where(~is_open), batch_id),
            lambda: self.ongoing.replace(long_gaps_df.where(is_open), batch_id),
            lambda: self._last_heard.replace(gaps_df.where(is_open), batch_id),
        )

    def result(self) -> DataFrame:
        return self.ended.read().unionByName(self.ongoing.read())
