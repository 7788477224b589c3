"""Track a job's read position and the watermark derived from it.

The watermark is based on arrival time and tracked per source partition. Each partition delivers in
arrival order but may lag the others, so the slowest one determines the watermark. Files within one
delivery to a directory are unordered, so a delivery advances the watermark only once fully read.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lotledger.domain import MINUTE, TOPIC_PARTITIONS

END_OF_TIME = 2**62
_MICROS_PER_SECOND = 1_000_000
_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class DeliveryPolicy:
    """Assumptions a job can make about how its feed is delivered.

    A feed with numbered partitions has at least `partitions` of them. If `clock` (epoch seconds)
    is set, the feed is live: a partition with no messages for `max_lag` seconds is idle and no
    longer blocks the watermark. Without a clock, only messages advance time.
    """

    partitions: int = TOPIC_PARTITIONS
    clock: Callable[[], float] | None = None
    max_lag: int = MINUTE


class PartitionProgress(NamedTuple):
    """A partition's last arrival, upstream watermark (`settled`) and last-seen time (`heard`)."""

    micros: int = 0
    seq: int = 0
    settled: int = 0
    heard: int = 0

    def merge(self, other: PartitionProgress) -> PartitionProgress:
        return PartitionProgress(
            *max(self[:2], other[:2]), *map(max, self[2:], other[2:])
        )


@dataclass(frozen=True)
class Progress:
    """The read position and watermark after a micro-batch. Times are epoch seconds.

    `clock` is the current time: the latest arrival, or processing time for a live job. Every
    message up to the `arrival_position` in `horizon` has been read. `until` is the event-time
    watermark: no earlier event can still arrive on time. `wall_clock` is the job or system time at
    the batch's first attempt. `lanes` holds the progress of each source partition.
    """

    clock: int = 0
    horizon: tuple[int, int] = (0, 0)
    until: int = 0
    wall_clock: int = 0
    lanes: dict[str, PartitionProgress] = field(default_factory=dict)
    # Per directory being read: the row count so far and the partition progress not yet applied.
    deliveries: dict[str, tuple[int, dict[str, PartitionProgress]]] = field(
        default_factory=dict
    )

    @property
    def is_vouched_for(self) -> bool:
        """Whether the producer has already waited for late events, as billing does."""
        return any(
            PartitionProgress(*partition).settled for partition in self._all_lanes()
        )

    def expects_all_due(self, batch_df: DataFrame) -> bool:
        """Predict from the first row whether a batch holds full table versions finalized upstream."""
        if (
            not {"lane", "settled_unix"} <= set(batch_df.columns)
            or "delivery" in batch_df.columns
        ):
            return False
        if self.deliveries or self.lanes.keys() - {_DEFAULT_PARTITION}:
            return False
        return any(
            watermark for (watermark,) in batch_df.select("settled_unix").take(1)
        )

    def after(
        self,
        batch_df: DataFrame,
        lateness: int | None,
        pace: DeliveryPolicy,
        is_last_batch: bool,
        summary: list[tuple] | None = None,
    ) -> Progress:
        """Return the progress after a batch. An `ObservedBatch` summary avoids a second scan."""
        now = int(pace.clock()) if pace.clock else 0
        progress = self._with_batch(
            batch_df, summary or _summarize_batch(batch_df), now
        )
        partitions = progress.lanes
        if partitions.keys() - {_DEFAULT_PARTITION}:
            partitions = {
                str(partition_id): PartitionProgress(heard=now)
                for partition_id in range(pace.partitions)
            } | partitions
        clock = max(
            self.clock,
            now,
            *(
                partition.micros // _MICROS_PER_SECOND
                for partition in partitions.values()
            ),
        )
        progress = replace(
            progress, lanes=partitions, clock=clock, wall_clock=now or int(time.time())
        )
        if is_last_batch:
            return replace(progress, horizon=(END_OF_TIME, 0), until=END_OF_TIME)
        if not partitions:
            return progress

        active = [
            partition
            for partition in partitions.values()
            if not now or now - partition.heard < pace.max_lag
        ]
        # In a live job, arrivals later than processing time are caused by producer clock skew.
        max_arrival_unix = now - pace.max_lag if len(active) < len(partitions) else now
        upper_bounds = [(max_arrival_unix * _MICROS_PER_SECOND, 0)] if now else []
        horizon = max(
            tuple(self.horizon),
            min([partition[:2] for partition in active] + upper_bounds),
        )
        if lateness is None:
            watermark = horizon[0] // _MICROS_PER_SECOND + 1
        elif max_upstream_watermark := max(
            partition.settled for partition in partitions.values()
        ):
            watermark = min(
                (partition.settled for partition in active),
                default=max_upstream_watermark,
            )
        else:
            watermark = horizon[0] // _MICROS_PER_SECOND - lateness
        return replace(progress, horizon=horizon, until=max(self.until, watermark))

    def _with_batch(
        self, batch_df: DataFrame, summary: list[tuple], now: int
    ) -> Progress:
        """Return a copy with partition and delivery progress updated from the batch summary."""
        deliveries = dict(self.deliveries)
        batch_folders = {row[0] for row in summary}
        partitions = _merge_lanes(self.lanes, {})
        for folder, partition_id, count, position, upstream_watermark in sorted(
            summary, key=lambda row: row[3]
        ):
            if self.until == END_OF_TIME and not upstream_watermark:
                raise RuntimeError(
                    "the feed was declared to have ended, but more has arrived"
                )
            update = {
                partition_id: PartitionProgress(*position, upstream_watermark, now)
            }
            if folder is None:
                partitions = _merge_lanes(partitions, update)
            else:
                rows_read, pending = deliveries.get(folder, (0, {}))
                deliveries[folder] = rows_read + count, _merge_lanes(pending, update)
        reader = batch_df.sparkSession.read.schema("seq long")
        for folder, (rows_read, pending) in list(deliveries.items()):
            if pending and rows_read < reader.parquet(folder).count():
                partitions = _merge_lanes(
                    partitions, dict.fromkeys(partitions, PartitionProgress(heard=now))
                )
                break
            partitions, deliveries[folder] = _merge_lanes(partitions, pending), (
                rows_read,
                {},
            )
            # An unversioned directory can still grow, so keep row counts for those read last.
            if batch_folders and folder not in batch_folders:
                del deliveries[folder]
        return replace(self, lanes=partitions, deliveries=deliveries)

    def _all_lanes(self) -> list[PartitionProgress]:
        groups = [self.lanes, *(pending for _, pending in self.deliveries.values())]
        return [partition for group in groups for partition in group.values()]


# Sentinel progress that treats every row as already finalized upstream.
ALL_DUE = Progress(
    until=END_OF_TIME,
    lanes={_DEFAULT_PARTITION: PartitionProgress(settled=END_OF_TIME)},
)


class ObservedBatch:
    """A file-source batch that collects summary metrics while another action reads its `rows`."""

    def __init__(self, batch_df: DataFrame) -> None:
        self._seen = Observation()
        self.rows = batch_df.observe(
            self._seen,
            F.count("*").alias("rows"),
            F.count("lane").alias("divided"),
            F.max(arrival_position()).alias("position"),
            F.zeroifnull(F.max("settled_unix")).alias("settled"),
        )

    def summary(self) -> list[tuple] | None:
        """Return the summary for `Progress.after`, or None if it must scan the batch itself."""
        try:
            metrics = self._seen.get
        except Py4JJavaError:
            # Spark prunes a stage with no output rows from the plan, along with its metrics.
            return None
        if metrics["divided"] or not metrics["rows"]:
            return None
        return [
            (
                None,
                _DEFAULT_PARTITION,
                metrics["rows"],
                metrics["position"],
                metrics["settled"],
            )
        ]


def arrival_position() -> Column:
    """Return the arrival-order sort key: arrival time in epoch microseconds, then `seq`."""
    return F.struct(F.unix_micros("received_at").alias("micros"), "seq")


def _summarize_batch(batch_df: DataFrame) -> list[tuple]:
    """Collect the row count, last position and upstream watermark per delivery and partition.

    The partition count and the batch size limit bound how much is collected to the driver.
    """
    partition_id = F.coalesce(
        _first_existing_column(batch_df, "lane", "partition_no").cast("string"),
        F.lit(_DEFAULT_PARTITION),
    )
    upstream_watermark = F.zeroifnull(
        F.max(_first_existing_column(batch_df, "settled_unix").cast("long"))
    )
    delivery = _first_existing_column(batch_df, "delivery").cast("string")
    # Max over a struct uses sort-based aggregation, so pre-aggregate by arrival time first.
    arrivals_df = batch_df.groupBy(
        delivery.alias("delivery"), partition_id.alias("lane"), "received_at"
    ).agg(
        F.count("*").alias("rows"),
        F.max("seq").alias("seq"),
        upstream_watermark.alias("settled"),
    )
    grouped = arrivals_df.groupBy("delivery", "lane")
    return grouped.agg(
        F.sum("rows"), F.max(arrival_position()), F.max("settled")
    ).collect()


def _first_existing_column(df: DataFrame, *names: str) -> Column:
    """Return the first of the named columns that exists in `df`, or a null literal."""
    return next((F.col(name) for name in names if name in df.columns), F.lit(None))


def _merge_lanes(
    left: dict[str, PartitionProgress], right: dict[str, PartitionProgress]
) -> dict[str, PartitionProgress]:
    """Merge two partition progress maps. Values deserialized from metadata are plain lists."""
    names = left | right
    return {
        name: PartitionProgress(*left.get(name, ())).merge(
            PartitionProgress(*right.get(name, ()))
        )
        for name in names
    }
