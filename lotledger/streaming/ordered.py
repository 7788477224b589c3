"""Event-time ordering for streaming jobs whose results depend on event order."""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotledger.domain import LATENESS
from lotledger.sources.stored import AppendOnlyTable, VersionedTable
from lotledger.streaming.job import StreamingJob, run_queries, create_heartbeat_stream
from lotledger.streaming.progress import (
    ALL_DUE,
    DeliveryPolicy,
    Progress,
    ObservedBatch,
    arrival_position,
)

logger = logging.getLogger(__name__)


class MissedRowsError(RuntimeError):
    """On-time rows were delivered after the watermark had passed their event time."""


class _NotAllDueError(Exception):
    """A batch assumed to be entirely due contains rows that must be buffered."""


@dataclass(frozen=True)
class MicroBatchStep:
    """Inputs for one micro-batch, which finalizes the event-time range [`since`, `until`).

    `due` holds all on-time rows in that range. `timely` also includes the later on-time rows seen
    so far. `arrived` holds the valid rows of this `batch`, including late ones. See `Progress` for
    `clock` and `wall_clock`.
    """

    number: int
    since: int
    until: int
    clock: int
    wall_clock: int
    batch: DataFrame
    arrived: DataFrame
    due: DataFrame
    timely: DataFrame

    @property
    def as_of(self) -> int:
        """The latest second that has both elapsed and been finalized. Timers fire up to it."""
        return min(self.until - 1, self.clock)


class EventTimeOrderedJob(StreamingJob):
    """Base class for jobs that process rows in event-time order across micro-batch boundaries.

    Rows that arrive more than `lateness` seconds after their `event_unix` are dropped. The rest
    are buffered in an inbox table until the watermark in `Progress` passes them. The watermark is
    based on arrival time, so a camera with a fast clock cannot make other cameras' events late. If
    `lateness` is None, nothing is dropped and a row is buffered only until all earlier arrivals
    have been read.

    Spark's keyed state would send all rows for a key to one task. These jobs store state in tables
    under the checkpoint instead, so they can use the batch operators that split hot keys.
    """

    lateness: int | None = LATENESS
    row_schema: str

    def __init__(
        self, spark: SparkSession, checkpoint: str, *outputs: VersionedTable
    ) -> None:
        super().__init__(spark, checkpoint, *outputs)
        schema = f"{self.row_schema}, is_timely boolean, is_fresh boolean"
        self.missed = AppendOnlyTable(spark, f"{checkpoint}/missed", self.row_schema)
        self._inbox = self.state_table("inbox", schema)
        self._is_last_batch = False

    @abstractmethod
    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Return the valid rows in `row_schema`, which has `seq`, `event_unix` and `received_at`."""

    @abstractmethod
    def apply(self, step: MicroBatchStep) -> None:
        """Update the state from before batch `step.number` and write the outputs."""

    def finish(
        self, source_df: DataFrame, pace: DeliveryPolicy = DeliveryPolicy()
    ) -> None:
        """Process the remaining input in one final batch and flush all buffered rows.

        After a failure, or with a large backlog, call `run` first.
        """
        self.pace, self._is_last_batch = pace, True
        try:
            run_queries(lambda: self.writer(source_df).trigger(once=True).start())
        finally:
            self._is_last_batch = False

    def progress(self, before: int | None = None) -> Progress:
        """Return the latest progress, or the progress before the given batch."""
        return Progress(**self._inbox.note(before).get("progress", {}))

    def waiting(self, before: int | None = None) -> DataFrame:
        """Return the on-time rows still buffered, either now or before the given batch."""
        is_due = self._is_due(self.progress(before))
        return self._inbox.read(before).where(F.col("is_timely") & ~is_due)

    def plan(self, source_df: DataFrame) -> DataFrame:
        return source_df.unionByName(
            create_heartbeat_stream(self.spark), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.where(F.isnotnull("received_at"))
        prev_progress = self.progress(before=batch_id)
        # A retried batch reuses the watermark and clocks from its first attempt.
        if batch_id not in self._inbox.versions():
            self._take_in(batch_df, batch_id, prev_progress)
        inbox_df = self._inbox.read(before=batch_id + 1)
        progress = self.progress(before=batch_id + 1)
        if (
            self._inbox.note(before=batch_id + 1)["missed"]
            and batch_id not in self.missed.versions()
        ):
            self.missed.append(inbox_df.where(self._is_missed(prev_progress)), batch_id)
            raise MissedRowsError(
                f"timely rows came after their time was settled; see {self.missed.folder.path}."
                " Check the feed's partitions and lag. A restart goes on without these rows."
            )
        on_time_df = inbox_df.where(
            F.col("is_timely") & ~self._is_missed(prev_progress)
        )
        due_df = on_time_df.where(self._is_due(progress))
        times = prev_progress.until, progress.until, progress.clock, progress.wall_clock
        self.apply(
            MicroBatchStep(
                batch_id,
                *times,
                batch_df,
                inbox_df.where("is_fresh"),
                due_df,
                on_time_df,
            )
        )

    def admit(
        self, df: DataFrame, buffered_df: DataFrame, since: int, progress: Progress
    ) -> DataFrame:
        """Return the accepted rows, flagged with `is_timely`. `buffered_df` holds pending rows."""
        if self.lateness is None:
            return df.withColumn("is_timely", F.lit(True))
        delay = F.unix_seconds("received_at") - F.col("event_unix")
        return df.withColumn("is_timely", delay <= self.lateness)

    def _take_in(
        self, batch_df: DataFrame, batch_id: int, prev_progress: Progress
    ) -> None:
        """Write the batch and the buffered rows to the inbox, and record the new progress."""
        if self.lateness is not None and prev_progress.expects_all_due(batch_df):
            with suppress(_NotAllDueError):
                self._take_in_as_due(batch_df, batch_id, prev_progress)
                return
        progress = prev_progress.after(
            batch_df, self.lateness, self.pace, self._is_last_batch
        )
        self._store(
            batch_df, batch_id, prev_progress, progress, lambda max_event_unix: progress
        )

    def _take_in_as_due(
        self, batch_df: DataFrame, batch_id: int, prev_progress: Progress
    ) -> None:
        """Ingest rows and compute progress in one pass. Commit nothing unless every row is due."""
        observed_batch, policy = ObservedBatch(batch_df), self.pace
        if policy.clock:
            # Freeze the clock: the batch does not cover time that elapses while it is being read.
            start_time = policy.clock()
            policy = replace(policy, clock=lambda: start_time)

        def resolve_progress(max_event_unix: int) -> Progress:
            progress = prev_progress.after(
                batch_df,
                self.lateness,
                policy,
                self._is_last_batch,
                observed_batch.summary(),
            )
            if max_event_unix >= progress.until or not progress.is_vouched_for:
                raise _NotAllDueError
            return progress

        self._store(
            observed_batch.rows, batch_id, prev_progress, ALL_DUE, resolve_progress
        )

    def _store(
        self,
        batch_df: DataFrame,
        batch_id: int,
        prev_progress: Progress,
        expected_progress: Progress,
        resolve_progress: Callable[[int], Progress],
    ) -> None:
        """Write the inbox with the progress `resolve_progress` returns for its max event time."""
        buffered_df = self.waiting(before=batch_id)
        observation = Observation()
        new_df = self.admit(
            self.prepare(batch_df), buffered_df, prev_progress.until, expected_progress
        )
        inbox_df = new_df.withColumn("is_fresh", F.lit(True))
        inbox_df = inbox_df.unionByName(
            buffered_df.withColumn("is_fresh", F.lit(False))
        ).observe(
            observation,
            F.count_if(~F.col("is_timely")).alias("late"),
            F.count_if(self._is_missed(prev_progress)).alias("missed"),
            F.zeroifnull(F.max("event_unix")).alias("newest_unix"),
        )

        def build_metadata() -> dict:
            metrics = observation.get
            progress = resolve_progress(metrics.pop("newest_unix"))
            logger.info(
                "batch %d: settled until %d, rows %s", batch_id, progress.until, metrics
            )
            return metrics | {"progress": asdict(progress)}

        self._inbox.replace(inbox_df, batch_id, build_metadata)

    def _is_due(self, progress: Progress) -> Column:
        if self.lateness is None:
            micros, seq = (F.lit(part).cast("long") for part in progress.horizon)
            return arrival_position() <= F.struct(
                micros.alias("micros"), seq.alias("seq")
            )
        return F.col("event_unix") < progress.until

    def _is_missed(self, prev_progress: Progress) -> Column:
        return (
            F.lit(False)
            if self.lateness is None
            else F.col("is_timely") & self._is_due(prev_progress)
        )
