"""Streaming billing jobs. The state is one balance per vehicle on site, removed when it exits."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.domain import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    PLATE_KEY,
    RESULT_TOPIC,
    SLOT_KEY,
    STANDARD_TARIFF,
    Status,
    Tariff,
)
from lotledger.functions.pricing import billing_blocks
from lotledger.operators.events import EVENT_COLUMNS, EVENT_SCHEMA, usable_events
from lotledger.operators.ledger import (
    BALANCE_SCHEMA,
    Ledger,
    balances_from_saved_states,
    saved_states_from_balances,
    tick_results,
)
from lotledger.operators.relational import salted_join
from lotledger.operators.results import (
    CHANGELOG_SCHEMA,
    decode_changelog,
    encode_results,
)
from lotledger.sources.feeds import RESERVED_OFFSET, FolderFeed, open_feed
from lotledger.sources.scratch import materialize
from lotledger.sources.stored import AppendOnlyTable, VersionedTable
from lotledger.streaming.ordered import EventTimeOrderedJob, MicroBatchStep


@dataclass(frozen=True)
class LedgerStep(MicroBatchStep):
    """A step with its prior balances, split into affected (`opening`) and idle (`resting`)."""

    opening: DataFrame
    resting: DataFrame


class LedgerJob(EventTimeOrderedJob):
    """Updates the billing ledger incrementally from raw events or event messages.

    Only vehicles with an event or a due timer are sorted and written. The others are just scanned.
    """

    order: Sequence[str] = EVENT_ORDER
    row_schema = f"{EVENT_SCHEMA}, received_at timestamp_ltz"
    balance_schema = BALANCE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        tariff: Tariff,
        *outputs: VersionedTable,
    ) -> None:
        super().__init__(spark, checkpoint, *outputs)
        self.tariff = tariff
        self.balances = self.keyed_state("balances", self.balance_schema, PLATE_KEY)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return usable_events(batch_df).select(*EVENT_COLUMNS, "received_at")

    def apply(self, step: MicroBatchStep) -> None:
        prior_balances = self.balances.read(before=step.number)
        has_timer = self.has_timer(step)
        opening = idle = prior_balances
        if self.balances.versions(before=step.number):
            without_timer = prior_balances.where(~has_timer)
            plates = step.due.select(*PLATE_KEY).distinct()
            with_events = without_timer.join(plates, list(PLATE_KEY), "semi")
            opening = materialize(
                prior_balances.where(has_timer).unionByName(with_events)
            )
            idle = without_timer.join(
                opening.where(~has_timer), list(PLATE_KEY), "anti"
            )
        step = LedgerStep(**vars(step), opening=opening, resting=idle)
        ledger = self.ledger(step).computed()
        closing = self.closing_balances(ledger, step)
        self.together(
            lambda: self.balances.update(closing, step.number, replaced=step.opening),
            lambda: self.emit(ledger, step),
        )

    def has_timer(self, step: MicroBatchStep) -> Column:
        """Return a non-null predicate for balances to process in this step even without an event."""
        return F.lit(False)

    def ledger(self, step: LedgerStep) -> Ledger:
        """Build the ledger by applying the step's events to its opening balances."""
        return Ledger.of(step.due, self.tariff, self.order, step.opening)

    def closing_balances(self, ledger: Ledger, step: LedgerStep) -> DataFrame:
        """Return the balances that replace the step's opening balances."""
        return ledger.balances()

    @abstractmethod
    def emit(self, ledger: Ledger, step: LedgerStep) -> None:
        """Write the job's output for one step."""

    def saved_states(self) -> DataFrame:
        """Export the state of vehicles on site in the format `ResumedBillingStream` restores."""
        return saved_states_from_balances(self.balances.read(), self.tariff)


class ResultFeedJob(LedgerJob):
    """Publishes results as JSON messages keyed by plate. `output` is the feed address."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        tariff: Tariff = STANDARD_TARIFF,
    ) -> None:
        self.feed = open_feed(output, topic=RESULT_TOPIC)
        super().__init__(spark, checkpoint, tariff, *self.feed.stored_tables(spark))
        for table in self.outputs:
            table.folder.create()

    def send(self, results: DataFrame, step: MicroBatchStep) -> None:
        sent_at = F.timestamp_seconds(F.lit(step.clock))
        passthrough_columns = [
            name for name in results.columns if name == RESERVED_OFFSET
        ]
        messages = encode_results(results, kept=passthrough_columns).withColumn(
            "received_at", sent_at
        )
        finalized_range = (
            None if self.lateness is None else range(step.since, step.until)
        )
        self.feed.write(messages, step.number, finalized_range)

    def result(
        self, sent_since: int | None = None, timed_since: int | None = None
    ) -> DataFrame:
        """Return the published results, deduplicating batches that a broker received twice.

        `sent_since` filters by publish time, in epoch seconds, to avoid decoding older messages.
        `timed_since` filters by event time, which lets a folder feed skip reading older batches.
        """
        if timed_since is not None and isinstance(self.feed, FolderFeed):
            messages = self.feed.read(self.spark, timed_since)
        else:
            messages = self.feed.read(self.spark)
        if sent_since is not None:
            messages = messages.where(F.unix_seconds("received_at") >= sent_since)
        results = decode_changelog(messages)
        if timed_since is not None:
            results = results.where(F.col("event_unix") >= timed_since)
        return results.distinct() if self.feed.may_repeat else results


class BillingStream(ResultFeedJob):
    """The main billing job: consumes events and publishes results, with a tick per minute parked.

    Ticks are driven by arrival time, so a backlog is billed as it would have been live. They
    need no separate timers because each balance stores the start of its parking session.
    """

    def closing_balances(self, ledger: Ledger, step: LedgerStep) -> DataFrame:
        return ledger.with_tick_prices(step.as_of).balances()

    def emit(self, ledger: Ledger, step: LedgerStep) -> None:
        # Only folder feeds need reserved offsets; a broker assigns its own.
        is_folder_feed = isinstance(self.feed, FolderFeed)
        reserve_offsets = (
            partial(self.feed.reserve, key="license_plate") if is_folder_feed else None
        )
        self.send(
            ledger.full_changelog(
                step.as_of, step.since, step.resting, reserve_offsets
            ),
            step,
        )


class WallClockBillingStream(ResultFeedJob):
    """Bills in processing time: applies events on arrival and emits ticks in real time.

    A parked vehicle is repriced in the first batch a full tick interval after it parked or last
    ticked, whether or not messages arrive. It is charged from session start to wall-clock time.
    """

    lateness = None
    order = ARRIVAL_ORDER
    balance_schema = f"{BALANCE_SCHEMA}, next_tick_unix long"
    # Wall-clock time of the last batch completed by this instance.
    priced_at = 0

    def apply(self, step: MicroBatchStep) -> None:
        super().apply(step)
        self.priced_at = step.wall_clock

    def has_timer(self, step: MicroBatchStep) -> Column:
        is_parked = F.col("status_code") == Status.PARKED
        return is_parked & (F.col("next_tick_unix") <= step.wall_clock)

    def closing_balances(self, ledger: Ledger, step: LedgerStep) -> DataFrame:
        now = F.lit(step.wall_clock).cast("long")
        next_tick = F.col("next_tick_unix")
        timers = step.opening.select(*PLATE_KEY, "spell", next_tick)
        is_tick_due = self.has_timer(step)
        blocks = billing_blocks(now - F.col("spell.start_unix"), self.tariff)
        tick_columns = {
            "parked_blocks": F.when(is_tick_due, blocks).otherwise(
                F.col("parked_blocks")
            ),
            "next_tick_unix": F.when(next_tick > now, next_tick).otherwise(
                now + self.tariff.tick_seconds
            ),
            "has_ticked": is_tick_due,
        }
        return (
            ledger.balances()
            .join(timers, [*PLATE_KEY, "spell"], "left")
            .withColumns(tick_columns)
        )

    def emit(self, ledger: Ledger, step: LedgerStep) -> None:
        repriced = self.closing_balances(ledger, step).where("has_ticked")
        sessions = repriced.select(
            *PLATE_KEY, *SLOT_KEY, "spell.spell_seq", "spell.start_unix"
        )
        ticks = tick_results(
            sessions, step.wall_clock - F.col("start_unix"), self.tariff
        )
        self.send(ledger.changelog().unionByName(ticks), step)


class ChangelogStream(LedgerJob):
    """Appends the billing changelog, without ticks, to a table."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        tariff: Tariff = STANDARD_TARIFF,
    ) -> None:
        self.changelog = AppendOnlyTable(spark, output, CHANGELOG_SCHEMA)
        super().__init__(spark, checkpoint, tariff, self.changelog)

    def emit(self, ledger: Ledger, step: LedgerStep) -> None:
        self.changelog.append(ledger.changelog(), step.number)

    def result(self) -> DataFrame:
        return self.changelog.read()


class ArrivalOrderBillingStream(ChangelogStream):
    """Bills without buffering. A late event is treated as new, which can make a charge negative."""

    lateness = None
    order = ARRIVAL_ORDER


class ResumedBillingStream(ChangelogStream):
    """Bootstraps billing from saved vehicle states, preserving the original session start times.

    The states are copied into a new checkpoint once. Later restarts resume from current balances.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        saved_states: DataFrame,
        tariff: Tariff = STANDARD_TARIFF,
    ) -> None:
        super().__init__(spark, output, checkpoint, tariff)
        restored_table = self.state_table("restored", BALANCE_SCHEMA)
        if not restored_table.versions():
            restored_table.replace(balances_from_saved_states(saved_states))
        self._restored = restored_table.read()
        if not self.balances.versions():
            self.balances.update(self._restored, version=-1)
        (self._restored_until,) = self._restored.agg(
            F.zeroifnull(F.max("event_unix"))
        ).first()

    def ledger(self, step: LedgerStep) -> Ledger:
        events = step.due
        if step.since < self._restored_until:
            # A saved state already reflects its vehicle's earlier events.
            saved_times = self._restored.select(
                *PLATE_KEY, F.col("event_unix").alias("saved_unix")
            )
            is_newer = F.col("event_unix") >= F.zeroifnull("saved_unix")
            events = salted_join(events, saved_times, PLATE_KEY, "left").where(is_newer)
        return Ledger.of(events, self.tariff, balances=step.opening)
