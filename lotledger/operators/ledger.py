"""Billing rules and the views derived from the resulting ledger.

Vehicles are keyed by plate across all sites. Each starts outside, and its events apply in order:

    event     prior state    action           blocks charged
    ENTERING  outside        vehicle_entered  0
    PARKED    not parked     vehicle_parked   1, and the billing timer restarts
    PARKED    parked         parking_updated  elapsed blocks, rounded up
    MOVING    inside         vehicle_moving   unchanged
    EXITING   inside         vehicle_exiting  elapsed blocks, rounded up; 0 if it never parked

All other events are ignored. Each state field is set by the most recent event of a particular
type, so two scans of a `Timeline` replace a row-by-row state machine.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.domain import (
    EVENT_ORDER,
    PLATE_KEY,
    SLOT_KEY,
    STANDARD_TARIFF,
    Action,
    EventType,
    Status,
    Tariff,
)
from lotledger.functions.pricing import billing_blocks, billing_measures, parking_cost
from lotledger.operators.events import EVENT_COLUMNS, EVENT_SCHEMA
from lotledger.operators.relational import explode_range
from lotledger.operators.results import CHANGELOG_COLUMNS
from lotledger.operators.timeline import NearestNonNull, Timeline
from lotledger.sources.scratch import materialize

# A spell is a continuous parked interval, identified by the event that started the billing timer.
_SPELL_TYPE = "struct<spell_seq long, site_id long, location string, start_unix long>"

# A balance is the saved state of a vehicle still inside: its last event and the resulting state.
_STATE_TYPES = {
    "parked_blocks": "int",
    "spell": _SPELL_TYPE,
    "slot": "struct<site_id long, location string>",
}
BALANCE_SCHEMA = ", ".join(
    [EVENT_SCHEMA, *(f"{name} {dtype}" for name, dtype in _STATE_TYPES.items())]
)

# Expands series into rows, given their period and the tiebreaker columns for rows in the same second.
Unroll = Callable[[DataFrame, int, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Ledger:
    """One entry per event accepted by billing, with the vehicle's resulting state.

    In addition to the event's own columns, each entry has:

        is_new          false for an opening balance, which emits no result
        action          the billing action derived from the event
        visit, spell    the events that started the current visit and the latest spell
        slot            the vehicle's recorded slot
        elapsed         seconds since the billing timer started
        priced          when the charge was last set, and its block count if it was a flat charge
        parked_blocks   the number of blocks charged
        left_slot_unix  when a spell last ended
    """

    entries: Timeline
    tariff: Tariff

    @classmethod
    def of(
        cls,
        events: DataFrame,
        tariff: Tariff = STANDARD_TARIFF,
        order: Sequence[str] = EVENT_ORDER,
        balances: DataFrame | None = None,
        like: Ledger | None = None,
    ) -> Ledger:
        """Apply valid events in the given order, resuming from a previous run's `balances`.

        Pass another ledger as `like` to reuse its timeline slices. It must be built from most of
        the same events and contain no others.
        """
        null_state = {
            name: F.lit(None).cast(dtype) for name, dtype in _STATE_TYPES.items()
        }
        df = events.withColumns({"is_new": F.lit(True), **null_state})
        if balances is not None:
            opening_balances = balances.withColumn("is_new", F.lit(False))
            df = df.unionByName(opening_balances, allowMissingColumns=True)
            order = ["is_new", *order]
        is_balance = ~F.col("is_new")
        timeline = (
            _build_plate_timeline(df, order)
            if like is None
            else like.entries.for_rows(df)
        )
        accepted_entries = _with_actions(timeline, is_balance).where(
            F.isnotnull("action") | is_balance
        )
        return cls(_with_state(accepted_entries, tariff), tariff)

    def computed(self) -> Ledger:
        """Materialize the ledger so that its changelog, ticks and balances only need a scan."""
        entries = self._with_next()
        return Ledger(replace(entries, rows=materialize(entries.rows)), self.tariff)

    def changelog(self, *extra_cols: str) -> DataFrame:
        """Return one result per accepted event, including any `extra_cols` from that event."""
        result_cols = {
            "status": F.col("status_code"),
            "event_type": F.lit(EventType.VEHICLE),
            **billing_measures(F.col("elapsed"), F.col("parked_blocks"), self.tariff),
        }
        events = self.entries.rows.where("is_new")
        return events.withColumns(result_cols).select(*CHANGELOG_COLUMNS, *extra_cols)

    def ticks(
        self,
        as_of: Column | int,
        since: int = 0,
        idle_balances: DataFrame | None = None,
    ) -> DataFrame:
        """Return one result per tick of each parked vehicle from `since` to `as_of`, inclusive.

        Ticks fire at multiples of the tick period after a spell starts, strictly before it ends.
        Each PARKED entry supplies the slot for ticks from its event time until the next entry.
        Balances with no new events can be passed as `idle_balances` to tick without being sorted.
        """
        tick_ranges = self._stretches(as_of, since, idle_balances)
        ticks = explode_range(
            tick_ranges, "tick_no", F.col("first_tick"), F.col("last_tick")
        )
        return tick_results(
            ticks, F.col("tick_no") * self.tariff.tick_seconds, self.tariff
        )

    def with_tick_prices(self, as_of: Column | int) -> Ledger:
        """Reprice each move from the latest tick up to `as_of`, unless its own price is newer."""
        start = F.col("spell.start_unix")
        parked_seconds = F.least(F.col("left_slot_unix") - 1, F.lit(as_of)) - start
        last_tick_offset = parked_seconds - parked_seconds % self.tariff.tick_seconds
        is_priced_by_tick = (
            (F.col("action") == Action.MOVING)
            & F.isnotnull("left_slot_unix")
            & (last_tick_offset > 0)
            & (start + last_tick_offset >= F.col("priced.event_unix"))
        )
        tick_blocks = F.when(
            is_priced_by_tick, billing_blocks(last_tick_offset, self.tariff)
        )
        charged_blocks = tick_blocks.otherwise(F.col("parked_blocks"))
        return Ledger(
            self.entries.with_columns(parked_blocks=charged_blocks), self.tariff
        )

    def full_changelog(
        self,
        as_of: Column | int,
        since: int = 0,
        idle_balances: DataFrame | None = None,
        unroll: Unroll | None = None,
    ) -> DataFrame:
        """Return the union of event results and tick results.

        Callers that need ordered output can pass `unroll` to expand the rows from the much smaller
        set of series described in `operators.series`. Any columns it adds are preserved.
        """
        events = self.with_tick_prices(as_of).changelog()
        if unroll is None:
            return events.unionByName(self.ticks(as_of, since, idle_balances))
        period = self.tariff.tick_seconds
        start = F.col("start_unix")
        event_unix = F.col("event_unix")
        tick_cols = _tick_fields(event_unix - start, self.tariff)
        event_series = events.select(
            "seq",
            *SLOT_KEY,
            *PLATE_KEY,
            event_unix,
            event_unix.alias("last_unix"),
            F.struct(*tick_cols).alias("_event"),
        )
        tick_series = self._stretches(as_of, since, idle_balances).select(
            F.col("spell_seq").alias("seq"),
            *SLOT_KEY,
            *PLATE_KEY,
            (start + F.col("first_tick") * period).alias("event_unix"),
            (start + F.col("last_tick") * period).alias("last_unix"),
            start,
        )
        series = event_series.unionByName(tick_series, allowMissingColumns=True)
        expanded_df = unroll(
            series.withColumn("_ticks", F.isnull("_event")), period, ["_ticks", "seq"]
        )
        result_cols = {
            name: F.when(F.col("_ticks"), value).otherwise(F.col("_event")[name])
            for name, value in tick_cols.items()
        }
        return expanded_df.withColumns(result_cols).drop(
            "start_unix", "_event", "_ticks"
        )

    def exit_bills(self, *extra_cols: str) -> DataFrame:
        """What each departing vehicle paid, with any further columns of its exit event."""
        blocks = billing_blocks(F.col("elapsed"), self.tariff)
        return self.entries.rows.where(F.col("status_code") == Status.EXITING).select(
            "seq",
            *SLOT_KEY,
            *PLATE_KEY,
            F.col("event_unix").alias("exit_unix"),
            F.col("elapsed").alias("billed_seconds"),
            blocks.alias("parked_blocks"),
            parking_cost(blocks, self.tariff).alias("total_cost"),
            *extra_cols,
        )

    def spells(self) -> DataFrame:
        """Return one row per continuous parked interval, attributed to the slot where it began."""
        is_spell_end = _ends_spell()
        ended_by = F.when(F.col("exited"), Action.EXITING).when(
            ~F.col("exited"), Action.MOVING
        )
        return (
            self.entries.rows.where(
                (F.col("status_code") == Status.PARKED) | is_spell_end
            )
            .select(
                *PLATE_KEY,
                "spell.*",
                "event_unix",
                "action",
                is_spell_end.alias("ends"),
            )
            .groupBy("spell_seq", *SLOT_KEY, *PLATE_KEY, "start_unix")
            .agg(
                F.max(F.when(F.col("ends"), F.col("event_unix"))).alias("end_unix"),
                F.max(F.when(F.col("ends"), F.col("action") == Action.EXITING)).alias(
                    "exited"
                ),
                F.count_if(F.col("action") == Action.UPDATED).alias("updates"),
            )
            .withColumn("exited", ended_by)
            .withColumnRenamed("exited", "ended_by")
        )

    def unbilled_spells(self) -> DataFrame:
        """Return spells ended by a move and not covered by an exit bill, with their unbilled cost."""
        action = F.col("action")
        outcome_action = F.when(action.isin(Action.PARKED, Action.EXITING), action)
        unbilled_moves = (
            self.entries.where(outcome_action.isNotNull() | _ends_spell())
            .after(outcome=NearestNonNull(outcome_action))
            .rows.where(
                (action == Action.MOVING) & ~F.col("outcome").eqNullSafe(Action.EXITING)
            )
        )
        blocks = billing_blocks(F.col("elapsed"), self.tariff)
        return unbilled_moves.select(
            "spell.spell_seq",
            "spell.site_id",
            *PLATE_KEY,
            "spell.start_unix",
            F.col("event_unix").alias("end_unix"),
            F.when(F.isnull("outcome"), "no_exit")
            .otherwise("clock_restarted")
            .alias("reason"),
            blocks.alias("unbilled_blocks"),
            parking_cost(blocks, self.tariff).alias("unbilled_cost"),
        )

    def visits(self) -> DataFrame:
        """Return each visit, from first event to exit, with its bill. Only an exit ends a visit."""
        is_spell_start = F.col("action") == Action.PARKED
        is_exit = F.col("action") == Action.EXITING
        return (
            self.entries.rows.select(
                *PLATE_KEY, "visit.*", "event_unix", "action", "parked_blocks"
            )
            .groupBy("visit_seq", *PLATE_KEY, *SLOT_KEY, "start_unix")
            .agg(
                F.count_if(is_spell_start).alias("spells"),
                F.max(F.when(is_spell_start, F.col("event_unix"))).alias("parked_unix"),
                F.max(F.when(is_exit, F.col("event_unix"))).alias("exit_unix"),
                F.max(F.when(is_exit, F.col("parked_blocks"))).alias("parked_blocks"),
            )
            .withColumn("total_cost", parking_cost(F.col("parked_blocks"), self.tariff))
        )

    def balances(self) -> DataFrame:
        """Return the state needed to resume from this ledger: one row per vehicle still inside."""
        if self._is_computed():
            latest_df = self.entries.rows.where(F.isnull("next_unix")).select(
                *EVENT_COLUMNS, *_STATE_TYPES
            )
        else:
            latest_df = self.entries.last_rows(*EVENT_COLUMNS, *_STATE_TYPES)
        return latest_df.where(F.col("status_code") != Status.EXITING)

    def vehicle_state(self) -> DataFrame:
        """Return the vehicles still inside, using the schema of the saved states table."""
        return saved_states_from_balances(self.balances(), self.tariff)

    def _stretches(
        self, as_of: Column | int, since: int, idle_balances: DataFrame | None
    ) -> DataFrame:
        """Return each PARKED entry with its first and last tick numbers within its spell."""
        period = self.tariff.tick_seconds
        start = F.col("spell.start_unix")
        entries = self._with_next().rows
        if idle_balances is not None:
            entries = entries.unionByName(idle_balances, allowMissingColumns=True)
        from_unix = F.greatest("event_unix", F.lit(since))
        to_unix = F.least(F.col("next_unix") - 1, F.lit(as_of))
        return entries.where(F.col("status_code") == Status.PARKED).select(
            *PLATE_KEY,
            *SLOT_KEY,
            "spell.spell_seq",
            "spell.start_unix",
            F.greatest(F.ceil((from_unix - start) / period), F.lit(1)).alias(
                "first_tick"
            ),
            F.floor((to_unix - start) / period).alias("last_tick"),
        )

    def _is_computed(self) -> bool:
        return "next_unix" in self.entries.rows.columns

    def _with_next(self) -> Timeline:
        if self._is_computed():
            return self.entries
        return self.entries.ahead(next_unix=F.col("event_unix"))


def tick_results(parked_df: DataFrame, elapsed: Column, tariff: Tariff) -> DataFrame:
    """Build the results that reprice parked vehicles `elapsed` seconds after their `start_unix`."""
    result_cols = {
        "seq": F.col("spell_seq"),
        "event_unix": F.col("start_unix") + elapsed,
        **_tick_fields(elapsed, tariff),
    }
    return parked_df.withColumns(result_cols).select(*CHANGELOG_COLUMNS)


def ignored_events(events: DataFrame) -> DataFrame:
    """Return the valid events that billing ignores, with the reason for each."""
    status = F.col("status_code")
    reason = (
        F.when(status == Status.ENTERING, "repeated_entry")
        .when(status == Status.MOVING, "orphan_move")
        .when(status == Status.EXITING, "orphan_exit")
        .otherwise("unknown_status")
    )
    timeline = _build_plate_timeline(events, EVENT_ORDER)
    ignored_df = _with_actions(timeline, F.lit(False)).rows.where(F.isnull("action"))
    return ignored_df.select(*EVENT_COLUMNS, reason.alias("reason"))


def saved_states_from_balances(balances: DataFrame, tariff: Tariff) -> DataFrame:
    """Convert balances to vehicle states, using the recorded slot, which a move does not update."""
    return balances.select(
        *PLATE_KEY,
        "slot.*",
        F.col("status_code").alias("status"),
        F.timestamp_seconds("spell.start_unix").alias("parked_start_time"),
        F.timestamp_seconds("event_unix").alias("last_update_time"),
        "parked_blocks",
        parking_cost(F.col("parked_blocks"), tariff).alias("total_cost"),
    )


def balances_from_saved_states(saved_states: DataFrame) -> DataFrame:
    """Convert saved vehicle states to opening balances, dropping states invalid for billing."""
    status = F.col("status")
    start = F.unix_seconds("parked_start_time")
    is_valid_state = status.isin(Status.ENTERING, Status.MOVING) | (
        (status == Status.PARKED) & start.isNotNull()
    )
    null_seq = F.lit(None).cast("long")
    return saved_states.where(is_valid_state).select(
        null_seq.alias("seq"),
        *SLOT_KEY,
        F.unix_seconds("last_update_time").alias("event_unix"),
        *PLATE_KEY,
        status.alias("status_code"),
        "parked_blocks",
        F.struct(null_seq, *SLOT_KEY, start).cast(_SPELL_TYPE).alias("spell"),
        F.struct(*SLOT_KEY).alias("slot"),
    )


def _tick_fields(elapsed: Column, tariff: Tariff) -> dict[str, Column]:
    return {
        "status": F.lit(Status.PARKED),
        "action": F.lit(Action.TICK),
        "event_type": F.lit(EventType.TIMER),
        **billing_measures(elapsed, billing_blocks(elapsed, tariff), tariff),
    }


def _build_plate_timeline(events: DataFrame, order: Sequence[str]) -> Timeline:
    return Timeline.of(
        events, PLATE_KEY, order, resets=F.col("status_code") == Status.EXITING
    )


def _with_actions(timeline: Timeline, is_balance: Column) -> Timeline:
    """Add each event's `action`, which is null for ignored events.

    Whether or not they were accepted, ENTERING and PARKED leave a vehicle inside, EXITING leaves
    it outside, and MOVING and EXITING leave it not parked. The action can therefore be derived
    from the unfiltered events alone.
    """
    status = F.col("status_code")
    is_entering, is_parked, is_moving, is_exiting = (
        status == code for code in Status.ALL
    )
    was_inside = F.col("was_inside")
    was_parked = F.col("was_parked")
    action = (
        F.when(is_parked & was_parked, Action.UPDATED)
        .when(is_parked, Action.PARKED)
        .when(is_entering & ~was_inside.eqNullSafe(True), Action.ENTERED)
        .when(is_moving & was_inside, Action.MOVING)
        .when(is_exiting & was_inside, Action.EXITING)
    )
    return timeline.before(
        was_inside=NearestNonNull(
            F.when(is_entering | is_parked | is_balance, True).when(is_exiting, False)
        ),
        was_parked=NearestNonNull(
            F.when(is_parked, True).when(is_moving | is_exiting, False)
        ),
    ).with_columns(action=action)


def _with_state(entries: Timeline, tariff: Tariff) -> Timeline:
    """Add the state after each entry: its visit, spell, slot, elapsed time and charge."""
    action = F.col("action")
    event_unix = F.col("event_unix")
    is_balance = ~F.col("is_new")
    is_entering = action == Action.ENTERED
    is_spell_start = action == Action.PARKED
    sets_price = is_balance | (action != Action.MOVING)

    def build_start_struct(seq_alias: str) -> Column:
        return F.struct(
            F.col("seq").alias(seq_alias), *SLOT_KEY, event_unix.alias("start_unix")
        )

    empty_spell = F.struct(*[F.lit(None)] * 4).cast(_SPELL_TYPE)
    spell = F.when(is_balance, F.col("spell")).when(
        is_spell_start, build_start_struct("spell_seq")
    )
    flat_blocks = F.when(is_balance, F.col("parked_blocks")).when(is_spell_start, 1)
    entries_with_state = entries.through(
        visit=NearestNonNull(
            F.when(
                ~F.col("was_inside").eqNullSafe(True), build_start_struct("visit_seq")
            )
        ),
        spell=NearestNonNull(spell.when(is_entering, empty_spell)),
        slot=NearestNonNull(
            F.when(sets_price, F.coalesce("slot", F.struct(*SLOT_KEY)))
        ),
        priced=NearestNonNull(
            F.when(sets_price, F.struct(event_unix, flat_blocks.alias("flat_blocks")))
        ),
        left_slot_unix=NearestNonNull(F.when(_ends_spell(), event_unix)),
    )

    def get_elapsed_seconds(as_of: Column) -> Column:
        return F.zeroifnull(as_of - F.col("spell.start_unix"))

    timed_blocks = billing_blocks(
        get_elapsed_seconds(F.col("priced.event_unix")), tariff
    )
    return entries_with_state.with_columns(
        elapsed=get_elapsed_seconds(event_unix),
        parked_blocks=F.coalesce("priced.flat_blocks", timed_blocks),
    )


def _ends_spell() -> Column:
    return F.col("was_parked") & (F.col("status_code") != Status.PARKED)
