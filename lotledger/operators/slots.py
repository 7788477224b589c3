"""Derive the boards' slot map and vehicle registry from slot changes.

A slot is a location at a site. An `enter` occupies the slot and sets its start time, an `upsert`
occupies it and sets the start time only if it was empty, and a `delete` clears it. Plates are
never compared: upserting a new vehicle keeps the start time, and an exit removes any occupant.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.domain import (
    EVENT_ORDER,
    MEASURE_COLUMNS,
    PLATE_KEY,
    SLOT_KEY,
    STANDARD_TARIFF,
    Op,
    Status,
    Tariff,
)
from lotledger.functions.pricing import board_blocks, duration_minutes, parking_cost
from lotledger.operators.relational import get_latest_per_key
from lotledger.operators.timeline import NearestNonNull, Timeline, RunningSum
from lotledger.sources.scratch import materialize

SLOT_MAP_SCHEMA = """
    site_id long, location string, license_plate string, status string,
    start_unix long, last_update_unix long,
    parked_duration_minutes double, parked_blocks int, total_cost long
"""
REGISTRY_SCHEMA = """
    license_plate string, site_id long, location string, status string,
    parked_duration_minutes double, parked_blocks int, total_cost long, start_unix long
"""
RECEIPT_SCHEMA = """
    seq long, site_id long, location string, license_plate string, exit_unix long,
    final_duration_minutes double, final_blocks int, final_cost long
"""
_LAST_CHANGE_COLUMNS = (
    *SLOT_KEY,
    *PLATE_KEY,
    "op",
    "event_unix",
    *MEASURE_COLUMNS,
    "tenancy.start_unix",
)


@dataclass(frozen=True)
class SlotHistory:
    """Ordered changes per slot, each with the slot's previous state and its tenancy."""

    changes: Timeline

    @classmethod
    def of(
        cls,
        changes: DataFrame,
        order: Sequence[str] = EVENT_ORDER,
        slot_map: DataFrame | None = None,
    ) -> SlotHistory:
        """Apply changes in the given order to empty slots or to a previous run's `slot_map`.

        Duplicate changes are applied only once.
        """
        df = changes.withColumns(
            {"is_new": F.lit(True), "start_unix": F.col("event_unix")}
        )
        if slot_map is not None:
            initial_state = _slot_map_to_changes(slot_map).withColumnRenamed(
                "last_update_unix", "event_unix"
            )
            df = df.unionByName(initial_state, allowMissingColumns=True)
            order = ["is_new", *order]
        op = F.col("op")
        slot_state = F.struct(
            (op != Op.DELETE).alias("is_taken"),
            *PLATE_KEY,
            _stored_measure("total_cost"),
        )
        starts_tenancy = (op == Op.ENTER) | ((op == Op.UPSERT) & ~_was_occupied())
        tenancy = F.struct(
            F.col("seq").alias("open_seq"),
            "start_unix",
            F.col("license_plate").alias("first_plate"),
        )
        position = F.struct(*order)
        return cls(
            Timeline.of(df, SLOT_KEY, order, resets=op == Op.DELETE, has_copies=True)
            .before(
                found=NearestNonNull(slot_state),
                previous_position=NearestNonNull(position),
            )
            .where(~position.eqNullSafe(F.col("previous_position")))
            .through(tenancy=NearestNonNull(F.when(starts_tenancy, tenancy)))
        )

    def condensed(self, cutoff_unix: int) -> CondensedHistory:
        """Compact and materialize the history for reuse by the slot map, receipts and registry.

        A change is dropped if the next one updates the same vehicle, as most minute ticks do.
        All three views are preserved, both for the full history and for `before(cutoff_unix)`.
        """
        stay_key = F.struct(
            *PLATE_KEY, (F.col("event_unix") < cutoff_unix).alias("is_before_cut")
        )
        changes = self.changes.ahead(
            next=F.struct("op", "event_unix", stay_key.alias("stay"))
        )
        is_superseded = (F.col("next.op") == Op.UPSERT) & (
            F.col("next.stay") == stay_key
        )
        compacted = changes.rows.where(
            (F.col("op") == Op.DELETE) | ~is_superseded.eqNullSafe(True)
        )
        compacted = compacted.withColumn("next_unix", F.col("next.event_unix")).drop(
            "next"
        )
        return CondensedHistory(replace(changes, rows=materialize(compacted)))

    def before(self, cutoff_unix: int) -> SlotHistory:
        """Return the history with event times strictly before `cutoff_unix`."""
        return SlotHistory(self.changes.where(F.col("event_unix") < cutoff_unix))

    def slot_map(self) -> DataFrame:
        """Return the occupant, start time and last reported charge of each occupied slot."""
        return build_slot_map(
            self.changes.last_rows(*_LAST_CHANGE_COLUMNS), "start_unix"
        )

    def tenancies(self) -> DataFrame:
        """Return one row per tenancy, an interval of slot occupancy with a single start time."""
        changes = self.changes.ahead(next=F.struct("op", "event_unix")).rows
        is_last = (F.col("op") != Op.DELETE) & ~F.col("next.op").eqNullSafe(Op.UPSERT)
        return changes.where(is_last).select(
            "tenancy.open_seq",
            *SLOT_KEY,
            "tenancy.start_unix",
            "tenancy.first_plate",
            F.col("license_plate").alias("last_plate"),
            F.col("event_unix").alias("last_update_unix"),
            F.col("next.event_unix").alias("end_unix"),
            F.col("next.op").alias("ended_by"),
        )

    def receipts(self, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
        """Return a receipt for each exit from an occupied slot, priced from the tenancy start."""
        exits = self._exits(tariff).where(_was_occupied())
        return exits.select(
            "seq",
            *SLOT_KEY,
            "found.license_plate",
            F.col("event_unix").alias("exit_unix"),
            "receipt.*",
        )

    def reconciliation(self, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
        """Reconcile the bill reported by each exit with the board's receipt."""
        comparison = self._exits(tariff).select(
            "seq",
            *SLOT_KEY,
            F.col("license_plate").alias("billed_plate"),
            F.col("total_cost").alias("billed_cost"),
            F.when(_was_occupied(), F.col("found.license_plate")).alias(
                "receipt_plate"
            ),
            F.col("receipt.final_cost").alias("receipt_cost"),
            (F.col("receipt.final_cost") - F.col("total_cost")).alias("difference"),
        )
        outcome = (
            F.when(F.isnull("receipt_plate"), "no_receipt")
            .when(F.col("receipt_plate") != F.col("billed_plate"), "other_plate")
            .when(F.col("difference") != 0, "cost_differs")
            .otherwise("equal")
        )
        return comparison.withColumn("outcome", outcome)

    def registry(self) -> DataFrame:
        """Return the vehicles present after these changes. An exit removes its slot's occupant."""
        return _get_present_vehicles(
            get_latest_per_key(self._registry_entries(), PLATE_KEY, ["position"]),
            "start_unix",
        )

    def plates_concerned(self) -> DataFrame:
        """Return the plates whose existing registry entries these changes replace or delete."""
        return self._registry_entries().select(*PLATE_KEY).distinct()

    def site_totals(self) -> DataFrame:
        """Return each site's occupied slot count and reported revenue after every change."""
        occupancy_delta = (F.col("op") != Op.DELETE).cast("int") - _was_occupied().cast(
            "int"
        )
        revenue_delta = _stored_measure("total_cost") - F.zeroifnull("found.total_cost")
        deltas = self.changes.rows.select(
            "seq",
            "site_id",
            "event_unix",
            occupancy_delta.alias("taken"),
            revenue_delta.alias("owed"),
        )
        totals = Timeline.of(materialize(deltas), ["site_id"], EVENT_ORDER).through(
            occupied_count=RunningSum(F.col("taken")),
            reported_revenue=RunningSum(F.col("owed")),
        )
        return totals.rows.select(
            "seq", "site_id", "event_unix", "occupied_count", "reported_revenue"
        )

    def _registry_entries(self) -> DataFrame:
        is_delete = F.col("op") == Op.DELETE
        affected_plate = F.when(is_delete, F.col("found.license_plate")).otherwise(
            F.col("license_plate")
        )
        return self.changes.rows.where(
            F.col("is_new") & (~is_delete | _was_occupied())
        ).select(
            affected_plate.alias("license_plate"),
            *SLOT_KEY,
            "op",
            *MEASURE_COLUMNS,
            "tenancy.start_unix",
            F.struct(*self.changes.order).alias("position"),
        )

    def _exits(self, tariff: Tariff) -> DataFrame:
        occupied_seconds = F.col("event_unix") - F.col("tenancy.start_unix")
        blocks = board_blocks(occupied_seconds, tariff)
        receipt = F.struct(
            duration_minutes(occupied_seconds).alias("final_duration_minutes"),
            blocks.alias("final_blocks"),
            parking_cost(blocks, tariff).alias("final_cost"),
        )
        exits = self.changes.rows.where(F.col("op") == Op.DELETE)
        return exits.withColumn("receipt", F.when(_was_occupied(), receipt))


class CondensedHistory(SlotHistory):
    """A compacted history with `next_unix` precomputed, so the slot map needs no further sort.

    `next_unix` is also null for an exit that ends a slice, which leaves no occupant either way.
    """

    def before(self, cutoff_unix: int) -> CondensedHistory:
        next_unix = F.when(F.col("next_unix") < cutoff_unix, F.col("next_unix"))
        return CondensedHistory(
            super().before(cutoff_unix).changes.with_columns(next_unix=next_unix)
        )

    def slot_map(self) -> DataFrame:
        return build_slot_map(self._ends().select(*_LAST_CHANGE_COLUMNS), "start_unix")

    def slots_concerned(self) -> DataFrame:
        """Return the slots in this history: one row each, or one per slice for hot keys."""
        return self._ends().select(*SLOT_KEY)

    def _ends(self) -> DataFrame:
        return self.changes.rows.where(F.isnull("next_unix"))


def get_latest_changes(changes: DataFrame, keys: Sequence[str] = SLOT_KEY) -> DataFrame:
    """Return the latest change per key. Deletes remain as tombstones to supersede older changes."""
    return get_latest_per_key(
        changes.select(*SLOT_KEY, *PLATE_KEY, *EVENT_ORDER, "op", *MEASURE_COLUMNS),
        keys,
        EVENT_ORDER,
    )


def build_slot_map(latest_changes: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the slot map from each slot's latest change, passing through any `extra_cols`."""
    return latest_changes.where(F.col("op") != Op.DELETE).select(
        *SLOT_KEY,
        *PLATE_KEY,
        _status_from_op(),
        *extra_cols,
        F.col("event_unix").alias("last_update_unix"),
        *map(_stored_measure, MEASURE_COLUMNS),
    )


def build_reported_slot_map(changes: DataFrame) -> DataFrame:
    """Build the slot map without start times, using one aggregation instead of a full history."""
    return build_slot_map(get_latest_changes(changes))


def build_vehicle_registry(changes: DataFrame) -> DataFrame:
    """Build the registry of present vehicles, where an exit removes the plate on its own record."""
    return _get_present_vehicles(get_latest_changes(changes, PLATE_KEY))


def _get_present_vehicles(latest_changes: DataFrame, *extra_cols: str) -> DataFrame:
    measures = (
        F.when(F.col("op") == Op.UPSERT, F.col(name)).alias(name)
        for name in MEASURE_COLUMNS
    )
    present = latest_changes.where(F.col("op") != Op.DELETE)
    return present.select(
        *PLATE_KEY, *SLOT_KEY, _status_from_op(), *measures, *extra_cols
    )


def _slot_map_to_changes(slot_map: DataFrame) -> DataFrame:
    """Convert slot map entries to the changes that would recreate them."""
    op = F.when(F.col("status") == Status.ENTERING, Op.ENTER).otherwise(Op.UPSERT)
    return slot_map.withColumns({"op": op, "is_new": F.lit(False)}).drop("status")


def _status_from_op() -> Column:
    return (
        F.when(F.col("op") == Op.ENTER, Status.ENTERING)
        .otherwise(Status.PARKED)
        .alias("status")
    )


def _stored_measure(measure: str) -> Column:
    return F.when(F.col("op") == Op.UPSERT, F.col(measure)).otherwise(0).alias(measure)


def _was_occupied() -> Column:
    return F.col("found.is_taken").eqNullSafe(True)
