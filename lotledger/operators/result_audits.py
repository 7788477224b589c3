"""Data quality checks on the result feed and the board state derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.domain import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    MINUTE,
    PLATE_KEY,
    SLOT_KEY,
    STANDARD_TARIFF,
    UNREADABLE_PLATE,
    Action,
    Tariff,
)
from lotledger.functions.pricing import is_finite, parking_cost
from lotledger.operators.relational import salted_join
from lotledger.operators.slots import (
    SlotHistory,
    get_latest_changes,
    build_reported_slot_map,
)
from lotledger.operators.timeline import NearestNonNull, Timeline
from lotledger.sources.scratch import materialize_as_parquet


def ghost_slots(changes: DataFrame) -> DataFrame:
    """Return slots still shown as occupied whose vehicle has since been reported elsewhere."""
    is_readable = F.col("license_plate") != UNREADABLE_PLATE
    latest_changes = materialize_as_parquet(
        get_latest_changes(changes, [*SLOT_KEY, *PLATE_KEY])
    )
    occupied_slots = build_reported_slot_map(latest_changes).where(is_readable)
    latest_by_plate = get_latest_changes(
        latest_changes.where(is_readable), PLATE_KEY
    ).select(
        *PLATE_KEY,
        F.col("site_id").alias("latest_site_id"),
        F.col("location").alias("latest_location"),
        F.col("op").alias("latest_op"),
        F.col("event_unix").alias("latest_unix"),
    )
    has_moved = (F.col("site_id") != F.col("latest_site_id")) | (
        F.col("location") != F.col("latest_location")
    )
    stale = salted_join(
        occupied_slots, latest_by_plate, PLATE_KEY, spread_by=SLOT_KEY
    ).where(has_moved)
    return stale.select(
        *SLOT_KEY,
        *PLATE_KEY,
        "last_update_unix",
        "total_cost",
        *latest_by_plate.columns[1:],
    )


def find_arrival_order_errors(changes: DataFrame) -> DataFrame:
    """Return slots whose state differs when results are applied in arrival vs. event-time order."""
    compared_fields = {
        "plate": "license_plate",
        "status": "status",
        "start_unix": "start_unix",
        "cost": "total_cost",
    }
    orderings = {"true": EVENT_ORDER, "shown": ARRIVAL_ORDER}
    expected, actual = (
        SlotHistory.of(changes, order)
        .slot_map()
        .select(*SLOT_KEY, F.struct(*compared_fields.values()).alias(f"{side}_entry"))
        for side, order in orderings.items()
    )
    output_cols = (
        F.col(f"{side}_entry.{field}").alias(f"{side}_{name}")
        for side in orderings
        for name, field in compared_fields.items()
    )
    is_mismatch = ~F.col("true_entry").eqNullSafe(F.col("shown_entry"))
    return (
        expected.join(actual, list(SLOT_KEY), "full")
        .where(is_mismatch)
        .select(*SLOT_KEY, *output_cols)
    )


def find_pricing_errors(
    results: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return priced results that do not match the tariff, with the first failed check for each."""
    action = F.col("action")
    minutes = F.col("parked_duration_minutes")
    blocks = F.col("parked_blocks")
    cost = F.col("total_cost")
    duration_blocks = F.ceil(minutes / (tariff.block_seconds / MINUTE))
    expected_blocks = F.when(action == Action.PARKED, 1).otherwise(duration_blocks)
    error_type = (
        F.when(~is_finite(minutes) | blocks.isNull() | cost.isNull(), "missing_measure")
        .when(minutes < 0, "negative_duration")
        .when(blocks != expected_blocks, "wrong_blocks")
        .when(cost != parking_cost(blocks, tariff), "wrong_cost")
    )
    return (
        results.where(
            action.isin(Action.PARKED, Action.UPDATED, Action.TICK, Action.EXITING)
        )
        .select("seq", "site_id", action, error_type.alias("fault"), blocks, cost)
        .where(F.isnotnull("fault"))
        .distinct()
    )


def tick_gaps(changes: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Return periodic updates that occurred at least one full tick interval later than expected."""
    period = tariff.tick_seconds
    action = F.col("action")
    timeline = Timeline.of(
        changes.where(action != Action.UPDATED),
        [*SLOT_KEY, *PLATE_KEY],
        EVENT_ORDER,
        has_copies=True,
    ).before(previous=NearestNonNull(F.struct(action, "event_unix")))
    gap = F.col("event_unix") - F.col("previous.event_unix")
    is_tick_expected = F.col("previous.action").isin(Action.PARKED, Action.TICK)
    return timeline.rows.where(
        (action == Action.TICK) & is_tick_expected & (gap >= 2 * period)
    ).select(
        "seq",
        *SLOT_KEY,
        *PLATE_KEY,
        "event_unix",
        gap.alias("gap_seconds"),
        (F.floor(gap / period) - 1).alias("missed_ticks"),
    )
