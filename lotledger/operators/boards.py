"""Dashboard views of a slot map: live charges, totals, grids, tables and JSON documents.

Desk boards show the last reported charges. The web board recomputes them as of the current time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.domain import (
    MEASURE_COLUMNS,
    PLATE_KEY,
    SLOT_KEY,
    STANDARD_TARIFF,
    Status,
    Tariff,
)
from lotledger.functions import labels
from lotledger.functions.clock import iso_text
from lotledger.functions.payloads import to_json_object
from lotledger.functions.pricing import board_blocks, billing_measures
from lotledger.operators.layout import capacities
from lotledger.operators.timeline import Timeline, RunningSum
from lotledger.sources.scratch import materialize

_GRID_COLUMNS = (*SLOT_KEY, "floor_code", "position_no", "occupied")


def live_snapshot(
    slot_map: DataFrame, as_of: Column | int, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return the slot map with parked vehicles priced from the slot's start time to `as_of`."""
    return slot_map.withColumns(_live_measures(as_of, tariff))


def message_counts(valid_results: DataFrame, row_weight: Column | int = 1) -> DataFrame:
    """Count the results processed by each site's board, including those that changed no slot."""
    return valid_results.groupBy("site_id").agg(
        F.sum(F.lit(row_weight)).alias("messages_processed")
    )


def lot_statistics(
    sites: DataFrame,
    slot_map: DataFrame,
    processed_counts: DataFrame,
    as_of: Column | int | None = None,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Compute summary metrics for each site in `sites`, plus `live_revenue` if `as_of` is given.

    Revenue is the amount owed by current occupants. Occupants outside the layout are included, so
    the number of available slots can be negative.
    """
    revenue_cols = {"reported_revenue": F.col("total_cost")}
    if as_of is not None:
        revenue_cols["live_revenue"] = _live_measures(as_of, tariff)["total_cost"]
    occupancy = (
        slot_map.withColumns(revenue_cols)
        .groupBy("site_id")
        .agg(
            F.count("*").alias("occupied_count"),
            *(F.sum(name).alias(name) for name in revenue_cols),
        )
    )
    return _join_site_totals(sites, occupancy, processed_counts).select(
        "site_id",
        "total_locations",
        "occupied_count",
        "available_count",
        *revenue_cols,
        "messages_processed",
    )


def free_slots(slots: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Return the unoccupied slots in the layout."""
    return slots.join(slot_map, list(SLOT_KEY), "left_anti").select(*slots.columns)


def slot_grid(slots: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Return every slot with its occupant, if any. Occupants outside the layout are excluded."""
    return (
        slots.join(slot_map, list(SLOT_KEY), "left")
        .withColumn("occupied", F.isnotnull("status"))
        .select(*_GRID_COLUMNS, *PLATE_KEY, "status", *MEASURE_COLUMNS)
    )


def labelled_grid(slots: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Build the web board's grid, with each slot's live charge and cell label."""
    plate = F.col("license_plate")
    cost = F.col("total_cost")
    minutes = F.col("parked_duration_minutes")
    return slot_grid(slots, snapshot).select(
        *_GRID_COLUMNS,
        plate,
        labels.truncate_plate(plate).alias("short_plate"),
        minutes,
        cost,
        labels.slot_label(F.col("occupied"), plate, minutes, cost).alias("slot_label"),
    )


def vehicle_table(slot_map: DataFrame) -> DataFrame:
    """Build the desk boards' detail table of occupied slots and their reported charges."""
    return _detail_table(
        slot_map,
        labels.minutes_label(F.col("parked_duration_minutes")).alias("minutes_label"),
        labels.money_label(F.col("total_cost")),
    )


def parked_vehicle_table(snapshot: DataFrame) -> DataFrame:
    """Build the web board's detail table of parked vehicles only, with Vietnamese formatting."""
    return _detail_table(
        snapshot.where(F.col("status") == Status.PARKED),
        labels.duration_label(F.col("parked_duration_minutes")).alias("duration_label"),
        labels.money_label(F.col("total_cost"), "."),
    )


def snapshot_documents(
    sites: DataFrame, snapshot: DataFrame, processed_counts: DataFrame
) -> DataFrame:
    """Build one JSON document per site in `sites`, containing all the data for its web board.

    A document has one entry per occupied slot, so its size does not grow with the site's traffic.
    """
    occupant = F.struct(
        *PLATE_KEY,
        "status",
        iso_text(F.col("start_unix")).alias("parked_start_time"),
        *MEASURE_COLUMNS,
        iso_text(F.col("last_update_unix")).alias("last_update"),
    )
    occupancy = snapshot.groupBy("site_id").agg(
        F.count("*").alias("occupied_count"),
        F.sum("total_cost").alias("total_revenue"),
        F.sort_array(F.collect_list(F.struct("location", occupant))).alias("entries"),
    )
    statistics = F.struct(
        "total_locations",
        "occupied_count",
        "available_count",
        "total_revenue",
        "messages_processed",
    )
    document = to_json_object(
        F.map_from_entries(F.coalesce("entries", F.array())).alias("parking_lot_map"),
        statistics.alias("statistics"),
    )
    return _join_site_totals(sites, occupancy, processed_counts).select(
        "site_id", document.alias("document"), "occupied_count", "total_revenue"
    )


def _live_measures(as_of: Column | int, tariff: Tariff) -> dict[str, Column]:
    parked_seconds = F.when(
        F.col("status") == Status.PARKED, F.lit(as_of) - F.col("start_unix")
    )
    return billing_measures(
        F.zeroifnull(parked_seconds), board_blocks(parked_seconds, tariff), tariff
    )


def _join_site_totals(
    sites: DataFrame, occupancy: DataFrame, processed_counts: DataFrame
) -> DataFrame:
    return (
        capacities(sites)
        .join(occupancy, "site_id", "left")
        .join(processed_counts, "site_id", "left")
        .fillna(0)
        .withColumn(
            "available_count", F.col("total_locations") - F.col("occupied_count")
        )
    )


def _detail_table(
    slot_map: DataFrame, time_label: Column, cost_label: Column
) -> DataFrame:
    """Number each site's rows in lexicographic order of location: A1, A10, A2."""
    occupied_slots = materialize(
        slot_map.select(*SLOT_KEY, *PLATE_KEY, *MEASURE_COLUMNS)
    )
    timeline = Timeline.of(occupied_slots, ["site_id"], ["location"]).through(
        row_no=RunningSum(F.lit(1))
    )
    return timeline.rows.select(
        "site_id",
        F.col("row_no").cast("int"),
        "location",
        *PLATE_KEY,
        time_label,
        "parked_blocks",
        cost_label.alias("cost_label"),
    )
