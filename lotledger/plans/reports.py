"""Revenue, occupancy and slot utilization reports."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators import revenue, usage
from lotledger.plans import inputs
from lotledger.plans.billing import exit_bills, parked_spells
from lotledger.sources.tables import first_arrival, last_arrival, read_table


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up settled revenue by site, day and floor, with subtotals and a grand total."""
    return revenue.revenue_rollup(
        exit_bills(spark, data_dir), inputs.load_slots(spark, data_dir)
    )


def blocks_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's distribution of bills and revenue by stay length."""
    return revenue.blocks_histogram(exit_bills(spark, data_dir))


def top_paying_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top ten plates by revenue, flagging those in its known plates list."""
    known_plates = read_table(spark, data_dir, "known_plates")
    return revenue.top_paying_plates(exit_bills(spark, data_dir), known_plates)


def plate_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's bills in order, with running and rolling seven-day totals."""
    return revenue.build_plate_statements(exit_bills(spark, data_dir))


def tariff_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice all settled bills under each candidate tariff."""
    tariffs = read_table(spark, data_dir, "tariffs")
    return revenue.tariff_what_if(exit_bills(spark, data_dir), tariffs)


def daily_open_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vehicles still parked at each midnight and their accrued charges."""
    as_of = inputs.events_as_of(spark, data_dir)
    return revenue.daily_open_charges(parked_spells(spark, data_dir), as_of)


def hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average and peak number of parked vehicles per site and hour."""
    as_of = inputs.events_as_of(spark, data_dir)
    return usage.compute_hourly_occupancy(parked_spells(spark, data_dir), as_of)


def slot_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage frequency and occupied time for each slot, including unused slots."""
    archive = read_table(spark, data_dir, "camera_events")
    spells = parked_spells(spark, data_dir)
    slots = inputs.load_slots(spark, data_dir)
    return usage.slot_utilization(
        spells, slots, first_arrival(archive), last_arrival(archive)
    )
