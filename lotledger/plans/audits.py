"""Audit queries for feeds, bills and board state."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators import (
    event_audits,
    ledger,
    misreads,
    result_audits,
    revenue,
    usage,
)
from lotledger.operators.events import filter_on_time
from lotledger.plans import inputs
from lotledger.sources.tables import read_table


def transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle status transitions and flag those that violate the lifecycle."""
    return event_audits.transition_audit(inputs.events(spark, data_dir))


def ignored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid events that billing ignores, with the reason."""
    return ledger.ignored_events(inputs.events(spark, data_dir))


def absent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known plates that are not inside any car park, with their last-seen times."""
    known_plates = read_table(spark, data_dir, "known_plates")
    return event_audits.absent_vehicles(known_plates, inputs.events(spark, data_dir))


def slot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles recorded as parked in the same slot at the same time."""
    spells = inputs.ledger(spark, data_dir).spells()
    return usage.find_slot_conflicts(spells, inputs.events_as_of(spark, data_dir))


def plate_at_two_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates seen at different car parks within ten minutes."""
    return event_audits.detect_impossible_travel(inputs.events(spark, data_dir))


def unbilled_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost revenue: completed parking spells that no exit bill covers."""
    return inputs.ledger(spark, data_dir).unbilled_spells()


def late_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refunds and extra charges due once late-arriving events are included."""
    events = inputs.events(spark, data_dir)
    live_ledger = ledger.Ledger.of(filter_on_time(events))
    final_ledger = ledger.Ledger.of(events, like=live_ledger)
    return revenue.compute_bill_corrections(
        live_ledger.exit_bills(), final_ledger.exit_bills()
    )


def feed_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's event count, elapsed time, event rate and active vehicle count."""
    state = inputs.ledger(spark, data_dir).vehicle_state()
    return event_audits.feed_statistics(inputs.events(spark, data_dir), state)


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's arrival delays and out-of-order event count."""
    return event_audits.arrival_delay_report(inputs.events(spark, data_dir))


def clock_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the UTC offsets of the local timestamps written by each site's cameras."""
    return event_audits.clock_offset_audit(read_table(spark, data_dir, "camera_events"))


def unknown_plate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unknown plates to known customer plates to find likely misreads."""
    known_plates = read_table(spark, data_dir, "known_plates")
    return misreads.unknown_plate_matches(inputs.events(spark, data_dir), known_plates)


def misread_plate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the variant readings of each vehicle's plate under the most frequent one."""
    return misreads.misread_groups(inputs.events(spark, data_dir))


def bills_after_plate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute exit bills after replacing each misread plate with its most frequent reading."""
    groups = misread_plate_groups(spark, data_dir)
    return misreads.bills_after_repair(inputs.events(spark, data_dir), groups)


def ghost_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale slots, shown as occupied although the vehicle was later reported elsewhere."""
    return result_audits.ghost_slots(inputs.changes(spark, data_dir))


def board_arrival_order_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the slots that a board shows incorrectly when it applies results in arrival order."""
    return result_audits.find_arrival_order_errors(inputs.changes(spark, data_dir))


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the processor's final bill with the board's receipt for every exit."""
    return inputs.load_slot_history(spark, data_dir).reconciliation()


def result_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported charges that do not match the tariff."""
    return result_audits.find_pricing_errors(
        read_table(spark, data_dir, "result_records")
    )


def tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the per-minute price updates of parked vehicles."""
    return result_audits.tick_gaps(inputs.changes(spark, data_dir))
