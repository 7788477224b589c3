"""Shared input loaders for the named queries."""

from pyspark.sql import Column, DataFrame, SparkSession

from lotledger.operators.events import valid_events
from lotledger.operators.layout import slot_dimension
from lotledger.operators.ledger import Ledger
from lotledger.operators.results import get_slot_changes, get_valid_results
from lotledger.operators.slots import SlotHistory
from lotledger.sources.tables import last_arrival, read_table


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid events from the camera archive."""
    return valid_events(read_table(spark, data_dir, "camera_events"))


def events_as_of(spark: SparkSession, data_dir: str) -> Column:
    """Return the latest arrival time in the camera archive."""
    return last_arrival(read_table(spark, data_dir, "camera_events"))


def ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Build the billing ledger from the camera archive using the standard tariff."""
    return Ledger.of(events(spark, data_dir))


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load slot changes from the result archive without deduplicating them."""
    return get_slot_changes(
        get_valid_results(read_table(spark, data_dir, "result_records"))
    )


def results_as_of(spark: SparkSession, data_dir: str) -> Column:
    """Return the latest arrival time in the result archive."""
    return last_arrival(read_table(spark, data_dir, "result_records"))


def load_slot_history(spark: SparkSession, data_dir: str) -> SlotHistory:
    """Build the slot history by replaying the result archive from an empty state."""
    return SlotHistory.of(changes(spark, data_dir))


def load_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the slot dimension, with one row per site and slot."""
    return slot_dimension(read_table(spark, data_dir, "sites"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of retained messages from the event and result topics."""
    event_messages = read_table(spark, data_dir, "event_messages")
    return event_messages.unionByName(read_table(spark, data_dir, "result_messages"))
