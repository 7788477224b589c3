"""Dashboard queries over the result archive."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.jobs.documents import DocumentStore
from lotledger.jobs.slot_map import StoredSlotMap
from lotledger.operators import boards, results, slots
from lotledger.plans import inputs
from lotledger.sources.scratch import new_folder
from lotledger.sources.tables import read_table


def slot_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slot dimension, with one row per site and slot."""
    return inputs.load_slots(spark, data_dir)


def slot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, validated and deduplicated results that change a slot's state."""
    return inputs.changes(spark, data_dir).select(*results.CHANGE_COLUMNS).distinct()


def slot_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupant, start time and last reported charge for each occupied slot."""
    return inputs.load_slot_history(spark, data_dir).slot_map()


def slot_tenancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slot occupancy periods, each with a single billing start time."""
    return inputs.load_slot_history(spark, data_dir).tenancies()


def live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each occupant's charge from the slot's start time to the end of the archive."""
    as_of = inputs.results_as_of(spark, data_dir)
    return boards.live_snapshot(slot_occupancy(spark, data_dir), as_of)


def exit_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard receipt for each exit, attributed to the slot's occupant."""
    return inputs.load_slot_history(spark, data_dir).receipts()


def vehicle_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active vehicles, treating each exit as a delete of the plate in the exit record."""
    return slots.build_vehicle_registry(inputs.changes(spark, data_dir))


def vehicle_registry_by_occupant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active vehicles, treating each exit as a delete of the slot's occupant."""
    return inputs.load_slot_history(spark, data_dir).registry()


def lot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capacity, occupancy, availability, open charges and message count per site."""
    return boards.lot_statistics(
        read_table(spark, data_dir, "sites"),
        slot_occupancy(spark, data_dir),
        _count_messages(spark, data_dir),
        inputs.results_as_of(spark, data_dir),
    )


def lot_statistics_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's running dashboard totals after every slot change."""
    return inputs.load_slot_history(spark, data_dir).site_totals()


def slot_map_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the result topic into a slot map built from the archive and return the diff."""
    slot_map = StoredSlotMap(spark, new_folder(spark, "slot-map"))
    slot_map.merge(inputs.changes(spark, data_dir), load_no=0)
    topic_results = results.decode_results(
        read_table(spark, data_dir, "result_messages")
    )
    return slot_map.merge(
        results.get_slot_changes(results.get_valid_results(topic_results)), load_no=1
    )


def slot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every slot by floor, with its occupant, live charge and display labels."""
    return boards.labelled_grid(
        inputs.load_slots(spark, data_dir), live_snapshot(spark, data_dir)
    )


def free_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unoccupied slots."""
    occupied_slots = slots.build_reported_slot_map(inputs.changes(spark, data_dir))
    return boards.free_slots(inputs.load_slots(spark, data_dir), occupied_slots)


def vehicle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the desk dashboard table: occupied slots in order, with formatted reported charges."""
    return boards.vehicle_table(
        slots.build_reported_slot_map(inputs.changes(spark, data_dir))
    )


def parked_vehicle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the web dashboard table: parked vehicles, with live charges in Vietnamese format."""
    return boards.parked_vehicle_table(live_snapshot(spark, data_dir))


def board_snapshot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one JSON snapshot per site, with its slot map and statistics."""
    documents = boards.snapshot_documents(
        read_table(spark, data_dir, "sites"),
        live_snapshot(spark, data_dir),
        _count_messages(spark, data_dir),
    )
    store = DocumentStore(spark, new_folder(spark, "documents"))
    return store.publish(documents, inputs.results_as_of(spark, data_dir)).drop(
        "priced_unix"
    )


def _count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_results = results.get_valid_results(
        read_table(spark, data_dir, "result_records")
    )
    return boards.message_counts(valid_results.select("seq", "site_id").distinct())
