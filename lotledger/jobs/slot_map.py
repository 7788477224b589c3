"""The stored slot map, updated by incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.domain import MEASURE_COLUMNS, PLATE_KEY, SLOT_KEY
from lotledger.operators.relational import get_latest_per_key
from lotledger.operators.slots import build_slot_map
from lotledger.sources.stored import SnapshotTable

_SCHEMA = """
    site_id long, location string, license_plate string, event_unix long, load_no int, seq long,
    op string, parked_duration_minutes double, parked_blocks int, total_cost long
"""


class StoredSlotMap:
    """Stores the latest change for each slot.

    Exits are retained as tombstones, so that a late update cannot mark a slot as occupied again.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path, _SCHEMA)

    def merge(self, changes: DataFrame, load_no: int) -> DataFrame:
        """Merge a batch of slot changes and return a diff of the slots occupied before or after.

        For changes in the same second, the higher `load_no` takes precedence.
        """
        existing = self.table.read()
        updates = changes.withColumn("load_no", F.lit(load_no)).select(
            *existing.columns
        )
        order_by = ["event_unix", "load_no", "seq"]
        merged = self.table.replace(
            get_latest_per_key(existing.unionByName(updates), SLOT_KEY, order_by)
        )

        previous_slots = build_slot_map(existing, "load_no", "seq").select(
            *SLOT_KEY, F.struct("load_no", "seq").alias("decided_by")
        )
        change_kind = (
            F.when(F.isnull("decided_by"), "inserted")
            .when(F.isnull("status"), "deleted")
            .when(F.col("decided_by") != F.struct("load_no", "seq"), "updated")
            .otherwise("unchanged")
        )
        joined = previous_slots.join(
            build_slot_map(merged, "load_no", "seq"), list(SLOT_KEY), "full"
        )
        return joined.select(
            *SLOT_KEY,
            change_kind.alias("change_kind"),
            *PLATE_KEY,
            "status",
            "last_update_unix",
            *MEASURE_COLUMNS
        )

    def read(self) -> DataFrame:
        """Return the occupied slots."""
        return build_slot_map(self.table.read())
