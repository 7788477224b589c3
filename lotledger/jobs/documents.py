"""Storage for the per-site JSON snapshots served to boards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.sources.stored import SnapshotTable

_SCHEMA = "site_id long, document string, occupied_count long, total_revenue long, priced_unix long"


class DocumentStore:
    """Stores one document per site, in files sorted by site to enable data skipping on lookup."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path, _SCHEMA)

    def publish(
        self, documents: DataFrame, priced_at: Column | int, version: int | None = None
    ) -> DataFrame:
        """Atomically replace all documents and return the stored rows."""
        timestamped_docs = documents.withColumn(
            "priced_unix", F.lit(priced_at).cast("long")
        )
        return self.table.replace(
            timestamped_docs.sortWithinPartitions("site_id"), version
        )

    def fetch(self, site_id: int) -> str | None:
        """Return a site's current document, or None if there is none."""
        row = self.table.read().where(F.col("site_id") == site_id).first()
        return row.document if row else None
