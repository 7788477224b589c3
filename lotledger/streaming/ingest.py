"""Streaming ingestion of JSON Lines files from a directory."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.sources.stored import AppendOnlyTable
from lotledger.streaming.job import StreamingJob

_SCHEMA = """
    seq long, site_id long, timestamp_text string, timestamp_unix long,
    license_plate string, location string, status_code string
"""


class JsonlIngestStream(StreamingJob):
    """Appends the stream from `jsonl.read_events` to a table, ingesting each file exactly once."""

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        self.events = AppendOnlyTable(spark, output, _SCHEMA)
        super().__init__(spark, checkpoint, self.events)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.events.read()
