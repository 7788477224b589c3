"""Read and write raw camera events as JSON Lines, one object per event."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators.events import WIRE_SCHEMA, wire_fields

_SCHEMA = f"seq long, site_id long, {WIRE_SCHEMA}"


def write_events(events: DataFrame, path: str) -> None:
    """Write the events to a new folder as UTF-8 JSON Lines, including null fields."""
    output_df = events.select("seq", "site_id", *wire_fields())
    output_df.write.json(path, encoding="UTF-8", ignoreNullFields=False)


def read_events(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read events from a folder of JSON Lines files as a batch or streaming DataFrame."""
    reader = spark.readStream if streaming else spark.read
    return (
        reader.schema(_SCHEMA)
        .json(path)
        .withColumnRenamed("timestamp", "timestamp_text")
    )
