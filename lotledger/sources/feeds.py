"""Message feeds backed by a Kafka topic or by a folder of Parquet files that emulates one.

Both return rows with the columns of `tables.MESSAGES_SCHEMA`. Both accept rows with `seq`,
`site_id`, `received_at`, `message_key`, `payload` and `send_order`, which orders messages per key.

A producer that has waited for late events declares the event-time range its messages finalize.
Streams then receive them with a `settled_unix` watermark: once such a message is read, no events
older than that watermark will arrive in its `lane`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.domain import EVENT_TOPIC, TOPIC_PARTITIONS
from lotledger.operators.series import explode_numbered_series
from lotledger.operators.timeline import Timeline, RunningSum
from lotledger.sources.stored import AppendOnlyTable
from lotledger.sources.tables import MESSAGES_SCHEMA

# These columns are sent as Kafka headers so that payloads keep their wire format.
_HEADERS = ("seq", "site_id", "settled_unix")
_MAX_PARTITIONS = 2**16

_PARTITION_KEYS = ["site_id", "partition_no"]
_NEXT_OFFSETS_SCHEMA = "site_id long, partition_no int, next_offset long"
# Messages with this column already have offsets assigned for a folder feed's next version.
RESERVED_OFFSET = "reserved_offset"

# Require acknowledgement from all replicas, and prevent retries from reordering messages.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "1",
}


@dataclass(frozen=True)
class FolderFeed:
    """A feed backed by Parquet files. Each site has its own set of topic partitions."""

    path: str
    max_per_trigger: int | None = None
    topic: str = EVENT_TOPIC
    partitions: int = TOPIC_PARTITIONS
    # The last offsets assigned by `reserve`, held until `write` consumes them.
    _reserved: list[DataFrame] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    may_repeat = False

    def read(self, spark: SparkSession, timed_since: int | None = None) -> DataFrame:
        """Batch-read the messages, skipping any with a watermark at or before `timed_since`."""
        log = self._log(spark)
        if not log.folder.exists():
            raise FileNotFoundError(f"there is no feed at {self.path}")
        messages = log.read()
        watermark = F.col("settled_unix")
        if timed_since is not None:
            messages = messages.where(watermark.isNull() | (watermark > timed_since))
        return messages.drop("settled_unix")

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a stream, with at most `max_per_trigger` files per micro-batch."""
        messages = self._log(spark).read_stream(self.max_per_trigger)
        # A version's watermark applies to all partitions because they are published together.
        return messages.withColumn(
            "lane", F.when(F.isnull("settled_unix"), F.col("partition_no"))
        )

    def write(
        self,
        messages: DataFrame,
        version: int | None = None,
        settled_range: range | None = None,
    ) -> None:
        """Append the messages atomically. Writes are idempotent per version.

        A key maps to the same partition at every site. Offsets continue from the stored offsets
        and are assigned in send order.
        """
        log = self._log(messages.sparkSession)
        start_offsets, last_offsets = _get_log_end_offsets(log), None
        partitioned_df = messages.withColumn(
            "partition_no", self._partition("message_key")
        )
        if RESERVED_OFFSET in messages.columns:
            numbered_df = partitioned_df
            offset = F.col(RESERVED_OFFSET)
            if self._reserved:
                last_offsets = self._reserved.pop().withColumnRenamed(
                    RESERVED_OFFSET, "offset_no"
                )
        else:
            timeline = Timeline.of(partitioned_df, _PARTITION_KEYS, ["send_order"])
            numbered_df = timeline.before(place=RunningSum(F.lit(1))).rows.join(
                start_offsets, _PARTITION_KEYS, "left"
            )
            offset = F.zeroifnull("next_offset") + F.col("place")
        metadata_columns = {
            "topic": F.lit(self.topic),
            "offset_no": offset,
            "settled_unix": F.lit(
                None if settled_range is None else settled_range.stop
            ).cast("long"),
        }
        output_df = numbered_df.withColumns(metadata_columns).select(
            *StructType.fromDDL(log.schema).names
        )

        def summarize_offsets(written_df: DataFrame) -> DataFrame:
            return _compute_next_offsets(
                written_df if last_offsets is None else last_offsets, start_offsets
            )

        log.append(output_df, version, summarize=summarize_offsets)

    def reserve(
        self, series: DataFrame, period: int, tie_breakers: Sequence[str], key: str
    ) -> DataFrame:
        """Explode series into rows, assigning `RESERVED_OFFSET` by time and then `tie_breakers`.

        The next `write` must contain one message per row, keyed by `key`. That write then needs no
        shuffle and does not reread the messages to find each partition's end offset.
        """
        start_offsets = _get_log_end_offsets(self._log(series.sparkSession))
        start_offsets = start_offsets.withColumnRenamed("next_offset", RESERVED_OFFSET)
        partitioned_df = series.withColumn("partition_no", self._partition(key))
        self._reserved.clear()
        return explode_numbered_series(
            partitioned_df,
            period,
            _PARTITION_KEYS,
            tie_breakers,
            start_offsets,
            RESERVED_OFFSET,
            self._reserved.append,
        )

    def stored_tables(self, spark: SparkSession) -> list[AppendOnlyTable]:
        """Return the tables that store the versions written to this feed."""
        return [self._log(spark)]

    def _partition(self, key: str) -> Column:
        return F.pmod(F.xxhash64(_partitioning_key(key)), F.lit(self.partitions)).cast(
            "int"
        )

    def _log(self, spark: SparkSession) -> AppendOnlyTable:
        return AppendOnlyTable(
            spark, self.path, f"{MESSAGES_SCHEMA}, settled_unix long"
        )


@dataclass(frozen=True)
class KafkaFeed:
    """A feed backed by a Kafka topic. Requires `spark-sql-kafka-0-10` on the classpath.

    Messages without headers default to `site_id`, with `seq` derived from offset and partition.
    """

    servers: str
    topic: str
    site_id: int = 0
    start: str = "earliest"
    max_per_trigger: int | None = None

    may_repeat = True

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read all retained messages."""
        options = self.reader_options(spark) | {"startingOffsets": "earliest"}
        records = spark.read.format("kafka").options(**options).load()
        return self.from_records(records).drop("settled_unix")

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The messages as a stream, which a new checkpoint joins at `start`."""
        reader = spark.readStream.format("kafka").options(**self.reader_options(spark))
        return self.from_records(reader.load())

    def write(
        self,
        messages: DataFrame,
        version: int | None = None,
        settled_range: range | None = None,
    ) -> None:
        """Send the messages with at-least-once delivery: Kafka cannot detect a repeated version."""
        records = self.to_records(messages, settled_range)
        records.write.format("kafka").options(**self.writer_options()).save()

    def stored_tables(self, spark: SparkSession) -> list[AppendOnlyTable]:
        return []

    def reader_options(self, spark: SparkSession) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.start,
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            # Without this, a single task reads each Kafka partition regardless of its size.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        if self.max_per_trigger:
            options["maxOffsetsPerTrigger"] = str(self.max_per_trigger)
        return options

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **_PRODUCER_OPTIONS,
        }

    def from_records(self, records: DataFrame) -> DataFrame:
        """Convert records from Spark's Kafka source to messages."""
        fallback_seq = F.col("offset") * _MAX_PARTITIONS + F.col("partition")
        return records.select(
            F.coalesce(_read_long_header("seq"), fallback_seq).alias("seq"),
            F.coalesce(_read_long_header("site_id"), F.lit(self.site_id)).alias(
                "site_id"
            ),
            F.col("timestamp").alias("received_at"),
            "topic",
            F.col("partition").alias("partition_no"),
            F.col("offset").alias("offset_no"),
            F.col("key").cast("string").alias("message_key"),
            F.col("value").cast("string").alias("payload"),
            _read_long_header("settled_unix").alias("settled_unix"),
        )

    def to_records(
        self, messages: DataFrame, settled_range: range | None = None
    ) -> DataFrame:
        """Convert messages to records for Spark's Kafka sink.

        Kafka only preserves order per producer, so a single task sends all messages for a key,
        even a hot key. Only keyless messages are spread across tasks. Messages become visible one
        at a time, so their watermark can only cover the time before `settled_range`.
        """
        watermark = None if settled_range is None else max(settled_range.start, 1)
        headers = (
            F.struct(F.lit(name).alias("key"), _to_bytes(F.col(name)).alias("value"))
            for name in _HEADERS
        )
        return (
            messages.withColumn("settled_unix", F.lit(watermark))
            .repartition(_partitioning_key())
            .sortWithinPartitions("send_order")
            .select(
                _to_bytes(F.col("message_key")).alias("key"),
                _to_bytes(F.col("payload")).alias("value"),
                F.array(*headers).alias("headers"),
            )
        )


Feed = FolderFeed | KafkaFeed


def open_feed(
    address: str,
    max_per_trigger: int | None = None,
    topic: str = EVENT_TOPIC,
    partitions: int = TOPIC_PARTITIONS,
) -> Feed:
    """The feed at `kafka://host:port,host:port/topic?site_id=7&start=latest`, or at a folder.

    `topic` and `partitions` say how to write to a folder. A broker's topic has its own.
    """
    if not address.startswith("kafka://"):
        return FolderFeed(address, max_per_trigger, topic, partitions)
    url = urlsplit(address)
    params = dict(parse_qsl(url.query))
    site_id = int(params.pop("site_id", 0))
    start = params.pop("start", "earliest")
    topic = url.path.strip("/")
    if params or not topic or not url.netloc:
        raise ValueError(
            f"expected kafka://servers/topic[?site_id=N&start=...], got {address}"
        )
    return KafkaFeed(url.netloc, topic, site_id, start, max_per_trigger)


def _partitioning_key(key: str = "message_key") -> Column:
    return F.coalesce(key, F.col("seq").cast("string"))


def _get_log_end_offsets(log: AppendOnlyTable) -> DataFrame:
    """Return the next offset for each non-empty partition."""
    summary = log.summary(_NEXT_OFFSETS_SCHEMA)
    return _compute_next_offsets(log.read()) if summary is None else summary


def _compute_next_offsets(
    messages: DataFrame, previous_offsets: DataFrame | None = None
) -> DataFrame:
    offsets = messages.select(
        *_PARTITION_KEYS, (F.col("offset_no") + 1).alias("next_offset")
    )
    offsets = (
        offsets if previous_offsets is None else offsets.unionByName(previous_offsets)
    )
    return offsets.groupBy(_PARTITION_KEYS).agg(
        F.max("next_offset").alias("next_offset")
    )


def _read_long_header(name: str) -> Column:
    matching_headers = F.filter("headers", lambda header: header["key"] == name)
    return F.get(matching_headers, 0)["value"].cast("string").try_cast("long")


def _to_bytes(value: Column) -> Column:
    return value.cast("string").cast("binary")
