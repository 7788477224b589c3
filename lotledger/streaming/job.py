"""Base class and helpers for starting, resuming and awaiting streaming queries."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotledger.sources.folders import Folder
from lotledger.sources.stored import KeyedTable, SnapshotTable, VersionedTable
from lotledger.streaming.progress import DeliveryPolicy

_POLL_SECONDS = 0.02


class StreamingJob(ABC):
    """A streaming query that writes each micro-batch to tables versioned by batch ID."""

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, checkpoint: str, *outputs: VersionedTable
    ) -> None:
        self.spark = spark
        self.checkpoint = checkpoint
        self.outputs = outputs
        self.pace = DeliveryPolicy()

    def start(
        self,
        source: DataFrame,
        interval_seconds: float | None = None,
        pace: DeliveryPolicy = DeliveryPolicy(),
    ) -> StreamingQuery:
        """Start or resume the query. Without an interval, it processes available data and stops.

        With an interval it keeps running, using the system clock unless `pace` provides a clock.
        """
        if interval_seconds is None:
            self.pace = pace
            return self.writer(source).trigger(availableNow=True).start()
        self.pace = replace(pace, clock=pace.clock or time.time)
        return (
            self.writer(source)
            .trigger(processingTime=f"{interval_seconds} seconds")
            .start()
        )

    def run(
        self,
        source: DataFrame,
        interval_seconds: float | None = None,
        pace: DeliveryPolicy = DeliveryPolicy(),
    ) -> None:
        """Start or resume the query and block until it terminates."""
        run_queries(lambda: self.start(source, interval_seconds, pace))

    def finish(
        self, source: DataFrame, pace: DeliveryPolicy = DeliveryPolicy()
    ) -> None:
        """Drain the remaining data from a feed that has ended."""
        self.run(source, pace=pace)

    def writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the stream writer, leaving the trigger for the caller to set."""
        checkpoint_dir = Folder(self.spark, f"{self.checkpoint}/query")
        nonempty_paths = [
            table.folder.path for table in self.outputs if table.versions()
        ]
        if nonempty_paths and not checkpoint_dir.exists():
            raise ValueError(
                f"a new checkpoint needs an empty output, but {nonempty_paths[0]} holds data"
            )
        return (
            self.plan(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir.path)
            .foreachBatch(self.process)
        )

    def plan(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `process`."""
        return source

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure, Spark calls this again with the same batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def state_table(self, name: str, schema: str) -> SnapshotTable:
        """Return a snapshot table for job state, stored under the checkpoint directory."""
        return SnapshotTable(self.spark, f"{self.checkpoint}/{name}", schema)

    def keyed_state(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Return a keyed table for large job state, where each batch updates only some keys."""
        return KeyedTable(self.spark, f"{self.checkpoint}/{name}", schema, keys)

    def together(self, *writes: Callable[[], object]) -> None:
        """Run a batch's independent writes concurrently to reduce latency."""
        run_concurrently(self.spark, *writes)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> None:
    """Run each task in its own thread and wait for all of them to finish."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    for future in futures:
        future.result()


def run_queries(
    *query_factories: Callable[[], StreamingQuery],
    until: Callable[[], bool] = lambda: False,
) -> None:
    """Start the queries and block. Stop them all when one ends or fails, or `until()` is true."""
    with ExitStack() as stack:
        queries = []
        for start_query in query_factories:
            queries.append(start_query())
            stack.callback(queries[-1].stop)
        while not until() and not any(
            query.awaitTermination(_POLL_SECONDS) for query in queries
        ):
            continue


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with one row per trigger, so batches run even when no messages arrive."""
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return reader.load().selectExpr("value AS beat")
