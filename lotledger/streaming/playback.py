"""Replay an archived feed through a streaming job to simulate live input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.sources.folders import Folder
from lotledger.sources.scratch import new_folder
from lotledger.sources.stored import AppendOnlyTable
from lotledger.streaming.job import StreamingJob
from lotledger.streaming.system import EventsToBoardPipeline


class ArchiveReplay:
    """A temporary copy of an archive, split in one pass into `legs` equal-duration segments.

    Segments are delivered in order. `lag_seconds` delays a row's delivery without changing its
    arrival timestamp. The copy is deleted when the context manager exits.
    """

    def __init__(
        self, archive: DataFrame, legs: int, lag_seconds: Column | int = 0
    ) -> None:
        spark = archive.sparkSession
        delivery_unix = F.unix_seconds("received_at") + lag_seconds
        min_unix, max_unix = archive.agg(
            F.zeroifnull(F.min(delivery_unix)), F.zeroifnull(F.max(delivery_unix))
        ).first()
        self._folder = Folder(spark, new_folder(spark, "playback"))
        self._feed = AppendOnlyTable(
            spark, (self._folder / "feed").path, archive.schema.toDDL()
        )
        self._legs, self._delivered = legs, 0
        segment_index = F.floor(
            (delivery_unix - min_unix) * legs / (max_unix + 1 - min_unix)
        )
        # Repartition, as a time-ordered archive would yield few files per segment and so few
        # tasks to decode them.
        repartitioned_df = archive.repartition(
            spark.sparkContext.defaultParallelism, "seq"
        )
        repartitioned_df.withColumn("leg", segment_index).write.partitionBy(
            "leg"
        ).parquet((self._folder / "legs").path)
        self._feed.folder.create()

    def __enter__(self) -> ArchiveReplay:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of the segments delivered so far and any delivered later."""
        return self._feed.read_stream(max_files)

    def deliver(self) -> None:
        """Add the next segment to the stream."""
        segment_dir = self._folder / "legs" / f"leg={self._delivered}"
        if segment_dir.exists():
            segment_dir.rename(self._feed.version_folder(self._delivered))
        self._delivered += 1

    def play(
        self, job: StreamingJob | EventsToBoardPipeline, max_files: int | None = None
    ) -> None:
        """Deliver the remaining segments, restarting the job from its checkpoint for each one."""
        while self._delivered < self._legs:
            self.deliver()
            if max_files or self._delivered < self._legs:
                job.run(self.stream(max_files))
        job.finish(self.stream(max_files))


def replay_archive(
    job: StreamingJob | EventsToBoardPipeline, archive: DataFrame, legs: int = 2
) -> DataFrame:
    """Replay the full archive through the job in arrival order and return the job's result."""
    with ArchiveReplay(archive, legs) as replay:
        replay.play(job)
    return job.result()
