"""Versioned Parquet tables whose writes are safe to retry after a failure.

Every write goes to a hidden staging folder, which is then renamed to `version=N`, so readers
never see a partial write. A streaming job uses its micro-batch ID as the version, which makes
replayed batches idempotent. As with Spark's own checkpoints, the file system must support atomic
renames, and a table must have only one writer at a time.

A writer deletes only the versions that it committed itself. It can archive those of earlier runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.sources.folders import Folder
from lotledger.sources.scratch import materialize

# Number of recent table states that stay readable, for the sake of in-flight readers.
_RETAINED_STATES = 5
# A keyed table is compacted into a full snapshot once it spans this many versions.
_MAX_PARTS = 32
# Parquet readers skip names that begin with an underscore.
_SUPERSEDED = "_superseded"


class VersionedTable:
    """Base class for numbered versions under one path. Subclasses define how they are combined."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self._own_versions: set[int] = set()

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed version numbers in ascending order."""
        committed = sorted(map(int, self.folder.values_of("version")))
        return [version for version in committed if before is None or version < before]

    def version_folder(self, version: int) -> Folder:
        return self.folder / f"version={version}"

    def set_aside(self) -> list[str]:
        """Return the paths archived by `hide_superseded`, which are safe to delete."""
        archive = self.folder / _SUPERSEDED
        versions = sorted(map(int, archive.values_of("version")))
        return [(archive / f"version={version}").path for version in versions]

    def _hide(self, part: Folder) -> None:
        target = (
            self.folder / _SUPERSEDED / part.path.removeprefix(f"{self.folder.path}/")
        )
        Folder(self.spark, target.path.rpartition("/")[0]).create()
        part.rename(target)

    def _next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    @contextmanager
    def _staged(self, version: int) -> Iterator[Folder]:
        """Yield a staging folder, then commit it as `version` unless that version exists."""
        staging = self.folder / f"_staging-{uuid.uuid4().hex}"
        target = self.version_folder(version)
        try:
            yield staging
            if not target.exists():
                staging.rename(target)
                self._own_versions.add(version)
        finally:
            staging.remove()

    def _tidy(self, get_required_versions: Callable[[int], Iterable[int]]) -> None:
        """Delete this writer's versions that no retained table state depends on.

        `get_required_versions(before)` gives the versions needed to read the table as it was
        before that version.
        """
        retained = self.versions()[-_RETAINED_STATES:]
        for version in self._own_versions.difference(
            retained, get_required_versions(retained[0] + 1)
        ):
            self.version_folder(version).remove()
            self._own_versions.remove(version)

    def _read(self, folders: Iterable[Folder]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(folder.path for folder in folders)
        )


class AppendOnlyTable(VersionedTable):
    """An append-only table, read as the union of all versions."""

    def append(
        self,
        rows: DataFrame,
        version: int | None = None,
        summarize: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append the rows, with an optional summary of the written data in the same commit."""
        with self._staged(
            self._next_version() if version is None else version
        ) as staging:
            rows.write.parquet(staging.path)
            if summarize:
                summarize(self._read([staging / "*.parquet"])).write.parquet(
                    _summary(staging).path
                )

    def summary(self, schema: str) -> DataFrame | None:
        """Return the summary of the latest version, or None if it has none."""
        folders = [
            _summary(self.version_folder(version)) for version in self.versions()[-1:]
        ]
        if folders and folders[0].exists():
            return self.spark.read.schema(schema).parquet(folders[0].path)
        return None

    def read(self) -> DataFrame:
        paths = [self.folder.path] if self.folder.exists() else []
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read_stream(self, max_files: int | None = None) -> DataFrame:
        """Read the table as a stream, oldest files first.

        `max_files` can split a version across micro-batches, so when it is set, a `delivery`
        column holds each row's source folder.
        """
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if not max_files:
            return reader.parquet(self.folder.path)
        stream = reader.option("maxFilesPerTrigger", max_files).parquet(
            self.folder.path
        )
        folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
        return stream.withColumn(
            "delivery", F.url_decode(F.regexp_replace(folder, r"\+", "%2B"))
        )


class SnapshotTable(VersionedTable):
    """A table where each write is a full snapshot and reads use the latest version."""

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        get_metadata: Callable[[], dict] | None = None,
    ) -> DataFrame:
        """Write a snapshot and read it back. `get_metadata` runs after the rows are written."""
        version = self._next_version() if version is None else version
        with self._staged(version) as staging:
            rows.write.parquet(staging.path)
            if get_metadata:
                staging.write_note(get_metadata())
        self._tidy(self._newest)
        return self._read([self.version_folder(version)])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the last one before the given version."""
        return self._read(map(self.version_folder, self._newest(before)))

    def note(self, before: int | None = None) -> dict:
        """Return the metadata of the snapshot that `read` returns; empty if no snapshot exists."""
        latest = self._newest(before)
        return self.version_folder(latest[0]).read_note() if latest else {}

    def hide_superseded(self) -> None:
        """Archive all but the latest version, so a plain Parquet reader sees the current table."""
        for version in self.versions()[:-1]:
            self._hide(self.version_folder(version))

    def _newest(self, before: int | None) -> list[int]:
        return self.versions(before)[-1:]


class KeyedTable(VersionedTable):
    """A merge-on-read table that supports upserts and deletes by key. Keys must not be null.

    Each version stores only a delta, with periodic compaction into a full snapshot.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, f"{schema}, written_by long, is_gone boolean")
        self.keys = list(keys)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given version."""
        folders = list(map(self.version_folder, self._parts(before)))
        rows = self._read(folders[:1])
        if folders[1:]:
            changes = self._read(folders[1:])
            latest = changes.groupBy(self.keys).agg(
                F.max("written_by").alias("written_by")
            )
            upserts = changes.join(latest, latest.columns, "semi").where("NOT is_gone")
            rows = (
                rows.join(latest, self.keys, "anti")
                .unionByName(upserts)
                .select(rows.columns)
            )
        return rows.drop("written_by", "is_gone")

    def update(
        self, rows: DataFrame, version: int, replaced: DataFrame | None = None
    ) -> None:
        """Overwrite all rows for the keys in `rows`, and delete keys found only in `replaced`."""
        parts = self._parts(version)
        output = rows.withColumn("is_gone", F.lit(False))
        if parts and replaced is not None:
            tombstones = replaced.select(*self.keys, F.lit(True).alias("is_gone"))
            output = output.unionByName(tombstones, allowMissingColumns=True)
        if len(parts) >= _MAX_PARTS:
            output = materialize(output)
            unchanged = self.read(before=version).join(output, self.keys, "anti")
            output = unchanged.unionByName(output.where("NOT is_gone").drop("is_gone"))
            parts = []
        with self._staged(version) as staging:
            output.withColumn("written_by", F.lit(version).cast("long")).write.parquet(
                staging.path
            )
            staging.write_note({"parts": [*parts, version]})
        self._tidy(self._parts)

    def _parts(self, before: int | None) -> list[int]:
        """Return the versions of the latest full snapshot and the deltas that follow it."""
        latest = self.versions(before)[-1:]
        return self.version_folder(latest[0]).read_note()["parts"] if latest else []


class DatePartitionedTable(VersionedTable):
    """A large table partitioned by a date column, where writes overwrite individual partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day_column: str
    ) -> None:
        super().__init__(spark, path, schema)
        self.day_column = day_column

    def days_of(self, rows: DataFrame) -> list[date]:
        """Return the distinct dates in `rows`. One value per day is small enough to collect."""
        return [day for (day,) in rows.select(self.day_column).distinct().collect()]

    def read(
        self, days: Iterable[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all partitions or only `days`, optionally as they were before a given version."""
        latest = self._newest_by_day(before)
        selected = latest.keys() if days is None else latest.keys() & days
        folders = [
            self._day_folder(self.version_folder(latest[day]), day) for day in selected
        ]
        if not folders:
            return self._read([])
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(folder.path for folder in folders)).drop("version")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`."""
        self.replace_days(rows, self._newest_by_day())

    def replace_days(
        self, rows: DataFrame, days: Iterable[date], version: int | None = None
    ) -> None:
        """Overwrite the partitions present in `rows`, and truncate any others listed in `days`."""
        with self._staged(
            self._next_version() if version is None else version
        ) as staging:
            # Rebalancing splits a large partition across tasks and writes a small one as one file.
            rebalanced = rows.hint("rebalance", self.day_column)
            rebalanced.write.partitionBy(self.day_column).parquet(staging.path)
            for day in days:
                self._day_folder(staging, day).create()
        self._tidy(lambda before: self._newest_by_day(before).values())

    def add(self, rows: DataFrame, keys: Sequence[str], version: int) -> None:
        """Sum the non-key columns into the stored totals. `keys` must include the date column."""
        rows = materialize(rows)
        days = self.days_of(rows)
        if days:
            sums = (
                F.sum(name).alias(name) for name in rows.columns if name not in keys
            )
            combined = self.read(days, before=version).unionByName(rows)
            self.replace_days(combined.groupBy(*keys).agg(*sums), days, version)

    def hide_superseded(self) -> None:
        """Archive superseded partitions, so a plain Parquet reader sees the current table."""
        latest = self._newest_by_day()
        for version in self.versions():
            folder = self.version_folder(version)
            for day in map(date.fromisoformat, folder.values_of(self.day_column)):
                if latest[day] != version:
                    self._hide(self._day_folder(folder, day))

    def days(self) -> list[date]:
        """Return the dates of all written partitions in ascending order."""
        return sorted(self._newest_by_day())

    def _newest_by_day(self, before: int | None = None) -> dict[date, int]:
        """Map each partition date to the latest version that contains it."""
        return {
            date.fromisoformat(day): version
            for version in self.versions(before)
            for day in self.version_folder(version).values_of(self.day_column)
        }

    def _day_folder(self, parent: Folder, day: date) -> Folder:
        return parent / f"{self.day_column}={day}"


def _summary(version: Folder) -> Folder:
    return version / "_summary" / "rows"
