"""Folder operations on any file system accessible to Spark."""

from __future__ import annotations

import json
from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark's readers skip files whose names begin with an underscore.
_METADATA_FILE = "_note.json"


class Folder:
    """A path wrapper exposing the Hadoop FileSystem operations that the library needs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI (with scheme and host), which resolves the same on every node."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def values_of(self, column: str) -> list[str]:
        """List the partition values of the `column=value` folders directly under this one."""
        statuses = self._system.listStatus(self._location) if self.exists() else []
        name_parts = (status.getPath().getName().partition("=") for status in statuses)
        return [value for name, _, value in name_parts if name == column]

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def rename(self, target: Folder) -> None:
        if not self._system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)

    def write_file(self, name: str, content: bytes) -> None:
        with closing(self._system.create((self / name)._location)) as stream:
            stream.write(content)

    def read_file(self, name: str) -> bytes:
        with closing(self._system.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes())

    def write_note(self, metadata: dict) -> None:
        """Write metadata to a JSON sidecar file in this folder."""
        self.write_file(_METADATA_FILE, json.dumps(metadata).encode())

    def read_note(self) -> dict:
        return json.loads(self.read_file(_METADATA_FILE))

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._location.getFileSystem(self._spark._jsc.hadoopConfiguration())
