"""Utilities for Python tasks on executors: package distribution and shared-storage file I/O."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

import lotledger
from lotledger.sources.folders import Folder
from lotledger.sources.scratch import new_folder

_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, whether or not it is installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(lotledger.__file__).parent
    zip_buffer = io.BytesIO()
    # If the package is not a directory, it came from an archive that spark-submit already shipped.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = Folder(spark, new_folder(spark, "code"))
        name = f"lotledger-{uuid.uuid4().hex}.zip"
        folder.write_file(name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile((folder / name).uri)
    _contexts_with_package.add(spark.sparkContext)


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its URI. Raise FileExistsError if it already exists."""
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    folder.create()
    return folder.uri.rstrip("/")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def publish_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that task retries are safe."""
    fs, path = FileSystem.from_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)
