"""Working space in the shared folder that `spark.checkpoint.dir` names.

Everything kept between two Spark jobs goes there, so it outlives any executor.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lotledger.session import temporary_settings
from lotledger.sources.folders import Folder

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="lotledger-")
        Folder(spark, folder).remove_at_exit()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """Return an unused path under a new scratch folder that is deleted on application exit."""
    parent = Folder(spark, get_shared_folder(spark)) / f"lotledger-{uuid.uuid4().hex}"
    parent.create()
    parent.remove_at_exit()
    return (parent / name).path


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to truncate its lineage and avoid recomputing it on reuse."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet, which also gives Spark accurate size statistics.

    A checkpoint inherits its plan's size estimate. After joins that is far too high to allow a
    broadcast, and in a loop it grows without bound. Upstream shuffle files are cleaned up.
    """
    spark = df.sparkSession
    path = new_folder(spark, "rows")
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
