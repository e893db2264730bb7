"""Shared storage for intermediate results, so that jobs tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Minimum size counted per file or folder, so a listing of many small entries also stops early.
_MIN_ENTRY_BYTES = 64 << 10


def shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="brickyard-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage. Jobs use this when no output path is given."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint. Best for narrow rows that are read in full."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def stage(
    df: DataFrame, *partition_columns: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table that is deleted when the application exits.

    This costs more than ``checkpoint``, but enables column pruning and gives the planner accurate
    size statistics.
    """
    spark = df.sparkSession
    folder = new_temp_path(spark, "stage")
    df.write.options(**(options or {})).partitionBy(*partition_columns).parquet(folder)
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def is_smaller_than(spark: SparkSession, location: str, limit_bytes: int) -> bool:
    """Check whether a file or folder is under ``limit_bytes``. Listing stops at the limit."""
    filesystem, path = resolve_hadoop_path(spark, location)
    pending_paths = [path]
    while pending_paths:
        entries = filesystem.listStatusIterator(pending_paths.pop())
        while entries.hasNext():
            entry = entries.next()
            if entry.isDirectory():
                pending_paths.append(entry.getPath())
            limit_bytes -= max(entry.getLen(), _MIN_ENTRY_BYTES)
            if limit_bytes <= 0:
                return False
    return True


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's readers report it."""
    return resolve_hadoop_path(spark, location)[1].toString()


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Resolve a location to its Hadoop file system and qualified path, as Spark's readers do."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)
