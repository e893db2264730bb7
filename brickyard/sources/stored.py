"""Parquet outputs: catalog tables, quarantined rows and tables that are updated by partition."""

import hashlib
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from brickyard.workspace import exists, qualify_path, resolve_hadoop_path, new_temp_path

SUFFIX_PATTERN = "[A-Za-z0-9_]+"

_MAX_FOLDER_NAME_LENGTH = 200
# Marker file for merge output that is fully staged but may not be committed to its table yet.
_SAVED = "_SAVED"


def save_table(
    df: DataFrame, prefix: str, suffix: str, folder: str | None = None
) -> DataFrame:
    """Overwrite the catalog table ``<prefix>_<suffix>``, including its schema, and read it back."""
    name = table_name(prefix, suffix)
    replace_table(df, name, folder)
    return df.sparkSession.table(name)


def table_name(prefix: str, suffix: str) -> str:
    if not re.fullmatch(SUFFIX_PATTERN, suffix):
        raise ValueError(
            f"A table suffix is made of letters, digits and underscores: {suffix!r}"
        )
    return f"{prefix}_{suffix}"


def replace_table(
    df: DataFrame,
    name: str,
    folder: str | None = None,
    partition_columns: Sequence[str] = (),
) -> str:
    """Overwrite a Parquet catalog table and return its location."""
    location = table_location(df.sparkSession, name, folder)
    writer = (
        df.write.format("parquet").mode("overwrite").partitionBy(*partition_columns)
    )
    writer.option("path", location).saveAsTable(name)
    return location


def table_location(spark: SparkSession, name: str, folder: str | None) -> str:
    """Return a table's location under ``folder``, or in the warehouse by default.

    ``name`` may be qualified with a database.
    """
    if folder:
        # The catalog would resolve a relative path against the warehouse directory.
        return qualify_path(spark, f"{folder}/{safe_folder_name(name)}")
    # An explicit location lets the table overwrite files that the session's catalog does not track.
    database, _, table = name.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{database_uri}/{safe_folder_name(table.lower())}"


def safe_folder_name(name: str) -> str:
    """Hash overlong names, so a long suffix cannot exceed file system limits and fail a run."""
    return (
        name
        if len(name) <= _MAX_FOLDER_NAME_LENGTH
        else hashlib.sha256(name.encode()).hexdigest()
    )


def quarantine(rejected: DataFrame, output: str | None, kind: str) -> DataFrame:
    """Write one run's rejected rows under ``<output>/quarantine/<kind>`` and read them back."""
    output = output or new_temp_path(rejected.sparkSession, "rejected")
    folder = f"{output}/quarantine/{kind}/run={uuid.uuid4()}"
    rejected.write.parquet(folder)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(folder)


def fill_null_partition_values(
    df: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Restore empty strings, which Spark reads back as null, in non-nullable partition columns."""
    return df.fillna("", list(partition_columns)) if partition_columns else df


def collect_partition_values(df: DataFrame, partition_column: str) -> list:
    """Collect a partition column's distinct values. The result is small: one per partition."""
    return [row[0] for row in df.select(partition_column).distinct().collect()]


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table updated by overwriting whole partitions, which makes writes idempotent."""

    spark: SparkSession
    path: str
    schema: str | StructType
    partitions: Sequence[str]

    def read(self, partition_values: Sequence | None = None) -> DataFrame:
        """Read the table, optionally filtered by values of its first partition column."""
        empty_df = self.spark.createDataFrame([], self.schema).limit(0)
        if not exists(self.spark, self.path):
            return empty_df
        df = (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(empty_df.columns)
        )
        df = fill_null_partition_values(df, self.partitions)
        return (
            df
            if partition_values is None
            else df.where(col(self.partitions[0]).isin(list(partition_values)))
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partitions).parquet(self.path)

    def clear(self, *values) -> None:
        """Truncate one partition, which the dynamic overwrite in ``replace`` cannot do."""
        catalog_utils = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        path_segments = map(
            catalog_utils.getPartitionPathString, self.partitions, map(str, values)
        )
        empty_df = (
            self.spark.createDataFrame([], self.schema).limit(0).drop(*self.partitions)
        )
        empty_df.write.mode("overwrite").parquet("/".join([self.path, *path_segments]))

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing_rows)``.

        Partition overwrite is not atomic, so the merged rows are first staged next to the table.
        If the application fails mid-overwrite, the next merge recovers from the staged copy.
        ``merge_fn`` must therefore be idempotent, leaving already merged rows unchanged.
        """
        if not exists(self.spark, self.path):
            self.replace(merge_fn(self.read()).hint("rebalance", *self.partitions))
            return

        filesystem, marker_glob = resolve_hadoop_path(
            self.spark, f"{self.path}.pending/*/{_SAVED}"
        )
        for marker in [
            status.getPath() for status in filesystem.globStatus(marker_glob) or []
        ]:
            self._swap_in(marker.getParent().toString())
            filesystem.rename(marker, marker.suffix("_AND_SWAPPED"))

        existing_rows = self.read(collect_partition_values(changes, self.partitions[0]))
        staging_path = f"{self.path}.pending/{uuid.uuid4().hex}"
        merge_fn(existing_rows).hint("rebalance", *self.partitions).write.parquet(
            staging_path
        )
        _, marker = resolve_hadoop_path(self.spark, f"{staging_path}/{_SAVED}")
        filesystem.createNewFile(marker)
        self._swap_in(staging_path)
        filesystem.delete(marker, False)
        filesystem.delete(marker.getParent(), True)

    def _swap_in(self, staging_path: str) -> None:
        self.replace(self.spark.read.schema(self.schema).parquet(staging_path))
