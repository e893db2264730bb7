"""CSV and TSV exports that round-trip every value losslessly.

Null is written as an empty field and '' as a quoted empty field, so no null sentinel is reserved.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brickyard.sources.stored import fill_null_partition_values

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(
    df: DataFrame, path: str, partition_columns: Sequence[str], separator: str
) -> None:
    """Overwrite the partitions present in ``df``. Large partitions are split across tasks."""
    (
        df.hint("rebalance", *partition_columns)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS, sep=separator, partitionOverwriteMode="dynamic")
        .partitionBy(*partition_columns)
        .csv(path)
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_columns: Sequence[str],
    separator: str,
    partition_filter: DataFrame | None = None,
) -> DataFrame:
    """Read an export using the schema it was written with.

    If ``partition_filter`` is given, only matching partitions are returned, and the other
    partitions may have different columns.
    """
    # Spark fills unquoted empty fields with nullValue, then reads every field equal to it as null.
    # A sentinel that never occurs in the data keeps quoted empty strings distinct from nulls.
    options = {
        **_CSV_OPTIONS,
        "sep": separator,
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
    }
    mode = "FAILFAST" if partition_filter is None else "PERMISSIVE"
    df = spark.read.schema(schema).options(**options, mode=mode).csv(path)
    df = fill_null_partition_values(df, partition_columns)
    if partition_filter is not None:
        df = df.join(partition_filter, list(partition_columns), "left_semi")
    return df.select(schema.names)
