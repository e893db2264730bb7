"""Helpers to read a corpus, build document keys and join per-document results back to it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

from brickyard.operators.keyed import join_with_adaptive_skew, screen
from brickyard.session import session_settings
from brickyard.sources.tables import repartition_small_input, table_path
from brickyard.workspace import stage

# In Java regexes, whitespace is the space character and U+0009 to U+000D.
WORD = r"\S+"
DOCUMENT_TYPE = "struct<doc_id:long,text_hash:long>"

LOW_FOOTPRINT_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch has several off-heap copies, and tasks split it further anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "documents")
    return repartition_small_input(spark.read.parquet(path), path, "doc_id")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def count_words(text: Column) -> Column:
    return size(split_words(text)).cast("long")


def slice_array(items: Column, start: Column, count: Column) -> Column:
    """Take ``count`` items from ``start``. In a lambda, ``slice`` would copy the array per call."""
    return transform(array_repeat(start, count), lambda offset, i: items[offset + i])


def document_key() -> Column:
    """Build the ``document`` join key. It is a struct, so it matches even when the id is null."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(text_or_empty())
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash")).alias(
        "document"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), text_or_empty().alias("text"))


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files."""
    with session_settings(df.sparkSession, LOW_FOOTPRINT_WRITE_CONF):
        return stage(df)


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` on ``document``, wrapping each input row in a ``row`` struct.

    ``results`` must have at most one row per document. Rows without results skip the shuffle.
    """
    results = materialize(results)
    rows = docs.select(struct("*").alias("row"), document_key())
    candidates, unmatched = screen(rows, results, ["document"])
    return join_with_adaptive_skew(candidates, results, ["document"]).unionByName(
        unmatched, allowMissingColumns=True
    )


def with_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Add the non-key columns of ``results`` to ``docs``, with nulls for unmatched documents."""
    row = col("row")
    for name in results.drop("document").columns:
        row = row.withField(name, col(name))
    return join_document_results(docs, results).select(row.alias("row")).select("row.*")


def compute_partition_offsets(
    df: DataFrame, partition_col: str, amount: Column
) -> DataFrame:
    """For each id in ``partition_col``, sum ``amount`` over all preceding partitions as ``before``.

    The result has only one row per partition, so it carries a broadcast hint.
    """
    totals = df.groupBy(partition_col).agg(F.sum(amount).alias("total"))
    offset = F.sum("total").over(Window.orderBy(partition_col)) - col("total")
    return broadcast(totals.select(partition_col, offset.alias("before")))
