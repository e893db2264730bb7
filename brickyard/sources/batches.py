"""Batch files: one JSON array of records per listing page, which also marks the page complete."""

import datetime
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    from_json,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    posexplode_outer,
    regexp_replace,
    struct,
    udf,
    when,
)

from brickyard.operators.keyed import (
    broadcast_if_small,
    get_latest_per_key,
    join_with_adaptive_skew,
)
from brickyard.operators.validation import first_failure_reason
from brickyard.session import DUPLICATE_KEYS_SETTING
from brickyard.sources.files import (
    add_mounted_files,
    mounted_path,
    path_value,
    read_files,
)
from brickyard.sources.tables import CRAWL_KEYS, PAGE_KEYS, read_documents
from brickyard.workspace import checkpoint, exists, qualify_path, stage

FILE_NAMES = {"flats": "batches_load_%d.txt", "complexes": "page_%d.json"}
WRITE_ORDER = ("written_at", "file_id")

# Spark's parser stops after the first JSON value and ignores trailing text. It only reaches this
# sentinel, which is appended to the content, if the content is exactly one value.
_END_MARKER = "end_of_batch_5f0c1b"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
# Each task commits its own output files, which avoids a serial rename per page at job commit.
_TASK_COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Spark reads thousands of rows per batch, but never across row groups. Each row here holds a whole
# file, so small row groups limit memory use.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 << 20)}


class CrawlFolder(NamedTuple):
    """A crawler's output folder of batch files, and the crawl that it belongs to."""

    path: str
    job: str
    site: str
    snapshot_date: datetime.date


def read_batch_table(
    spark: SparkSession, data_dir: str, job: str | None = None
) -> DataFrame:
    """Read the ``batch_files`` table from ``data_dir``, optionally filtered by job."""
    files = read_documents(spark, data_dir, "batch_files")
    return files.where(col("job") == job) if job else files


def read_batch_folder(
    spark: SparkSession, folder: str, job: str, missing_ok: bool = False
) -> DataFrame:
    """Read a job's batch files from a partitioned folder, using the batch table's schema.

    The expected layout is ``<folder>/job=<job>/site=<site>/snapshot_date=<date>``.
    """
    folder = f"{folder}/job={job}"
    files = read_files(
        spark, [] if missing_ok and not exists(spark, folder) else [folder], depth=2
    )
    snapshot_date = path_value("snapshot_date").try_cast("date")
    crawl_columns = {
        "job": lit(job),
        "site": path_value("site"),
        "snapshot_date": snapshot_date,
    }
    return _as_batch_table(files.withColumns(crawl_columns))


def read_crawl_folders(
    spark: SparkSession, folders: Sequence[CrawlFolder], *extra_columns: str
) -> DataFrame:
    """Read the top-level files of unpartitioned folders, using the batch table's schema.

    ``extra_columns`` lists additional ``read_files`` columns to include.
    """
    qualified = [
        folder._replace(path=qualify_path(spark, folder.path))
        for folder in set(folders)
    ]
    schema = "folder string, job string, site string, snapshot_date date"
    crawls = spark.createDataFrame(qualified, schema)
    files = read_files(spark, sorted({folder.path for folder in qualified}))
    files = files.withColumn("folder", regexp_replace("path", r"/[^/]*\z", ""))
    return _as_batch_table(
        files.join(broadcast_if_small(crawls), "folder"), *extra_columns
    )


def _as_batch_table(files: DataFrame, *extra_columns: str) -> DataFrame:
    return files.selectExpr(
        "xxhash64(path) AS file_id",
        "job",
        *CRAWL_KEYS,
        "file_name",
        "modified_at AS written_at",
        "text AS content",
        *extra_columns,
    )


def write_batches(
    objects: DataFrame,
    folder: str,
    job: str,
    pages: DataFrame | None = None,
    replace: bool = True,
) -> None:
    """Write each page's ``text`` objects as a JSON array ordered by ``pos``, one object per line.

    On any file system, a batch is the only file in
    ``<folder>/job=<job>/site=<site>/snapshot_date=<date>/file_name=<name>``. Pages in ``pages``
    with no objects are written as ``[]``. Only the pages being written are overwritten. If none
    of them has a batch yet, pass ``replace=False`` to skip the lookup of existing files.
    """
    spark = objects.sparkSession
    keys = [*CRAWL_KEYS, "file_name"]
    if pages is not None:
        objects = objects.unionByName(
            pages.select(*PAGE_KEYS), allowMissingColumns=True
        )
    objects = objects.withColumn(
        "file_name", format_string(FILE_NAMES[job], "page_num")
    )

    def write_partitions(df: DataFrame, mode: str) -> None:
        writer = (
            _to_json_array_lines(df, keys)
            .drop("is_last")
            .write.mode(mode)
            .partitionBy(*keys)
        )
        writer = writer.options(
            **_TASK_COMMIT_OPTIONS, partitionOverwriteMode="dynamic"
        )
        writer.text(f"{folder}/job={job}")

    if replace and exists(spark, f"{folder}/job={job}"):
        existing_files = broadcast_if_small(
            read_batch_folder(spark, folder, job).select(*keys)
        )
        write_partitions(objects.join(existing_files, keys, "left_semi"), "overwrite")
        objects = objects.join(existing_files, keys, "left_anti")
    # On a mounted disk, Hadoop without its native library spawns several subprocesses per page.
    if mounted_dir := mounted_path(spark, f"{folder}/job={job}"):
        add_mounted_files(_to_json_array_lines(objects, keys), mounted_dir, keys)
    else:
        write_partitions(objects, "append")


def _to_json_array_lines(objects: DataFrame, keys: list[str]) -> DataFrame:
    """Return each file's lines as sorted rows, so a whole page is never held in memory."""
    order = asc_nulls_first("pos")
    file_window = Window.partitionBy(*keys).orderBy(order)
    prefix = when(lag("pos").over(file_window).isNull(), "[").otherwise(",")
    is_last = lead("file_name").over(file_window).isNull()
    line = concat_ws("", prefix, "text", when(is_last, "]"))
    return (
        objects.select(*keys, "pos", line.alias("value"), is_last.alias("is_last"))
        .where("value != '['")
        .sortWithinPartitions(*keys, order)
        .drop("pos")
    )


def parse_batches(files: DataFrame) -> DataFrame:
    """Add ``page_num``, the parsed ``objects``, their count as ``records``, and ``reason``.

    A file is readable if it is one complete JSON array of objects; otherwise ``objects`` and
    ``records`` are null. ``reason`` is the rejection reason, or null for valid files. File size
    does not matter: each object is parsed separately, and only if ``objects`` is used.
    """
    wrapped_json = concat(lit("["), "content", lit(f',[{{"{_END_MARKER}":true}}]]'))
    outline = from_json(
        wrapped_json,
        f"array<array<struct<{_END_MARKER}:boolean>>>",
        _STRICT_JSON_OPTIONS,
    )
    is_readable = f"""size(outline) = 2 AND get(get(outline, 1), 0).{_END_MARKER}
        AND forall(outline[0], item -> item IS NOT NULL)"""
    failures = {"no_page": isnull("page_num"), "unreadable": isnull("records")}
    # The explode generator stops Spark from inlining the parse into every downstream filter.
    with_counts = files.select(
        "*", explode(array(outline)).alias("outline")
    ).selectExpr(
        *files.columns,
        "try_cast(regexp_substr(file_name, '[0-9]+') AS bigint) AS page_num",
        f"IF({is_readable}, bigint(size(outline[0])), NULL) AS records",
    )
    content = when(isnotnull("records"), col("content"))
    objects = _parse_objects(files.sparkSession, content)
    return with_counts.withColumns(
        {"objects": objects, "reason": first_failure_reason(failures)}
    )


def stage_batches(files: DataFrame) -> DataFrame:
    """Eagerly materialize ``parse_batches`` for reuse, so files are read and parsed only once.

    Valid files have ``objects``. Only rejected files are guaranteed to retain ``content``.
    """
    is_valid = isnull("reason")
    content = col("content")
    parsed = (
        parse_batches(files)
        .withColumn(
            "objects", _parse_variant_array(when(is_valid, content), "PERMISSIVE")
        )
        .withColumn("content", when(isnull("objects"), content))
    )
    staged = stage(parsed, options=_SMALL_ROW_GROUP_OPTIONS)
    # Use the slow path only for the few files that failed the first parse, e.g. on a duplicate key.
    needs_fallback = is_valid & content.isNotNull()
    objects = _parse_objects(files.sparkSession, content)
    return staged.where(~needs_fallback).union(
        staged.where(needs_fallback).withColumn("objects", objects)
    )


def parse_object(spark: SparkSession, text: Column) -> Column:
    """Parse JSON text into an ``object`` column, as if it were a single-record batch."""
    return _parse_objects(spark, concat(lit("["), text, lit("]")))[0].alias("object")


def _parse_objects(spark: SparkSession, content: Column) -> Column:
    """Parse a readable file's objects. Raise rather than drop any that Spark cannot represent."""
    if spark.conf.get(DUPLICATE_KEYS_SETTING).lower() == "true":
        return _parse_variant_array(content, "FAILFAST")
    # The caller's session rejects duplicate keys, so re-serialize the few affected files first.
    deduplicate_keys = udf(
        lambda text: text and json.dumps(json.loads(text)), useArrow=True
    )
    objects = _parse_variant_array(content, "PERMISSIVE")
    return coalesce(
        objects,
        _parse_variant_array(
            deduplicate_keys(when(objects.isNull(), content)), "FAILFAST"
        ),
    )


def _parse_variant_array(text: Column, mode: str) -> Column:
    return from_json(text, "array<variant>", _STRICT_JSON_OPTIONS | {"mode": mode})


def get_latest_batches(parsed: DataFrame) -> DataFrame:
    """Return the ``objects`` from each page's latest readable file. Expects a single job."""
    valid_files = parsed.where("reason IS NULL").select(
        *PAGE_KEYS, *WRITE_ORDER, "objects"
    )
    return get_latest_per_key(valid_files, PAGE_KEYS, WRITE_ORDER)


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their content and rejection ``reason``."""
    return parsed.where("reason IS NOT NULL").drop("objects", "records")


def get_completed_pages(parsed: DataFrame) -> DataFrame:
    """Return the pages with a readable file, by ``job``. An empty array counts as complete."""
    return parsed.where("reason IS NULL").select("job", *PAGE_KEYS).distinct()


def explode_batch_objects(batches: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per ``object``, with its position in the file as ``pos``."""
    return batches.select(
        *extra_columns, posexplode_outer("objects").alias("pos", "object")
    ).where("pos IS NOT NULL")


def build_batch_ledger(files: DataFrame) -> DataFrame:
    """Return each file's page, record count and status.

    The status is one of ``no_page``, ``unreadable``, ``superseded`` or ``current``.
    """
    entries = checkpoint(parse_batches(files).drop("content", "objects", "file_name"))
    latest_files = (
        entries.where("reason IS NULL")
        .groupBy("job", *PAGE_KEYS)
        .agg(F.max(struct(*WRITE_ORDER))["file_id"].alias("newest"))
    )
    status = "coalesce(reason, IF(file_id = newest, 'current', 'superseded')) AS status"
    return join_with_adaptive_skew(
        entries, latest_files, ["job", *PAGE_KEYS]
    ).selectExpr("file_id", "job", *PAGE_KEYS, "records", status)


def batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page, record count and status of every batch file in ``data_dir``."""
    return build_batch_ledger(read_batch_table(spark, data_dir))
