"""Resume interrupted crawls without reprocessing or duplicating pages."""

from operator import call

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from brickyard.plans.jobs import (
    COMPLEXES,
    FLATS,
    Archive,
    JobConfig,
    prefilter_detail_fetches,
    parse_listing_pages,
    read_archive,
)
from brickyard.plans.publish import extract_records
from brickyard.session import run_concurrently
from brickyard.sources.batches import (
    explode_batch_objects,
    get_latest_batches,
    get_completed_pages,
    parse_object,
    read_batch_folder,
    read_batch_table,
    stage_batches,
    get_rejected_files,
    write_batches,
)
from brickyard.sources.stored import quarantine, save_table
from brickyard.sources.tables import PAGE_KEYS, POSITION_KEYS
from brickyard.workspace import checkpoint, new_temp_path, stage


def union_checkpoint_batches(
    job: JobConfig, files: DataFrame, checkpoint_dir: str
) -> DataFrame:
    """Union ``files`` with any batches that earlier restarts wrote to ``<checkpoint_dir>/batches``."""
    checkpoint_files = read_batch_folder(
        files.sparkSession, f"{checkpoint_dir}/batches", job.name, missing_ok=True
    )
    return files.unionByName(checkpoint_files)


def backfill_batches(
    job: JobConfig,
    pages: DataFrame,
    details: DataFrame,
    files: DataFrame,
    checkpoint_dir: str,
) -> DataFrame:
    """Write a batch for each listing page in ``pages`` that has none in ``files``.

    Return every ``object``, with ``origin`` set to 'kept' for existing batches and 'new' for those
    just written. Invalid files and links that produce no record are quarantined.
    """
    spark = files.sparkSession
    parsed = stage_batches(files)
    unfinished = checkpoint(
        pages.join(get_completed_pages(parsed), list(PAGE_KEYS), "left_anti")
    )
    records = extract_records(
        job, unfinished, prefilter_detail_fetches(unfinished, details), checkpoint_dir
    )
    position = row_number().over(Window.partitionBy(*PAGE_KEYS).orderBy("pos")) - 1
    serialized = stage(
        records.select(*POSITION_KEYS, job.as_json().alias("text")).withColumn(
            "pos", position
        )
    )
    pending = unfinished.where("reason IS NULL")
    write_tasks = (
        lambda: write_batches(
            serialized, f"{checkpoint_dir}/batches", job.name, pending, replace=False
        ),
        lambda: quarantine(get_rejected_files(parsed), checkpoint_dir, "batch_files"),
    )
    run_concurrently(spark, call, write_tasks)

    new_objects = serialized.select(*POSITION_KEYS, parse_object(spark, col("text")))
    existing_objects = explode_batch_objects(get_latest_batches(parsed), *PAGE_KEYS)
    return existing_objects.withColumn("origin", lit("kept")).union(
        new_objects.withColumn("origin", lit("new"))
    )


def resume_run(
    job: JobConfig,
    archive: Archive,
    files: DataFrame,
    output: str | None,
    suffix: str,
    prefix: str = "",
) -> DataFrame:
    """Backfill missing batches for the archived listing pages, then publish all batches.

    Completed batches are those in ``files`` and those that earlier restarts wrote to
    ``<output>/batches``. Their rows have ``origin`` 'kept'; rows from this run have 'new'.
    """
    checkpoint_dir = output or new_temp_path(files.sparkSession, job.name)
    existing_files = union_checkpoint_batches(job, files, checkpoint_dir).join(
        archive.sites, "site", "left_semi"
    )
    pages = parse_listing_pages(job, archive.listings, archive.sites)
    objects = backfill_batches(
        job, pages, archive.details, existing_files, checkpoint_dir
    )
    return save_table(job.publish_objects(objects), prefix or job.name, suffix, output)


def _resume(
    job: JobConfig, spark: SparkSession, data_dir: str, output: str | None, suffix: str
):
    archive = read_archive(spark, data_dir, job)
    files = read_batch_table(spark, data_dir, job.name)
    return resume_run(job, archive, files, output, suffix)


def flats_resume_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    suffix: str = "resumed",
) -> DataFrame:
    """Resume and publish all interrupted flats crawls, and return each flat's address and price."""
    return _resume(FLATS, spark, data_dir, output, suffix).select(
        *POSITION_KEYS, "origin", "main_Adres", "main_Cena_vsego", "main_Cena_metr"
    )


def complexes_resume_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    suffix: str = "resumed",
) -> DataFrame:
    """Resume and publish all interrupted complexes crawls, and return each complex's main fields."""
    return _resume(COMPLEXES, spark, data_dir, output, suffix).select(
        *POSITION_KEYS,
        "origin",
        "Naimenovanie_kompleksa",
        "Ssylka",
        "Zastrojsik_Nazvanie",
        "Status_prodaj",
        "Narodnyj_rejting_Agregirovanyj_rejting",
    )
