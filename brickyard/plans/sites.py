"""End-to-end site runs: plan pages, resume from checkpoints, write batches and replace tables."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lower

from brickyard.operators.keyed import broadcast_if_small, get_latest_per_key, screen
from brickyard.operators.reshape import union_batches
from brickyard.plans.frontier import JOB_CRAWL, crawl_ends
from brickyard.plans.jobs import JOBS, Archive, JobConfig, read_archive
from brickyard.plans.requests import (
    get_accepted_runs,
    validate_requests,
    in_crawl,
    publish_run_outputs,
    get_requested_pages,
    build_request_df,
)
from brickyard.plans.resume import backfill_batches, union_checkpoint_batches
from brickyard.session import run_concurrently
from brickyard.sources.batches import CrawlFolder, read_batch_table, read_crawl_folders
from brickyard.sources.stored import collect_partition_values, replace_table
from brickyard.sources.tables import CRAWL_KEYS, read_sites, read_table
from brickyard.workspace import new_temp_path

# Per job, the columns that ``whole_site_runs`` returns, mapped to their output aliases.
_SUMMARY_COLUMN_ALIASES = {
    "flats": {"main_Adres": "address", "main_Cena_vsego": "price_text"},
    "complexes": {"Adres_Adres": "address", "Naimenovanie_kompleksa": "name"},
}
_RECORD_METADATA_SCHEMA = "page_num bigint, pos int, request_id bigint, origin string"


class InvalidRequestError(ValueError):
    """A request failed validation. The message is the ``problem`` from ``validate_requests``."""


def backfill_and_publish_runs(
    job: JobConfig,
    runs: DataFrame,
    archive: Archive,
    batch_files: DataFrame,
    output: str | None,
) -> tuple[DataFrame, list[str]]:
    """Backfill one job's accepted ``runs`` and replace the catalog table for each output name.

    Existing batches are kept, even beyond the page limit. Missing batches are written up to the
    page limit or the crawl's advertised last page, whichever is lower. If output names differ only
    in case, the latest run is published. Returns the published runs and their table locations.
    """
    checkpoint_dir = output or new_temp_path(runs.sparkSession, job.name)
    last_pages = crawl_ends(screen(archive.listings, runs, CRAWL_KEYS)[0]).where(
        "last_page IS NOT NULL"
    )
    page_limit = least("highest_page", "last_page")
    planned_runs = broadcast_if_small(
        runs.join(last_pages, JOB_CRAWL).withColumn("highest_page", page_limit)
    )
    pages = get_requested_pages(job, planned_runs, archive).where(
        col("page_num") >= job.first_page
    )
    existing_batches = union_checkpoint_batches(job, batch_files, checkpoint_dir).join(
        runs, list(CRAWL_KEYS), "left_semi"
    )
    objects = backfill_batches(
        job, pages, archive.details, existing_batches, checkpoint_dir
    )

    normalized_runs = runs.withColumn("output_name", lower("output_name"))
    latest_runs = broadcast_if_small(
        get_latest_per_key(
            normalized_runs, ["output_name"], ["requested_at", "request_id"]
        )
    )
    return latest_runs, publish_run_outputs(
        job,
        objects,
        latest_runs,
        lambda table, name: replace_table(table, name, output),
    )


def run_sites(
    requests: DataFrame,
    sites: DataFrame,
    load_inputs: Callable[[JobConfig], tuple[Archive, DataFrame]],
    output: str | None = None,
) -> DataFrame:
    """Run all valid requests together and return one summary row per published record."""
    spark = requests.sparkSession
    runs = broadcast_if_small(get_accepted_runs(validate_requests(requests, sites)))

    def run_job(job_name: str) -> DataFrame:
        job = JOBS[job_name]
        aliases = _SUMMARY_COLUMN_ALIASES[job_name]
        job_runs = runs.where(col("job") == job_name)
        published_runs, locations = backfill_and_publish_runs(
            job, job_runs, *load_inputs(job), output
        )
        schema = ", ".join(
            [_RECORD_METADATA_SCHEMA, *(f"{column} string" for column in aliases)]
        )
        records = (
            spark.read.schema(schema).parquet(*locations).withColumnsRenamed(aliases)
        )
        table_names = published_runs.selectExpr(
            "request_id", "output_name AS table_name"
        )
        return records.join(table_names, "request_id")

    schema = f"table_name string, {_RECORD_METADATA_SCHEMA}, address string, price_text string, name string"
    summaries = run_concurrently(spark, run_job, collect_partition_values(runs, "job"))
    return union_batches(spark.createDataFrame([], schema).limit(0), *summaries)


def whole_site_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run each valid request in ``run_requests`` end to end and list the published records."""

    def load_inputs(job: JobConfig) -> tuple[Archive, DataFrame]:
        return read_archive(spark, data_dir, job), read_batch_table(
            spark, data_dir, job.name
        )

    requests = read_table(spark, data_dir, "run_requests")
    return run_sites(requests, read_sites(spark, data_dir), load_inputs, output)


def run_site(
    spark: SparkSession,
    data_dir: str,
    job: str,
    site: str,
    snapshot_date: datetime.date,
    page_limit: int | str,
    suffix: str,
    output: str,
    batch_folder: str | None = None,
) -> DataFrame:
    """Run a job for one site and snapshot date, returning the new catalog table ``<job>_<suffix>``.

    New batches are written to ``<output>/batches`` and reused on reruns. A page is also considered
    complete if it has a batch in the data directory or in a crawler's raw ``batch_folder``.
    """
    request = build_request_df(spark, job, site, snapshot_date, page_limit, suffix)
    validated = validate_requests(request, read_sites(spark, data_dir))
    if problem := validated.first().problem:
        raise InvalidRequestError(problem)
    crawl_filter = in_crawl(site, snapshot_date)
    batch_files = read_batch_table(spark, data_dir, job).where(crawl_filter)
    if batch_folder:
        folder = CrawlFolder(batch_folder, job, site, snapshot_date)
        batch_files = batch_files.unionByName(read_crawl_folders(spark, [folder]))
    archive = read_archive(spark, data_dir, JOBS[job]).where(crawl_filter)
    backfill_and_publish_runs(
        JOBS[job],
        broadcast_if_small(get_accepted_runs(validated)),
        archive,
        batch_files,
        output,
    )
    return spark.table(f"{job}_{suffix}")
