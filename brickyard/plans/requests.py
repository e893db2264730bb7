"""Run jobs on demand: validate each request, then write its records to a named output."""

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, when

from brickyard.functions.text import parse_int
from brickyard.operators.keyed import broadcast_if_small, get_latest_per_key, screen
from brickyard.operators.naming import expand_cells_to_columns
from brickyard.operators.reshape import infer_layouts, union_batches
from brickyard.operators.validation import first_failure_reason
from brickyard.plans.jobs import (
    JOBS,
    Archive,
    JobConfig,
    prefilter_detail_fetches,
    parse_listing_pages,
    read_archive,
)
from brickyard.plans.publish import extract_records
from brickyard.session import run_concurrently
from brickyard.sources.batches import parse_object
from brickyard.sources.stored import (
    SUFFIX_PATTERN,
    collect_partition_values,
    safe_folder_name,
)
from brickyard.sources.tables import (
    CRAWL_KEYS,
    POSITION_KEYS,
    SCHEMAS,
    read_sites,
    read_table,
)
from brickyard.workspace import checkpoint, new_temp_path, stage


def validate_requests(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the site's ``root``, the ``highest_page`` allowed, and any validation ``problem``."""
    limit = parse_int("page_limit", signed=True)
    checks = {
        "bad_job": col("job").isin(*JOBS),
        "unknown_site": isnotnull("root"),
        "bad_limit": limit.isNotNull(),
        "bad_suffix": col("table_suffix").rlike(rf"\A{SUFFIX_PATTERN}\z"),
    }
    reason = first_failure_reason(
        {name: ~passed.eqNullSafe(True) for name, passed in checks.items()}
    )
    return requests.join(sites, "site", "left").withColumns(
        {"highest_page": when(limit > 0, limit), "problem": reason}
    )


def get_accepted_runs(validated: DataFrame) -> DataFrame:
    """Return the latest valid request for each job and crawl, with its ``output_name``."""
    runs = get_latest_per_key(
        validated.where("problem IS NULL"),
        ["job", *CRAWL_KEYS],
        ["requested_at", "request_id"],
    )
    output_name = concat_ws("_", "job", "table_suffix").alias("output_name")
    return runs.select(
        "request_id",
        "requested_at",
        "job",
        *CRAWL_KEYS,
        "root",
        "highest_page",
        output_name,
    )


def publish_run_outputs[T](
    job: JobConfig,
    objects: DataFrame,
    runs: DataFrame,
    save: Callable[[DataFrame, str], T],
) -> list[T]:
    """Build a wide table for each ``output_name`` in ``runs`` and call ``save(table, name)``.

    Each table holds its runs' ``objects`` with their ``request_id``, and columns for only their
    labels. All objects are decoded and partitioned together; each table then reads its partition.
    """
    run_objects = objects.join(
        runs.select(*CRAWL_KEYS, "request_id", "output_name"), list(CRAWL_KEYS)
    )
    cells = job.object_cells(run_objects)
    layouts = infer_layouts(cells, "cells", col("output_name"))
    partitioned = cells.withColumn("share", F.hash("output_name"))
    partitioned = stage(partitioned.hint("rebalance", "share"), "share")

    def publish(name: str) -> T:
        matches_output = (col("share") == F.hash(lit(name))) & (
            col("output_name") == name
        )
        output_df = partitioned.where(matches_output).drop("output_name", "share")
        return save(expand_cells_to_columns(output_df, layouts[name]), name)

    return run_concurrently(
        objects.sparkSession, publish, collect_partition_values(runs, "output_name")
    )


def get_requested_pages(job: JobConfig, runs: DataFrame, archive: Archive) -> DataFrame:
    """Return the parsed listing pages of each run's crawl, up to its ``highest_page``."""
    pages = parse_listing_pages(
        job, screen(archive.listings, runs, CRAWL_KEYS)[0], archive.sites
    )
    run_pages = pages.join(runs.select(*CRAWL_KEYS, "highest_page"), list(CRAWL_KEYS))
    return run_pages.where("highest_page IS NULL OR page_num <= highest_page").drop(
        "highest_page"
    )


def _write_run_records(
    job: JobConfig, runs: DataFrame, archive: Archive, output: str
) -> DataFrame:
    """Write the records of one job's runs and return one row per record for counting."""
    pages = checkpoint(get_requested_pages(job, runs, archive))
    records = extract_records(
        job, pages, prefilter_detail_fetches(pages, archive.details), output
    )

    def save(table: DataFrame, name: str) -> None:
        table.write.mode("overwrite").parquet(output_folder(output, name))

    objects = records.select(
        *POSITION_KEYS, "url", parse_object(runs.sparkSession, job.as_json())
    )
    publish_run_outputs(job, objects, runs, save)
    return records.join(runs, list(CRAWL_KEYS)).selectExpr(
        "request_id", "1L AS records"
    )


def run_requests(
    requests: DataFrame,
    sites: DataFrame,
    load_archive: Callable[[JobConfig], Archive],
    output: str,
) -> DataFrame:
    """Run all requests together and return each ``outcome``. Invalid requests don't block others.

    A page limit is the highest page number to read, and 0 or less means all pages. Runs with the
    same output name share that output; ``request_id`` distinguishes their rows.
    """
    validated = validate_requests(requests, sites)
    runs = broadcast_if_small(get_accepted_runs(validated))

    def process_job(name: str) -> DataFrame:
        job = JOBS[name]
        return _write_run_records(
            job, runs.where(col("job") == name), load_archive(job), output
        )

    counts = run_concurrently(
        requests.sparkSession, process_job, collect_partition_values(runs, "job")
    )
    run_totals = (
        union_batches(
            runs.selectExpr("request_id", "output_name", "0L AS records"), *counts
        )
        .groupBy("request_id")
        .agg(
            F.max("output_name").alias("output_name"), F.sum("records").alias("records")
        )
    )
    outcome = (
        "coalesce(problem, IF(output_name IS NULL, 'superseded', 'run')) AS outcome"
    )
    return validated.join(run_totals, "request_id", "left").selectExpr(
        "request_id", outcome, "output_name", "records"
    )


def requested_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the requests in the ``run_requests`` table and return the outcome of each."""
    return run_requests(
        read_table(spark, data_dir, "run_requests"),
        read_sites(spark, data_dir),
        lambda job: read_archive(spark, data_dir, job),
        output or new_temp_path(spark, "runs"),
    )


def run_job(
    spark: SparkSession,
    data_dir: str,
    job: str,
    site: str,
    snapshot_date: datetime.date,
    page_limit: int | str,
    suffix: str,
    output: str,
) -> DataFrame:
    """Run a job for one site and date. Use ``read_output`` with ``<job>_<suffix>`` for the records."""
    request = build_request_df(spark, job, site, snapshot_date, page_limit, suffix)
    return run_requests(
        request,
        read_sites(spark, data_dir),
        lambda job_config: read_archive(spark, data_dir, job_config).where(
            in_crawl(site, snapshot_date)
        ),
        output,
    )


def build_request_df(
    spark: SparkSession,
    job: str,
    site: str,
    snapshot_date: datetime.date,
    page_limit: int | str,
    suffix: str,
) -> DataFrame:
    row = (
        0,
        job,
        site,
        snapshot_date,
        str(page_limit),
        suffix,
        datetime.datetime.now(),
    )
    return spark.createDataFrame([row], SCHEMAS["run_requests"])


def in_crawl(site: str, snapshot_date: datetime.date) -> Column:
    return (col("site") == site) & (col("snapshot_date") == snapshot_date)


def output_folder(output: str, output_name: str) -> str:
    return f"{output}/runs/{safe_folder_name(output_name)}"


def read_output(spark: SparkSession, output: str, output_name: str) -> DataFrame:
    """Read the records most recently published under ``output_name``."""
    return spark.read.parquet(output_folder(output, output_name))
