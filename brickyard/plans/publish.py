"""Publish the wide flats and complexes tables from archived pages or batch files.

Each table has one column per distinct label. The entry points return only the fixed columns;
the full table is registered in the catalog as ``<job>_<suffix>``. Table files and quarantined rows
are written under ``output``, or by default to the warehouse and shared storage respectively.
"""

from pyspark.sql import DataFrame, SparkSession

from brickyard.operators.validation import split_valid
from brickyard.plans.jobs import (
    COMPLEXES,
    FLATS,
    Archive,
    JobConfig,
    join_details,
    parse_listing_pages,
    read_archive,
)
from brickyard.sources.batches import (
    explode_batch_objects,
    get_latest_batches,
    parse_batches,
    read_batch_table,
    get_rejected_files,
)
from brickyard.sources.stored import quarantine, save_table
from brickyard.sources.tables import PAGE_KEYS, POSITION_KEYS
from brickyard.workspace import stage


def extract_records(
    job: JobConfig, pages: DataFrame, details: DataFrame, output: str | None
) -> DataFrame:
    """Extract and stage a record per link on ``pages``, quarantining links that produce none."""
    records, rejected = split_valid(
        stage(join_details(pages, details, job.extract_details))
    )
    quarantine(
        rejected.select(*POSITION_KEYS, "href", "url", "reason"),
        output,
        f"{job.name}_links",
    )
    return records


def publish_pages(
    job: JobConfig, archive: Archive, output: str | None, suffix: str, prefix: str = ""
) -> DataFrame:
    """Overwrite a table with the records of all archived crawls and read it back."""
    pages = parse_listing_pages(job, archive.listings, archive.sites)
    records = extract_records(job, pages, archive.details, output)
    return save_table(job.publish_records(records), prefix or job.name, suffix, output)


def publish_batches(
    job: JobConfig, files: DataFrame, output: str | None, suffix: str, prefix: str = ""
) -> DataFrame:
    """Overwrite a table with the records in each page's latest batch and read it back.

    ``files`` comes from ``read_batch_table``, ``read_batch_folder`` or ``read_crawl_folders``.
    """
    parsed = parse_batches(files)
    quarantine(get_rejected_files(parsed), output, "batch_files")
    objects = explode_batch_objects(get_latest_batches(parsed), *PAGE_KEYS)
    return save_table(job.publish_objects(objects), prefix or job.name, suffix, output)


def _publish_from_pages(
    job: JobConfig, spark: SparkSession, data_dir: str, output: str | None, suffix: str
):
    archive = read_archive(spark, data_dir, job)
    table = publish_pages(job, archive, output, suffix)
    return table.select(*POSITION_KEYS, "url", *job.standing_columns)


def _publish_from_batches(
    job: JobConfig, spark: SparkSession, data_dir: str, output: str | None, suffix: str
):
    files = read_batch_table(spark, data_dir, job.name)
    table = publish_batches(job, files, output, suffix)
    return table.select(*POSITION_KEYS, *job.standing_columns)


def flats_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    suffix: str = "from_pages",
) -> DataFrame:
    """Publish the cleaned flats table from the archived listing and flat pages."""
    return _publish_from_pages(FLATS, spark, data_dir, output, suffix)


def complexes_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    suffix: str = "from_pages",
) -> DataFrame:
    """Publish the flattened complexes table from the archived listing and complex pages."""
    return _publish_from_pages(COMPLEXES, spark, data_dir, output, suffix)


def flats_publish_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    suffix: str = "from_batches",
) -> DataFrame:
    """Load the flats job's batch files, clean their records and publish them as one table."""
    return _publish_from_batches(FLATS, spark, data_dir, output, suffix)


def complexes_publish_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    suffix: str = "from_batches",
) -> DataFrame:
    """Load the complexes job's batch files, flatten their records and publish them as one table."""
    return _publish_from_batches(COMPLEXES, spark, data_dir, output, suffix)
