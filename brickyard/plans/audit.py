"""Audit completed crawls: page validation, link and record counts, and completeness."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from brickyard.extract.listings import (
    FLAT_LINKS,
    FLAT_TOTAL,
    PAGER_LAST_PAGE,
    explode_links,
)
from brickyard.operators.elements import Field, extract_fields
from brickyard.operators.keyed import join_with_adaptive_skew, screen
from brickyard.operators.reshape import union_batches
from brickyard.operators.validation import (
    ValidationResult,
    first_failure_reason,
    split_valid,
)
from brickyard.plans.jobs import (
    FLATS,
    JOBS,
    Archive,
    JobConfig,
    join_details,
    parse_listing_pages,
    read_archive,
)
from brickyard.sources.archive import (
    extract_latest_fetches,
    read_fetches,
    read_listings,
)
from brickyard.sources.stored import quarantine
from brickyard.sources.tables import (
    CRAWL_KEYS,
    DETAIL_KEYS,
    PAGE_KEYS,
    POSITION_KEYS,
    read_documents,
    read_table,
)
from brickyard.workspace import checkpoint


def _validate_fetches(
    fetches: DataFrame,
    keys: Sequence[str],
    fields: dict[str, Field],
    reason: Column | None = None,
) -> DataFrame:
    """Return the latest fetch of each page with its rejection ``reason``, if any."""

    def validate(pages: DataFrame) -> DataFrame:
        extracted = extract_fields(pages, fields)
        return extracted if reason is None else extracted.withColumn("reason", reason)

    pages = extract_latest_fetches(
        fetches, keys, validate, keep=[] if "url" in keys else ["url"]
    )
    return pages.select("fetch_id", *DETAIL_KEYS, "reason")


def validate_archive(spark: SparkSession, data_dir: str) -> ValidationResult:
    """Split the latest archived pages into valid and rejected by checking for required blocks."""
    listing_error = first_failure_reason(
        {
            "no_count": expr("job = 'flats' AND page_num IS NULL AND total IS NULL"),
            "no_pager": expr("job = 'complexes' AND last_page IS NULL"),
        }
    )
    listings = read_documents(spark, data_dir, "listing_pages")
    listing_fields = {"total": FLAT_TOTAL, "last_page": PAGER_LAST_PAGE}
    validated = {
        "listing_pages": _validate_fetches(
            listings, ["job", *PAGE_KEYS], listing_fields, listing_error
        )
    }
    for job in JOBS.values():
        details = read_documents(spark, data_dir, job.detail_table)
        validated[job.detail_table] = _validate_fetches(
            details, DETAIL_KEYS, {"reason": job.detail_problem}
        )
    tagged = [
        pages.select(lit(name).alias("source"), "*")
        for name, pages in validated.items()
    ]
    return split_valid(union_batches(*tagged))


def rejected_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine pages whose latest fetch lacks a required block and return them with reasons."""
    rejected = checkpoint(validate_archive(spark, data_dir).rejected)
    # Join the HTML back after validation to avoid shuffling it for valid pages.
    join_keys = ["source", "fetch_id"]
    candidates, _ = screen(
        read_fetches(spark, data_dir).select(*join_keys, "html"), rejected, join_keys
    )
    return quarantine(
        join_with_adaptive_skew(rejected, candidates, join_keys, "inner"),
        output,
        "pages",
    ).drop("html")


def _validate_links(
    job: JobConfig, pages: DataFrame, details: DataFrame
) -> ValidationResult:
    validate = partial(extract_fields, fields={"reason": job.detail_problem})
    return split_valid(join_details(pages, details, validate))


def lost_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links on the latest listing pages that produce no record, with the reason."""

    def get_rejected_links(job: JobConfig) -> DataFrame:
        sites, listings, details = read_archive(spark, data_dir, job)
        links = _validate_links(
            job, parse_listing_pages(job, listings, sites), details
        ).rejected
        return links.select(
            lit(job.name).alias("job"), *POSITION_KEYS, "href", "reason"
        )

    return union_batches(*map(get_rejected_links, JOBS.values()))


def page_counts(job: JobConfig, archive: Archive) -> DataFrame:
    """Return partial ``pages``, ``links`` and ``records`` counts to be summed per listing page."""
    pages = checkpoint(
        parse_listing_pages(job, archive.listings, archive.sites).where(
            "root IS NOT NULL"
        )
    )
    records = _validate_links(job, pages, archive.details).valid
    return union_batches(
        pages.selectExpr(
            *PAGE_KEYS, "1 AS pages", "size(links) AS links", "0 AS records"
        ),
        records.selectExpr(*PAGE_KEYS, "1 AS records"),
    ).withColumn("job", lit(job.name))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links found and records produced per listing page, crawl, site and job."""
    counts = [
        page_counts(job, read_archive(spark, data_dir, job)) for job in JOBS.values()
    ]
    sums = [F.sum(name).alias(name) for name in ("pages", "links", "records")]
    per_page = union_batches(*counts).groupBy("job", *PAGE_KEYS).agg(*sums)
    level = """CASE WHEN site IS NULL THEN 'job' WHEN snapshot_date IS NULL THEN 'site'
                    WHEN page_num IS NULL THEN 'crawl' ELSE 'page' END AS level"""
    return (
        per_page.rollup("job", *PAGE_KEYS)
        .agg(*sums)
        .where("job IS NOT NULL")
        .selectExpr(level, "*")
    )


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flats crawl with the total its site advertised.

    ``cross_page`` counts flats seen on multiple pages because the listing shifted during the crawl.
    """
    extract = partial(extract_fields, fields={"total": FLAT_TOTAL, "links": FLAT_LINKS})
    pages = checkpoint(
        extract_latest_fetches(
            read_listings(spark, data_dir, FLATS.name), PAGE_KEYS, extract
        )
    )
    href_stats = (
        explode_links(pages.where("page_num IS NOT NULL"))
        .where("href IS NOT NULL")
        .groupBy(*CRAWL_KEYS, "href")
        .agg(expr("count(*) AS links"), expr("min(page_num) < max(page_num) AS moved"))
    )
    crawls = read_table(spark, data_dir, "listing_pages").where(
        col("job") == FLATS.name
    )
    return (
        union_batches(
            crawls.select(*CRAWL_KEYS), pages.select(*PAGE_KEYS, "total"), href_stats
        )
        .groupBy(*CRAWL_KEYS)
        .agg(
            expr("max(total) FILTER (WHERE page_num IS NULL) AS advertised"),
            expr("count(page_num) AS pages"),
            expr("coalesce(sum(links), 0) AS links"),
            expr("count(href) AS distinct_links"),
            expr("count_if(moved) AS cross_page"),
        )
        .withColumn("coverage", try_divide("distinct_links", "advertised"))
    )
