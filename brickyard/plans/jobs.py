"""Configuration for the flats and complexes jobs, and their shared record extraction steps."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, isnull, lit, when

from brickyard.extract.complexes import COMPLEX_FIELDS, extract_complexes
from brickyard.extract.flats import FLAT_FIELDS
from brickyard.extract.listings import (
    COMPLEX_CARDS,
    FLAT_LINKS,
    PAGINATION_ERROR,
    detail_url,
    explode_links,
)
from brickyard.operators.elements import Field, extract_fields
from brickyard.operators.keyed import join_with_adaptive_skew, screen
from brickyard.operators.naming import expand_cells_to_columns
from brickyard.operators.validation import first_failure_reason
from brickyard.records import complexes, flats
from brickyard.sources.archive import extract_latest_fetches, read_listings
from brickyard.sources.tables import (
    DETAIL_KEYS,
    PAGE_KEYS,
    POSITION_KEYS,
    read_documents,
    read_sites,
)


@dataclass(frozen=True)
class JobConfig:
    """Settings and transformations that differ between the flats and complexes jobs."""

    name: str
    first_page: int
    listing_path: str
    listing_fields: Mapping[str, Field]
    detail_table: str
    detail_problem: Field
    extract_details: Callable[[DataFrame], DataFrame]
    as_json: Callable[[], Column]
    publish_records: Callable[[DataFrame], DataFrame]
    object_cells: Callable[[DataFrame], DataFrame]
    standing_columns: tuple[str, ...]

    def publish_objects(self, objects: DataFrame) -> DataFrame:
        """Flatten batch objects into the fixed columns plus one per additional key or path."""
        return expand_cells_to_columns(self.object_cells(objects))


FLATS = JobConfig(
    name="flats",
    first_page=0,
    listing_path="/new-flats/?page=",
    listing_fields={"links": FLAT_LINKS},
    detail_table="flat_pages",
    detail_problem=FLAT_FIELDS["reason"],
    extract_details=partial(extract_fields, fields=FLAT_FIELDS),
    as_json=flats.flat_as_json,
    publish_records=flats.publish_flats,
    object_cells=flats.flat_cells,
    standing_columns=flats.FLAT_COLUMNS,
)
COMPLEXES = JobConfig(
    name="complexes",
    first_page=1,
    listing_path="/buildings/?Building_page=",
    listing_fields={"links": COMPLEX_CARDS, "reason": PAGINATION_ERROR},
    detail_table="complex_pages",
    detail_problem=COMPLEX_FIELDS["reason"],
    extract_details=extract_complexes,
    as_json=complexes.complex_as_json,
    publish_records=complexes.publish_complexes,
    object_cells=complexes.complex_cells,
    standing_columns=complexes.COMPLEX_COLUMNS,
)
JOBS = {job.name: job for job in (FLATS, COMPLEXES)}


class Archive(NamedTuple):
    """The known sites and one job's listing and detail page fetches."""

    sites: DataFrame
    listings: DataFrame
    details: DataFrame

    def where(self, condition: Column) -> "Archive":
        return Archive(
            self.sites, self.listings.where(condition), self.details.where(condition)
        )


def read_archive(spark: SparkSession, data_dir: str, job: JobConfig) -> Archive:
    return Archive(
        read_sites(spark, data_dir),
        read_listings(spark, data_dir, job.name),
        read_documents(spark, data_dir, job.detail_table),
    )


def get_job_setting(getter: Callable[[JobConfig], object]) -> Column:
    """Look up a setting for the job named in each row's ``job`` column."""
    pairs = [lit(item) for job in JOBS.values() for item in (job.name, getter(job))]
    return create_map(*pairs)[col("job")]


def parse_listing_pages(
    job: JobConfig, listings: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the latest numbered listings with ``root``, ``links`` and any rejection ``reason``."""
    extract = partial(extract_fields, fields=job.listing_fields)
    pages = extract_latest_fetches(
        listings.where("page_num IS NOT NULL"), PAGE_KEYS, extract
    )
    listing_error = col("reason") if "reason" in job.listing_fields else None
    reason = when(isnull("root"), "unknown_site").otherwise(listing_error)
    return pages.join(sites, "site", "left").select(
        *PAGE_KEYS, "root", "links", reason.alias("reason")
    )


def explode_listing_links(pages: DataFrame) -> DataFrame:
    """Explode ``parse_listing_pages`` output into one row per link, with its detail page ``url``."""
    return explode_links(pages).withColumn("url", detail_url()).drop("root")


def prefilter_detail_fetches(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Prefilter detail fetches to those linked from ``pages`` to reduce parsing in partial runs.

    A Bloom filter avoids shuffling HTML but allows false positives. The exact join follows parsing.
    """
    links = explode_listing_links(pages.where("reason IS NULL"))
    return screen(details, links, DETAIL_KEYS)[0]


def join_details(
    pages: DataFrame, details: DataFrame, extract: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per link with its detail page's fields or its rejection ``reason``."""
    parsed_details = extract_latest_fetches(
        details, DETAIL_KEYS, extract
    ).withColumnRenamed("reason", "detail_problem")
    link_error = first_failure_reason(
        {"no_href": isnull("href"), "no_page": isnull("fetch_id")}
    )
    joined = (
        join_with_adaptive_skew(
            explode_listing_links(pages), parsed_details, DETAIL_KEYS
        )
        .withColumn("reason", coalesce("reason", link_error, "detail_problem"))
        .drop("fetch_id", "detail_problem")
    )
    return joined.select(*POSITION_KEYS, *joined.drop(*POSITION_KEYS).columns)
