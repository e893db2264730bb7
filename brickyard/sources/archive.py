"""The page archive: one row per fetch attempt, with null ``html`` for timeouts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    sha2,
    struct,
    substring_index,
)

from brickyard.operators.keyed import (
    get_latest_per_key,
    join_with_adaptive_skew,
    screen,
)
from brickyard.operators.reshape import union_batches
from brickyard.sources.files import path_value, read_files
from brickyard.sources.stored import PartitionedTable
from brickyard.sources.tables import DETAIL_KEYS, read_documents, read_table
from brickyard.workspace import checkpoint, new_temp_path

ARCHIVE_TABLES = ("listing_pages", "flat_pages", "complex_pages")
FETCH_ORDER = ("fetched_at", "fetch_id")


def read_listings(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Read all listing page fetches for one job."""
    return read_documents(spark, data_dir, "listing_pages").where(col("job") == job)


def read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived fetches, tagging each with its ``source`` table name."""
    tables = {name: read_table(spark, data_dir, name) for name in ARCHIVE_TABLES}
    return union_batches(
        *[df.withColumn("source", lit(name)) for name, df in tables.items()]
    )


def extract_latest_fetches(
    fetches: DataFrame,
    keys: Sequence[str],
    extract: Callable[[DataFrame], DataFrame],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``extract`` output for each page's latest fetch that did not time out.

    Retries are rare and HTML is large, so all fetches are parsed before deduplication and only the
    extracted fields are shuffled.
    """
    successful_fetches = fetches.where("html IS NOT NULL").select(
        *keys, *FETCH_ORDER, *keep, "html"
    )
    return get_latest_per_key(extract(successful_fetches), keys, FETCH_ORDER).drop(
        "fetched_at"
    )


def summarize_page_versions(fetches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count fetches, timeouts and distinct versions per page, with its current fetch ID and hash."""
    versions = fetches.groupBy(*keys, sha2("html", 256).alias("sha256")).agg(
        count("*").alias("fetches"), F.max(struct(*FETCH_ORDER)).alias("last")
    )
    return (
        versions.groupBy(*keys)
        .agg(
            expr("sum(fetches) AS fetches"),
            expr("sum(IF(sha256 IS NULL, fetches, 0)) AS timeouts"),
            expr("count(sha256) AS versions"),
            expr("max(IF(sha256 IS NULL, NULL, struct(last, sha256))) AS chosen"),
        )
        .select(
            *keys,
            "fetches",
            "timeouts",
            "versions",
            "chosen.last.fetch_id",
            "chosen.sha256",
        )
    )


def current_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the archive to one version per URL and day, and return per-page fetch statistics.

    The retained pages are written to ``<output>/pages``, partitioned by source table and day.
    """
    output = output or new_temp_path(spark, "current-pages")
    fetches = read_fetches(spark, data_dir)
    page_keys = ["source", *DETAIL_KEYS]
    page_stats = checkpoint(summarize_page_versions(fetches, page_keys))
    # Only pages with multiple successful fetches need the exact join, which shuffles their HTML.
    retried_pages = page_stats.where("fetches - timeouts > 1").selectExpr(
        *page_keys, "fetch_id AS chosen"
    )
    candidate_duplicates, unique_fetches = screen(
        fetches.where("html IS NOT NULL"), retried_pages, page_keys
    )
    deduplicated = join_with_adaptive_skew(
        candidate_duplicates, retried_pages, page_keys
    ).where("chosen IS NULL OR chosen = fetch_id")
    latest_fetches = unique_fetches.unionByName(deduplicated.drop("chosen"))
    partition_cols = ["source", "snapshot_date"]
    PartitionedTable(
        spark, f"{output}/pages", latest_fetches.schema, partition_cols
    ).replace(latest_fetches)
    return page_stats


def read_html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages saved as ``job=…/site=…/snapshot_date=…/<fetch id>.html``, one row per file."""
    return read_files(spark, [folder], depth=3).select(
        substring_index("file_name", ".", 1).try_cast("bigint").alias("fetch_id"),
        path_value("job").alias("job"),
        path_value("site").alias("site"),
        path_value("snapshot_date").try_cast("date").alias("snapshot_date"),
        "bytes",
        col("text").alias("html"),
    )


def import_html_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import saved HTML files into ``<output>/pages`` and list them with sizes and hashes.

    Re-importing a snapshot date overwrites its partition.
    """
    output = output or new_temp_path(spark, "loose-pages")
    pages = read_html_files(spark, folder)
    archive = PartitionedTable(
        spark, f"{output}/pages", pages.schema, ["snapshot_date"]
    )
    archive.replace(pages.hint("rebalance", "snapshot_date"))
    summary_cols = {"chars": length("html").cast("bigint"), "sha256": sha2("html", 256)}
    return archive.read().withColumns(summary_cols).drop("html")
