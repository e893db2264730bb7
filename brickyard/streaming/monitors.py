"""Streaming reports on fetcher health and crawl progress.

Each micro-batch writes compact partial aggregates, which are summed to produce the reports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from brickyard.operators.keyed import screen
from brickyard.operators.reshape import union_batches
from brickyard.sources.batches import WRITE_ORDER, parse_batches
from brickyard.sources.tables import CRAWL_KEYS, PAGE_KEYS
from brickyard.streaming.deliveries import DeliveryLog, for_each_delivery

_WINDOW_KEYS = ["site", "window_start"]
_WINDOW_URL_KEYS = [*_WINDOW_KEYS, "url"]


def _sum_columns(*names: str) -> list:
    return [F.sum(name).alias(name) for name in names]


def _health_counts_log(spark: SparkSession, output: str) -> DeliveryLog:
    schema = """site string, window_start timestamp_ntz, fetches bigint, timeouts bigint,
        repeats bigint, html_bytes bigint, delivery int"""
    return DeliveryLog(
        spark, f"{output}/tallies", schema, lambda counts: counts.distinct()
    )


def _seen_urls_log(spark: SparkSession, output: str) -> DeliveryLog:
    def get_first_seen(urls: DataFrame) -> DataFrame:
        first_seen = urls.groupBy(*_WINDOW_URL_KEYS).agg(
            F.min("delivery").alias("delivery")
        )
        return first_seen.sortWithinPartitions("window_start")

    schema = "site string, window_start timestamp_ntz, url string, delivery int"
    return DeliveryLog(spark, f"{output}/urls", schema, get_first_seen)


def watch_fetch_health(
    fetch_streams: list[DataFrame], output: str, interval: str | None = None
) -> StreamingQuery:
    """Track counts of fetches, timeouts, repeat fetches and bytes per site and ten-minute window.

    To detect repeats, each micro-batch looks up its URLs among those seen in the same windows.
    """
    fetches = union_batches(*fetch_streams).selectExpr(
        "site",
        "window(fetched_at, '10 minutes').start AS window_start",
        "url",
        "1 AS fetches",
        "int(html IS NULL) AS timeouts",
        "coalesce(octet_length(html), 0) AS html_bytes",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        window_start = col("window_start")
        url_log = _seen_urls_log(spark, output)
        bounds = batch_df.agg(
            F.min(window_start).cast("string"), F.max(window_start).cast("string")
        ).first()
        previous_urls = url_log.rows().where(
            window_start.between(*bounds) & (col("delivery") < batch_id)
        )
        seen_urls = url_log.combine(
            screen(previous_urls, batch_df, _WINDOW_URL_KEYS)[0]
        )
        counts = (
            batch_df.groupBy(*_WINDOW_URL_KEYS)
            .agg(*_sum_columns("fetches", "timeouts", "html_bytes"))
            .join(seen_urls, _WINDOW_URL_KEYS, "left")
            .withColumn("repeats", expr("fetches - int(delivery IS NULL)"))
            .groupBy(*_WINDOW_KEYS)
            .agg(*_sum_columns("fetches", "timeouts", "repeats", "html_bytes"))
        )
        _health_counts_log(spark, output).append(
            counts.withColumn("delivery", lit(batch_id)), batch_id
        )
        url_log.append(batch_df.withColumn("delivery", lit(batch_id)), batch_id)

    return for_each_delivery(fetches, process_batch, output, interval)


def fetch_health(spark: SparkSession, output: str) -> DataFrame:
    """Return the report maintained by ``watch_fetch_health``, including open windows."""
    windows = _health_counts_log(spark, output).read().groupBy(*_WINDOW_KEYS)
    return windows.agg(*_sum_columns("fetches", "timeouts", "repeats", "html_bytes"))


def _page_counts_log(spark: SparkSession, output: str) -> DeliveryLog:
    schema = """job string, site string, snapshot_date date, page_num bigint, files bigint,
        bad_files bigint, batch struct<written_at:timestamp_ntz, file_id:bigint, records:bigint>,
        delivery int"""
    return DeliveryLog(
        spark, f"{output}/tallies", schema, lambda counts: counts.distinct()
    )


def _aggregate_by_page(counts: DataFrame) -> DataFrame:
    latest_file = F.max("batch").alias("batch")
    return counts.groupBy("job", *PAGE_KEYS).agg(
        *_sum_columns("files", "bad_files"), latest_file
    )


def watch_batch_progress(
    files: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Track file, page and record counts per crawl. Rewriting a page replaces its record count."""
    entries = parse_batches(files).selectExpr(
        "job",
        *PAGE_KEYS,
        "1 AS files",
        "int(reason IS NOT NULL) AS bad_files",
        f"IF(reason IS NULL, struct({', '.join(WRITE_ORDER)}, records), NULL) AS batch",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = _aggregate_by_page(batch_df).withColumn("delivery", lit(batch_id))
        _page_counts_log(batch_df.sparkSession, output).append(counts, batch_id)

    return for_each_delivery(entries, process_batch, output, interval)


def batch_progress(spark: SparkSession, output: str) -> DataFrame:
    """Return the report maintained by ``watch_batch_progress``."""
    crawls = _aggregate_by_page(_page_counts_log(spark, output).read()).groupBy(
        "job", *CRAWL_KEYS
    )
    return crawls.agg(
        *_sum_columns("files", "bad_files"),
        expr("count(batch) AS pages"),
        expr("coalesce(sum(batch.records), 0) AS records"),
        expr("max(page_num) FILTER (WHERE batch IS NOT NULL) AS highest_page"),
        expr("max(batch.written_at) AS last_written_at"),
    )
