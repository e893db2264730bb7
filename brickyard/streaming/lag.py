"""Monitor fetcher lag by joining listing page links to the fetches of their flats' detail pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, expr
from pyspark.sql.streaming import StreamingQuery

from brickyard.extract.listings import FLAT_LINKS, detail_url, explode_links
from brickyard.operators.elements import extract_fields
from brickyard.operators.reshape import union_batches
from brickyard.sources.tables import CRAWL_KEYS, DETAIL_KEYS
from brickyard.streaming.deliveries import append_once, for_each_delivery, read_appended

MAX_LAG_MICROS = 600_000_000

_PAIRS_SCHEMA = "listing_fetch_id bigint, pos int, detail_fetch_id bigint, url string, lag_micros bigint"
# Interval arithmetic is independent of the session time zone and its DST transitions.
_EPOCH_MICROS_SQL = (
    "bigint(CAST(fetched_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6)) * 1000000)"
)


def _build_url_events(
    listings: DataFrame, details: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return link and fetch events per URL, with event time ``at``. Fetches have a null ``pos``."""
    valid_listings = listings.where(
        "job = 'flats' AND page_num IS NOT NULL AND html IS NOT NULL"
    )
    pages = valid_listings.select(*CRAWL_KEYS, "fetch_id", "fetched_at", "html")
    links = explode_links(
        extract_fields(pages, {"links": FLAT_LINKS}).join(sites, "site")
    )
    events = union_batches(
        links.where("href IS NOT NULL").withColumn("url", detail_url()),
        details.where("html IS NOT NULL"),
    )
    return events.selectExpr(
        *DETAIL_KEYS, "fetch_id", "pos", f"{_EPOCH_MICROS_SQL} AS at"
    )


def _join_links_to_fetches(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Join each link to every fetch of its URL within the following ten minutes.

    Each link is exploded into its own time bucket and the next. Including the bucket in the join
    key avoids skew from URLs that are fetched throughout the day.
    """
    bucket = expr(f"at div {MAX_LAG_MICROS}")
    links = links.where("pos IS NOT NULL").withColumn(
        "slot", explode(array(bucket, bucket + 1))
    )
    fetches = fetches.where("pos IS NULL").withColumn("slot", bucket)
    return (
        links.alias("link")
        .join(fetches.alias("detail"), [*DETAIL_KEYS, "slot"])
        .selectExpr(
            "link.fetch_id AS listing_fetch_id",
            "link.pos",
            "detail.fetch_id AS detail_fetch_id",
            "url",
            "detail.at - link.at AS lag_micros",
        )
        .where(col("lag_micros").between(0, MAX_LAG_MICROS))
    )


def watch_fetch_lag(
    listings: DataFrame,
    details: DataFrame,
    sites: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each link-fetch pair to ``<output>/pairs`` once, when both events have arrived."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bounds = batch_df.agg(collect_set("snapshot_date"), F.min("at"), F.max("at"))
        dates, min_time, max_time = bounds.first()
        if not dates:
            return
        events = append_once(
            batch_df, f"{output}/sightings", batch_id, "snapshot_date"
        ).read(dates)
        in_range = col("at").between(
            min_time - MAX_LAG_MICROS, max_time + MAX_LAG_MICROS
        )
        previous_events = events.where(in_range & (col("delivery") < batch_id))
        pairs = _join_links_to_fetches(batch_df, events.where(in_range)).union(
            _join_links_to_fetches(previous_events, batch_df)
        )
        append_once(pairs, f"{output}/pairs", batch_id)

    return for_each_delivery(
        _build_url_events(listings, details, sites), process_batch, output, interval
    )


def fetch_lags(spark: SparkSession, output: str) -> DataFrame:
    """Read the link-fetch pairs written by ``watch_fetch_lag``."""
    return read_appended(spark, f"{output}/pairs", _PAIRS_SCHEMA)
