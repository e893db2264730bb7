"""Asking price change alerts, computed from a stream of complete snapshots in date order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, least, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from brickyard.analytics.calendar import item_history_window
from brickyard.operators.keyed import screen
from brickyard.records.typed import ITEM_KEYS, deduplicate_crawl_urls, price
from brickyard.sources.stored import collect_partition_values
from brickyard.sources.tables import POSITION_KEYS
from brickyard.streaming.deliveries import (
    DeliveryLog,
    append_once,
    for_each_delivery,
    read_appended,
)

_ALERTS_SCHEMA = """site string, url string, snapshot_date date, previous_date date, old_price bigint,
    new_price bigint, lowest_yet boolean"""
_STATE_SCHEMA = """site string, url string, last_date date, last_price bigint, lowest_price bigint,
    delivery int"""


def detect_price_changes(offers: DataFrame, state: DataFrame) -> DataFrame:
    """Return the priced ``offers`` whose price differs from the flat's previous price.

    The previous price comes from an earlier row in ``offers``, falling back to ``state``.
    """
    history_window = item_history_window()
    preceding_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_min_price = least(F.min("price").over(preceding_window), "lowest_price")
    return (
        offers.join(state, list(ITEM_KEYS), "left")
        .select(
            *ITEM_KEYS,
            "snapshot_date",
            coalesce(lag("snapshot_date").over(history_window), "last_date").alias(
                "previous_date"
            ),
            coalesce(lag("price").over(history_window), "last_price").alias(
                "old_price"
            ),
            col("price").alias("new_price"),
            (col("price") < previous_min_price).alias("lowest_yet"),
        )
        .where("old_price != new_price")
    )


def _summarize_prices(prices: DataFrame) -> DataFrame:
    summary = prices.groupBy(*ITEM_KEYS).agg(
        F.max("last_date").alias("last_date"),
        max_by("last_price", "last_date").alias("last_price"),
        F.min("lowest_price").alias("lowest_price"),
        F.max("delivery").alias("delivery"),
    )
    return summary.sortWithinPartitions(*ITEM_KEYS)


def watch_prices(
    records: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append an alert to ``<output>/alerts`` whenever a snapshot changes a flat's known price.

    Each micro-batch looks up and appends price state only for its own flats. A replay ignores the
    state written by the first attempt, so it produces the same alerts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        offers = deduplicate_crawl_urls(batch_df, price=col("price")).dropna()
        price_log = DeliveryLog(
            batch_df.sparkSession, f"{output}/prices", _STATE_SCHEMA, _summarize_prices
        )
        site_filter = col("site").isin(collect_partition_values(batch_df, "site"))
        previous_prices = price_log.rows().where(
            site_filter & (col("delivery") < batch_id)
        )
        state = _summarize_prices(screen(previous_prices, batch_df, ITEM_KEYS)[0])
        append_once(detect_price_changes(offers, state), f"{output}/alerts", batch_id)
        state_updates = offers.select(
            *ITEM_KEYS, "snapshot_date", "price", "price", lit(batch_id)
        )
        price_log.append(state_updates.toDF(*previous_prices.columns), batch_id)

    prices = records.select(*POSITION_KEYS, "url", price().alias("price"))
    return for_each_delivery(prices, process_batch, output, interval)


def price_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written by ``watch_prices``."""
    return read_appended(spark, f"{output}/alerts", _ALERTS_SCHEMA)
