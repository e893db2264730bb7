"""Per-site crawl calendar. "Previous" and "next" always refer to a site's crawl dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, lead, row_number
from pyspark.sql.window import WindowSpec

from brickyard.operators.keyed import broadcast_if_small
from brickyard.records.typed import ITEM_KEYS
from brickyard.sources.tables import CRAWL_KEYS


def build_crawl_calendar(records: DataFrame) -> DataFrame:
    """Return each crawl with its per-site ``previous_date``, ``next_date`` and ``crawl_number``."""
    site_window = Window.partitionBy("site").orderBy("snapshot_date")
    calendar_columns = {
        "previous_date": lag("snapshot_date").over(site_window),
        "next_date": lead("snapshot_date").over(site_window),
        "crawl_number": row_number().over(site_window),
    }
    return broadcast_if_small(
        records.select(*CRAWL_KEYS).distinct().withColumns(calendar_columns)
    )


def item_history_window() -> WindowSpec:
    """Return a window partitioned by flat or complex and ordered by snapshot date.

    After ``deduplicate_crawl_urls``, each partition has at most one row per crawl.
    """
    return Window.partitionBy(*ITEM_KEYS).orderBy("snapshot_date")
