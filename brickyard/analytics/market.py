"""Per-snapshot price reports: summary statistics, outliers and cheapest flats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from brickyard.operators.keyed import (
    broadcast_if_small,
    top_k_per_key,
    join_with_adaptive_skew,
)
from brickyard.operators.quantiles import exact_quantiles
from brickyard.records.flats import METRO
from brickyard.records.typed import (
    ROOMS,
    area,
    deduplicate_crawl_urls,
    main_text,
    price,
)
from brickyard.sources.tables import CRAWL_KEYS, DETAIL_KEYS, read_table
from brickyard.workspace import checkpoint


def _get_unit_prices(
    records: DataFrame, *passthrough: str, **columns: Column
) -> DataFrame:
    offers = deduplicate_crawl_urls(records, price=price(), area=area(), **columns)
    unit_prices = offers.selectExpr(
        *passthrough, *columns, "price / area AS price_per_m2"
    )
    return checkpoint(unit_prices.where("price_per_m2 IS NOT NULL"))


def market_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price per square metre statistics by date, site and room count.

    A null ``site`` or ``rooms`` marks a subtotal row.
    """
    rooms = coalesce(main_text(ROOMS), lit(""))
    offers = _get_unit_prices(
        read_table(spark, data_dir, "flat_records"), *CRAWL_KEYS, rooms=rooms
    )
    grouping_sets_sql = (
        "stack(4, site, rooms, site, NULL, NULL, rooms, NULL, NULL) AS (site, rooms)"
    )
    return exact_quantiles(
        offers.selectExpr("snapshot_date", grouping_sets_sql, "price_per_m2"),
        ["snapshot_date", "site", "rooms"],
        "price_per_m2",
        {"p10": 0.1, "median": 0.5, "p90": 0.9},
    ).withColumnRenamed("count", "offers")


def price_outliers(spark: SparkSession, data_dir: str, factor: float = 4) -> DataFrame:
    """Return offers priced over ``factor`` times above or below the crawl's median per square metre."""
    offers = _get_unit_prices(
        read_table(spark, data_dir, "flat_records"), *DETAIL_KEYS, "price"
    )
    medians = exact_quantiles(offers, CRAWL_KEYS, "price_per_m2", {"site_median": 0.5})
    unit_price = col("price_per_m2")
    median = col("site_median")
    side = when(unit_price > median * factor, "high").when(
        unit_price < median / factor, "low"
    )
    return (
        join_with_adaptive_skew(
            offers,
            broadcast_if_small(medians.drop("count", "mean")),
            CRAWL_KEYS,
            "inner",
        )
        .withColumn("side", side)
        .where("side IS NOT NULL")
    )


def cheapest_flats_per_station(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the ``k`` cheapest flats per metro station and snapshot, breaking ties by URL."""
    offers = deduplicate_crawl_urls(
        read_table(spark, data_dir, "flat_records"),
        price=price(),
        station=main_text(METRO),
        travel_time=main_text(METRO, 2),
    ).dropna(subset=["price", "station"])
    return top_k_per_key(offers, [*CRAWL_KEYS, "station"], ["price", "url"], k).select(
        *CRAWL_KEYS, "station", "place", "url", "price", "travel_time"
    )
