"""Track flat additions, removals and price changes across snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    expr,
    lag,
    lead,
    lit,
    log,
    max_by,
    product,
    when,
)

from brickyard.analytics.calendar import item_history_window, build_crawl_calendar
from brickyard.operators.keyed import join_with_adaptive_skew
from brickyard.records.typed import ITEM_KEYS, deduplicate_crawl_urls, price
from brickyard.sources.tables import CRAWL_KEYS, read_table


def build_offer_history(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each offer's ``price`` with calendar columns and its status in adjacent crawls.

    ``continued`` and ``continues`` flag whether the flat is in the site's previous and next crawl,
    respectively. ``old_price`` is its price in the previous crawl.
    """
    window = item_history_window()
    crawl_number = col("crawl_number")
    in_previous_crawl = lag(crawl_number).over(window).eqNullSafe(crawl_number - 1)
    return join_with_adaptive_skew(
        deduplicate_crawl_urls(records, price=price()), calendar, CRAWL_KEYS, "inner"
    ).withColumns(
        {
            "continued": in_previous_crawl,
            "continues": lead(crawl_number).over(window).eqNullSafe(crawl_number + 1),
            "old_price": when(in_previous_crawl, lag("price").over(window)),
        }
    )


def flat_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flats added, removed or repriced between each site's consecutive snapshots."""
    records = read_table(spark, data_dir, "flat_records")
    added_or_repriced_sql = """CASE WHEN previous_date IS NULL THEN NULL WHEN NOT continued THEN 'added'
                         WHEN NOT price <=> old_price THEN 'repriced' END"""
    removed_sql = "IF(next_date IS NULL OR continues, NULL, 'removed')"
    changes_sql = f"""stack(2, snapshot_date, previous_date, {added_or_repriced_sql}, old_price, price,
                           next_date, snapshot_date, {removed_sql}, price, NULL)
                  AS (snapshot_date, previous_date, change, old_price, new_price)"""
    return (
        build_offer_history(records, build_crawl_calendar(records))
        .selectExpr(*ITEM_KEYS, changes_sql)
        .where("change IS NOT NULL")
        .select(*CRAWL_KEYS, "url", "previous_date", "change", "old_price", "new_price")
    )


def flat_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous listing period at a single price."""
    records = read_table(spark, data_dir, "flat_records")
    period_start = expr(
        "max(IF(continued AND price <=> old_price, NULL, snapshot_date))"
    )
    return (
        build_offer_history(records, build_crawl_calendar(records))
        .withColumn("valid_from", period_start.over(item_history_window()))
        .groupBy(*ITEM_KEYS, "valid_from")
        .agg(
            max_by("next_date", "snapshot_date").alias("valid_to"),
            F.max("price").alias("price"),
            count("*").alias("snapshots"),
        )
    )


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per site from flats matched across consecutive crawls."""
    records = read_table(spark, data_dir, "flat_records")
    log_growth = log(col("price") / col("old_price"))
    cumulative_growth = F.sum("growth").over(
        Window.partitionBy("site").orderBy("snapshot_date")
    )
    return (
        build_offer_history(records, build_crawl_calendar(records))
        .groupBy(*CRAWL_KEYS)
        .agg(count(log_growth).alias("pairs"), avg(log_growth).alias("growth"))
        .select(
            *CRAWL_KEYS,
            "pairs",
            exp("growth").alias("ratio"),
            (100 * exp(coalesce(cumulative_growth, lit(0.0)))).alias("price_index"),
        )
    )


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's Kaplan-Meier curve of days on market, censoring flats still listed."""
    records = read_table(spark, data_dir, "flat_records")
    listing_periods = (
        records.groupBy(*ITEM_KEYS)
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("snapshot_date"),
        )
        .groupBy(*CRAWL_KEYS, "first_seen")
        .agg(count("*").alias("flats"))
    )
    site_window = Window.partitionBy("site")
    at_risk = expr("sum(removed + still_open)").over(site_window.orderBy(desc("days")))
    survival = product(expr("1 - removed / at_risk")).over(site_window.orderBy("days"))
    return (
        join_with_adaptive_skew(
            listing_periods, build_crawl_calendar(records), CRAWL_KEYS, "inner"
        )
        .groupBy(
            "site",
            expr("datediff(coalesce(next_date, snapshot_date), first_seen) AS days"),
        )
        .agg(
            expr("sum(IF(next_date IS NULL, 0, flats)) AS removed"),
            expr("sum(IF(next_date IS NULL, flats, 0)) AS still_open"),
        )
        .withColumn("at_risk", at_risk)
        .withColumn("survival", survival)
        .select("site", "days", "at_risk", "removed", "still_open", "survival")
    )
