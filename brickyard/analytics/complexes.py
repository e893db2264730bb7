"""Historical and geospatial reports on complexes, their builders and their flats."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    lower,
    max_by,
    min_by,
    months_between,
    struct,
    when,
)

from brickyard.analytics.calendar import item_history_window, build_crawl_calendar
from brickyard.functions.measures import position
from brickyard.functions.text import strip
from brickyard.operators.keyed import broadcast_if_small, join_with_adaptive_skew
from brickyard.operators.proximity import cluster_by_distance, find_nearest_neighbours
from brickyard.operators.quantiles import exact_quantiles
from brickyard.operators.reshape import union_batches
from brickyard.records.typed import (
    COMPLEX_NAME,
    ITEM_KEYS,
    area,
    due_date,
    deduplicate_crawl_urls,
    get_latest_per_url,
    main_text,
    price,
)
from brickyard.sources.tables import CRAWL_KEYS, DETAIL_KEYS, read_table
from brickyard.workspace import checkpoint

# Fields tracked in the change log, mapped to their source column paths.
TRACKED_FIELDS = {
    "name": "name",
    "white": "white",
    "black": "black",
    "sales_status": "sales_status",
    "builder": "builder.name",
}


def complex_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes to each complex's name, badges, sales status or builder between observations."""
    tracked_values = array(*TRACKED_FIELDS.values())
    observations = deduplicate_crawl_urls(
        read_table(spark, data_dir, "complex_records"), new_value=tracked_values
    )
    comparison_columns = {
        "previous_date": lag("snapshot_date").over(item_history_window()),
        "old_value": lag("new_value").over(item_history_window()),
        "field": lit(list(TRACKED_FIELDS)),
    }
    exploded_fields = inline(arrays_zip("field", "old_value", "new_value"))
    return (
        observations.withColumns(comparison_columns)
        .where("previous_date IS NOT NULL")
        .select(*ITEM_KEYS, "snapshot_date", "previous_date", exploded_fields)
        .where("NOT old_value <=> new_value")
        .select(
            *ITEM_KEYS,
            "snapshot_date",
            "field",
            "previous_date",
            "old_value",
            "new_value"
        )
    )


def deadline_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and by how many quarters each complex's completion was postponed."""
    return (
        deduplicate_crawl_urls(
            read_table(spark, data_dir, "complex_records"), due=due_date()
        )
        .where("due IS NOT NULL")
        .withColumn("postponed", col("due") > lag("due").over(item_history_window()))
        .groupBy(*ITEM_KEYS)
        .agg(
            count("*").alias("observations"),
            min_by("due", "snapshot_date").alias("first_due"),
            max_by("due", "snapshot_date").alias("last_due"),
            count_if("postponed").alias("postponements"),
        )
        .withColumn(
            "quarters_slipped",
            (months_between("last_due", "first_due") / 3).cast("int"),
        )
    )


def builder_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics per builder across sites, using the latest state of each complex."""
    builder = lower(strip("builder.name")).alias("builder")
    state = struct(builder, "white", "black", "people.score")
    due_observed_date = when(isnotnull("due"), col("snapshot_date"))
    return (
        deduplicate_crawl_urls(
            read_table(spark, data_dir, "complex_records"), state=state, due=due_date()
        )
        .groupBy(*ITEM_KEYS)
        .agg(
            max_by("state", "snapshot_date").alias("state"),
            (max_by("due", due_observed_date) > min_by("due", due_observed_date)).alias(
                "postponed"
            ),
        )
        .select("site", "state.*", "postponed")
        .where("builder != ''")
        .groupBy("builder")
        .agg(
            expr("count(*) AS complexes"),
            expr("count(DISTINCT site) AS sites"),
            expr("count_if(white = 'W') AS white_listed"),
            expr("count_if(black = 'B') AS black_listed"),
            expr("avg(score) AS mean_score"),
            expr("count_if(postponed) AS postponed"),
        )
    )


def _get_as_of_complex_dates(flats: DataFrame, complexes: DataFrame) -> DataFrame:
    """Map each crawl to ``complex_date``, its site's latest complex crawl on or before that day."""
    complex_dates = complexes.selectExpr(*CRAWL_KEYS, "snapshot_date AS day")
    crawls = union_batches(flats.select(*CRAWL_KEYS), complex_dates)
    as_of_window = Window.partitionBy("site").orderBy("snapshot_date")
    crawl_dates = crawls.groupBy(*CRAWL_KEYS).agg(F.max("day").alias("day"))
    return crawl_dates.select(
        *CRAWL_KEYS, F.max("day").over(as_of_window).alias("complex_date")
    )


def join_complexes_as_of(
    flats: DataFrame, complexes: DataFrame, **columns: Column
) -> DataFrame:
    """Return each offer with ``columns`` and its complex's attributes as of the snapshot date.

    Flats reference their complex only by name. If several ``candidates`` share the name, the one
    with the smallest URL is selected.
    """
    attributes = expr("struct(builder.name AS builder_name, black, sales_status)")
    # Aggregate the URL separately so that Spark can prune the attributes when they are unused.
    candidate_aggs = F.min("url").alias("complex_url"), min_by("facts", "url").alias(
        "facts"
    )
    complexes_by_name = (
        deduplicate_crawl_urls(complexes, name=col("name"), facts=attributes)
        .groupBy("site", col("snapshot_date").alias("complex_date"), "name")
        .agg(count("*").alias("candidates"), *candidate_aggs)
    )
    offers = deduplicate_crawl_urls(flats, name=main_text(COMPLEX_NAME), **columns)
    dated_offers = join_with_adaptive_skew(
        offers,
        broadcast_if_small(_get_as_of_complex_dates(flats, complexes)),
        CRAWL_KEYS,
    )
    candidates_sql = "coalesce(candidates, 0) AS candidates"
    return join_with_adaptive_skew(
        dated_offers, complexes_by_name, ["site", "complex_date", "name"]
    ).selectExpr(
        *DETAIL_KEYS, *columns, "complex_date", candidates_sql, "complex_url", "facts.*"
    )


def flats_with_complex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich offers with their complex's point-in-time builder, blacklist badge and sales status."""
    flats = read_table(spark, data_dir, "flat_records")
    return join_complexes_as_of(flats, read_table(spark, data_dir, "complex_records"))


def complex_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory, additions, removals and median unit price per complex and snapshot.

    A flat counts as added or removed only when it appears on or disappears from its site, not when
    its complex changes. ``absorption`` is the share of the previous inventory that was removed.
    """
    flats = read_table(spark, data_dir, "flat_records")
    complexes = read_table(spark, data_dir, "complex_records")
    offers = join_complexes_as_of(flats, complexes, price_per_m2=price() / area())
    offers = checkpoint(offers.select(*DETAIL_KEYS, "complex_url", "price_per_m2"))
    keys = [*CRAWL_KEYS, "complex_url"]
    snapshot_date = col("snapshot_date")
    in_previous_crawl = (
        lag(snapshot_date).over(item_history_window()).eqNullSafe(col("previous_date"))
    )
    in_next_crawl = (
        lead(snapshot_date).over(item_history_window()).eqNullSafe(col("next_date"))
    )
    # Emit two rows per offer: current inventory for its crawl, previous inventory for the next.
    inventory_sql = """stack(2, snapshot_date, previous_date IS NOT NULL, true, NOT was_offered,
                       next_date, true, false, NOT stays)
              AS (snapshot_date, has_previous, is_stock, moved)"""
    inventory_changes = (
        join_with_adaptive_skew(
            offers, build_crawl_calendar(flats), CRAWL_KEYS, "inner"
        )
        .withColumns({"was_offered": in_previous_crawl, "stays": in_next_crawl})
        .selectExpr("site", "complex_url", inventory_sql)
        .dropna(subset=keys)
        .groupBy(*keys, "has_previous")
        .agg(
            expr("count_if(is_stock) AS offers"),
            expr("IF(has_previous, count_if(is_stock AND moved), NULL) AS added"),
            expr("IF(has_previous, count_if(NOT is_stock AND moved), NULL) AS removed"),
            expr("avg(int(moved)) FILTER (WHERE NOT is_stock) AS absorption"),
        )
    )
    quantiles = {"median_per_m2": 0.5}
    medians = exact_quantiles(
        offers.dropna(), keys, "price_per_m2", quantiles, mostly_small=True
    )
    return inventory_changes.join(medians, keys, "left").drop(
        "has_previous", "count", "mean"
    )


def get_complex_coordinates(records: DataFrame) -> DataFrame:
    """Return ``lat`` and ``lon`` for each complex whose latest record has valid coordinates."""
    latest = get_latest_per_url(records, gps=col("address.gps"))
    coordinates = latest.select(*ITEM_KEYS, inline(array(position(col("gps")))))
    return coordinates.where("lat IS NOT NULL")


def nearby_complexes(
    spark: SparkSession, data_dir: str, k: int = 5, radius: int = 2000
) -> DataFrame:
    """Find each complex's ``k`` nearest neighbours within ``radius`` metres, as comparables."""
    points = get_complex_coordinates(read_table(spark, data_dir, "complex_records"))
    return find_nearest_neighbours(points, k, radius)


def complex_neighbourhoods(
    spark: SparkSession, data_dir: str, radius: int = 800
) -> DataFrame:
    """Cluster complexes into development areas by single linkage within ``radius`` metres."""
    points = get_complex_coordinates(read_table(spark, data_dir, "complex_records"))
    return cluster_by_distance(points, radius)
