"""Track schema drift in flat page labels, which determine the published columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    lag,
    map_keys,
    size,
    struct,
    transform_values,
    when,
    xxhash64,
)

from brickyard.analytics.calendar import item_history_window, build_crawl_calendar
from brickyard.functions.maps import merge_maps, prefix_keys, drop_null_values
from brickyard.functions.text import normalize_words
from brickyard.operators.graph import label_components
from brickyard.operators.keyed import join_with_adaptive_skew
from brickyard.records.flats import (
    HOUSE_PREFIX,
    MAIN_PREFIX,
    PREFIXES,
    explode_attributes,
)
from brickyard.records.typed import deduplicate_crawl_urls
from brickyard.sources.tables import CRAWL_KEYS, POSITION_KEYS, read_table
from brickyard.workspace import checkpoint


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's fill rate and status (initial, added, kept or dropped) per crawl."""
    # Emit an extra null-prefix row per record, so the null field's count is the crawl size.
    label_groups_sql = f"stack(3, '{MAIN_PREFIX}', main, '{HOUSE_PREFIX}', house, NULL, array(string(NULL)))"
    field_counts = checkpoint(
        read_table(spark, data_dir, "flat_records")
        .select(
            *POSITION_KEYS,
            *[map_keys(drop_null_values(group)).alias(group) for group in PREFIXES],
        )
        .dropDuplicates(POSITION_KEYS)
        .selectExpr(*CRAWL_KEYS, f"{label_groups_sql} AS (prefix, labels)")
        .select(*CRAWL_KEYS, "prefix", explode("labels").alias("label"))
        .groupBy(*CRAWL_KEYS, concat("prefix", "label").alias("field"))
        .agg(count("*").alias("records"))
    )
    crawl_sizes = field_counts.where("field IS NULL").selectExpr(
        *CRAWL_KEYS, "records AS crawl_size"
    )
    crawls = crawl_sizes.join(build_crawl_calendar(crawl_sizes), list(CRAWL_KEYS))
    carry_forward_sql = "stack(2, snapshot_date, records, false, next_date, 0L, true)"
    field_presence = (
        join_with_adaptive_skew(
            field_counts.where("field IS NOT NULL"), crawls, CRAWL_KEYS, "inner"
        )
        .selectExpr(
            "site",
            "field",
            f"{carry_forward_sql} AS (snapshot_date, records, inherited)",
        )
        .groupBy(*CRAWL_KEYS, "field")
        .agg(F.sum("records").alias("records"), F.max("inherited").alias("inherited"))
    )
    change_sql = """CASE WHEN previous_date IS NULL THEN 'initial' WHEN NOT inherited THEN 'added'
                     WHEN records = 0 THEN 'dropped' ELSE 'kept' END AS change"""
    return join_with_adaptive_skew(
        field_presence, crawls, CRAWL_KEYS, "inner"
    ).selectExpr(
        *CRAWL_KEYS, "field", "records", "records / crawl_size AS share", change_sql
    )


def _value_hashes() -> Column:
    """Map a record's fields to hashes of their values, which suffice for equality checks."""

    def hash_values(group: str) -> Column:
        return transform_values(
            drop_null_values(group), lambda _, value: xxhash64(value)
        )

    return merge_maps(
        *[prefix_keys(hash_values(group), prefix) for group, prefix in PREFIXES.items()]
    )


def detect_label_renames(
    offers: DataFrame, min_flats: int, min_share: float
) -> DataFrame:
    """Return pairs of normalized labels where ``src`` was renamed to ``dst``.

    A replacement occurs when a flat loses a label and gains exactly one other with the same value.
    A rename requires at least ``min_flats`` replacements, accounting for at least ``min_share`` of
    the label's removals.
    """
    transitions = offers.withColumn(
        "before", lag("attributes").over(item_history_window())
    )
    removed_fields_sql = "explode(map_filter(before, (field, _) -> NOT map_contains_key(attributes, field)))"
    candidates_sql = """map_keys(map_filter(attributes,
               (field, held) -> held = value AND NOT map_contains_key(before, field)))"""
    replacement = when(size("heirs") == 1, col("heirs")[0])
    return (
        transitions.selectExpr("attributes", "before", removed_fields_sql)
        .selectExpr("key", f"{candidates_sql} AS heirs")
        .groupBy(
            normalize_words("key").alias("src"),
            normalize_words(replacement).alias("dst"),
        )
        .agg(count("*").alias("flats"))
        .where("NOT src <=> dst")
        .groupBy("src")
        .agg(
            F.max(struct("flats", "dst")).alias("best"), F.sum("flats").alias("losses")
        )
        .where(f"best.flats >= greatest({min_flats}, {min_share} * losses)")
        .select("src", "best.dst")
        .dropna()
    )


def label_rename_mapping(
    spark: SparkSession, data_dir: str, min_flats: int = 3, min_share: float = 0.6
) -> DataFrame:
    """Map every field to a ``canonical_field`` to align schemas across snapshots.

    Fields are grouped if they differ only in case, ё, punctuation and spaces, or if a rename was
    detected between them. The canonical field is the most recently used, with ties broken by
    frequency. ``relation`` is 'canonical', 'spelling' or 'renamed'.
    """
    records = read_table(spark, data_dir, "flat_records")
    field_usage = (
        explode_attributes(records, "snapshot_date")
        .groupBy("field")
        .agg(
            count("*").alias("records"),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
        .withColumn("node", normalize_words("field"))
        .withColumn("rank", expr("struct(-unix_date(last_seen), -records, field)"))
    )
    edges = detect_label_renames(
        deduplicate_crawl_urls(records, attributes=_value_hashes()),
        min_flats,
        min_share,
    )
    canonical = col("least_name.field")
    relation = (
        when(col("field") == canonical, "canonical")
        .when(normalize_words("field") == normalize_words(canonical), "spelling")
        .otherwise("renamed")
    )
    return label_components(field_usage, edges, "rank").select(
        "field",
        canonical.alias("canonical_field"),
        relation.alias("relation"),
        "records",
        "first_seen",
        "last_seen",
    )
