"""Graph analysis of relisted flats and links between similar flats."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, forall, isnotnull, struct

from brickyard.extract.flats import SIMILAR_HREFS
from brickyard.extract.listings import detail_url
from brickyard.operators.elements import extract_fields
from brickyard.operators.graph import label_components, shortest_depths
from brickyard.operators.keyed import (
    join_with_hot_key_broadcast,
    join_with_adaptive_skew,
)
from brickyard.plans.jobs import (
    FLATS,
    explode_listing_links,
    parse_listing_pages,
    read_archive,
)
from brickyard.records.typed import (
    AREA,
    BUILDING,
    COMPLEX_NAME,
    FLOOR,
    ITEM_KEYS,
    main_text,
)
from brickyard.sources.archive import extract_latest_fetches
from brickyard.sources.tables import DETAIL_KEYS, read_table
from brickyard.workspace import checkpoint

# Listings on the same site that match on all of these are treated as the same physical flat.
FINGERPRINT_LABELS = (COMPLEX_NAME, BUILDING, FLOOR, AREA)


def relisted_flat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs that refer to the same physical flat to avoid double-counting supply.

    Each URL gets an edge to the smallest URL with the same fingerprint rather than to every match.
    """
    fingerprint = array(*map(main_text, FINGERPRINT_LABELS)).alias("fingerprint")
    records = read_table(spark, data_dir, "flat_records")
    fingerprints = checkpoint(records.select(*ITEM_KEYS, fingerprint).distinct())
    complete_fingerprints = fingerprints.where(forall("fingerprint", isnotnull))
    duplicates = (
        complete_fingerprints.groupBy("site", "fingerprint")
        .agg(F.min("url").alias("least_url"), count("*").alias("urls"))
        .where("urls > 1")
    )
    edges = join_with_hot_key_broadcast(
        complete_fingerprints, duplicates, ["site", "fingerprint"], "urls"
    ).selectExpr("struct(site, url) AS src", "struct(site, least_url AS url) AS dst")
    flats = (
        fingerprints.select(*ITEM_KEYS)
        .distinct()
        .withColumn("node", struct(*ITEM_KEYS))
    )
    return label_components(flats, edges, "url").selectExpr(
        *ITEM_KEYS, "least_name AS group_url", "members AS group_size"
    )


def flat_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of similar-flat links from any listed flat to each archived flat.

    Depth is 0 for listed flats and null for unreachable flats. Most flats are listed, so the
    search traverses only the subgraph of flats missing from the listing pages.
    """
    sites, listings, details = read_archive(spark, data_dir, FLATS)
    listed_flats = explode_listing_links(
        parse_listing_pages(FLATS, listings, sites)
    ).where("url IS NOT NULL")
    pages = checkpoint(
        extract_latest_fetches(
            details,
            DETAIL_KEYS,
            partial(extract_fields, fields={"hrefs": SIMILAR_HREFS}),
        )
        .join(
            listed_flats.selectExpr(*DETAIL_KEYS, "true AS listed").distinct(),
            list(DETAIL_KEYS),
            "left",
        )
        .join(sites, "site")
        .withColumn("listed", isnotnull("listed"))
        .select(struct(*DETAIL_KEYS).alias("node"), "root", "hrefs", "listed")
    )
    target_node = col("node").withField("url", detail_url())
    links = pages.withColumn("href", explode("hrefs")).select(
        col("node").alias("src"), "listed", target_node.alias("node")
    )
    links_to_unlisted = checkpoint(
        join_with_adaptive_skew(links, pages.where("NOT listed"), ["node"], "left_semi")
    )
    depths = shortest_depths(
        edges=links_to_unlisted.where("NOT listed").withColumnRenamed("node", "dst"),
        starts=links_to_unlisted.where("listed"),
    )
    return pages.join(depths, "node", "left").selectExpr(
        "node.*", "IF(listed, 0, int(depth) + 1) AS depth"
    )
