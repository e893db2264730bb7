"""Approximate distinct counts, quantiles and frequent values using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    xxhash64,
)

from brickyard.records.flats import explode_attributes
from brickyard.records.typed import deduplicate_crawl_urls, price
from brickyard.sources.stored import PartitionedTable
from brickyard.sources.tables import CRAWL_KEYS, read_table
from brickyard.workspace import new_temp_path

PERCENTILES = (5, 25, 50, 75, 95)

# 2^14 registers take 16 KB and give a standard error of 0.8%.
_HLL_PRECISION = 14
# Quantile rank error is at most 1 / 2000 of the group size.
_QUANTILE_ACCURACY = 2000
# The count error per value is at most 0.1% of the field's row count.
_TRACKED_VALUES = 3000
_COUNT_ERROR = 0.001


def url_summaries(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table that stores one HyperLogLog sketch of URLs per site and day."""
    schema = "site string, snapshot_date date, urls binary"
    return PartitionedTable(spark, f"{output}/url_summaries", schema, ["snapshot_date"])


def build_url_sketches(records: DataFrame) -> DataFrame:
    sketch = hll_sketch_agg(xxhash64("url"), _HLL_PRECISION)
    return records.groupBy(*CRAWL_KEYS).agg(sketch.alias("urls"))


def estimate_distinct_by_quarter(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct flats per site and quarter.

    A null ``site`` or ``quarter`` marks a subtotal row.
    """
    return (
        sketches.withColumn("quarter", trunc("snapshot_date", "quarter"))
        .cube("site", "quarter")
        .agg(
            count("*").alias("crawls"),
            hll_sketch_estimate(hll_union_agg("urls")).alias("flats"),
        )
    )


def approx_distinct_flats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one URL sketch per crawl, then estimate distinct flats per site and quarter."""
    sketch_table = url_summaries(spark, output or new_temp_path(spark, "summaries"))
    sketch_table.replace(
        build_url_sketches(read_table(spark, data_dir, "flat_records"))
    )
    return estimate_distinct_by_quarter(sketch_table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of asking prices for every snapshot, per site and overall (null site)."""
    offers = deduplicate_crawl_urls(
        read_table(spark, data_dir, "flat_records"), price=price()
    ).dropna()
    quantiles = percentile_approx(
        "price", [p / 100 for p in PERCENTILES], _QUANTILE_ACCURACY
    )
    price_by_percentile = map_from_arrays(lit(list(PERCENTILES)), "prices")
    return (
        offers.groupingSets([CRAWL_KEYS, ["snapshot_date"]], *CRAWL_KEYS)
        .agg(count("*").alias("offers"), quantiles.alias("prices"))
        .select("*", explode(price_by_percentile).alias("percent", "price"))
        .select("snapshot_date", "site", "percent", "offers", "price")
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.05
) -> DataFrame:
    """Find values that account for at least ``share`` of a flat attribute's rows, in one pass.

    There are no false negatives, but values up to twice the count error below ``share`` may appear.
    """
    threshold = share - _COUNT_ERROR
    top_k_sql = f"approx_top_k(value, {int(1 / (threshold - _COUNT_ERROR)) + 1}, {_TRACKED_VALUES})"
    return (
        explode_attributes(read_table(spark, data_dir, "flat_records"))
        .groupBy("field")
        .agg(count("*").alias("field_rows"), expr(top_k_sql).alias("top"))
        .select("field", "field_rows", inline("top"))
        .where(col("count") >= threshold * col("field_rows"))
        .selectExpr("field", "item AS value", "field_rows", "count AS occurrences")
    )
