"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    get,
    log,
    sort_array,
    struct,
    when,
)

from brickyard.operators.keyed import broadcast_if_small, join_with_adaptive_skew
from brickyard.workspace import checkpoint

# Histogram buckets per log unit, coarsest first. Values in a coarse bucket differ by less than
# 0.1%, and a bucket at the finest resolution can hold only a few thousand distinct doubles.
_RESOLUTIONS = (2**10, 2**20, 2**30, 2**40)
# Up to about this size, a group has nearly as many coarse buckets as values.
_SMALL_GROUP_ROWS = _RESOLUTIONS[0]


def _contains_rank(rank: Column) -> Column:
    """Check whether a zero-based rank lies in the range ``[before, before + rows)``."""
    return (rank >= col("before")) & (rank < expr("before + rows"))


def _with_bucket_offsets(buckets: DataFrame, order_by: str) -> DataFrame:
    """Advance ``before`` from the offset of the parent ``band`` to the offset of each bucket."""
    running_total = F.sum("rows").over(
        Window.partitionBy("group", "band").orderBy(order_by)
    )
    return buckets.withColumn("before", running_total + expr("before - rows"))


def _find_target_buckets(values: DataFrame, places: Iterable[Column]) -> DataFrame:
    """Build a histogram over ``part`` and keep the buckets that contain a rank in ``places``."""
    buckets = values.groupBy(*values.drop("value").columns).agg(
        F.count("*").alias("rows"),
        F.sum("value").alias("sum"),
        (F.min("value") < F.max("value")).alias("varied"),
    )
    if "count" not in values.columns:
        window = Window.partitionBy("group")
        count = F.sum("rows").over(window)
        buckets = buckets.withColumns(
            {"count": count, "mean": F.sum("sum").over(window) / count}
        )
    conditions = [
        _contains_rank(floor(rank)) | _contains_rank(ceil(rank)) for rank in places
    ]
    return _with_bucket_offsets(buckets, "part").where(reduce(or_, conditions))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    max_bucket_rows: int = 1_000_000,
    mostly_small: bool = False,
) -> DataFrame:
    """Compute ``count``, ``mean`` and the named quantiles of a positive column for each key.

    Quantiles are linearly interpolated at rank ``p * (count - 1)``, like Spark's ``percentile``,
    but without collecting a large group in memory. A histogram locates the narrow buckets that
    contain the target ranks and is refined while any of them is too large. Only the distinct values
    in the final buckets are sorted. ``df`` is scanned once per histogram, plus one final pass.

    A small group's histogram is larger than its data. With ``mostly_small``, groups are counted
    first and histograms are built only for the large ones. The result is the same.
    """
    places = {name: (col("count") - 1) * p for name, p in probabilities.items()}
    values = df.select(struct(*keys).alias("group"), col(value_col).alias("value"))
    if not mostly_small:
        return _histogram_quantiles(values, places, max_bucket_rows)

    group_sizes = values.groupBy("group").count()
    large_groups = broadcast_if_small(
        group_sizes.where(col("count") > _SMALL_GROUP_ROWS).select("group")
    )
    if large_groups.isEmpty():
        return _by_sorting(values, places)
    small_group_values = join_with_adaptive_skew(
        values, large_groups, ["group"], "left_anti"
    )
    large_group_values = checkpoint(
        join_with_adaptive_skew(values, large_groups, ["group"], "left_semi")
    )
    return _by_sorting(small_group_values, places).unionByName(
        _histogram_quantiles(large_group_values, places, max_bucket_rows)
    )


def _interpolate(low: Column, high: Column, rank: Column) -> Column:
    return low + (high - low) * (rank - floor(rank))


def _by_sorting(values: DataFrame, places: Mapping[str, Column]) -> DataFrame:
    """Compute quantiles in one shuffle by sorting each group in memory. Groups must be small."""

    def compute_quantile(rank: Column) -> Column:
        low, high = (
            get("sorted", round_func(rank).cast("int")) for round_func in (floor, ceil)
        )
        return _interpolate(low, high, rank)

    groups = values.groupBy("group").agg(
        F.count("*").alias("count"),
        avg("value").alias("mean"),
        sort_array(collect_list("value")).alias("sorted"),
    )
    quantiles = [compute_quantile(rank).alias(name) for name, rank in places.items()]
    return groups.select("group.*", "count", "mean", *quantiles)


def _histogram_quantiles(
    values: DataFrame, places: Mapping[str, Column], max_bucket_rows: int
) -> DataFrame:
    """Compute quantiles for groups of any size by iteratively refining a histogram."""
    values = values.selectExpr("*", "0L AS band", "0L AS before")
    for resolution in _RESOLUTIONS:
        values = values.withColumn("part", floor(log("value") * resolution))
        buckets = broadcast_if_small(_find_target_buckets(values, places.values()))
        values = join_with_adaptive_skew(
            values.select("group", "part", "value"), buckets, ["group", "part"], "inner"
        )
        values = values.selectExpr(
            "group", "part AS band", "before", "count", "mean", "value"
        )
        if buckets.where(f"varied AND rows > {max_bucket_rows}").isEmpty():
            break

    def compute_quantile(rank: Column) -> Column:
        low = F.max(when(_contains_rank(floor(rank)), col("value")))
        high = F.max(when(_contains_rank(ceil(rank)), col("value")))
        return _interpolate(low, high, rank)

    return (
        _with_bucket_offsets(
            values.groupBy(*values.columns).agg(F.count("*").alias("rows")), "value"
        )
        .groupBy("group", "count", "mean")
        .agg(*[compute_quantile(rank).alias(name) for name, rank in places.items()])
        .select("group.*", "count", "mean", *places)
    )
