"""Exact nearest neighbour search and distance clustering, without all-pairs joins in dense areas.

Both operators take one row per ``site`` and ``url`` with ``lat`` and ``lon``, and only compare
points within the same site. Points with identical coordinates are first merged into one location,
and the grid is refined wherever locations are dense.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    posexplode,
    struct,
)

from brickyard.functions.geo import to_cartesian, metres_between
from brickyard.operators.graph import label_components
from brickyard.operators.keyed import (
    top_k_per_key,
    join_with_adaptive_skew,
    repartition_for_fanout,
)
from brickyard.operators.reshape import union_batches
from brickyard.workspace import checkpoint

_LOCATION_KEYS = ("site", "lat", "lon")
_AXES = "xyz"
# The smallest cell size in the neighbour search is the radius halved this many times.
_GRID_SUBDIVISIONS = 10
# Two cells are compared by brute force if either has at most this many locations.
_SPARSE_CELL_THRESHOLD = 32
_MAX_REFINEMENTS = 12
# Covers floating-point error and the arc-chord length difference for up to several kilometres.
_TOLERANCE_M = 0.001


def _with_cartesian_coords(points: DataFrame) -> DataFrame:
    return points.withColumns(to_cartesian(col("lat"), col("lon")))


def _format_per_axis(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(axis=axis) for axis in _AXES)


def _grid_cell(cell_size: str | float) -> Column:
    """Return the indices of the cubic grid cell that contains the row's point."""
    return expr(f"array({_format_per_axis(f'floor({{axis}} / ({cell_size}))')})")


def _explode_nearby_cells(
    df: DataFrame, search_radius: str | float, cell_size: str | float
) -> DataFrame:
    """Explode each point into one row per grid ``cell`` within ``search_radius`` on every axis."""
    for axis in _AXES:
        first, last = (
            f"floor(({axis} {sign} {search_radius}) / ({cell_size}))" for sign in "-+"
        )
        df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS cell_{axis}")
    index_cols = [f"cell_{axis}" for axis in _AXES]
    return df.withColumn("cell", array(*index_cols)).drop(*index_cols)


def _vector_norm_sql(component: str) -> str:
    """Build SQL for a vector's Euclidean norm from a template of its component along ``{axis}``."""
    return f"sqrt({_format_per_axis(f'pow({component}, 2)', ' + ')})"


def _compute_bounding_boxes(
    cells: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Aggregate each cell's locations into a ``box`` of total weight and per-axis bounds."""
    bounds = _format_per_axis("min({axis}) AS low_{axis}, max({axis}) AS high_{axis}")
    box = expr(f"struct(cell, sum({weight}) AS weight, {bounds}) AS box")
    return cells.groupBy(*keys, "cell").agg(box)


def _metres_to_other() -> Column:
    return metres_between(col("lat"), col("lon"), col("other.lat"), col("other.lon"))


def find_nearest_neighbours(points: DataFrame, k: int, radius: int) -> DataFrame:
    """Return each point's ``k`` nearest neighbours within ``radius``, by whole ``metres`` then URL.

    If a location's cell already contains ``k`` other points, its search radius is limited to the
    farthest corner of their bounding box. Dense areas are therefore searched on a finer grid, and
    the number of candidate pairs grows linearly rather than quadratically with the point count.
    """
    points = checkpoint(points)
    locations = top_k_per_key(points, _LOCATION_KEYS, ["url"], k + 1).groupBy(
        *_LOCATION_KEYS
    )
    locations = _with_cartesian_coords(
        checkpoint(
            repartition_for_fanout(
                locations.agg(collect_list("url").alias("urls")), _LOCATION_KEYS
            )
        )
    )

    cell_size = f"double({radius}) / shiftleft(1, level)"
    levels = locations.selectExpr(
        "*", f"explode(sequence(0, {_GRID_SUBDIVISIONS})) AS level"
    )
    cells = levels.withColumn("cell", _grid_cell(cell_size))
    dense_cells = _compute_bounding_boxes(cells, ["site", "level"], "size(urls)").where(
        f"box.weight > {k}"
    )
    # Add one metre to include points that tie with the last neighbour after rounding.
    corner_distance = _vector_norm_sql(
        "greatest({axis} - box.low_{axis}, box.high_{axis} - {axis})"
    )
    search_radius = expr(
        f"min(least({corner_distance}, {radius})) + {1 + _TOLERANCE_M} AS reach"
    )
    query_points = (
        join_with_adaptive_skew(cells, dense_cells, ["site", "level", "cell"])
        .where("level = 0 OR box IS NOT NULL")
        .groupBy(*_LOCATION_KEYS, *_AXES)
        .agg(F.max("level").alias("level"), search_radius)
    )

    target = struct("lat", "lon", *_AXES, "urls").alias("other")
    targets = levels.select(
        "site", "level", _grid_cell(f"2 * {cell_size}").alias("cell"), target
    )
    candidates = (
        _explode_nearby_cells(
            repartition_for_fanout(query_points, _LOCATION_KEYS),
            "reach",
            f"2 * {cell_size}",
        )
        .join(targets, ["site", "level", "cell"])
        .where(_vector_norm_sql("{axis} - other.{axis}") + " <= reach")
        .select(*_LOCATION_KEYS, _metres_to_other().alias("metres"), "other.urls")
        .withColumn("neighbour_url", explode("urls"))
    )
    top_candidates = (
        top_k_per_key(candidates, _LOCATION_KEYS, ["metres", "neighbour_url"], k + 1)
        .where(col("metres") <= radius)
        .groupBy(*_LOCATION_KEYS)
        .agg(
            expr("sort_array(collect_list(struct(metres, neighbour_url))) AS shortlist")
        )
    )
    nearest = expr(
        f"slice(filter(shortlist, near -> near.neighbour_url != url), 1, {k})"
    )
    return (
        join_with_adaptive_skew(points, top_candidates, _LOCATION_KEYS, "inner")
        .select("site", "url", posexplode(nearest))
        .selectExpr(
            "site", "url", "pos + 1 AS place", "col.neighbour_url", "col.metres"
        )
    )


def cluster_by_distance(points: DataFrame, radius: int) -> DataFrame:
    """Cluster points by single linkage, with a distance threshold of ``radius`` whole metres.

    Adds ``area_url`` (the cluster's minimum URL) and ``area_size``. Grid cells are small enough
    that all points in a cell are connected, so the graph has one node per cell, not per point.
    """
    cell_size = radius / math.sqrt(3)
    points = _with_cartesian_coords(checkpoint(points))
    cell_key = struct("site", _grid_cell(cell_size).alias("cell"))
    members = points.select("site", "url", cell_key.alias("node"))
    edges = _find_connected_cells(
        points.select(*_LOCATION_KEYS, *_AXES).distinct(), cell_size, radius
    )
    return label_components(members, edges, "url").selectExpr(
        "site", "url", "least_name AS area_url", "members AS area_size"
    )


def _find_nearby_box_pairs(boxes: DataFrame) -> DataFrame:
    """Return candidate box pairs ``a``, ``b``, including all within two cells on each axis."""
    indexed = boxes.withColumns({axis: boxes.cell[i] for i, axis in enumerate(_AXES)})
    left = _explode_nearby_cells(indexed, 2, 4).selectExpr("site", "cell", "box AS a")
    right = indexed.withColumn("cell", _grid_cell(4)).selectExpr(
        "site", "cell", "box AS b"
    )
    return left.join(right, ["site", "cell"]).where("a.cell < b.cell").drop("cell")


def _find_connected_cells(
    locations: DataFrame, cell_size: float, radius: int
) -> DataFrame:
    """Return ``src``-``dst`` edges between cells with locations within ``radius`` of each other.

    Bounding box distances resolve most pairs. The rest are compared by brute force if either cell
    is sparse, or subdivided and checked again if both are dense.
    """
    threshold = radius + 0.5
    min_distance = _vector_norm_sql(
        "greatest(a.low_{axis} - b.high_{axis}, b.low_{axis} - a.high_{axis}, 0)"
    )
    max_distance = _vector_norm_sql(
        "greatest(a.high_{axis} - b.low_{axis}, b.high_{axis} - a.low_{axis})"
    )

    cells = locations.withColumn("cell", _grid_cell(cell_size))
    pairs = _find_nearby_box_pairs(_compute_bounding_boxes(cells, ["site"])).selectExpr(
        "*", "struct(site, a.cell) AS src", "struct(site, b.cell) AS dst"
    )
    edge_batches = []
    for step in range(1, _MAX_REFINEMENTS + 1):
        use_brute_force = f"least(a.weight, b.weight) <= {_SPARSE_CELL_THRESHOLD} OR {step == _MAX_REFINEMENTS}"
        verdict_sql = f"""CASE WHEN {max_distance} < {threshold - _TOLERANCE_M} THEN 'linked'
                           WHEN {use_brute_force} THEN 'compare' ELSE 'cut' END AS verdict"""
        pairs = checkpoint(
            pairs.where(f"{min_distance} < {threshold + _TOLERANCE_M}").selectExpr(
                "*", verdict_sql
            )
        )
        connected = pairs.where("verdict = 'linked'").select("src", "dst")
        edge_batches += [
            connected,
            _compare_point_distances(pairs.where("verdict = 'compare'"), cells, radius),
        ]

        pairs = pairs.where("verdict = 'cut'").drop("verdict")
        if pairs.isEmpty():
            break
        pairs = pairs.join(connected, ["src", "dst"], "left_anti")
        cells = locations.withColumn(
            "cell", _grid_cell(f"double({cell_size}) / {4**step}")
        )
        subcells = _compute_bounding_boxes(cells, ["site"])
        subcells = subcells.selectExpr(
            "site", "transform(cell, n -> n >> 2) AS whole", "box"
        )
        for box_col in "ab":
            pairs = pairs.withColumn("whole", col(f"{box_col}.cell")).join(
                subcells, ["site", "whole"]
            )
            pairs = pairs.drop(box_col, "whole").withColumnRenamed("box", box_col)
    return union_batches(*edge_batches).distinct()


def _compare_point_distances(
    pairs: DataFrame, cells: DataFrame, radius: int
) -> DataFrame:
    targets = cells.selectExpr(
        "site", "cell AS other_cell", "struct(lat, lon) AS other"
    )
    return (
        pairs.selectExpr("site", "src", "dst", "a.cell", "b.cell AS other_cell")
        .join(cells, ["site", "cell"])
        .join(targets, ["site", "other_cell"])
        .where(_metres_to_other() <= radius)
        .select("src", "dst")
    )
