import json
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, parse_json, spark_partition_id

from brickyard.operators import graph, quantiles
from brickyard.operators.keyed import (
    broadcast_if_small,
    top_k_per_key,
    join_with_hot_key_broadcast,
    get_latest_per_key,
    join_with_adaptive_skew,
    screen,
)
from brickyard.operators.naming import (
    transliterate_columns,
    assign_column_names,
    generate_unique_names,
)
from brickyard.operators.proximity import cluster_by_distance, find_nearest_neighbours
from brickyard.operators.quantiles import exact_quantiles
from brickyard.operators.reshape import (
    flatten_nested,
    leaves_to_map,
    expand_map_to_columns,
    extract_json_leaves,
)
from tests.by_hand.batches import column_names
from tests.support import assert_same_rows, final_plan, collect_rows

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    return spark.range(90_000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def test_adaptive_skew_join_splits_hot_key_when_joining_an_aggregate(skewed, configure):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    joined_df = join_with_adaptive_skew(
        skewed, get_latest_per_key(skewed, ["key"], ["id"]).toDF("key", "last"), ["key"]
    )
    assert "skew=true" in final_plan(joined_df.agg(F.sum("id"), F.sum("last")))


def test_hot_key_broadcast_keeps_rows_distributed_without_aqe(skewed, configure):
    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    joined_df = join_with_hot_key_broadcast(
        skewed, skewed.groupBy("key").count(), ["key"], "count", hot_rows=1000
    )
    assert joined_df.count() == 90_000
    assert (
        joined_df.where("count = 30000").select(spark_partition_id()).distinct().count()
        == 6
    )


def test_adaptive_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="differ in type"):
        join_with_adaptive_skew(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_screen_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, configure
):
    configure(NO_BROADCAST)
    candidates_df, unmatched_df = screen(
        spark.range(200_000), spark.range(0, 200_000, 2), ["id"]
    )
    assert unmatched_df.where("id % 2 = 0").isEmpty()
    assert 100_000 <= candidates_df.count() == 200_000 - unmatched_df.count() < 100_100
    assert "hashpartitioning(id" not in final_plan(candidates_df.where("id = 0"))


def test_latest_and_top_k_per_key_reduce_before_shuffle(skewed):
    assert "partial_max_by" in final_plan(get_latest_per_key(skewed, ["key"], ["id"]))
    assert "Partial" in final_plan(top_k_per_key(skewed, ["key"], ["id"], 3))


@pytest.mark.parametrize("max_rows, is_broadcast", [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(
    spark, configure, max_rows, is_broadcast
):
    configure(NO_BROADCAST)
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert ("BroadcastHashJoin" in final_plan(joined_df)) == is_broadcast


@settings(database=None)
@given(st.sets(st.text("шщS _2.", min_size=1, max_size=4)))
def test_generated_column_names_are_valid_and_unique(keys):
    assert list(generate_unique_names(sorted(keys))) == list(
        column_names(keys).values()
    )


def test_distributed_column_naming_matches_sequential_reference(spark):
    rng = random.Random(1)
    keys = {"".join(rng.choices("шS _23", k=rng.randint(1, 5))) for _ in range(2000)}
    df = spark.createDataFrame(
        [("job", key) for key in keys], "scope string, source_key string"
    )
    assert_same_rows(
        assign_column_names(df, "scope").drop("scope"), column_names(keys).items()
    )


def test_stable_columns_keep_their_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Шум", "щум", "Площадь, м²"])
    assert transliterate_columns(df).columns == ["Sum", "sum_2", "Plosad___m_"]
    assert transliterate_columns(df, stable=["щум"]).columns[:2] == ["Sum_2", "sum"]


def test_flatten_nested_names_columns_by_path(spark):
    schema = "s struct<a:array<int>, m:map<string,struct<x:int>>>, top map<string,map<string,int>>"
    df = spark.createDataFrame(
        [(([1], {"k.1": (2,)}), {"t": {"u": 3}}), (None, None)], schema
    )
    flattened_df = flatten_nested(df, prefixes={"top": ""})
    assert flattened_df.columns == ["s.a", "s.m.k.1.x", "t.u"]
    assert collect_rows(flattened_df) == [([1], 2, 3), (None, None, None)]


def test_flatten_nested_creates_one_column_per_key_for_large_maps(spark):
    rows = [({f"k{n:04}": n for n in range(2000)},), ({"k1999": -1},)]
    flattened_df = flatten_nested(spark.createDataFrame(rows, "m map<string,int>"))
    assert flattened_df.columns == [f"m.k{n:04}" for n in range(2000)]
    assert collect_rows(flattened_df) == [tuple(range(2000)), (*[None] * 1999, -1)]


def test_expand_map_to_columns_uses_inferred_or_explicit_keys(spark):
    df = spark.createDataFrame(
        [(1, {"a": "x", "b": "y"})], "id int, m map<string,string>"
    )
    assert expand_map_to_columns(df, "m").columns == ["id", "a", "b"]
    explicit_df = expand_map_to_columns(df, "m", {"b": "string", "c": "string"})
    assert explicit_df.first().asDict() == {"id": 1, "b": "y", "c": None}


def test_extract_json_leaves_fully_flattens_deeply_nested_record(spark):
    df = spark.createDataFrame(
        [('{"a":' * 100 + "1" + "}" * 100,), ('{"b":2}',)], "text string"
    )
    paths_df = extract_json_leaves(df, parse_json("text"), []).select("leaves.path")
    assert_same_rows(paths_df, [([".".join("a" * 100)],), (["b"],)])


def test_infers_narrowest_type_for_json_leaves(spark):
    documents = [
        {"a": 1, "b": 1, "c": 1, "d": None, "e": [1]},
        {"a": None, "b": 0.5, "c": "a", "e": True},
    ]
    df = spark.createDataFrame([(json.dumps(doc),) for doc in documents], "text string")
    leaves_df = extract_json_leaves(df, parse_json("text"), [])
    typed_df = expand_map_to_columns(
        leaves_df.select(leaves_to_map(col("leaves")).alias("m")), "m"
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        *["string"] * 3,
    ]
    assert_same_rows(
        typed_df, [(1, 1.0, "1", None, "[1]"), (None, 0.5, "a", None, "true")]
    )


@pytest.mark.parametrize("max_band_rows", [1_000_000, 10])
def test_exact_quantiles_match_numpy(spark, max_band_rows):
    rng = random.Random(2)
    groups = {
        "one": [3.0],
        "two": [1e-9, 1e12],
        None: [rng.lognormvariate(10, 2) for _ in range(5000)],
        "copies": [7.0] * 3000 + [1.0, 9.0],
        "narrow": [100 + rng.random() / 1000 for _ in range(3001)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    probabilities = {"least": 0.0, "p10": 0.1, "median": 0.5, "most": 1.0}
    result_df = exact_quantiles(
        spark.createDataFrame(rows, "k string, v double"),
        ["k"],
        "v",
        probabilities,
        max_band_rows,
    )
    expected = [
        (
            key,
            len(v),
            float(np.mean(v)),
            *np.quantile(v, list(probabilities.values())).tolist(),
        )
        for key, v in groups.items()
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("sizes", [(), (1, 2, 9, 1024), (1, 2, 9, 1024, 1025, 4000)])
def test_small_groups_skip_histogram_and_return_identical_quantiles(spark, sizes):
    rng = random.Random(6)
    keys = [None, *range(1, len(sizes))]
    rows = [
        (key, rng.choice([7.0, rng.lognormvariate(10, 2)]))
        for key, size in zip(keys, sizes, strict=False)
        for _ in range(size)
    ]
    df = spark.createDataFrame(rows, "k int, v double")
    probabilities = {"least": 0.0, "p10": 0.1, "median": 0.5, "most": 1.0}
    baseline_df = exact_quantiles(df, ["k"], "v", probabilities)
    fast_path_df = exact_quantiles(df, ["k"], "v", probabilities, mostly_small=True)
    assert_same_rows(fast_path_df, collect_rows(baseline_df))
    assert set(collect_rows(fast_path_df.drop("mean"))) == set(
        collect_rows(baseline_df.drop("mean"))
    )
    assert ("band#" in final_plan(fast_path_df)) == (4000 in sizes)


def test_large_group_is_excluded_from_sort_based_quantiles(skewed, monkeypatch):
    row_counts = []
    original_by_sorting = quantiles._by_sorting
    monkeypatch.setattr(
        quantiles,
        "_by_sorting",
        lambda df, probabilities: row_counts.append(df.count())
        or original_by_sorting(df, probabilities),
    )
    values_df = skewed.selectExpr("key", "double(id + 1) AS v")
    medians_df = exact_quantiles(
        values_df, ["key"], "v", {"median": 0.5}, mostly_small=True
    )
    assert collect_rows(medians_df.where("key = 0").drop("mean")) == [
        (0, 30_000, 44_999.5)
    ]
    assert row_counts == [60_000]


def get_min_node_per_component(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


@pytest.fixture
def steps(monkeypatch):
    """Record each iteration of a graph algorithm by spying on ``_cut_lineage``."""
    iterations, cut_lineage = [], graph._cut_lineage
    monkeypatch.setattr(
        graph, "_cut_lineage", lambda df, n: iterations.append(n) or cut_lineage(df, n)
    )
    return iterations


def test_connected_components_on_chain_star_and_random_edges(spark, steps):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(999)] + [(1000, n) for n in range(1000, 2000)]
    edges += [
        (rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(500)
    ]
    nodes_df = spark.range(3000).withColumn("node", col("id"))
    components_df = graph.label_components(
        nodes_df, spark.createDataFrame(edges, "src long, dst long"), "id"
    )
    root_by_node = get_min_node_per_component(range(3000), edges)
    sizes = Counter(root_by_node.values())
    assert_same_rows(
        components_df,
        [(node, root, sizes[root]) for node, root in root_by_node.items()],
    )
    assert len(steps) < 15


def test_shortest_depths_on_long_chain_with_shortcut_and_unreachable_cycle(
    spark, steps
):
    edges = [(n, n + 1) for n in range(500)] + [
        (777, 3),
        (500, 0),
        (900, 901),
        (901, 900),
    ]
    start_nodes_df = spark.createDataFrame([(0,), (0,), (777,)], "node long")
    depths_df = graph.shortest_depths(
        spark.createDataFrame(edges, "src long, dst long"), start_nodes_df
    )
    assert_same_rows(depths_df, [(n, n - 2 * (n > 2)) for n in range(501)] + [(777, 0)])
    assert len(steps) < 25


def metres(a, b) -> int:
    (lat, lon), (other_lat, other_lon) = map(math.radians, a), map(math.radians, b)
    lon_term = (
        math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    )
    return round(
        2
        * 6371000
        * math.asin(math.sqrt(math.sin((other_lat - lat) / 2) ** 2 + lon_term))
    )


def generate_random_positions(rng, count, lat, lon, spread):
    return [
        (lat + rng.uniform(0, spread), lon + rng.uniform(0, spread))
        for _ in range(count)
    ]


def create_point_dataframes(spark, positions):
    coords_by_url = {f"/{n}": coords for n, coords in enumerate(positions)}
    rows = [("s", url, *coords) for url, coords in coords_by_url.items()]
    return coords_by_url, spark.createDataFrame(
        rows, "site string, url string, lat double, lon double"
    )


def test_nearest_neighbours_match_brute_force_across_densities(spark):
    rng = random.Random(4)
    spreads = (0, 1e-7, 1e-5, 1e-4, 3e-3, 0.03, 0.4)
    coords_by_url, points_df = create_point_dataframes(
        spark,
        [
            p
            for s in spreads
            for p in generate_random_positions(rng, 120, 55.0, 37.0, s)
        ],
    )
    expected = []
    for url, coords in coords_by_url.items():
        neighbours = sorted(
            (metres(coords, other_coords), other_url)
            for other_url, other_coords in coords_by_url.items()
            if other_url != url
        )
        expected += [
            ("s", url, rank, other_url, distance)
            for rank, (distance, other_url) in enumerate(neighbours[:5], 1)
            if distance <= 2000
        ]
    assert_same_rows(find_nearest_neighbours(points_df, 5, 2000), expected)


def test_clustering_of_dense_points_just_inside_and_outside_distance_threshold(spark):
    rng = random.Random(5)
    positions = generate_random_positions(rng, 150, 1.0, 1.0, 0.1)
    for start_lon, gap_metres in ((0.0, 799), (0.1, 802)):
        shift = gap_metres / 111_195 / math.sqrt(2)
        for offset in (rng.uniform(0, 0.002) for _ in range(250)):
            positions += [
                (offset, start_lon + offset),
                (offset + shift, start_lon + offset - shift),
            ]
    coords_by_url, points_df = create_point_dataframes(spark, positions + positions[:9])
    edges = [
        (a, b)
        for a in coords_by_url
        for b in coords_by_url
        if a < b and metres(coords_by_url[a], coords_by_url[b]) <= 800
    ]
    cluster_by_url = get_min_node_per_component(coords_by_url, edges)
    sizes = Counter(cluster_by_url.values())
    assert sorted(sizes.values())[-3:] == [250, 250, 500]
    assert_same_rows(
        cluster_by_distance(points_df, 800),
        [("s", url, a, sizes[a]) for url, a in cluster_by_url.items()],
    )
