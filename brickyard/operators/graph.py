"""Connected components and shortest paths, computed with iterative joins on edge DataFrames."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from brickyard.operators.keyed import join_with_adaptive_skew
from brickyard.workspace import checkpoint, stage

# Reset ancestor pointers after this many jumps so that late depth updates also propagate quickly.
_POINTER_JUMPS = 12


def _cut_lineage(df: DataFrame, step: int) -> DataFrame:
    """Truncate lineage by checkpointing, or by staging on every third step.

    Checkpoints retain the planner's size estimate, which joins multiply. Staging resets it.
    """
    return stage(df) if step % 3 == 0 else checkpoint(df)


def _build_contraction_map(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a representative within two hops, so that many nodes share a ``component``.

    Nodes are ranked by a seeded hash. Each node picks its lowest-ranked neighbour, or that
    neighbour's own pick if it ranks lower still. A star graph contracts in a single step.
    """
    min_neighbours = (
        edges.selectExpr("stack(2, src, dst, dst, src) AS (node, near)")
        .groupBy("node")
        .agg(F.min(struct(xxhash64("near", lit(seed)), "near")).alias("best"))
    )
    second_hops = min_neighbours.selectExpr("node AS near", "best AS onward")
    return join_with_adaptive_skew(
        min_neighbours.select("*", "best.near"), second_hops, ["near"], "inner"
    ).selectExpr("node", "least(best, onward).near AS component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected ``src``-``dst`` graph with its ``component``.

    A component is identified by one of its nodes. Each iteration contracts the graph to a fraction
    of its size, so even a long chain converges in a logarithmic number of iterations. Contraction
    maps are staged because each is read three times. Nodes with only self-loops are excluded.
    """
    edges = stage(edges.select("src", "dst").where("src != dst"))
    contractions = []
    for step in count(1):
        contraction = stage(_build_contraction_map(edges, step))
        contractions.append(contraction)
        for endpoint in ("src", "dst"):
            edges = join_with_adaptive_skew(
                edges.withColumnRenamed(endpoint, "node"),
                contraction,
                ["node"],
                "inner",
            )
            edges = edges.drop("node").withColumnRenamed("component", endpoint)
        edges = edges.where("src != dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges = stage(edges.distinct())
        if edges.isEmpty():
            break

    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = join_with_adaptive_skew(
            contraction, labels.toDF("component", "final"), ["component"]
        )
        labels = labels.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def label_components(members: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    """Add the component's minimum name (``least_name``) and size (``members``) to each member.

    Members join to the graph on ``node``. They may share a node, and isolated nodes are allowed.
    """
    labelled = join_with_adaptive_skew(members, connected_components(edges), ["node"])
    component = coalesce("component", "node")
    labelled = checkpoint(labelled.withColumn("component", component).drop("node"))
    component_stats = labelled.groupBy("component").agg(
        F.min(name).alias("least_name"), F.count("*").alias("members")
    )
    return join_with_adaptive_skew(
        labelled, component_stats, ["component"], "inner"
    ).drop("component")


def shortest_depths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the ``depth`` of each reachable ``node``: the fewest hops from any start node.

    Each iteration relaxes the outgoing ``src``-``dst`` edges of nodes whose depth just improved.
    Every node also keeps an ancestor pointer whose distance doubles on each iteration (pointer
    jumping), so chains converge in logarithmic time.
    """
    parent_pointer = ("parent AS ancestor", "1L AS jump")
    doubled_pointer = ("up.ancestor", "jump + up.jump AS jump")
    edges = checkpoint(edges.select("src", "dst").where("src != dst").distinct())
    nodes = checkpoint(
        edges.selectExpr("dst AS node", "src AS parent")
        .unionByName(starts.selectExpr("node", "0L AS depth"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("depth").alias("depth"), F.min("parent").alias("parent"))
        .selectExpr("*", *parent_pointer, "depth IS NOT NULL AS improved")
    )
    for step in count(1):
        frontier = nodes.where("improved").selectExpr("node AS src", "depth")
        candidate_depths = (
            join_with_adaptive_skew(edges, frontier, ["src"], "inner")
            .groupBy(col("dst").alias("node"))
            .agg(expr("min(depth) + 1 AS by_link"))
        )
        ancestors = nodes.selectExpr(
            "node AS ancestor", "struct(depth, ancestor, jump) AS up"
        )
        nodes = (
            join_with_adaptive_skew(nodes, ancestors, ["ancestor"])
            .join(candidate_depths, "node", "left")
            .withColumn("best", expr("least(depth, by_link, up.depth + jump)"))
            .selectExpr(
                "node",
                "parent",
                "NOT best <=> depth AS improved",
                "best AS depth",
                *(doubled_pointer if step % _POINTER_JUMPS else parent_pointer),
            )
        )
        nodes = _cut_lineage(nodes, step)
        if nodes.where("improved").isEmpty():
            return nodes.where("depth IS NOT NULL").select("node", "depth")
