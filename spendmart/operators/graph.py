"""Graph operators implemented as iterative joins.

Each iteration is staged to shared storage, so losing an executor costs at most one iteration. A checkpoint would do the
same, but it retains the plan's size estimate, which squares with each self-join until query planning stalls.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.operators.joins import lookup, union_by_name
from spendmart.storage.scratch import Workspace, checkpoint

# Path doubling is used if it generates at most this many candidates per known pair, or if the total is negligible.
CANDIDATES_PER_PAIR = 2
MIN_CANDIDATE_BUDGET = 5_000_000


def transitive_closure(
    edges: DataFrame, free_candidates: int = MIN_CANDIDATE_BUDGET
) -> DataFrame:
    """Return each reachable (`ancestor`, `descendant`) pair with its shortest `distance`, excluding self-pairs.

    Each iteration extends only the longest paths found so far, by any known path. This doubles the depth covered, so
    depth d takes log d iterations. If the graph is so dense that the join would explode, paths grow by one edge instead.
    """
    distinct_edges = (
        edges.filter("ancestor <> descendant")
        .select("ancestor", "descendant")
        .distinct()
    )
    with Workspace(edges.sparkSession) as workspace:
        paths, depth = (
            workspace.stage(distinct_edges.withColumn("distance", F.lit(1))),
            1,
        )
        while stride := _next_stride(paths, depth, free_candidates):
            paths, depth = (
                workspace.stage(_extend_paths(paths, depth, stride)),
                depth + stride,
            )
        return checkpoint(paths)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected `edges` (`node`, `other`) to its `root`, the minimum node in its component.

    Root nodes are omitted. This alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which never add edges and converge quickly even on long chains.
    """
    oriented = edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.stage(oriented.distinct())
        while not _is_star_forest(edges):
            edges = workspace.stage(_small_star(workspace.stage(_large_star(edges))))
        return checkpoint(edges.withColumnRenamed("other", "root"))


def _extend_paths(paths: DataFrame, depth: int, stride: int) -> DataFrame:
    """Return `paths` plus the pairs found by extending the paths of length `depth` by up to `stride` edges."""
    frontier = paths.filter(F.col("distance") == depth).selectExpr(
        "ancestor", "descendant AS via"
    )
    suffixes = paths.filter(F.col("distance") <= stride).withColumnRenamed(
        "ancestor", "via"
    )
    extended = frontier.join(suffixes, "via").selectExpr(
        "ancestor", "descendant", f"distance + {depth} AS distance"
    )
    pairs = union_by_name([paths, extended.filter("ancestor <> descendant")]).groupBy(
        "ancestor", "descendant"
    )
    return pairs.agg(F.min("distance").alias("distance"))


def _next_stride(paths: DataFrame, depth: int, free_candidates: int) -> int:
    """Return how many edges the next iteration may add to a path, or 0 if no path can be extended."""
    inbound = paths.filter(F.col("distance") == depth).selectExpr(
        "descendant AS via", "1 AS arriving"
    )
    outbound = paths.selectExpr("ancestor AS via", "1 AS leaving")
    nodes = union_by_name([inbound, outbound]).groupBy("via")
    degrees = nodes.agg(
        F.count("arriving").alias("arriving"), F.count("leaving").alias("leaving")
    )
    candidate_count, pair_count = degrees.selectExpr(
        "sum(arriving * leaving)", "sum(leaving)"
    ).first()
    if not candidate_count:
        return 0
    return (
        depth
        if candidate_count <= max(CANDIDATES_PER_PAIR * pair_count, free_candidates)
        else 1
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return lookup(
        edges,
        edges.groupBy("node").agg(F.min("other").alias("least")),
        ["node"],
        "inner",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional = union_by_name(
        [edges, edges.selectExpr("other AS node", "node AS other")]
    )
    larger_neighbours = _with_min_neighbour(bidirectional).filter("other > node")
    return larger_neighbours.selectExpr(
        "other AS node", "least(node, least) AS other"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    relinked = _with_min_neighbour(edges).selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    )
    return relinked.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = union_by_name(
        [
            edges.selectExpr("node", "true AS points"),
            edges.selectExpr("other AS node", "false AS points"),
        ]
    )
    violates_star = F.bool_or("points") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
