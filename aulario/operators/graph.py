"""Reachability and connected components.

Each iteration is materialized to shared storage, which truncates the lineage and limits
recomputation after an executor failure to one iteration.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.operators.joins import apply_bloom_filter, salted_join
from aulario.sources.folders import create_scratch_folder, materialize, append_and_count

# One scan each to sample hot nodes, traverse the edges, and prefilter the visited nodes.
_EDGE_SCANS_PER_STEP = 3


def _double_jumps(
    jumps: DataFrame, edges: DataFrame, excluded_nodes: DataFrame | None, max_paths: int
) -> DataFrame | None:
    """Self-join ``jumps`` into shortcut edges of twice the length, skipping ``excluded_nodes``.

    Returns None if the join would produce more than ``max_paths`` paths. Pairs already linked by an
    edge or a jump are dropped, since their shortest path is known to be shorter.
    """
    if excluded_nodes is not None:
        for endpoint in ("src", "dst"):
            jumps = jumps.join(excluded_nodes.toDF(endpoint), endpoint, "left_anti")
        jumps = materialize(jumps.select("src", "dst"), "jumps")
    endpoints = jumps.select(
        F.posexplode(F.array("dst", "src")).alias("leaves", "node")
    )
    path_counts = endpoints.groupBy("node").agg(
        (F.sum("leaves").cast("double") * F.sum(1 - F.col("leaves"))).alias("paths")
    )
    if (path_counts.agg(F.sum("paths")).first()[0] or 0) > max_paths:
        return None
    first = jumps.selectExpr("src", "dst AS via")
    second = jumps.selectExpr("src AS via", "dst")
    pairs = (
        salted_join(first, second, ["via"], ["src"], "inner")
        .select("src", "dst")
        .distinct()
    )
    new_jumps = pairs.filter("src != dst").join(
        jumps.union(edges), ["src", "dst"], "left_anti"
    )
    return materialize(new_jumps, "jumps")


def breadth_first_search(
    start_nodes: DataFrame,
    edges: DataFrame,
    group_by: Sequence[str] = (),
    patience: int = 8,
) -> DataFrame:
    """Compute the minimum hop count from ``start_nodes`` to each reachable ``node``.

    ``edges`` has columns ``src`` and ``dst``. Each distinct value of the ``group_by`` columns of
    ``start_nodes`` is searched independently. Returns ``group_by``, ``node`` and ``depth``. Each
    step shuffles only the frontier's outgoing edges and the visited nodes they point to, and writes
    only newly discovered nodes.

    After ``patience`` steps, the search is assumed to be traversing long chains. It then doubles
    the levels covered per step whenever that takes fewer shortcut edges than the number of edges
    scanned so far. This depends on the graph's shape rather than its size, and depths are exact
    either way.
    """
    key = [*group_by, "node"]
    folder = create_scratch_folder(start_nodes.sparkSession, "search")
    discovered = start_nodes.select(*key).distinct().withColumn("depth", F.lit(0))
    reader = start_nodes.sparkSession.read.schema(discovered.schema).option(
        "recursiveFileLookup", True
    )
    jumps = edges = edges.select("src", "dst")
    stride, depth = 1, 0
    for step in count():
        n_discovered = append_and_count(discovered, f"{folder}/step{step}")
        visited = reader.parquet(folder)
        if not n_discovered:
            return visited
        if step >= patience:
            settled_nodes = visited.filter(F.col("depth") <= depth - 2 * stride).select(
                "node"
            )
            n_scanned = step * _EDGE_SCANS_PER_STEP * edges.count()
            new_jumps = _double_jumps(
                jumps, edges, None if group_by else settled_nodes, n_scanned
            )
            if new_jumps is None:
                patience = 2 * step
            else:
                jumps, stride = new_jumps, 2 * stride
        frontier = visited.filter(F.col("depth") > depth - stride).withColumnRenamed(
            "node", "src"
        )
        out_edges = apply_bloom_filter(jumps, frontier, "src").withColumnRenamed(
            "dst", "node"
        )
        discovered = (
            salted_join(out_edges, frontier, ["src"], ["node"], "inner", like=jumps)
            .groupBy(*key)
            .agg((F.min("depth") + stride).alias("depth"))
            .join(apply_bloom_filter(visited, out_edges, "node"), key, "left_anti")
        )
        depth += stride


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add a ``least`` column with the minimum of each ``src`` and all of its ``dst`` values."""
    min_neighbours = edges.groupBy("src").agg(
        F.least(F.min("dst"), "src").alias("least")
    )
    return salted_join(edges, min_neighbours, ["src"], ["dst"], "inner")


def is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.select(
        F.posexplode(F.array("dst", "src")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge list never grows, and in practice long chains converge
    in a logarithmic number of iterations.
    """
    oriented_edges = edges.filter("src != dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    edges = materialize(oriented_edges.distinct(), "edges")
    while not is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("dst", "src"))
        large_star = (
            _with_min_neighbour(symmetric_edges)
            .filter("dst > src")
            .select("dst", "least")
        )
        small_star = _with_min_neighbour(
            materialize(large_star.toDF("src", "dst").distinct(), "edges")
        )
        new_edges = small_star.select(F.explode(F.array("src", "dst")), "least").toDF(
            "src", "dst"
        )
        edges = materialize(new_edges.filter("src != dst").distinct(), "edges")
    return edges.toDF("node", "root")


def group_by_shared_item(node_items: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node reachable through shared ``item`` values.

    Nodes that share an item are linked to the smallest of them rather than pairwise, so an item
    shared by n nodes produces n edges.
    """
    node_items = materialize(node_items.select("node", "item").distinct(), "holdings")
    item_stats = node_items.groupBy("item").agg(
        F.min("node").alias("dst"), F.count("*").alias("holders")
    )
    edges = salted_join(
        node_items, item_stats.filter("holders > 1"), ["item"], ["node"], "inner"
    )
    roots = connected_components(edges.select(F.col("node").alias("src"), "dst"))
    nodes = node_items.select("node").distinct().join(roots, "node", "left")
    return nodes.select("node", F.coalesce("root", "node").alias("root"))
