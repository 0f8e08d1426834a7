"""Near-duplicate embedding detection using NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a short list of its nearest known neighbours, seeded from random-hyperplane LSH
buckets. Vectors often share a direction, so they are mean-centred before hashing. Oversized buckets
are split with additional hyperplanes.

Each round compares the neighbours and reverse neighbours of a vector with each other, since a
neighbour's neighbour is likely a neighbour. Linked vectors merge their neighbourhoods, so a group
of duplicates is joined once rather than once per member. A list that fills up with links doubles in
size. Iteration stops once the link count converges. Recall is then measured on a sample against
brute-force search, and the descent continues with a new seed if it is too low.

A component is dense (``crowded``) if links fill a list of the maximum size. To avoid losing links,
a dense component is compared with every vector close enough to its centre to link with a member,
and is expanded until it has no outgoing links. Its links are then counted exactly, block by block,
without being materialized. The remaining members of any bucket or neighbourhood too large for one
block are compared in a tiled self-join.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from aulario.llm.batches import map_groups, map_rows, map_slices
from aulario.llm.blocks import tile_self_join, assign_leader_blocks, tile_cross_join
from aulario.llm.components import to_star_edges, connected_components
from aulario.operators.joins import (
    broadcast_join_if_small,
    disable_broadcast,
    salted_join,
    with_group_totals,
)
from aulario.sources.folders import MaterializeFn, materialize, workspace

log = logging.getLogger(__name__)

# Exceeds the floating-point error of an angle computed from a cosine near 1.
_ANGLE_TOLERANCE = 1e-6
# Extra hyperplanes reserved for splitting buckets larger than _OVERSIZE times their target size.
_SPARE_PLANES, _OVERSIZE = 20, 8


@dataclass(frozen=True)
class NNDescentConfig:
    """Cosine similarity threshold for a link, and search parameters for NN-descent.

    Neighbour lists start with ``neighbours`` entries and double up to ``doublings`` times. Each
    pass seeds them from ``tables`` LSH tables with about ``bucket_size`` vectors per bucket, then
    iterates until a round adds at most a ``min_gain`` fraction of the links. Each task compares
    about ``block_size`` vectors at a time.

    The recall audit samples ``audit_size`` vectors, up to ``max_draws`` times, until at least
    ``min_audited`` of them have a link. Up to ``max_passes`` passes run, until their mean recall
    reaches ``min_recall`` both inside and outside dense components. The job fails if the final
    recall is below ``required_recall``.
    """

    threshold: float = 0.93
    neighbours: int = 8
    doublings: int = 3
    tables: int = 8
    bucket_size: int = 128
    min_gain: float = 1e-4
    max_rounds: int = 10
    audit_size: int = 4096
    max_draws: int = 16
    min_audited: int = 100
    min_recall: float = 0.99
    required_recall: float = 0.9
    max_passes: int = 6
    block_size: int = 1024

    @property
    def list_sizes(self) -> list[int]:
        """Allowed neighbour list sizes, in ascending order."""
        return [self.neighbours * 2**exponent for exponent in range(self.doublings + 1)]


def _decode_unit_vectors(vectors: list[bytes]) -> np.ndarray:
    """Decode serialized vectors (a type code, then the values) into L2-normalized float64 rows."""
    decoded = np.frombuffer(
        b"".join(vector[1:] for vector in vectors), vectors[0][:1].decode()
    )
    matrix = decoded.reshape(len(vectors), -1).astype(np.float64)
    matrix /= np.abs(matrix).max(
        axis=1, keepdims=True
    )  # Avoid overflow or underflow when squaring
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def _group_by_space(spaces: list[int]) -> dict[int, list[int]]:
    rows: dict[int, list[int]] = {}
    for i, space in enumerate(spaces):
        rows.setdefault(space, []).append(i)
    return rows


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Serialize each embedding as ``vector`` (null if it cannot link) and assign a ``row`` id.

    Only vectors in the same ``space``, a hash of the label and dimension, are comparable.
    """
    type_code = (
        "f"
        if embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
        else "d"
    )

    def serialize_row(
        vec_id: int | None, space: int, values: list | None
    ) -> Iterator[tuple]:
        vector = np.array(values or [], type_code)
        is_valid = np.isfinite(vector).all() and vector.any()
        yield vec_id, space, type_code.encode() + vector.tobytes() if is_valid else None

    inputs = embeddings.select(
        F.col("vec_id").cast("long"),
        F.xxhash64("label", F.size("embedding")),
        F.when(F.isnotnull("vec_id") & F.isnotnull("label"), F.col("embedding")),
    )
    serialized = map_rows(
        inputs, serialize_row, "vec_id bigint, space bigint, vector binary"
    )
    return serialized.withColumn("row", F.monotonically_increasing_id())


def _content_key() -> Column:
    """Build a join key shared by identical vectors in a space; null for rows that cannot link."""
    return F.concat(
        F.unhex(F.sha2("vector", 256)), F.hex("space").cast("binary")
    ).alias("content")


def _with_space_means(nodes: DataFrame) -> DataFrame:
    """Add the ``mean`` of the unit vectors in each node's space."""

    def compute_partial_means(
        spaces: list, sizes: list, vectors: list
    ) -> Iterator[tuple]:
        for space, rows in _group_by_space(spaces).items():
            yield space, _decode_unit_vectors([vectors[i] for i in rows]).sum(
                axis=0
            ) / sizes[rows[0]]

    inputs = nodes.select("space", "space_size", "vector")
    means = (
        map_slices(inputs, compute_partial_means, "space bigint, share array<double>")
        .select("space", F.posexplode("share").alias("axis", "share"))
        .groupBy("space", "axis")
        .agg(
            F.round(F.sum("share"), 6).alias("mean")
        )  # Round so summation order has no effect
        .groupBy("space")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias("mean")
        )
    )
    return broadcast_join_if_small(nodes, means, ["space"], ["node"])


def _seed_buckets(
    nodes: DataFrame, plan: NNDescentConfig, seed: int, keep: MaterializeFn
) -> DataFrame:
    """Assign each ``node`` to one random-hyperplane LSH bucket (``group``) per table."""

    def hash_slice(
        ids: list, spaces: list, sizes: list, vectors: list, means: list
    ) -> Iterator:
        for space, rows in _group_by_space(spaces).items():
            centred = _decode_unit_vectors([vectors[i] for i in rows]) - means[rows[0]]
            n_bits = max(0, math.floor(math.log2(sizes[rows[0]] / plan.bucket_size)))
            shape = (
                plan.tables if n_bits else 1,
                centred.shape[1],
                n_bits + _SPARE_PLANES,
            )
            sign_bits = centred @ np.random.default_rng(seed).standard_normal(shape) > 0
            for i, codes in zip(
                rows, (sign_bits @ 2 ** np.arange(shape[2])).T.tolist()
            ):
                yield ids[i], space, codes

    def bucket_key(extra_planes: str) -> Column:
        return F.expr(
            f"xxhash64(space, table, code >> int({_SPARE_PLANES} - {extra_planes}))"
        )

    inputs = nodes.select("node", "space", "space_size", "vector", "mean")
    hashed = keep(
        map_slices(inputs, hash_slice, "node bigint, space bigint, codes array<bigint>")
    )
    bucketed = hashed.select(
        "node", "space", F.posexplode("codes").alias("table", "code")
    )
    bucketed = bucketed.withColumn("bucket", bucket_key("0"))
    oversized = (
        bucketed.groupBy("bucket")
        .count()
        .filter(F.col("count") > _OVERSIZE * plan.bucket_size)
    )
    extra_planes_sql = (
        f"least(zeroifnull(floor(log2(count / {plan.bucket_size}))), {_SPARE_PLANES})"
    )
    with_counts = broadcast_join_if_small(
        bucketed, oversized, ["bucket"], ["node"], how="left"
    )
    return with_counts.select(
        F.xxhash64("bucket", bucket_key(extra_planes_sql)).alias("group"), "node"
    )


def _build_neighbourhoods(graph: DataFrame) -> DataFrame:
    """Return (``group``, ``node``) pairs that group neighbours and reverse neighbours by hub."""
    entries = graph.select("node", "hub", F.explode("nearest.other").alias("other"))
    hubs = graph.selectExpr("node AS other", "hub AS other_hub")
    column_pairs = (
        ("hub", "hub"),
        ("hub", "node"),
        ("hub", "other"),
        ("other_hub", "node"),
    )
    pairs = (
        F.struct(F.col(a).alias("group"), F.col(b).alias("node"))
        for a, b in column_pairs
    )
    return (
        entries.join(disable_broadcast(hubs), "other")
        .select(F.inline(F.array(*pairs)))
        .distinct()
    )


def _compare_block(
    plan: NNDescentConfig, ids: list, vectors: list, floors: list
) -> Iterator[tuple]:
    """Yield each node's nearest neighbours in the block whose cosine exceeds its ``floor``.

    Results are parallel arrays of node, neighbour and cosine. If links may overflow the neighbour
    lists, also yield star edges with a NaN cosine to preserve the block's connectivity.
    """
    nodes = np.array(ids)
    unit_vectors = _decode_unit_vectors(vectors)
    list_sizes = np.array(plan.list_sizes)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    is_link = cosines >= plan.threshold
    n_links = is_link.sum(axis=1)
    capacity = list_sizes[np.searchsorted(list_sizes[:-1], n_links, side="right")]
    top_indices = np.argsort(-cosines, axis=1)[:, : capacity.max()]
    top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
    rows, ranks = np.nonzero(
        (np.arange(top_indices.shape[1]) < capacity[:, None])
        & (top_cosines.T > floors).T
    )
    yield nodes[rows], nodes[top_indices[rows, ranks]], top_cosines[rows, ranks]
    if n_links.max() >= list_sizes[-1] or max(floors) >= plan.threshold:
        leaves, roots = to_star_edges(*np.nonzero(np.triu(is_link)))
        yield nodes[leaves], nodes[roots], np.full(len(leaves), np.nan)


def _lists(entries: DataFrame, plan: NNDescentConfig) -> DataFrame:
    """Aggregate candidate pairs into one neighbour list per ``node``.

    ``nearest`` holds the top neighbours, of which ``n_linked`` are links, and ``tied`` holds the
    nodes connected by a link or star edge. ``floor`` is the cosine a new candidate must exceed, and
    ``hub`` is the minimum id among the node and its ``tied`` nodes.
    """
    is_star_edge = F.isnan("cosine")
    is_link = ~F.isnan("cosine") & (F.col("cosine") >= plan.threshold)
    *smaller_sizes, max_size = plan.list_sizes
    capacity = F.coalesce(
        *(F.when(F.col("n_linked") < size, size) for size in smaller_sizes),
        F.lit(max_size),
    )
    entry = F.when(~is_star_edge, F.struct("cosine", "other"))
    return (
        entries.repartition("node")
        .groupBy("node", "other", is_star_edge)
        .agg(F.max("cosine").alias("cosine"))
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(entry), asc=False).alias("found"),
            F.least(F.count_if(is_link), F.lit(max_size)).alias("n_linked"),
            F.collect_set(F.when(is_star_edge | is_link, F.col("other"))).alias("tied"),
        )
        .select(
            "node",
            F.slice("found", 1, capacity).alias("nearest"),
            "n_linked",
            "tied",
            F.get("found", capacity - 1)["cosine"].alias("floor"),
            F.least("node", F.array_min("tied")).alias("hub"),
        )
    )


class _NeighbourGraph:
    """Iteratively refined neighbour lists, materialized to shared storage after each update."""

    def __init__(
        self, nodes: DataFrame, plan: NNDescentConfig, keep: MaterializeFn
    ) -> None:
        self._nodes = nodes
        self._plan = plan
        self._keep = keep
        self._joins = count()
        self._centred = _with_space_means(nodes)
        self.lists: DataFrame | None = None
        self.n_links = 0
        self._divided: list[DataFrame] = []

    def refine(self, memberships: DataFrame) -> int:
        """Compare the nodes in each group, block by block, and return the number of new links."""
        memberships = self._keep(memberships)
        seed = next(self._joins)
        blocks = assign_leader_blocks(
            memberships, "group", "node", F.lit(1), self._plan.block_size, seed
        )
        self._divided.append(blocks.filter("n_blocks > 1").select("group", "node"))
        return self._compare(blocks, ["group", "block"])

    def _reunite(self) -> None:
        """Compare groups split across blocks, skipping dense nodes, which get an exact search."""
        plan = self._plan
        dense_nodes = self.lists.filter(
            F.col("n_linked") >= plan.list_sizes[-1]
        ).select("node")
        split_groups, self._divided = reduce(DataFrame.union, self._divided), []
        memberships = self._keep(
            split_groups.join(dense_nodes, "node", "left_anti").distinct()
        )
        if not memberships.isEmpty():
            tiles = tile_self_join(
                memberships, "group", "node", F.lit(False), F.lit(1), plan.block_size
            )
            self._compare(tiles, ["group", "low", "high"])

    def _compare(self, blocks: DataFrame, key: list[str]) -> int:
        """Compare nodes sharing a ``key``, update the lists and return the number of new links."""
        plan = self._plan
        node_data = self._nodes.select("node", "vector")
        floor = F.lit(-2.0)
        if self.lists is not None:
            node_data = node_data.join(
                disable_broadcast(self.lists.select("node", "floor")), "node", "left"
            )
            floor = F.coalesce("floor", floor)
        with_vectors = blocks.join(disable_broadcast(node_data), "node")
        entries = map_groups(
            with_vectors.select(*key, "node", "vector", floor.alias("floor")),
            key,
            partial(_compare_block, plan),
            "node array<bigint>, other array<bigint>, cosine array<double>",
        ).select(F.inline(F.arrays_zip("node", "other", "cosine")))
        if self.lists is not None:
            existing_entries = self.lists.select("node", F.inline("nearest"))
            unlisted_node = F.explode(F.array_except("tied", "nearest.other"))
            unlisted_edges = self.lists.select("node", unlisted_node, F.lit(math.nan))
            entries = entries.unionByName(existing_entries).union(unlisted_edges)
        observation = Observation()
        previous_n_links = self.n_links
        merged = _lists(entries, plan).observe(
            observation, F.sum("n_linked").alias("links")
        )
        self.lists = self._keep(merged)
        self.n_links = observation.get["links"] or 0
        return self.n_links - previous_n_links

    def descend(self, seed: int) -> None:
        """Seed the lists, then join neighbourhoods until convergence or ``max_rounds``."""
        self.refine(_seed_buckets(self._centred, self._plan, seed, self._keep))
        for _ in range(self._plan.max_rounds):
            if (
                self.refine(_build_neighbourhoods(self.lists))
                <= self._plan.min_gain * self.n_links
            ):
                break
        self._reunite()


def _sample_exact_link_counts(
    nodes: DataFrame, plan: NNDescentConfig
) -> dict[int, int]:
    """Compute the ground truth for ``_count_links`` on a random sample of nodes that have links."""
    sort_key, link_counts = F.xxhash64("vector"), {}
    shuffled = nodes.select("node", "space", "vector").orderBy(sort_key, "node")
    for draw in range(plan.max_draws):
        sample = (
            shuffled.offset(draw * plan.audit_size).limit(plan.audit_size).collect()
        )
        link_counts |= _brute_force_link_counts(sample, nodes, plan)
        if len(link_counts) >= plan.min_audited or len(sample) < plan.audit_size:
            break
    return link_counts


def _brute_force_link_counts(
    sample: list, nodes: DataFrame, plan: NNDescentConfig
) -> dict[int, int]:
    """Count each sampled node's links against all nodes, omitting those with no links."""
    queries = {}
    for space, rows in _group_by_space([row.space for row in sample]).items():
        ids, _, vectors = zip(*(sample[i] for i in rows))
        queries[space] = np.array(ids), _decode_unit_vectors(vectors)

    def count_slice_links(
        ids: list, spaces: list, vectors: list, copies: list
    ) -> Iterator[tuple]:
        for space, rows in _group_by_space(spaces).items():
            for start in range(
                0, len(rows) if space in queries else 0, plan.block_size
            ):
                (query_ids, query_vectors), block = (
                    queries[space],
                    rows[start : start + plan.block_size],
                )
                is_link = (
                    query_vectors @ _decode_unit_vectors([vectors[i] for i in block]).T
                    >= plan.threshold
                )
                is_link &= query_ids[:, None] != [ids[i] for i in block]
                n_links = is_link @ np.array([copies[i] for i in block])
                yield from zip(
                    query_ids[n_links > 0].tolist(), n_links[n_links > 0].tolist()
                )

    all_nodes = nodes.select("node", "space", "vector", "copies")
    partial_counts = map_slices(all_nodes, count_slice_links, "node bigint, n bigint")
    return dict(partial_counts.groupBy("node").sum("n").collect())


def _count_tile_links(
    threshold: float, ids: list, sides: list, copies: list, vectors: list
) -> Iterator[tuple]:
    """Count each node's links to the other side of a tile, or within a single-sided tile."""
    side = np.array(sides)
    unit_vectors = _decode_unit_vectors(vectors)
    is_link = (unit_vectors @ unit_vectors.T >= threshold) & (side[:, None] + side == 0)
    np.fill_diagonal(is_link, False)
    return zip(ids, (is_link @ np.array(copies)).tolist())


def _with_centre_angles(members: DataFrame) -> DataFrame:
    """Add each member's ``angle`` to a central member of its component (``root``)."""

    def compute_angle(*row) -> Iterator[tuple]:
        yield *row[:-1], math.acos(
            np.clip(np.dot(*_decode_unit_vectors(row[-2:])), -1, 1)
        )

    centre = F.struct(
        -F.col("n_linked"), -F.col("copies"), F.xxhash64("vector"), "vector"
    )
    with_centre = with_group_totals(members, ["root"], ["node"], centre=(F.min, centre))
    inputs = with_centre.selectExpr(
        "space", "root", "node", "copies", "vector", "centre.vector AS at"
    )
    schema = "space bigint, root bigint, node bigint, copies bigint, vector binary, angle double"
    return map_rows(inputs, compute_angle, schema)


def _find_nodes_in_radius(
    ids: list, roots: list, vectors: list, reaches: list
) -> Iterator[tuple]:
    """Yield the nodes of other components that lie within each centre's angular radius.

    Centres are the rows with a non-null radius in ``reaches``.
    """
    root_ids = np.array(roots)
    unit_vectors = _decode_unit_vectors(vectors)
    radii = np.array(reaches, float)
    centres = np.flatnonzero(~np.isnan(radii))
    others = np.flatnonzero(np.isnan(radii))
    min_cosine = np.where(radii[centres] < math.pi, np.cos(radii[centres]), -np.inf)
    is_near = (unit_vectors[others] @ unit_vectors[centres].T >= min_cosine) & (
        root_ids[others, None] != root_ids[centres]
    )
    rows, columns = np.nonzero(is_near)
    for other, centre in zip(others[rows], centres[columns]):
        yield roots[centre], ids[other], vectors[other], False


def _cross_tile_edges(
    threshold: float, ids: list, vectors: list, inside: list
) -> Iterator[tuple]:
    """Return star edges with the same connectivity as the links between a tile's two sides."""
    nodes = np.array(ids)
    unit_vectors = _decode_unit_vectors(vectors)
    is_inside = np.array(inside)
    rows, columns = np.nonzero(
        unit_vectors[is_inside] @ unit_vectors[~is_inside].T >= threshold
    )
    leaves, roots = to_star_edges(nodes[is_inside][rows], nodes[~is_inside][columns])
    return zip(leaves.tolist(), roots.tolist())


def _find_cross_component_links(
    members: DataFrame,
    nodes: DataFrame,
    roots: DataFrame,
    plan: NNDescentConfig,
    keep: MaterializeFn,
) -> DataFrame:
    """Return edges (``src``, ``dst``) representing all links from ``members`` to other components.

    By the triangle inequality, a linked node's angle to the centre is at most the largest member
    angle plus the threshold angle. Only nodes within that radius are compared with every member.
    """
    with_angles = keep(_with_centre_angles(members))
    block_size = plan.block_size
    centres = with_angles.groupBy("space", F.col("root").alias("node"), "root").agg(
        F.min(F.struct("angle", "vector"))["vector"].alias("vector"),
        (F.max("angle") + math.acos(plan.threshold) + _ANGLE_TOLERANCE).alias("reach"),
    )
    all_nodes = nodes.join(roots, "node", "left").selectExpr(
        "space", "node", "nvl(root, node)", "vector", "NULL"
    )
    centres_and_nodes = keep(centres.union(all_nodes))
    candidates = map_groups(
        tile_cross_join(
            centres_and_nodes, "space", "node", F.isnotnull("reach"), block_size
        ),
        ["space", "tile"],
        _find_nodes_in_radius,
        "root bigint, node bigint, vector binary, inside boolean",
    )
    candidates_and_members = keep(
        candidates.union(with_angles.select("root", "node", "vector", F.lit(True)))
    )
    return map_groups(
        tile_cross_join(
            candidates_and_members, "root", "node", F.col("inside"), block_size
        ),
        ["root", "tile"],
        partial(_cross_tile_edges, plan.threshold),
        "src bigint, dst bigint",
    )


def _count_dense_component_links(
    members: DataFrame, plan: NNDescentConfig, keep: MaterializeFn
) -> DataFrame:
    """Count links exactly within each component, as partial counts (``node``, ``n``) to be summed.

    By the triangle inequality, all vectors within half the threshold angle of the centre link with
    each other. Only pairs with a vector outside that core need to be compared.
    """
    half_angle = math.acos(plan.threshold) / 2 - _ANGLE_TOLERANCE
    with_angles = keep(_with_centre_angles(members)).withColumn(
        "in_core", F.col("angle") <= half_angle
    )
    core = with_angles.filter("in_core").select("root", "node", "copies")
    core_totals = with_group_totals(
        core, ["root"], ["node"], total=(F.sum, F.col("copies"))
    )
    tiles = tile_self_join(
        with_angles, "root", "node", F.col("in_core"), F.lit(1), plan.block_size
    )
    side = (2 * F.col("block") - F.col("low") - F.col("high")).alias("side")
    tile_counts = map_groups(
        tiles.select("root", "low", "high", "node", side, "copies", "vector"),
        ["root", "low", "high"],
        partial(_count_tile_links, plan.threshold),
        "node bigint, n bigint",
    )
    return tile_counts.union(core_totals.selectExpr("node", "total - copies"))


def _count_links(
    assignments: DataFrame,
    neighbour_lists: DataFrame,
    plan: NNDescentConfig,
    keep: MaterializeFn,
) -> DataFrame:
    """Count the rows (``n``) linked to each ``node``, excluding its exact duplicates."""
    is_dense = F.col("crowded")
    linked_node = F.explode(F.slice("nearest.other", 1, F.col("n_linked").cast("int")))
    sparse_nodes = assignments.filter(~is_dense).join(
        disable_broadcast(neighbour_lists.select("node", "nearest")), "node"
    )
    partial_counts = sparse_nodes.select(
        linked_node.alias("node"), F.col("copies").alias("n")
    )
    if not assignments.filter(is_dense).isEmpty():
        partial_counts = partial_counts.union(
            _count_dense_component_links(assignments.filter(is_dense), plan, keep)
        )
    return partial_counts.groupBy("node").agg(F.sum("n").alias("n"))


def _assign_components(
    nodes: DataFrame,
    neighbour_lists: DataFrame,
    roots: DataFrame,
    plan: NNDescentConfig,
    keep: MaterializeFn,
) -> DataFrame:
    """Return linked nodes with their component ``root``, ``component_id`` and ``crowded`` flag."""
    members = roots.union(roots.selectExpr("root AS node", "root").distinct())
    connected = (
        nodes.join(members, "node")
        .join(neighbour_lists.select("node", "n_linked"), "node", "left")
        .fillna({"n_linked": 0})
    )
    is_full = F.col("n_linked") >= plan.list_sizes[-1]
    aggregations = {
        "component_id": (F.min, F.col("least_id")),
        "crowded": (F.max, is_full),
    }
    return keep(with_group_totals(keep(connected), ["root"], ["node"], **aggregations))


def _expand_dense_components(
    nodes: DataFrame,
    neighbour_lists: DataFrame,
    plan: NNDescentConfig,
    keep: MaterializeFn,
) -> DataFrame:
    """Run ``_assign_components``, expanding dense components until they have no outgoing links."""
    roots = connected_components(
        neighbour_lists.select(
            F.col("node").alias("src"), F.explode("tied").alias("dst")
        )
    )
    assignments = _assign_components(nodes, neighbour_lists, roots, plan, keep)
    frontier = assignments.filter("crowded")
    while not frontier.isEmpty():
        outgoing_edges = keep(
            _find_cross_component_links(frontier, nodes, roots, plan, keep)
        )
        if outgoing_edges.isEmpty():
            break
        visited = assignments.filter("crowded").select("node")
        roots = connected_components(outgoing_edges.union(roots))
        assignments = _assign_components(nodes, neighbour_lists, roots, plan, keep)
        frontier = keep(
            assignments.filter("crowded").join(visited, "node", "left_anti")
        )
    return assignments


def _summarize_nodes(
    nodes: DataFrame,
    neighbour_lists: DataFrame,
    plan: NNDescentConfig,
    keep: MaterializeFn,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and the ``content`` join key for each ``node``."""
    assignments = _expand_dense_components(nodes, neighbour_lists, plan, keep)
    return (
        nodes.join(
            assignments.select("node", "component_id", "crowded"), "node", "left"
        )
        .join(_count_links(assignments, neighbour_lists, plan, keep), "node", "left")
        .select(
            "node",
            "copies",
            _content_key(),
            F.coalesce("crowded", F.lit(False)).alias("crowded"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "least_id").alias("component_id"),
        )
    )


def _recall(results: DataFrame, exact_counts: dict[int, int]) -> float | None:
    """Return the sample's mean recall inside or outside dense components, whichever is lower."""
    if not exact_counts:
        return None
    sampled = results.filter(f"node IN ({', '.join(map(str, exact_counts))})")
    recalls_by_density: dict[bool, list[float]] = {}
    for node, is_dense, n in sampled.selectExpr(
        "node", "crowded", "n_links - copies + 1"
    ).collect():
        recalls_by_density.setdefault(is_dense, []).append(n / exact_counts[node])
    return min(sum(recalls) / len(recalls) for recalls in recalls_by_density.values())


def _search_with_recall_audit(
    nodes: DataFrame, plan: NNDescentConfig, keep: MaterializeFn
) -> tuple[DataFrame, float | None]:
    """Run passes until ``min_recall`` or ``max_passes``; return the node summary and its recall."""
    graph = _NeighbourGraph(nodes, plan, keep)
    exact_counts = _sample_exact_link_counts(nodes, plan)
    for seed in range(plan.max_passes):
        graph.descend(seed)
        results = keep(_summarize_nodes(nodes, graph.lists, plan, keep))
        if (
            recall := _recall(results, exact_counts)
        ) is None or recall >= plan.min_recall:
            break
    else:
        message = f"recall is still {recall:.3f} after {plan.max_passes} passes"
        if recall < plan.required_recall:
            raise RuntimeError(f"{message}; allow more tables or passes")
        log.warning(message)
    return results, recall


def find_near_duplicate_vectors(
    embeddings: DataFrame, plan: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audit_recall`` for each row.

    The input needs ``vec_id``, ``embedding`` and ``label``. Two rows link if their labels match and
    their double-precision cosine similarity meets the threshold; there are no false positives.
    ``component_id`` is the minimum id in the connected component, and the row with that id is
    marked ``kept``. ``audit_recall`` is the same on every row: the recall of links between distinct
    vectors, inside or outside dense components, whichever is lower. It is null if no audited vector
    has a link.

    A row has no links and is kept if its id, label or vector is null, or if the vector is empty,
    all zeros, or contains a null or non-finite value. Vectors of different dimensions never link.
    Each row counts as a separate vector even if its id is duplicated, so identical rows link with
    each other. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    with workspace(embeddings.sparkSession, "descent") as keep:
        rows = keep(_prepare_vectors(embeddings))
        valid_rows = rows.filter("vector IS NOT NULL")
        distinct_vectors = valid_rows.groupBy("space", "vector").agg(
            F.min("row").alias("node"),
            F.min("vec_id").alias("least_id"),
            F.count("*").alias("copies"),
        )
        nodes = keep(
            with_group_totals(
                distinct_vectors, ["space"], ["node"], space_size=(F.sum, F.lit(1))
            )
        )
        results, recall = _search_with_recall_audit(nodes, plan, keep)
        joined = salted_join(
            rows.select("row", "vec_id", _content_key()), results, ["content"], ["row"]
        )
        component_id = F.coalesce("component_id", "vec_id")
        output = joined.select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            F.col("vec_id").eqNullSafe(component_id).alias("kept"),
            F.lit(recall).alias("audit_recall"),
        )
        return materialize(output, "near-vectors")
