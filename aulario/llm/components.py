"""Connected components of a graph of duplicate pairs with 64-bit node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.llm.batches import map_batches
from aulario.operators.graph import is_star_forest
from aulario.operators.joins import with_group_totals
from aulario.sources.folders import materialize

EDGE_BATCH_SIZE = 1_000_000


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the minimum node of its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _folded(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = (column.to_numpy() for column in pa.Table.from_batches(batches).columns)
    return pa.record_batch(list(to_star_edges(*endpoints)), names=["src", "dst"])


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= EDGE_BATCH_SIZE:
                yield _folded(buffer)
                buffer = []
        if buffer:
            yield _folded(buffer)

    return map_batches(edges, contract, "src bigint, dst bigint")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum node of its connected component.

    Takes edges as ``src`` and ``dst``. Each task first contracts its local edges into stars. While
    stars from different tasks still overlap, each node connects its larger neighbours to the
    minimum of its neighbourhood (the large-star step of Kiveris et al., 2014) and the tasks
    contract again. The edge count never grows, and no task receives all the edges of a high-degree
    node.
    """
    edges = materialize(_contract_edges(pairs.select("src", "dst")), "edges")
    while not is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("dst", "src"))
        min_node_agg = (F.min, F.least("src", "dst"))
        large_star_edges = (
            with_group_totals(symmetric_edges, ["src"], ["dst"], least=min_node_agg)
            .filter("dst > src")
            .selectExpr("dst AS src", "least AS dst")
        )
        edges = materialize(
            _contract_edges(large_star_edges.repartition("src")), "edges"
        )
    return edges.toDF("node", "root")
