"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize, ship_library

EDGE_SCHEMA = "node long, root long"

# Number of Arrow batches of edges that a task contracts at once.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges as two long columns.

    Root nodes are omitted. Large-star and small-star steps alternate (Kiveris et al., 2014), so a chain converges
    in a logarithmic number of iterations, and a high-degree node's neighbours are never collected in one task.
    """
    ship_library(edges.sparkSession)
    edges = edges.toDF("node", "root")
    while True:
        edges = materialize(edges.distinct().mapInArrow(_contract_chunks, EDGE_SCHEMA))
        symmetric_edges = edges.union(edges.select("root", "node"))
        neighbour_bounds = symmetric_edges.groupBy("node").agg(
            F.min("root").alias("lowest"), F.max("root").alias("highest")
        )
        if neighbour_bounds.where("lowest < node AND lowest < highest").isEmpty():
            return edges.distinct()
        min_neighbours = neighbour_bounds.selectExpr(
            "node AS root", "least(node, lowest) AS lowest"
        )
        edges = _small_star(
            lookup_join(edges, min_neighbours, ["root"], "inner").selectExpr(
                "node", "lowest AS root"
            )
        )


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return a minimal edge list with the same components, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    is_leaf = nodes[roots] != nodes
    return pa.table({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
        yield from build_star_edges(
            chunk["node"].to_numpy(), chunk["root"].to_numpy()
        ).to_batches()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup_join(edges, min_neighbours, ["node"], "inner")
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
