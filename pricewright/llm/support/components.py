"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from pricewright.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node (``key``) of a two-column edge list to the smallest node in its component (``root``).

    Each iteration links every node to its smallest neighbor and contracts the resulting trees, which at least
    halves the node count every two iterations. High-degree nodes are only pre-aggregated or joined; their
    neighbors are never collected.
    """
    roots = None
    edges = _orient_edges(edges)
    while not edges.isEmpty():
        parents = _compress_paths(edges.groupBy("key").agg(F.min("root").alias("root")))
        roots = (
            parents
            if roots is None
            else stage(_follow_pointers(roots, "root", parents).union(parents), "roots")
        )
        edges = _orient_edges(
            _follow_pointers(_follow_pointers(edges, "key", parents), "root", parents)
        )
    return edges if roots is None else roots


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given an in-memory edge list."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in batch.columns]),
            return_inverse=True,
        )
        roots = nodes[find_local_roots(len(nodes), *np.split(endpoints, 2))]
        yield pa.record_batch({"key": nodes, "root": roots}).filter(nodes != roots)


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller and compress paths within each batch, preserving connectivity."""
    oriented = edges.select(
        greatest(*edges.columns).alias("key"), least(*edges.columns).alias("root")
    )
    return stage(
        oriented.where("key != root")
        .distinct()
        .mapInArrow(_to_star_edges, "key long, root long"),
        "edges",
    )


def _follow_pointers(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent in ``pointers``, if it has one."""
    joined = df.join(pointers.toDF(column, "next"), column, "left")
    return joined.withColumn(column, coalesce("next", column)).select(df.columns)


def _compress_paths(pointers: DataFrame) -> DataFrame:
    """Apply pointer jumping to a forest until every node points to its root."""
    while True:
        joined = pointers.join(pointers.toDF("root", "next"), "root", "left")
        joined = stage(
            joined.select("key", coalesce("next", "root").alias("root"), "next"),
            "pointers",
        )
        pointers = joined.drop("next")
        if joined.where(col("next").isNotNull()).isEmpty():
            return pointers
