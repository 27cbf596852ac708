"""Cluster near-duplicates from candidate groups without materializing all pairs in a group.

Exact duplicates are first reduced to one representative. Groups of any size are split into blocks that fit in
a task, and each *tile* (a pair of blocks) is compared within a task. A tile emits one row per linked member,
with its link count and the smallest member it is connected to in that tile.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from pricewright.llm.support.components import connected_components, find_local_roots
from pricewright.llm.support.rows import KeyedRows
from pricewright.sources.scratch import stage

TILE_KEYS = ("group", "low_block", "high_block")
LINKS_SCHEMA = "key long, n_links long, root long"


def representatives(sketches: DataFrame) -> DataFrame:
    """Deduplicate by ``digest``, keeping the minimum ``key``, the number of ``copies`` and the digest's dependent columns."""
    other_aggs = [
        first(name).alias(name)
        for name in sketches.columns
        if name not in ("key", "digest")
    ]
    deduplicated = sketches.groupBy("digest").agg(
        F.min("key").alias("key"), count("*").alias("copies"), *other_aggs
    )
    return stage(deduplicated, "representatives")


def required_block_count(block_weight: int) -> Column:
    """Compute a group's block count from ``n_members`` and ``weight``. This is also the number of tiles per member."""
    return least("n_members", ceil(col("weight") / block_weight)).cast("int")


def assign_tiles(
    members: DataFrame, group_sizes: DataFrame, block_weight: int
) -> DataFrame:
    """Assign each member of a ``group`` to a ``block`` and explode it to one row per tile of that block.

    ``group_sizes`` holds the ``n_members`` and total ``weight`` of the groups to compare.
    """
    n_blocks = required_block_count(block_weight).alias("n_blocks")
    exploded = (
        members.join(
            group_sizes.where("n_members > 1").select("group", n_blocks), "group"
        )
        .withColumn("block", pmod(xxhash64("key"), "n_blocks").cast("int"))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
    )
    tile_columns = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    return exploded.withColumns(tile_columns).drop("n_blocks", "other")


def compare_tiles(
    df: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    n_partitions: int,
) -> DataFrame:
    """Call ``compare`` on the two blocks of each tile. A self-comparison passes the same object as both arguments."""

    def compare_tile(tile):
        tile = tile.combine_chunks()
        if tile["low_block"][0] == tile["high_block"][0]:
            return compare(tile, tile)
        in_low_block = pc.equal(tile["block"], tile["low_block"])
        return compare(tile.filter(in_low_block), tile.filter(pc.invert(in_low_block)))

    return (
        df.repartition(n_partitions, *TILE_KEYS)
        .groupBy(*TILE_KEYS)
        .applyInArrow(compare_tile, schema)
    )


def candidate_pair_mask(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return a boolean matrix that selects each pair of distinct tile members exactly once."""
    all_pairs = np.ones((len(left), len(right)), bool)
    return np.triu(all_pairs, 1) if left is right else all_pairs


def summarise_links(
    left: pa.Table, right: pa.Table, left_idx: np.ndarray, right_idx: np.ndarray
) -> pa.Table:
    """Aggregate links between ``left[left_idx]`` and ``right[right_idx]`` into ``LINKS_SCHEMA`` rows.

    Each exact copy of a linked member counts as a separate link.
    """
    all_keys = np.concatenate([left["key"].to_numpy(), right["key"].to_numpy()])
    keys, first_idx, node_idx = np.unique(
        all_keys, return_index=True, return_inverse=True
    )
    copies = np.concatenate([left["copies"].to_numpy(), right["copies"].to_numpy()])[
        first_idx
    ]
    src = node_idx[left_idx]
    dst = node_idx[len(left) + right_idx]
    n_links = (
        np.bincount(src, copies[dst], len(keys))
        + np.bincount(dst, copies[src], len(keys))
    ).astype(np.int64)
    roots = find_local_roots(len(keys), src, dst)
    is_linked = n_links > 0
    return pa.table(
        {
            "key": keys[is_linked],
            "n_links": n_links[is_linked],
            "root": keys[roots[is_linked]],
        }
    )


def classes(
    keyed: KeyedRows,
    sketches: DataFrame,
    unique_sketches: DataFrame,
    links: DataFrame,
    cluster_column: str,
) -> DataFrame:
    """Assign every linked row to a duplicate cluster.

    Returns ``key``, ``n_links``, the cluster's smallest id in ``cluster_column``, and ``kept``, which is true
    for the first row of each cluster.
    """
    links = stage(links, "links")
    link_counts = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    digest_clusters = (
        unique_sketches.join(link_counts, "key", "left")
        .join(connected_components(links.select("key", "root")), "key", "left")
        .select(
            "digest",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "key").alias(cluster_column),
        )
    )
    members = sketches.select("key", "digest").join(
        stage(digest_clusters.where("n_links > 0"), "linked"), "digest"
    )
    assignments = members.select(
        "key",
        "n_links",
        cluster_column,
        (col("key") == col(cluster_column)).alias("kept"),
    )
    return keyed.as_ids(assignments, cluster_column)
