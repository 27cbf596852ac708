"""Distributed training of boosted trees. Rows are cached as blocks, and each tree level takes one aggregation."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.serializers import NoOpSerializer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    var_pop,
)

from pricewright.models.histograms import WORD_BITS, Block, Learner, Path
from pricewright.models.ranks import ScoredBlock, roc_auc_by_step
from pricewright.models.trees import Node, Tree
from pricewright.sources.scratch import stage

# Refresh the cached scores after this many trees. Between refreshes, each pass applies the pending trees on the fly.
TREES_PER_CACHE = 3

# Recompute the scores from the initial cache after this many updates to keep the RDD lineage short.
MAX_CHAINED_UPDATES = 40

# Arrow batches are distributed round-robin to balance the partitions, then concatenated to reduce call overhead.
BATCHES_PER_BLOCK = 7

# Above this partition count, histograms (50 kB each) are first reduced on the executors, which requires a shuffle.
MAX_COLLECTED_PARTITIONS = 64

# Pre-aggregate only up to this many bin combinations, which bounds the result size regardless of the row count.
MAX_POOLS = 1_000_000

# Serialized storage levels would compress the blocks, forcing every pass to decompress them.
_CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

Thresholds = Mapping[str, Sequence[float]]


class _PrepickledLearner:
    """Proxy that unpickles as a ``Learner``. Pickles it once to avoid reserializing its code at every tree level."""

    def __init__(self, learner: Learner):
        self._learner = learner
        self._pickled = cloudpickle.dumps(learner)

    def __getattr__(self, name: str):
        return getattr(self._learner, name)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class ScoredRows:
    """Binned rows and their current scores, cached until ``close`` is called. Trees split on bin indices.

    ``df`` must be materialized and contain the features, ``label`` and ``nudge``. The immutable part of each block is
    cached once, separately from its scores. Both are stored as raw bytes so tasks can read them without unpickling.
    """

    def __init__(
        self, df: DataFrame, thresholds: Thresholds, learner: Learner, partitions: int
    ):
        def serialize_static_arrays(block: Block) -> bytes:
            words, _, deltas = block
            return b"".join(
                array.tobytes() for array in (deltas, words) if array is not None
            )

        blocks = _build_blocks(df, thresholds, learner, partitions)
        self._learner = _PrepickledLearner(learner)
        self._fixed = _cache_raw_bytes(blocks.map(serialize_static_arrays))
        self._first_scores = _cache_raw_bytes(
            blocks.map(lambda block: block[1].tobytes())
        )
        self._scores = [self._first_scores]
        self._updates = []

    def grow(self, n_trees: int) -> Iterator[Tree]:
        """Lazily train and yield the first ``n_trees`` trees, fitting each on all rows."""
        grow_trees = (
            _level_by_level if self._fixed.getNumPartitions() > 1 else _in_one_job
        )
        for start in range(1, n_trees + 1, TREES_PER_CACHE):
            trees = grow_trees(
                self._current(),
                self._learner,
                range(start, min(start + TREES_PER_CACHE, n_trees + 1)),
            )
            self._advance(trees)
            yield from trees

    def judge(self, trees: Sequence[Tree], n_rows: int) -> list[tuple[int, float]]:
        """Apply ``trees`` and return (round, exact ROC-AUC or RMSE) pairs, or an empty list if undefined."""

        def score_blocks(stride: int) -> RDD[ScoredBlock]:
            return self._current().map(
                partial(self._learner.scores_by_round, trees=trees, stride=stride)
            )

        if self._learner.loss == "logistic":
            metrics = roc_auc_by_step(score_blocks, n_rows, len(trees))
        else:
            sse = (
                score_blocks(1).map(lambda block: np.square(block[1]).sum(axis=1)).sum()
            )
            metrics = np.sqrt(sse / n_rows).tolist()
        self._advance(trees)
        return [(tree.boost_round, metric) for tree, metric in zip(trees, metrics)]

    def scores_after(self, n_trees: int) -> RDD[tuple[np.ndarray, np.ndarray]]:
        """Return each block's labels and scores after ``n_trees`` trees by subtracting the output of later trees."""
        learner = self._learner
        later_trees = [tree for update in self._updates for tree in update][n_trees:]

        def roll_back_scores(block: Block) -> tuple[np.ndarray, np.ndarray]:
            words, scores, deltas = block
            return (
                words[0] >> WORD_BITS,
                -learner.advance((words, -scores, deltas), later_trees)[1],
            )

        return self._current().map(roll_back_scores)

    def close(self) -> None:
        for rdd in (self._fixed, *self._scores):
            rdd.unpersist()

    def _current(self) -> RDD[Block]:
        return self._with(self._scores[-1])

    def _with(self, scores: RDD[bytes]) -> RDD[Block]:
        learner = self._learner
        return self._fixed.zip(scores).map(lambda buffers: learner.from_bytes(buffers))

    def _advance(self, trees: Sequence[Tree]) -> None:
        """Lazily apply ``trees``. The previous job materialized the latest cache, so the older one is unpersisted."""
        if len(self._scores) > 1:
            self._scores.pop(0).unpersist()
        self._updates.append(trees)
        scores = self._scores[-1]
        advance = self._learner.advance
        if len(self._updates) % MAX_CHAINED_UPDATES == 0:
            scores, trees = self._first_scores, [
                tree for update in self._updates for tree in update
            ]
        self._scores.append(
            _cache_raw_bytes(
                self._with(scores).map(lambda block: advance(block, trees)[1].tobytes())
            )
        )


class PooledRows(ScoredRows):
    """``ScoredRows`` for squared error, pre-aggregated to one weighted row per bin combination.

    Rows with the same bins reach the same leaf of every tree, so their count, mean and variance give identical trees
    and errors. The table is scanned once, and the cost of a round does not depend on the input row count.
    """

    def __init__(self, df: DataFrame, thresholds: Thresholds, learner: Learner):
        aggregated_df = stage(_aggregate_by_bins(df, thresholds), "pooled-rows")
        self._spread = aggregated_df.agg(F.sum("spread")).first()[0]
        bin_indices = {name: range(len(edges)) for name, edges in thresholds.items()}
        super().__init__(
            aggregated_df.drop("spread"),
            bin_indices,
            learner._replace(pooled=True),
            partitions=1,
        )

    @staticmethod
    def suits(learner: Learner) -> bool:
        """Return whether pre-aggregation is exact for the learner's loss and yields at most ``MAX_POOLS`` groups."""
        return (
            learner.loss == "squared"
            and math.prod(field.n_bins for field in learner.fields.values())
            <= MAX_POOLS
        )

    def judge(self, trees: Sequence[Tree], n_rows: int) -> list[tuple[int, float]]:
        """Apply ``trees`` and return (round, exact RMSE) pairs for the original, unaggregated rows."""
        get_errors = partial(self._learner.scores_by_round, trees=trees)
        sse = (
            self._current()
            .map(
                lambda block: (np.square(get_errors(block)[1]) * (block[2] + 1)).sum(
                    axis=1
                )
            )
            .sum()
        )
        self._advance(trees)
        return [
            (tree.boost_round, math.sqrt((value + self._spread) / n_rows))
            for tree, value in zip(trees, sse)
        ]


def _aggregate_by_bins(df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Group by bins into ``label`` (mean target), ``nudge`` (count - 1) and ``spread`` (sum of squared deviations)."""

    def bin_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.schema.names
            }
            bins = {
                name: np.searchsorted(edges, columns[name])
                for name, edges in thresholds.items()
            }
            yield pa.record_batch(
                {**bins, "target": columns["label"] + columns["nudge"]}
            )

    binned_df = df.mapInArrow(
        bin_batches,
        ", ".join([*[f"`{name}` long" for name in thresholds], "target double"]),
    )
    return binned_df.groupBy(*thresholds).agg(
        avg("target").alias("label"),
        (count("*") - 1.0).alias("nudge"),
        (count("*") * var_pop("target")).alias("spread"),
    )


def _cache_raw_bytes(buffers: RDD[bytes]) -> RDD[bytes]:
    """Persist raw buffers. Pickling would copy each one twice and batch them, forcing ``zip`` to rebatch."""
    return buffers._reserialize(NoOpSerializer()).persist(_CACHE_STORAGE_LEVEL)


def _build_blocks(
    df: DataFrame, thresholds: Thresholds, learner: Learner, partitions: int
) -> RDD[Block]:
    """Pack rows into blocks in a deterministic order, so a recomputed cache stays aligned with the surviving one."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.schema.names
            }
            bins = {
                name: np.searchsorted(edges, columns[name])
                for name, edges in thresholds.items()
            }
            yield pa.record_batch(
                {
                    "block": [
                        pickle.dumps(
                            learner.block(bins, columns["label"], columns["nudge"])
                        )
                    ]
                }
            )

    def concat_blocks(rows: Iterable[tuple[bytes]]) -> Iterator[Block]:
        blocks = (pickle.loads(block) for (block,) in rows)
        while chunk := list(islice(blocks, BATCHES_PER_BLOCK)):
            yield tuple(
                None if arrays[0] is None else np.concatenate(arrays, axis=-1)
                for arrays in zip(*chunk)
            )

    packed_df = df.mapInArrow(pack_batches, "block binary").withColumn(
        "number", monotonically_increasing_id()
    )
    # The upper 31 bits of the ID hold the batch's partition, and the lower 33 its index within that partition.
    partition_id = (shiftright("number", 33) + col("number") % 2**33) % partitions
    repartitioned_df = packed_df.repartitionById(
        partitions, partition_id.cast("int")
    ).sortWithinPartitions("number")
    return repartitioned_df.select("block").rdd.mapPartitions(concat_blocks)


def _level_by_level(blocks: RDD[Block], learner: Learner, numbers: range) -> list[Tree]:
    pending: list[Tree] = []

    def aggregate_histograms(boost_round: int, paths: Sequence[Path]) -> np.ndarray:
        sums = blocks.mapPartitions(
            lambda partition: [
                learner.histograms(partition, boost_round, pending, paths)
            ]
        )
        return (
            sums.treeReduce(np.add)
            if blocks.getNumPartitions() > MAX_COLLECTED_PARTITIONS
            else sum(sums.collect())
        )

    for boost_round in numbers:
        pending.append(
            learner.grow(boost_round, partial(aggregate_histograms, boost_round))
        )
    return pending


def _in_one_job(blocks: RDD[Block], learner: Learner, numbers: range) -> list[Tree]:
    """Train on a single partition in one job. With no histograms to merge, a job per level is unnecessary."""

    def grow_trees(partition: Iterable[Block]) -> list[list[tuple]]:
        local_blocks, pending = list(partition), []
        for boost_round in numbers:
            pending.append(
                learner.grow(
                    boost_round,
                    partial(learner.histograms, local_blocks, boost_round, pending),
                )
            )
        return [list(map(tuple, tree.nodes)) for tree in pending]

    tree_nodes = blocks.mapPartitions(grow_trees).collect()
    return [
        Tree(boost_round, list(map(Node._make, nodes)))
        for boost_round, nodes in zip(numbers, tree_nodes)
    ]
