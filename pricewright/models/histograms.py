"""Numerical routines for one boosting round: per-task residual histograms and split finding.

A block stores rows in a few flat arrays, at about 22 bytes per row. Several features' bin indices are bit-packed into
a word, so one addition per word counts a row for all of them. The trees match MLlib's boosting on the same bins.
"""

from __future__ import annotations

import gc
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext, cloudpickle

from pricewright.models.trees import Node, Tree, predict_leaf_values

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bits per word reserved for bin indices. The row's class label is stored in the next higher bit.
WORD_BITS = 12

# Relative tolerance for gains and means, which can differ slightly due to floating-point summation order.
_ROUNDING_TOLERANCE = 1e-10

# After freeing an array this large, the C allocator reuses memory for smaller arrays instead of calling mmap again.
_WARM_UP_BYTES = 16 << 20

# Python workers run garbage collection after every task. Above this many objects, mostly from imported libraries,
# the scan takes longer than a small task, so the objects are frozen to exclude them.
_MAX_SCANNED_OBJECTS = 30_000

# (packed words, scores, deltas from the ``nudge`` column). For regression, score = prediction - (target + delta).
Block = tuple[np.ndarray, np.ndarray, np.ndarray | None]

# Path from the root to a node, as one (feature, last bin of the left child, go left) tuple per split.
Path = tuple[tuple[str, int, bool], ...]


class BitField(NamedTuple):
    """Location of a feature's bin index within a row's packed words."""

    word: int
    shift: int
    bits: int
    n_bins: int


def build_bit_layout(n_bins: Mapping[str, int]) -> dict[str, BitField]:
    """Assign each feature a bit field using first-fit decreasing packing."""
    fields, used_bits = {}, [0] * len(n_bins)
    for name in sorted(n_bins, key=n_bins.get, reverse=True):
        bits = (n_bins[name] - 1).bit_length()
        word = next(
            word for word, used in enumerate(used_bits) if used + bits <= WORD_BITS
        )
        fields[name] = BitField(word, used_bits[word], bits, n_bins[name])
        used_bits[word] += bits
    return {name: fields[name] for name in n_bins}


def _prepare_worker() -> None:
    """Tune the allocator and garbage collector for the hundreds of short tasks in a training run."""
    np.empty(_WARM_UP_BYTES, np.uint8)
    if TaskContext.get() and len(gc.get_objects()) > _MAX_SCANNED_OBJECTS:
        gc.collect()
        gc.freeze()


class Learner(NamedTuple):
    """Tree learner with fixed settings. Histograms hold the row count, weight and weighted residual per feature bin.

    If ``pooled``, each row aggregates one bin combination: its label is the mean target and its delta is count - 1.
    """

    fields: Mapping[str, BitField]
    loss: str
    positive_weight: float
    step: float
    max_depth: int
    min_leaf_rows: int
    pooled: bool = False

    @property
    def n_words(self) -> int:
        return 1 + max(field.word for field in self.fields.values())

    def block(
        self, bins: Mapping[str, np.ndarray], labels: np.ndarray, deltas: np.ndarray
    ) -> Block:
        """Build a block with initial scores. ``deltas`` adjust a classifier's weights or a regressor's targets."""
        words = np.zeros((self.n_words, len(labels)), np.uint16)
        for name, field in self.fields.items():
            words[field.word] |= bins[name].astype(np.uint16) << field.shift
        if self.pooled:
            return words, -labels, deltas
        if self.loss != "logistic":
            return words, -(labels + deltas), None
        return (
            words | labels.astype(np.uint16) << WORD_BITS,
            np.zeros(len(labels)),
            deltas.astype(np.float32),
        )

    def from_bytes(self, buffers: tuple[bytes, bytes]) -> Block:
        """Return a block as zero-copy views of two buffers: optional deltas followed by words, and scores."""
        static = buffers[0]
        scores = np.frombuffer(buffers[1])
        has_deltas = self.pooled or self.loss == "logistic"
        deltas = (
            np.frombuffer(
                static, np.float64 if self.pooled else np.float32, len(scores)
            )
            if has_deltas
            else None
        )
        words = np.frombuffer(
            static, np.uint16, offset=0 if deltas is None else deltas.nbytes
        )
        return words.reshape(self.n_words, len(scores)), scores, deltas

    def advance(self, block: Block, trees: Sequence[Tree]) -> Block:
        """Return the block with the predictions of ``trees`` added to its scores."""
        words, scores, deltas = block
        bins = self._bins(
            words, {node.feature for tree in trees for node in tree.nodes} - {None}
        )
        return (
            words,
            sum((predict_leaf_values(tree.nodes, bins) for tree in trees), scores),
            deltas,
        )

    def scores_by_round(
        self, block: Block, trees: Sequence[Tree], stride: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the labels of every ``stride``-th row and their cumulative scores after each of ``trees``."""
        words = block[0][:, ::stride]
        scores = block[1][::stride]
        bins = self._bins(words, self.fields)
        score_matrix = np.empty((len(trees), len(scores)))
        for tree, round_scores in zip(trees, score_matrix):
            scores = np.add(
                scores, predict_leaf_values(tree.nodes, bins), out=round_scores
            )
        return words[0] >> WORD_BITS, score_matrix

    def histograms(
        self,
        blocks: Iterable[Block],
        boost_round: int,
        pending: Sequence[Tree],
        paths: Sequence[Path],
    ) -> np.ndarray:
        """Compute histograms for the nodes at ``paths``, first adding the ``pending`` trees to the scores."""
        _prepare_worker()
        # The absolute error gradient is just a sign, so store it in the class bit and only count rows.
        count_signs = self.loss == "absolute" and boost_round > 1
        word_hists = np.zeros(
            (len(paths), self.n_words, 2 << WORD_BITS),
            float if count_signs else complex,
        )
        for block in blocks:
            block, ends = self._rows_of(block, paths)
            words, scores, deltas = self.advance(block, pending)
            if count_signs:
                words = words | (scores > 0) * np.uint16(1 << WORD_BITS)
                row_stats = np.broadcast_to(1.0, len(scores))
            else:
                row_stats = self._amounts(words, scores, deltas, boost_round)
            for node_hists, start, end in zip(word_hists, [0, *ends], ends):
                for hist, word in zip(node_hists, words):
                    np.add.at(
                        hist, word[start:end].astype(np.intp), row_stats[start:end]
                    )

        def marginalize(field: BitField) -> np.ndarray:
            joint = word_hists[:, field.word].reshape(
                len(paths), 2, -1, 1 << field.bits, 1 << field.shift
            )
            return np.einsum("pcabz->pcb", joint)[..., : field.n_bins]

        negative, positive = np.concatenate(
            list(map(marginalize, self.fields.values())), axis=2
        ).swapaxes(0, 1)
        if count_signs:
            return np.stack(
                [negative + positive, negative + positive, negative - positive], axis=1
            )
        weighted = negative + self.positive_weight * positive
        return np.stack(
            [(negative + positive).real, weighted.real, weighted.imag], axis=1
        )

    def grow(
        self,
        boost_round: int,
        compute_histograms: Callable[[Sequence[Path]], np.ndarray],
    ) -> Tree:
        """Grow one tree level by level, using histogram subtraction to derive the larger child of each split."""

        def make_leaf(totals: np.ndarray) -> Node:
            return Node(
                leaf_value=(self.step if boost_round > 1 else 1.0)
                * float(totals[2] / totals[1])
            )

        (root_hist,) = compute_histograms([()])
        nodes, frontier = [make_leaf(root_hist.sum(axis=1))], [(0, (), root_hist)]
        for depth in range(1, self.max_depth + 1):
            splits = []
            for node_idx, path, hist in frontier:
                if split := self._best_split(hist, boost_round):
                    name, split_bin, gain, left, right = split
                    nodes[node_idx] = Node(
                        name, split_bin, None, len(nodes), len(nodes) + 1, gain
                    )
                    children = [
                        (len(nodes) + side, (*path, (name, split_bin, side == 0)))
                        for side in (0, 1)
                    ]
                    splits.append(
                        (
                            hist,
                            *(children if left[0] <= right[0] else reversed(children)),
                        )
                    )
                    nodes += [make_leaf(left), make_leaf(right)]
            if depth == self.max_depth or not splits:
                break
            smaller_hists = compute_histograms([path for _, (_, path), _ in splits])
            frontier = []
            for (parent, smaller, larger), hist in zip(splits, smaller_hists):
                frontier += [
                    (*smaller, hist),
                    (*larger, np.where(parent[0] - hist[0] > 0.5, parent - hist, 0.0)),
                ]
        return Tree(boost_round, nodes)

    def _bins(self, words: np.ndarray, names: Iterable[str]) -> dict[str, np.ndarray]:
        def unpack_field(word: int, shift: int, bits: int, n_bins: int) -> np.ndarray:
            shifted = (words[word] >> shift if shift else words[word]).astype(
                np.uint8 if bits <= 8 else np.uint16
            )
            return np.bitwise_and(shifted, (1 << bits) - 1, out=shifted)

        return {name: unpack_field(*self.fields[name]) for name in names}

    def _rows_of(
        self, block: Block, paths: Sequence[Path]
    ) -> tuple[Block, Sequence[int]]:
        """Return the rows that reach the nodes at ``paths``, grouped by node, and each group's end offset."""
        if not any(paths):
            return block, [len(block[1])]
        bins = self._bins(block[0], {name for path in paths for name, _, _ in path})
        masks = (
            [
                bins[name] <= split if left else bins[name] > split
                for name, split, left in path
            ]
            for path in paths
        )
        node_rows = [
            np.flatnonzero(reduce(np.logical_and, path_masks)) for path_masks in masks
        ]
        indices = np.concatenate(node_rows)
        selected = tuple(
            None if array is None else array.take(indices, axis=-1, mode="wrap")
            for array in block
        )
        return selected, np.cumsum(list(map(len, node_rows)))

    def _amounts(
        self,
        words: np.ndarray,
        scores: np.ndarray,
        deltas: np.ndarray | None,
        boost_round: int,
    ) -> np.ndarray:
        """Pack each row's weight and weighted residual into a complex number so one addition accumulates both."""
        stats = np.empty(len(scores), complex)
        weights = 1.0 if deltas is None else np.add(deltas, 1, dtype=float)
        stats.real = weights
        np.multiply(
            weights, self._residuals(words, scores, boost_round), out=stats.imag
        )
        return stats

    def _residuals(
        self, words: np.ndarray, scores: np.ndarray, boost_round: int
    ) -> np.ndarray:
        """Return the pseudo-residuals: the target in the first round, and the negative loss gradient afterwards."""
        if self.loss == "logistic":
            signs = (words[0] >= 1 << WORD_BITS).view(np.int8) * 2 - 1
            if boost_round == 1:
                return signs
            odds = 2 * signs * scores
            with np.errstate(over="ignore"):
                np.exp(odds, out=odds)
            return np.divide(4 * signs, np.add(odds, 1, out=odds), out=odds)
        return -scores if boost_round == 1 else -2 * scores

    def _best_split(
        self, hist: np.ndarray, boost_round: int
    ) -> tuple[str, int, float, np.ndarray, np.ndarray] | None:
        """Return (feature, split bin, gain, left totals, right totals) for the first highest-gain split, if any."""
        offsets = np.cumsum([0, *[field.n_bins for field in self.fields.values()]])
        prefix_sums = [
            feature_hist.cumsum(axis=1)
            for feature_hist in np.split(hist, offsets[1:-1], axis=1)
        ]
        left = np.hstack(prefix_sums)
        right = np.hstack([sums[:, -1:] - sums for sums in prefix_sums])
        with np.errstate(all="ignore"):
            parent = left + right
            left_mean = left[2] / left[1]
            right_mean = right[2] / right[1]
            gains = left[1] * right[1] / parent[1] * (left_mean - right_mean) ** 2
            is_valid = np.rint(np.minimum(left[0], right[0])) >= max(
                self.min_leaf_rows, 1
            )
            is_valid &= abs(left_mean - right_mean) > _ROUNDING_TOLERANCE * (
                abs(left_mean) + abs(right_mean)
            )
            split_scores, tolerance = gains, _ROUNDING_TOLERANCE
            if self.loss == "absolute" and boost_round > 1:
                # Sums of signs are exact and often tie. Rank by variance reduction to match MLlib's tie-breaking.
                impurity = [
                    n / parent[1] * ((n - total**2 / n) / n)
                    for _, n, total in (parent, left, right)
                ]
                split_scores, tolerance = impurity[0] - impurity[1] - impurity[2], 0.0
        split_scores = np.where(is_valid, split_scores, 0.0)
        if not split_scores.max() > 0:
            return None
        best_idx = int(np.argmax(split_scores >= split_scores.max() * (1 - tolerance)))
        feature_idx = np.searchsorted(offsets, best_idx, side="right") - 1
        name = list(self.fields)[feature_idx]
        split_bin = best_idx - int(offsets[feature_idx])
        return (
            name,
            split_bin,
            float(gains[best_idx]),
            left[:, best_idx],
            right[:, best_idx],
        )
