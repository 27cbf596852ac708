"""Near-duplicate detection for embeddings using binary quantisation with error bounds (after Gao and Long, 2024).

Each unit vector is randomly rotated and quantised to its sign bits. Dividing this code by a stored correction
factor gives an unbiased estimate of the vector. Each vector has two codes from independent rotations, so the dot
product of one vector's first estimate and another's second is an unbiased cosine estimate with known variance.

Codes are hashed into LSH buckets (cells) by sampling a few of their bits, using enough hash tables to reach the
target recall, and compared within each bucket. Full vectors are only fetched for pairs that the confidence bound
cannot rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, posexplode, xxhash64

from pricewright.llm.support import arrays, links
from pricewright.llm.support.links import candidate_pair_mask, summarise_links
from pricewright.llm.support.occurrences import choose_group_count
from pricewright.llm.support.rows import (
    KeyedRows,
    materialize_with_cleanup,
    slice_batches,
    with_computed_columns,
)
from pricewright.sources.scratch import stage

_CODES_PER_TASK = 50_000


@dataclass
class Quantiser:
    """Encodes and decodes vectors of any dimension as two binary codes of at least ``min_bits`` bits each."""

    min_bits: int = 256
    seed: int = 0
    _rotations: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    def rotations(self, dimension: int) -> np.ndarray:
        """Return two uniformly random isometries from vector space to code space, cached per dimension."""
        if dimension not in self._rotations:
            n_bits = 8 * math.ceil(max(self.min_bits, dimension) / 8)
            q, r = np.linalg.qr(
                np.random.default_rng(self.seed).standard_normal((2, n_bits, dimension))
            )
            self._rotations[dimension] = (
                q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]
            )
        return self._rotations[dimension]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit-packed codes of unit vectors, plus each code's correction factor and squared error."""
        codes, factors = [], []
        for rotation in self.rotations(unit_vectors.shape[1]):
            rotated = unit_vectors @ rotation.T
            correction = np.abs(rotated).sum(axis=1)
            estimate = np.where(rotated > 0, 1.0, -1.0) @ rotation / correction[:, None]
            codes.append(np.packbits(rotated > 0, axis=1))
            factors += [correction, np.square(estimate - unit_vectors).sum(axis=1)]
        return np.hstack(codes), np.stack(factors, axis=1).astype("<f4")

    def decode(
        self, codes: np.ndarray, factors: np.ndarray, dimension: int, code_idx: int
    ) -> tuple[np.ndarray, ...]:
        """Return the vector estimates and their squared errors from the first (0) or second (1) code."""
        signs = np.unpackbits(np.hsplit(codes, 2)[code_idx], axis=1) * np.float32(2) - 1
        estimates = (
            signs
            @ self.rotations(dimension)[code_idx].astype(np.float32)
            / factors[:, 2 * code_idx, None]
        )
        return estimates, factors[:, 2 * code_idx + 1]


@dataclass(frozen=True)
class _LshSearch:
    """LSH similarity search. Each row of ``cell_bits`` holds the bit positions of one hash table's bucket key."""

    quantiser: Quantiser
    cell_bits: np.ndarray
    threshold: float
    confidence: float

    def cells(self, codes: pa.Array) -> np.ndarray:
        data, offsets = arrays.flat_bytes(codes)
        buckets = np.zeros((len(codes), len(self.cell_bits)), np.int64)
        for bits in self.cell_bits.T:
            buckets = (
                buckets << 1 | data[offsets[:-1, None] + bits // 8] >> bits % 8 & 1
            )
        return buckets

    def undecided(
        self, left: pa.Table, right: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs whose upper confidence bound meets the threshold, skipping those seen in an earlier table."""
        pair_mask = candidate_pair_mask(left, right)
        if not pair_mask.any():
            return np.nonzero(pair_mask)
        dimension = left["dimension"][0].as_py()
        (left_decoded, left_errors), (right_decoded, right_errors) = (
            self.quantiser.decode(
                _to_matrix(side["codes"], "u1"),
                _to_matrix(side["factors"], "<f4"),
                dimension,
                i,
            )
            for i, side in enumerate((left, right))
        )

        def error_margin(error_a, error_b):
            """Return the confidence margin, treating each error as orthogonal to its vector and randomly oriented."""
            variance = (
                (1 - self.threshold**2) * (error_a + error_b) + error_a * error_b
            ) / max(dimension - 1, 1)
            return self.confidence * np.sqrt(variance) + 1e-4

        estimates = left_decoded @ right_decoded.T
        max_margin = error_margin(left_errors.max(), right_errors.max())
        rows, columns = np.nonzero(
            pair_mask & (estimates >= self.threshold - max_margin)
        )
        keep_mask = (
            estimates[rows, columns]
            + error_margin(left_errors[rows], right_errors[columns])
            >= self.threshold
        )
        rows = rows[keep_mask]
        columns = columns[keep_mask]
        left_buckets, right_buckets = (
            self.cells(side["codes"].chunk(0)) for side in (left, right)
        )
        for table_idx in range(left["table"][0].as_py()):
            keep_mask = (
                left_buckets[rows, table_idx] != right_buckets[columns, table_idx]
            )
            rows = rows[keep_mask]
            columns = columns[keep_mask]
        return rows, columns

    def screen(self, left: pa.Table, right: pa.Table) -> pa.Table:
        """Filter a tile to the rows that appear in at least one candidate pair."""
        rows, columns = self.undecided(left, right)
        if left is right:
            return left.take(np.union1d(rows, columns))
        return pa.concat_tables(
            [left.take(np.unique(rows)), right.take(np.unique(columns))]
        )

    def link(self, left: pa.Table, right: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs by computing their cosine similarity in double precision."""
        rows, columns = self.undecided(left, right)
        if not len(rows):
            return summarise_links(left, right, rows, columns)
        left_vecs, right_vecs = (
            _rescale_vectors(side["vector"].chunk(0)) for side in (left, right)
        )
        norms = np.sqrt(
            np.square(left_vecs).sum(axis=1)[rows]
            * np.square(right_vecs).sum(axis=1)[columns]
        )
        chunks = np.array_split(
            np.arange(len(rows)), 1 + (len(rows) * left_vecs.shape[1] >> 18)
        )
        dot_products = np.concatenate(
            [
                np.vecdot(left_vecs[rows[idx]], right_vecs[columns[idx]])
                for idx in chunks
            ]
        )
        is_match = dot_products / norms >= self.threshold
        return summarise_links(left, right, rows[is_match], columns[is_match])


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999999,
    confidence: float = 5.0,
    cell_rows: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and group them into connected components.

    Adds ``n_links`` (number of other linked vectors, including exact duplicates), ``component_id`` (minimum id in
    the component) and ``kept`` (true for the first row of each component). Links are verified in double precision,
    so there are no false positives. At any input size, a pair exactly at the threshold shares a bucket with
    probability ``recall``, and is pruned only if the estimation error exceeds ``confidence`` standard deviations.
    The default is strict because misses within a tight cluster are correlated. Buckets hold about ``cell_rows``
    vectors; larger ones are split into tiles.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Vectors of different
    dimensions are not linked to each other. Rows with duplicate or null ids count separately, as in ``KeyedRows``.
    Empty input gives empty output. Input columns are preserved, unless overwritten by an output of the same name.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
    keyed = KeyedRows(vectors, id_column)
    quantiser = Quantiser(seed=seed)
    full_vectors = keyed.select(vector=vector_column)

    def find_components() -> DataFrame:
        schema = "key long, digest binary, dimension int, codes binary, factors binary"
        sketches = stage(
            full_vectors.mapInArrow(
                partial(_sketch_vectors, quantiser=quantiser), schema
            ),
            "codes",
        )
        deduped = links.representatives(sketches)
        n_vectors = deduped.count()
        bucket_bits = _sample_lsh_tables(
            n_vectors / cell_rows, threshold, recall, quantiser
        )
        search = _LshSearch(quantiser, bucket_bits, threshold, confidence)
        n_tasks = choose_group_count(
            deduped, n_vectors * len(bucket_bits), _CODES_PER_TASK
        )

        bucketed = with_computed_columns(
            deduped,
            ["codes"],
            lambda codes: [list(search.cells(codes))],
            "cells array<long>",
        )
        members = bucketed.select("*", posexplode("cells").alias("table", "cell"))
        members = members.withColumn(
            "group", xxhash64("dimension", "table", "cell")
        ).drop("digest", "cells", "cell")
        sizes = stage(
            members.groupBy("group").agg(count("*").alias("n_members")), "cell-sizes"
        )
        tiles = links.assign_tiles(
            members, sizes.withColumn("weight", col("n_members")), 2 * cell_rows
        )
        candidates = stage(
            links.compare_tiles(tiles, search.screen, tiles.schema, n_tasks),
            "undecided",
        )
        edges = links.compare_tiles(
            candidates.join(full_vectors, "key"),
            search.link,
            links.LINKS_SCHEMA,
            n_tasks,
        )
        return links.classes(keyed, sketches, deduped, edges, "component_id")

    components = materialize_with_cleanup(
        vectors.sparkSession, "vector-components", find_components
    )
    return keyed.attach(
        components, n_links=lit(0), component_id=keyed.column(id_column), kept=lit(True)
    )


def _sample_lsh_tables(
    n_buckets: float, threshold: float, recall: float, quantiser: Quantiser
) -> np.ndarray:
    """Sample bit positions for the fewest tables of at least ``n_buckets`` that reach ``recall`` at the threshold."""
    n_bits = math.ceil(math.log2(max(n_buckets, 1)))
    total_bits = 2 * quantiser.min_bits
    mismatch_prob = math.acos(threshold) / math.pi
    # Probability of each Hamming distance, and of a collision in one table at that distance.
    distance_probs = np.polynomial.polynomial.polypow(
        [1 - mismatch_prob, mismatch_prob], total_bits
    )
    collision_probs = (1 - np.arange(len(distance_probs)) / total_bits) ** n_bits
    n_tables = 1
    while distance_probs @ (1 - collision_probs) ** n_tables > 1 - recall:
        n_tables += 1
    rng = np.random.default_rng(quantiser.seed)
    return np.stack([rng.permutation(total_bits)[:n_bits] for _ in range(n_tables)])


def _to_matrix(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return arrays.flat_bytes(column.chunk(0))[0].view(dtype).reshape(len(column), -1)


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Cast equal-length vectors to doubles and scale each exactly by a power of two so squaring cannot overflow."""
    values = (
        vectors.flatten()
        .cast(pa.float64())
        .fill_null(np.nan)
        .to_numpy()
        .reshape(len(vectors), -1)
    )
    return (
        np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]) + 0.0
    )


def _sketch_vectors(
    batches: Iterator[pa.RecordBatch], quantiser: Quantiser
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "vector", 1 << 18):
        dimensions = pc.list_value_length(batch["vector"]).fill_null(0).to_numpy()
        for dimension in np.unique(dimensions[dimensions > 0]):
            dimension_batch = batch.filter(dimensions == dimension)
            values = _rescale_vectors(dimension_batch["vector"])
            is_valid = np.isfinite(values).all(axis=1) & values.any(axis=1)
            values = values[is_valid]
            codes, factors = quantiser.encode(
                values / np.linalg.norm(values, axis=1, keepdims=True)
            )
            yield pa.record_batch(
                {
                    "key": dimension_batch["key"].filter(is_valid),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, values), pa.binary()
                    ),
                    "dimension": np.full(len(values), dimension, np.int32),
                    "codes": pa.array(map(np.ndarray.tobytes, codes), pa.binary()),
                    "factors": pa.array(map(np.ndarray.tobytes, factors), pa.binary()),
                }
            )
