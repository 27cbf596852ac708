"""Document self-join on the Jaccard similarity of word shingles, using a MinHash LSH forest.

In each tree, a document's label is a sequence of MinHash values, and the sorted labels form a prefix trie (Bawa,
Condie and Ganesan, 2005). The search starts at a document's longest prefix matches and shortens the prefix in all
trees until the probability of missing any neighbour meets the recall target. Documents with more candidates need
shorter prefixes. Candidates under the final nodes are then verified with exact Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    inline,
    lit,
    map_concat,
    map_from_entries,
    min_by,
    sequence,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from pricewright.llm.support import arrays, links
from pricewright.llm.support import occurrences as occ
from pricewright.llm.support.links import candidate_pair_mask, summarise_links
from pricewright.llm.support.rows import (
    KeyedRows,
    restore_column_names,
    to_positional_columns,
    get_positional_name,
    materialize_with_cleanup,
    slice_batches,
    with_computed_columns,
)
from pricewright.llm.support.words import Words
from pricewright.sources.scratch import stage

# Fixed overhead added to each document's shingle count. It also bounds the number of documents per block.
_WEIGHT_PER_TEXT = 300
_WEIGHT_PER_TASK = 2_000_000
_LABELS_PER_TASK = 1_000_000
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class LshForest:
    """Similarity criteria and LSH forest parameters for the join.

    ``recall`` is the probability of finding all of a document's estimated neighbours, assuming they are exactly at
    ``threshold``. Prefixes are shortened by at most ``max_steps`` from the depth that achieves this for one neighbour.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    n_trees: int = 32
    max_steps: int = 2
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.miss_chance(1) > 1 - self.recall:
            raise ValueError(
                f"{self.n_trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
            )

    def miss_chance(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares no prefix of this depth in any tree."""
        return (1 - self.threshold**depth) ** self.n_trees

    @property
    def depths(self) -> range:
        """The prefix lengths to try, longest first."""
        max_depth = max(
            depth
            for depth in range(1, 17)
            if self.miss_chance(depth) <= 1 - self.recall
        )
        return range(max_depth, max(max_depth - self.max_steps, 1) - 1, -1)


def jaccard_join(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = 400_000,
) -> DataFrame:
    """Link documents whose Jaccard similarity meets the forest's threshold and group them into connected components.

    Adds ``n_links`` (number of other linked documents, including exact duplicates), ``class_id`` (minimum id in the
    component) and ``kept`` (true for the first row of each component). The threshold is inclusive, and pairs below
    it are never linked. ``block_shingles`` bounds memory per task and does not affect the result.

    Shingles are built from the full text, preserving case and punctuation. A text shorter than the shingle size
    yields a single shingle of all its words; a text that is null or has no words is never linked. Rows with
    duplicate or null ids count separately, as in ``KeyedRows``.
    Empty input gives empty output. Input columns are preserved, unless overwritten by an output of the same name.
    """
    keyed = KeyedRows(docs, id_column)
    texts = keyed.select(text=text_column)

    def find_components() -> DataFrame:
        schema = "key long, digest binary, n_shingles long, labels binary"
        signatures = stage(
            texts.mapInArrow(
                partial(_compute_minhash_signatures, forest=forest), schema
            ),
            "signatures",
        )
        deduped = links.representatives(signatures)
        nodes = _select_shortest_prefixes(
            _find_shared_prefixes(deduped, forest, keyed.count), forest
        )
        groups = _assign_primary_groups(nodes).join(
            deduped.select("key", "n_shingles", "copies"), "key"
        )
        shingles = _stage_shingles(texts.join(groups, "key", "left_semi"), forest)
        edges = _verify_candidates(
            _prune_candidates(groups, shingles, forest),
            shingles,
            forest,
            block_shingles,
        )
        return links.classes(keyed, signatures, deduped, edges, "class_id")

    components = materialize_with_cleanup(
        docs.sparkSession, "text-classes", find_components
    )
    return keyed.attach(
        components, n_links=lit(0), class_id=keyed.column(id_column), kept=lit(True)
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, returning the first row of each ``jaccard_join`` component unchanged."""
    columns = [
        get_positional_name(docs.columns, name) for name in (id_column, text_column)
    ]
    return restore_column_names(
        jaccard_join(to_positional_columns(docs), forest, *columns).where("kept"),
        docs.columns,
    )


def _compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    words = Words.of(texts)
    padded = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], shingle_words - 1), 0
    )
    hashes = arrays.mix64(
        arrays.fold_windows(padded, shingle_words, arrays.chain_hashes)
    )
    for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        n_shingles = max(end - start - shingle_words + 1, min(end - start, 1))
        doc_hashes = np.sort(hashes[start + row * (shingle_words - 1) :][:n_shingles])
        yield doc_hashes[arrays.is_run_start(doc_hashes)]


def _compute_minhash_signatures(
    batches: Iterator[pa.RecordBatch], forest: LshForest
) -> Iterator[pa.RecordBatch]:
    """Yield a shingle digest and labels (two bytes per MinHash, in tree order) for each text that contains words."""
    n_hashes = forest.n_trees * forest.depths[0]
    multipliers = (
        arrays.mix64(np.arange(1, n_hashes + 1) + forest.seed * n_hashes).astype(
            np.uint32
        )
        | 1
    )

    def minhash(shingles: np.ndarray) -> bytes:
        values = shingles.astype(np.uint32)[:, None]
        minima = [
            (values[start : start + 1024] * multipliers).min(axis=0)
            for start in range(0, len(values), 1024)
        ]
        return (np.minimum.reduce(minima) * multipliers >> 16).astype("<u2").tobytes()

    for batch in slice_batches(batches, "text"):
        shingle_sets = zip(
            batch["key"].to_pylist(),
            _compute_shingle_sets(batch["text"], forest.shingle_words),
        )
        rows = [
            (key, xxhash.xxh3_128_digest(hashes), len(hashes), minhash(hashes))
            for key, hashes in shingle_sets
            if len(hashes)
        ]
        if rows:
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))),
                names=["key", "digest", "n_shingles", "labels"],
            )


def _find_shared_prefixes(
    signatures: DataFrame, forest: LshForest, n_docs: int
) -> DataFrame:
    """Return the shared trie nodes on each document's path in each tree, with their size and minimum key."""
    max_depth = forest.depths[0]
    min_depth = forest.depths[-1]

    def hash_prefix(depth):
        return xxhash64("tree", substring("label", 1, 2 * depth))

    def match_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find longest common prefixes from adjacent sorted labels, assuming a full match at batch boundaries."""
        for batch in batches:
            values = (
                arrays.flat_bytes(batch["label"])[0].view("<u2").reshape(-1, max_depth)
            )
            prefix_lengths = np.logical_and.accumulate(
                values[1:] == values[:-1], axis=1
            ).sum(axis=1)
            prefix_lengths = np.concatenate([[max_depth], prefix_lengths, [max_depth]])
            longest_prefix = np.maximum(prefix_lengths[:-1], prefix_lengths[1:]).astype(
                np.int32
            )
            yield batch.append_column("longest", pa.array(longest_prefix)).filter(
                longest_prefix >= min_depth
            )

    label = substring("labels", 2 * max_depth * col("tree") + 1, 2 * max_depth).alias(
        "label"
    )
    sort_keys = [hash_prefix(min_depth), "label", "key"]
    sorted_labels = (
        signatures.withColumn(
            "tree", explode(sequence(lit(0), lit(forest.n_trees - 1)))
        )
        .select("key", "tree", label)
        .repartitionByRange(
            occ.choose_group_count(
                signatures, n_docs * forest.n_trees, _LABELS_PER_TASK
            ),
            *sort_keys,
        )
        .sortWithinPartitions(*sort_keys)
    )
    matched = stage(
        sorted_labels.mapInArrow(
            match_prefixes, "key long, tree int, label binary, longest int"
        ),
        "matches",
    )
    paths = matched.withColumn("depth", explode(sequence(lit(min_depth), "longest")))
    paths = paths.select(
        "key", "tree", "depth", hash_prefix(col("depth")).alias("node")
    )
    sizes = (
        paths.groupBy("node")
        .agg(count("*").alias("size"), F.min("key").alias("least_key"))
        .where("size > 1")
    )
    return stage(paths.join(sizes, "node"), "shared-prefixes")


def _select_shortest_prefixes(prefixes: DataFrame, forest: LshForest) -> DataFrame:
    """For each document and tree, select the shallowest node on its path where any document's search stops."""

    def depth_if_recall_met(depth: int):
        n_neighbours = F.max(when(col("depth") == depth, col("size") - 1).otherwise(0))
        return when(
            n_neighbours * forest.miss_chance(depth) <= 1 - forest.recall, depth
        )

    stop_depth = coalesce(
        *map(depth_if_recall_met, forest.depths), lit(forest.depths[-1])
    )
    stop_nodes = prefixes.join(
        prefixes.groupBy("key").agg(stop_depth.alias("depth")),
        ["key", "depth"],
        "left_semi",
    )
    candidates = prefixes.join(
        stop_nodes.select("node").distinct(), "node", "left_semi"
    )
    min_depth_aggs = [
        min_by(name, "depth").alias(name) for name in ("node", "least_key")
    ]
    return candidates.groupBy("key", "tree").agg(*min_depth_aggs)


def _assign_primary_groups(nodes: DataFrame) -> DataFrame:
    """Return one row per document with its primary group (``home``) and a tree-to-node map (``by_tree``).

    Near-duplicates collide in most trees. To avoid repeated comparisons, documents are first grouped by the minimum
    key across their nodes. A node then only needs comparing if its documents span multiple primary groups.
    """
    by_tree = map_from_entries(collect_list(struct("tree", "node"))).alias("by_tree")
    groups = nodes.groupBy("key").agg(
        xxhash64(F.min("least_key")).alias("home"), by_tree
    )
    return stage(groups, "candidate-groups")


def _stage_shingles(texts: DataFrame, forest: LshForest) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> list[list[bytes]]:
        return [
            [
                hashes.tobytes()
                for hashes in _compute_shingle_sets(batch, forest.shingle_words)
            ]
        ]

    return stage(
        with_computed_columns(
            texts, ["text"], compute_shingles, "shingles binary"
        ).drop("text"),
        "shingles",
    )


def _prune_candidates(
    groups: DataFrame, shingles: DataFrame, forest: LshForest
) -> DataFrame:
    """Drop candidates whose shingle overlap with all other candidates combined is too small to meet the threshold.

    This adds no false negatives, and avoids comparing the many documents that only have a passage in common.
    """

    def to_occurrences(keys: np.ndarray, shingle_sets: pa.Array) -> np.ndarray:
        raw, offsets = arrays.flat_bytes(shingle_sets)
        return occ.make_occurrences(
            name=raw.view(np.uint64), key=keys[arrays.parent_indices(offsets // 8)]
        )

    def count_by_key(rows):
        return pa.table(
            np.unique(occ.unpack(rows)["key"], return_counts=True),
            names=["key", "n_shared"],
        )

    dup_filter = occ.DuplicateFilter(
        occ.choose_group_count(shingles, occ.total_bytes(shingles, "shingles") / 8),
        keep_first=True,
    )
    shared = dup_filter.from_texts(
        shingles.withColumnRenamed("shingles", "text"), to_occurrences
    )
    counts = occ.repartition_and_group(shared, dup_filter.n_groups).applyInArrow(
        count_by_key, "key long, n_shared long"
    )
    can_meet_threshold = col("n_shared") / col("n_shingles") >= forest.threshold
    return stage(
        groups.join(counts, "key").where(can_meet_threshold), "viable-candidates"
    )


def _verify_candidates(
    groups: DataFrame, shingles: DataFrame, forest: LshForest, block_shingles: int
) -> DataFrame:
    """Verify candidate pairs within each primary group, and within each node that spans multiple primary groups."""
    group_map = map_concat(create_map(lit(-1), "home"), "by_tree")
    members = groups.select(
        "key", "home", "n_shingles", explode(group_map).alias("tree", "group")
    )
    sizes = members.groupBy("group").agg(
        count("*").alias("n_members"),
        F.sum(col("n_shingles") + _WEIGHT_PER_TEXT).alias("weight"),
        ((F.min("tree") < 0) | (F.min("home") != F.max("home"))).alias("is_needed"),
    )
    sizes = stage(sizes.where("is_needed"), "group-sizes")
    tiles = links.assign_tiles(members, sizes, block_shingles)
    tiles_by_key = tiles.groupBy("key").agg(
        collect_list(struct(*links.TILE_KEYS, "block", "tree")).alias("tiles")
    )

    trees = sequence(lit(-1), lit(forest.n_trees - 1))
    path = transform(
        trees, lambda tree: coalesce(try_element_at("by_tree", tree), "key")
    ).alias("path")
    tile_plan = groups.withColumn("by_tree", group_map).join(tiles_by_key, "key")
    tile_plan = tile_plan.select("key", "copies", "n_shingles", "tiles", path)
    shingles_with_tiles = shingles.join(stage(tile_plan, "tile-plan"), "key")
    rows = shingles_with_tiles.select(
        "key", "copies", "n_shingles", "path", "shingles", inline("tiles")
    )
    tiled_weight = sizes.agg(
        F.sum(col("weight").cast("double") * links.required_block_count(block_shingles))
    ).first()[0]
    n_tasks = occ.choose_group_count(rows, tiled_weight or 0, _WEIGHT_PER_TASK)
    return links.compare_tiles(
        rows,
        partial(_find_tile_links, threshold=forest.threshold),
        links.LINKS_SCHEMA,
        n_tasks,
    )


def _find_tile_links(left: pa.Table, right: pa.Table, threshold: float) -> pa.Table:
    """Find a tile's links. Each pair counts once: in its primary group, or else the first tree where it collides."""
    pair_mask = candidate_pair_mask(left, right)
    if not pair_mask.any():
        return summarise_links(left, right, *np.nonzero(pair_mask))
    paths = [
        side["path"].chunk(0).flatten().to_numpy().reshape(len(side), -1)
        for side in (left, right)
    ]
    for path_idx in range(left["tree"][0].as_py() + 1):
        pair_mask &= paths[0][:, path_idx, None] != paths[1][:, path_idx]
    intersection = _count_shared_shingles(left, right)
    union = (
        left["n_shingles"].to_numpy()[:, None]
        + right["n_shingles"].to_numpy()
        - intersection
    )
    return summarise_links(
        left, right, *np.nonzero(pair_mask & (intersection / union >= threshold))
    )


def _count_shared_shingles(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Count the shingles shared by each pair of distinct documents by multiplying incidence matrices."""

    def build_postings(block: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
        raw, offsets = arrays.flat_bytes(block["shingles"].chunk(0))
        order = np.argsort(raw.view(np.uint64))
        return (
            raw.view(np.uint64)[order],
            arrays.parent_indices(offsets // 8)[order],
            len(block),
        )

    if left is right:
        postings = [build_postings(left)] * 2
        all_hashes = postings[0][0]
    else:
        postings = [build_postings(left), build_postings(right)]
        all_hashes = np.sort(
            np.concatenate(
                [values[arrays.is_run_start(values)] for values, _, _ in postings]
            )
        )
    shared_hashes = all_hashes[~arrays.is_run_start(all_hashes)]
    shared_hashes = shared_hashes[arrays.is_run_start(shared_hashes)]

    def build_incidence_matrix(
        columns: np.ndarray, values: np.ndarray, rows: np.ndarray, n_rows: int
    ) -> np.ndarray:
        starts = np.searchsorted(values, columns)
        counts = np.searchsorted(values, columns, "right") - starts
        matrix = np.zeros((n_rows, len(columns)), np.float32)
        matrix[
            rows[arrays.concat_ranges(starts, counts)],
            np.repeat(np.arange(len(columns)), counts),
        ] = 1
        return matrix

    shared_counts = np.zeros((postings[0][2], postings[1][2]))
    chunk_size = max(1, _MATRIX_CELLS // max(shared_counts.shape))
    for start in range(0, len(shared_hashes), chunk_size):
        columns = shared_hashes[start : start + chunk_size]
        shared_counts += (
            build_incidence_matrix(columns, *postings[0])
            @ build_incidence_matrix(columns, *postings[1]).T
        )
    return shared_counts
