"""Vectorized byte-pair encoding (BPE) and decoding for batches of texts.

Texts are split into chunks at boundaries that no token can span. Each distinct chunk is pre-tokenized once, and
the symbols of all uncached words are merged in rounds over one flat array.
"""

from __future__ import annotations

import json
import re
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from pricewright.llm.support import arrays
from pricewright.llm.support.rows import with_computed_columns
from pricewright.llm.support.words import is_space

# Limits for the per-worker token id cache: number of chunks, and bytes per chunk.
MAX_CACHED_CHUNKS, MAX_CACHED_BYTES = 400_000, 32

# Split pattern for tokenizers that drop whitespace and use an end-of-word suffix instead.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_NO_MERGE = np.iinfo(np.int32).max


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    substitute_chars = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if byte != 0x20 and chr(byte).isprintable()
            else next(substitute_chars)
        )
        for byte in range(256)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed byte-level BPE tokenizer. ``pair_keys`` is sorted, and each key packs a left and a right id."""

    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    longest_token: int
    spellings: np.ndarray
    spelling_offsets: np.ndarray
    separator: bytes
    special_ids: dict[str, int]
    drops_space: bool
    lowercases: bool
    text_rules: str

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` for unsupported options."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        alphabet = _build_byte_alphabet()
        drops_space, lowercases = _parse_text_options(config)
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        merged_ids = np.array([vocab[left + right] for left, right in pairs], np.int32)
        rank_by_id = np.full(max(vocab.values()) + 1, -1)
        rank_by_id[merged_ids] = np.arange(len(pairs))
        if (
            np.maximum(rank_by_id[keys >> 32], rank_by_id[keys & 0xFFFFFFFF])
            >= np.arange(len(pairs))
        ).any():
            raise ValueError("A merge uses a token that only a later merge makes")

        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        # Without a decoder, tokens are output as they appear in the vocabulary, separated by spaces.
        separator = b"" if config["decoder"] else b" "
        token_bytes = [b""] * (max([*vocab.values(), *special_ids.values()]) + 2)
        char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
        for token, token_id in (vocab | special_ids).items():
            is_literal = separator or token in special_ids
            token_bytes[token_id] = separator + (
                token.encode()
                if is_literal
                else token.translate(char_to_byte).encode("latin1")
            )
        order = np.argsort(keys)
        return cls(
            pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(order, _NO_MERGE).astype(np.int32),
            merged_ids=merged_ids,
            byte_ids=np.array([vocab[character] for character in alphabet], np.int32),
            last_byte_ids=np.array(
                [vocab[character + suffix] for character in alphabet], np.int32
            ),
            longest_token=max(map(len, vocab)),
            spellings=np.frombuffer(b"".join(token_bytes), np.uint8),
            spelling_offsets=arrays.lengths_to_offsets(
                [len(value) for value in token_bytes]
            ),
            separator=separator,
            special_ids=special_ids,
            drops_space=drops_space,
            lowercases=lowercases,
            text_rules=json.dumps(
                config
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            ),
        )

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to non-empty words and return their token ids and offsets.

        Each round merges the lowest-ranked pair of every word at once. Very long words can merge several pairs per
        round: if a pair ranks lowest within the maximum token length, no other merge can consume its symbols.
        """
        symbols = self.byte_ids[data]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = self.last_byte_ids[data[word_ends]]
        # Split words into blocks of the maximum token length. Blocks of different words never get consecutive ids.
        lengths = np.diff(offsets)
        first_block_ids = arrays.lengths_to_offsets(lengths // self.longest_token + 2)[
            :-1
        ]
        block_ids = (
            np.repeat(first_block_ids, lengths)
            + arrays.concat_ranges(0, lengths) // self.longest_token
        )
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[word_ends] = _NO_MERGE
        while len(merge_idx := _select_next_merges(ranks, block_ids)):
            symbols[merge_idx] = self.merged_ids[ranks[merge_idx]]
            keep = np.ones(len(symbols), bool)
            keep[merge_idx + 1] = False
            keep = np.flatnonzero(keep)
            symbols = symbols[keep]
            block_ids = block_ids[keep]
            ranks = ranks[keep]
            merge_idx -= np.arange(len(merge_idx))
            ranks[merge_idx] = _NO_MERGE
            changed_idx = np.concatenate(
                [merge_idx[merge_idx > 0] - 1, merge_idx[merge_idx < len(symbols) - 1]]
            )
            changed_idx = changed_idx[
                block_ids[changed_idx + 1] - block_ids[changed_idx] < 2
            ]
            ranks[changed_idx] = self._ranks(
                symbols[changed_idx], symbols[changed_idx + 1]
            )
        return symbols, np.append(
            np.searchsorted(block_ids, first_block_ids), len(symbols)
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each sequence of ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self.spelling_offsets) - 2
        tokens = arrays.to_binary_array(self.spellings, self.spelling_offsets)
        data, byte_offsets = arrays.flat_bytes(
            tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        texts = arrays.to_binary_array(data, byte_offsets[offsets]).to_pylist()
        return [
            text.removeprefix(self.separator).decode(errors="replace") for text in texts
        ]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pc.dictionary_encode(left.astype(np.int64) << 32 | right)
        keys = pairs.dictionary.to_numpy()
        key_idx = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[key_idx] == keys, self.pair_ranks[key_idx], _NO_MERGE
        )[pairs.indices.to_numpy()]


def _select_next_merges(ranks: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
    """Return indices of pairs ranking lowest in their own and adjacent blocks, taking every other overlapping pair."""
    offsets = arrays.run_offsets(arrays.is_run_start(block_ids))
    block_min = np.minimum.reduceat(ranks, offsets[:-1])
    window_min = np.minimum(block_min, _NO_MERGE - 1)
    adjacent_idx = np.flatnonzero(np.diff(block_ids[offsets[:-1]]) == 1)
    window_min[adjacent_idx] = np.minimum(
        window_min[adjacent_idx], block_min[adjacent_idx + 1]
    )
    window_min[adjacent_idx + 1] = np.minimum(
        window_min[adjacent_idx + 1], block_min[adjacent_idx]
    )
    candidate_idx = np.flatnonzero(ranks == np.repeat(window_min, np.diff(offsets)))
    # A run such as "aaaa" must merge left to right, so defer it until its first pair is a candidate.
    run_start = np.maximum.accumulate(
        np.where(np.diff(candidate_idx, prepend=-2) > 1, candidate_idx, 0)
    )
    includes_first_pair = (run_start == 0) | (ranks[run_start - 1] != ranks[run_start])
    return candidate_idx[includes_first_pair & ((candidate_idx - run_start) % 2 == 0)]


def _parse_text_options(config: dict) -> tuple[bool, bool]:
    """Validate that the tokenizer is safe for chunking, and return its ``(drops_space, lowercases)`` flags."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    model = config["model"]
    normalizers = get_steps(config["normalizer"], "normalizers")
    *splitters, last_step = get_steps(config["pre_tokenizer"], "pretokenizers") or [{}]
    word_splitter = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    space_normalizer = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    supported = {
        "model": model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": all(
            step in ({"type": "NFC"}, {"type": "Lowercase"}, space_normalizer)
            for step in normalizers
        ),
        "pre_tokenizer": last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and splitters == ([] if last_step.get("use_regex", True) else [word_splitter]),
        "decoder": not config["decoder"] or config["decoder"]["type"] == "ByteLevel",
        "added_tokens": not any(
            re.search(r"\s", token["content"])
            or any(map(token.get, ("single_word", "lstrip", "rstrip", "normalized")))
            for token in config["added_tokens"]
        ),
    }
    if not all(supported.values()):
        raise ValueError(
            f"Unsupported tokenizer options in: {[name for name, ok in supported.items() if not ok]}"
        )
    return bool(splitters), {"type": "Lowercase"} in normalizers


class Encoder:
    """Encodes texts as token ids. Caches the ids of the first chunks seen, which tend to be the common ones."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._known: dict[bytes, bytes] = {}
        self._rules = Tokenizer.from_str(vocabulary.text_rules)
        self._to_bytes = {
            ord(character): byte
            for byte, character in enumerate(_build_byte_alphabet())
        }
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._is_mark = arrays.build_byte_lookup(
            "".join(set(string.punctuation) - set("".join(special_tokens))).encode()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts produce no ids."""
        data, offsets = arrays.flat_bytes(texts)
        chunk_offsets = self._cuts(data, offsets)
        chunks = arrays.to_binary_array(data, chunk_offsets).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, distinct_chunks))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._encode_chunks(
                chunks.dictionary.take(pa.array(cache_misses, pa.int64()))
            ),
        ):
            encoded[index] = ids
            if (
                len(self._known) < MAX_CACHED_CHUNKS
                and len(distinct_chunks[index]) <= MAX_CACHED_BYTES
            ):
                self._known[distinct_chunks[index]] = ids
        id_bytes, byte_offsets = arrays.flat_bytes(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return (
            id_bytes.view(np.int32),
            byte_offsets[np.searchsorted(chunk_offsets, offsets)] // 4,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return chunk offsets: text boundaries, starts of whitespace runs, and punctuation after an ASCII letter."""
        is_ascii_space = is_space(data)
        lowercased = data | 0x20
        # Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
        may_be_space = is_ascii_space | (data >= 0x80) & np.roll(
            arrays.build_byte_lookup(b"\xc2\x80\x81\x9a").take(data), 1
        )
        is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            is_ascii_space[1:] & ~may_be_space[:-1]
            | self._is_mark.take(data[1:]) & is_letter[:-1]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: pa.Array) -> list[bytes]:
        """Return each chunk's token ids as bytes. Chunks of a single Latin word skip the configured pre-tokenizer."""
        vocabulary = self.vocabulary
        texts = chunks.view(pa.large_string())
        prefix_pattern = r"[\t-\r ]*" if vocabulary.drops_space else " ?"
        is_word = pc.match_substring_regex(
            texts, rf"\A{prefix_pattern}[{_LATIN_LETTERS}]+\z"
        )
        words = texts.filter(is_word)
        words = pc.ascii_ltrim_whitespace(words) if vocabulary.drops_space else words
        words = pc.utf8_lower(words) if vocabulary.lowercases else words
        split_chunks = [
            self._split(chunk)
            for chunk in chunks.filter(pc.invert(is_word)).to_pylist()
        ]
        parts = [
            part for chunk in split_chunks for part in chunk if isinstance(part, bytes)
        ]
        encoded_parts = iter(self._merged(pa.array(parts, pa.large_binary())))
        encoded_chunks = (
            b"".join(
                next(encoded_parts) if isinstance(p, bytes) else p.tobytes() for p in c
            )
            for c in split_chunks
        )
        encoded_words = iter(self._merged(words))
        return [
            next(encoded_words) if is_single_word else next(encoded_chunks)
            for is_single_word in is_word.to_numpy(False).tolist()
        ]

    def _merged(self, words: pa.Array) -> np.ndarray:
        """Return each word's token ids as bytes, bucketing by length so each batch needs similar merge round counts."""
        length_buckets = np.log2(
            np.maximum(pc.binary_length(words).to_numpy(), 8)
        ).astype(int)
        encoded = np.empty(len(words), object)
        for bucket in np.unique(length_buckets):
            word_idx = np.flatnonzero(length_buckets == bucket)
            ids, offsets = self.vocabulary.merge(
                *arrays.flat_bytes(words.take(word_idx))
            )
            encoded[word_idx] = arrays.to_binary_array(ids, offsets).to_numpy(
                zero_copy_only=False
            )
        return encoded

    def _split(self, chunk: bytes) -> list[bytes | np.int32]:
        """Normalize and pre-tokenize a chunk into words and special token ids."""
        parts = []
        for position, text in enumerate(
            self._special.split(chunk.decode(errors="replace"))
        ):
            if position % 2:
                parts.append(np.int32(self.vocabulary.special_ids[text]))
                continue
            normalized_text = (
                self._rules.normalizer.normalize_str(text)
                if self._rules.normalizer
                else text
            )
            words = self._rules.pre_tokenizer.pre_tokenize_str(normalized_text)
            parts.extend(
                word.translate(self._to_bytes).encode("latin1") for word, _ in words
            )
        return parts


class BroadcastEncoder:
    """Loads a tokenizer file once and broadcasts it. The broadcast size depends on the vocabulary, not the corpus."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        self._shared = spark.sparkContext.broadcast(
            {"fields": vars(Vocabulary.from_file(tokenizer_path))}
        )

    def local(self) -> Encoder:
        """Return this worker's encoder. It is stored in the broadcast value, so its cache persists across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(Vocabulary(**state["fields"]))
        return state["encoder"]


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Add ``token_ids``, matching the output of the ``tokenizers`` library with ``add_special_tokens=False``.

    A special token appearing literally in a text is encoded as that token. Null or empty text produces no ids, and
    text is never truncated. Rows are encoded independently, so row ids and duplicates do not matter. With ``decode``,
    the same pass also adds ``decoded_text`` as ``decode_ids`` would.
    Empty input produces empty output. Input columns are preserved unless a result column has the same name.
    """
    broadcast_encoder = BroadcastEncoder(docs.sparkSession, tokenizer_path)

    def encode_batch(texts):
        encoder = broadcast_encoder.local()
        ids, offsets = encoder.encode(texts)
        yield arrays.to_list_array(ids, offsets)
        if decode:
            yield encoder.vocabulary.decode(ids, offsets)

    schema = (
        "token_ids array<int>, decoded_text string"
        if decode
        else "token_ids array<int>"
    )
    return with_computed_columns(docs, [text_column], encode_batch, schema)


def decode_ids(
    df: DataFrame, tokenizer_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text``, including special tokens. Null and unknown ids are skipped; a null array yields ``""``."""
    broadcast_encoder = BroadcastEncoder(df.sparkSession, tokenizer_path)

    def decode_batch(id_lists):
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return [
            broadcast_encoder.local().vocabulary.decode(
                id_lists.flatten().fill_null(-1).to_numpy(), offsets
            )
        ]

    return with_computed_columns(df, [ids_column], decode_batch, "decoded_text string")
