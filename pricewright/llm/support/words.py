"""Tokenize a batch of texts into words by splitting on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from pricewright.llm.support import arrays

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` contains words ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize the texts. Nulls are treated as empty."""
        data, byte_offsets = arrays.flat_bytes(texts)
        in_word = np.concatenate([[False], ~is_space(data), [False]])
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word[1:] ^ continues_word)
        ends = np.flatnonzero(in_word[:-1] ^ continues_word)
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        chunks = arrays.sliding_uint64(self.data, padding=8)
        hashes = arrays.mix64(lengths)
        for offset in (0, 8):
            hashes = arrays.mix64(
                hashes
                ^ (
                    chunks[self.starts + offset]
                    & _LOW_BYTE_MASKS[np.clip(lengths - offset, 0, 8)]
                )
            )
        long_idx = np.flatnonzero(lengths > 16)
        spans = zip(self.starts[long_idx].tolist(), self.ends[long_idx].tolist())
        hashes[long_idx] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans),
            np.uint64,
        )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word offset and hash of every n-gram of ``length`` words within each text."""
        counts = np.maximum(self.counts - length + 1, 0)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        start = arrays.concat_ranges(0, counts)
        return (
            text_idx,
            start,
            arrays.fold_windows(self.hashes(), length, arrays.chain_hashes)[
                self.offsets[text_idx] + start
            ],
        )
