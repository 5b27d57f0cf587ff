"""Vectorized word tokenization and hashing for batches of texts, using NumPy on UTF-8 bytes."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

# Texts are processed in chunks of about this size so their arrays fit in the CPU cache.
CHUNK_BYTES = 256 << 10
# A chunk size large enough to put all texts in a single chunk.
UNLIMITED_CHUNK_BYTES = 1 << 62

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    mixed = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator["Texts"]:
    """Yield `texts` in order as one or more chunks. No text is split, and nulls become empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[filled.offset :][: len(filled) + 1]
    data = np.frombuffer(content or b"", np.uint8)
    split_points = np.flatnonzero(np.diff(bounds[:-1] // chunk_bytes)) + 1
    for start, end in pairwise([0, *split_points, len(filled)]):
        yield Texts(
            data[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start]
        )


@dataclass(frozen=True)
class Texts:
    """Texts stored in one contiguous byte buffer. Text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def content(self, index: int) -> bytes:
        return self.data[self.bounds[index] : self.bounds[index + 1]].tobytes()

    def text(self, index: int) -> str:
        return self.content(index).decode(errors="replace")

    def to_arrow(self) -> pa.Array:
        buffers = map(pa.py_buffer, (self.bounds, self.data))
        return pa.LargeStringArray.from_buffers(len(self), *buffers)

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes between `low` and `high`, inclusive."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def is_space(self) -> np.ndarray:
        return (self.data == ord(" ")) | self.between("\t", "\r")

    def lower(self) -> Self:
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data | self.between("A", "Z").view(np.uint8) * np.uint8(32),
            self.bounds,
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def words(self, word_mask: np.ndarray | None = None) -> "Words":
        """Tokenize into maximal runs of bytes in `word_mask`, which defaults to non-whitespace."""
        word_mask = ~self.is_space() if word_mask is None else word_mask
        continues_word = np.zeros(len(word_mask) + 1, bool)
        np.logical_and(word_mask[:-1], word_mask[1:], out=continues_word[1:-1])
        continues_word[self.bounds] = False
        starts = np.flatnonzero(word_mask > continues_word[:-1])
        ends = np.flatnonzero(word_mask > continues_word[1:]) + 1
        return Words(
            starts, ends, self.hash(starts, ends), np.searchsorted(starts, self.bounds)
        )

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = ends - starts
        sums = mix64(u64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        if len(long_ids := np.flatnonzero(lengths > 8)):
            counts = (lengths[long_ids] - 1) >> 3
            offsets = ranges(np.ones_like(counts), counts) << 3
            range_ids = np.repeat(long_ids, counts)
            mask = _LOW_BYTES[np.minimum(lengths[range_ids] - offsets, 8)]
            blocks = mix64(u64_view[starts[range_ids] + offsets] & mask) + offsets.view(
                np.uint64
            )
            sums[long_ids] += np.add.reduceat(
                mix64(blocks), counts_to_bounds(counts)[:-1]
            )
        return mix64(sums + lengths.view(np.uint64) * GOLDEN_GAMMA)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. Text i contains the words in `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))

    def shingles(self, width: int) -> np.ndarray:
        """Hash the `width`-word shingle starting at each word, truncated at the end of its text."""
        remaining = self.remaining
        sums = self.hashes.copy()
        for offset in range(1, width):
            sums *= GOLDEN_GAMMA
            sums[:-offset] += self.hashes[offset:] * (remaining[:-offset] > offset)
        return mix64(sums)
