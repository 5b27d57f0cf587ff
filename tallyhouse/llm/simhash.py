"""SimHash fingerprints of word windows (Charikar 2002) and exact Hamming distance search."""

from itertools import combinations

import numpy as np

from tallyhouse.llm.words import ranges

# Maximum words per window, since bit counts are stored in single bytes.
MAX_WINDOW = 255
# The bit offset and width of each fingerprint block.
BLOCKS = ((0, 22), (22, 21), (43, 21))


class WindowHasher:
    """Computes the fingerprint of any window over a sequence of word hashes in constant time."""

    def __init__(self, hashes: np.ndarray):
        # Pack eight one-byte counters into each 64-bit prefix sum. Overflows cancel on subtraction.
        bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        self._sums = np.zeros((len(hashes) + 1, 8), np.uint64)
        np.cumsum(bits, axis=0, out=self._sums[1:])

    def every(self, stride: int, size: int) -> np.ndarray:
        """Return fingerprints of the `size`-word windows starting at 0, `stride`, and so on.

        A bit is set if it is set in the majority of the window's word hashes.
        """
        counts = (self._sums[size::stride] - self._sums[:-size:stride]).view(np.uint8)
        return np.packbits(counts > size // 2).view(np.uint64)


def keys_per_fingerprint(radius: int) -> int:
    """Return the number of keys a HammingIndex stores per fingerprint."""
    return sum(
        len(_bit_flip_masks(width, radius // len(BLOCKS))) for _, width in BLOCKS
    )


class HammingIndex:
    """Finds all stored fingerprints within `radius` bits by multi-index hashing (Norouzi 2012).

    Two matching fingerprints differ by at most `radius // 3` bits in one of their three blocks.
    Each block is indexed under every key within that distance, so a search takes three exact
    lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for offset, width in BLOCKS:
            masks = _bit_flip_masks(width, radius // len(BLOCKS))
            keys = (_block(fingerprints, offset, width)[:, None] ^ masks).ravel()
            order = np.argsort(keys)
            bitmap = np.zeros(1 << width, bool)
            bitmap[keys] = True
            fingerprint_ids = (order // len(masks)).astype(np.int32)
            self._tables.append(
                (np.packbits(bitmap, bitorder="little"), keys[order], fingerprint_ids)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of all pairs within the radius."""
        pairs = []
        for (offset, width), (bitmap, keys, fingerprint_ids) in zip(
            BLOCKS, self._tables
        ):
            blocks = _block(queries, offset, width)
            bits = bitmap.take(blocks >> 3) >> (blocks & 7).astype(np.uint8) & np.uint8(
                1
            )
            hits = np.flatnonzero(bits.view(bool))
            hits = hits[np.argsort(blocks[hits])]
            starts = np.searchsorted(keys, blocks[hits])
            counts = np.searchsorted(keys, blocks[hits], "right") - starts
            query = np.repeat(hits, counts)
            stored = fingerprint_ids[ranges(starts, counts)]
            is_match = (
                np.bitwise_count(queries[query] ^ self._fingerprints[stored])
                <= self._radius
            )
            pairs.append(query[is_match] * len(self._fingerprints) + stored[is_match])
        return np.divmod(
            np.unique(np.concatenate(pairs)), max(len(self._fingerprints), 1)
        )


def _block(fingerprints: np.ndarray, offset: int, width: int) -> np.ndarray:
    return (fingerprints >> np.uint64(offset)).astype(np.int32) & np.int32(
        (1 << width) - 1
    )


def _bit_flip_masks(width: int, max_bits: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `max_bits` bits set."""
    bit_sets = (
        bits
        for count in range(max_bits + 1)
        for bits in combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.int32)
