"""Shingle sets, MinHash signatures (Broder 1997) and near-duplicate linking within a tile."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from tallyhouse.llm.words import GOLDEN_GAMMA, Texts, counts_to_bounds, ranges, mix64


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for linking documents with word-shingle Jaccard similarity of at least `min_percent`.

    A pair with similarity s shares no LSH band with probability (1 - s ** rows) ** bands. With the
    defaults, this false negative rate is 3e-6 at 80% and 7e-9 at 85%. A task compares at most two
    blocks, each holding about `block_documents` documents or `block_bytes` of text.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    rows: int = 5
    seed: int = 0
    block_documents: int = 256
    block_bytes: int = 4 << 20

    def __post_init__(self):
        sizes = (
            self.shingle_words,
            self.bands,
            self.rows,
            self.block_documents,
            self.block_bytes,
        )
        if min(sizes) < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("sizes must be at least 1, and min_percent from 1 to 100")

    @property
    def n_hashes(self) -> int:
        return self.bands * self.rows

    @property
    def min_agreement(self) -> int:
        """Required number of matching signature values, with a false negative rate up to 1e-9."""
        n = self.n_hashes
        similarity = self.min_percent / 100
        cdf = 0.0
        for n_matches in range(n):
            cdf += (
                math.comb(n, n_matches)
                * similarity**n_matches
                * (1 - similarity) ** (n - n_matches)
            )
            if cdf > 1e-9:
                return n_matches
        return n


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes per text, with text i at `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, chunks: list[Texts], width: int) -> Self:
        """Shingle ASCII-lowercased texts. A nonempty text under `width` words is one shingle."""
        shingle_sets = []
        for texts in chunks:
            words = texts.lower().words()
            shingles = words.shingles(width)
            for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
                hashes = np.sort(
                    shingles[start : start + max(count - width + 1, min(count, 1))]
                )
                is_duplicate = hashes[1:] == hashes[:-1]
                shingle_sets.append(
                    np.delete(hashes, np.flatnonzero(is_duplicate))
                    if is_duplicate.any()
                    else hashes
                )
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        return cls(
            np.concatenate([np.zeros(0, np.uint64), *shingle_sets]),
            counts_to_bounds(sizes),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> np.ndarray:
        """Return a fingerprint of two 64-bit values per set, for detecting identical sets."""
        halves = (self.values, mix64(self.values + GOLDEN_GAMMA))
        return np.column_stack([self._reduce(np.add, half) for half in halves])

    def signatures(self, settings: MinHashSettings) -> np.ndarray:
        """Compute each set's MinHash signature, keeping 16 bits of each minimum.

        The universal hash functions are x -> a * x + b modulo 2 ** 64 for random a and b and 32-bit
        x (Dietzfelbinger 1996). The highest bits determine the minimum, so lower bits are kept.
        """
        coefficients = np.random.PCG64(settings.seed).random_raw((settings.n_hashes, 2))
        keys = self.values >> np.uint64(32)
        nonempty = np.flatnonzero(self.sizes)
        starts = self.bounds[nonempty]
        hashed = np.empty_like(keys)
        minima = np.zeros((settings.n_hashes, len(self.sizes)), np.uint64)
        for minimum, (multiplier, offset) in zip(minima, coefficients):
            np.add(np.multiply(keys, multiplier, out=hashed), offset, out=hashed)
            minimum[nonempty] = np.minimum.reduceat(hashed, starts)
        return np.ascontiguousarray((minima.T >> np.uint64(24)).astype("<u2"))

    def _reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        reduced = np.zeros(len(self.sizes), np.uint64)
        nonempty = np.flatnonzero(self.sizes)
        reduced[nonempty] = operation.reduceat(values, self.bounds[nonempty])
        return reduced

    def similar(
        self, index: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Flag candidates whose exact Jaccard similarity to set `index` is at least `min_percent`."""
        query_hashes = self.values[self.bounds[index] : self.bounds[index + 1]]
        sizes = self.bounds[candidates + 1] - self.bounds[candidates]
        candidate_hashes = self.values[ranges(self.bounds[candidates], sizes)]
        is_shared = (
            query_hashes[
                np.minimum(
                    np.searchsorted(query_hashes, candidate_hashes),
                    len(query_hashes) - 1,
                )
            ]
            == candidate_hashes
        )
        n_shared = np.add.reduceat(
            is_shared, counts_to_bounds(sizes)[:-1], dtype=np.int64
        )
        return 100 * n_shared >= min_percent * (len(query_hashes) + sizes - n_shared)


def link_tile(
    shingle_sets: ShingleSets,
    signatures: np.ndarray,
    groups: np.ndarray,
    blocks: np.ndarray,
    settings: MinHashSettings,
) -> np.ndarray:
    """Return the smallest group id in each set's connected component within the tile.

    A tile with two `blocks` compares pairs across them; a tile with one compares pairs within it.
    Signatures prune most pairs, and exact Jaccard similarity verifies the rest. The best candidate
    in each group is checked first, since one link to a group makes further links redundant.
    """
    groups = groups.copy()
    is_single_block = len(np.unique(blocks)) == 1
    min_agreement = settings.min_agreement
    for i in range(1, len(groups)):
        is_candidate = (groups[:i] != groups[i]) & (
            (blocks[:i] != blocks[i]) | is_single_block
        )
        candidates = np.flatnonzero(is_candidate)
        n_matches = np.count_nonzero(signatures[candidates] == signatures[i], axis=1)
        candidates = candidates[
            np.argsort(-n_matches)[: np.count_nonzero(n_matches >= min_agreement)]
        ]
        if not len(candidates):
            continue
        best_per_group = np.unique(groups[candidates], return_index=True)[1]
        for batch in (
            candidates[best_per_group],
            np.delete(candidates, best_per_group),
        ):
            batch = batch[groups[batch] != groups[i]]
            if len(batch):
                linked_groups = groups[
                    [i, *batch[shingle_sets.similar(i, batch, settings.min_percent)]]
                ]
                groups[np.isin(groups, linked_groups)] = linked_groups.min()
    return groups
