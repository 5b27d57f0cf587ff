"""Detect benchmark items in documents, tolerating changes to case, punctuation and some words.

Each item is assigned a window size slightly below its length, and its windows are fingerprinted
with SimHash. Documents are fingerprinted with sliding windows of the same sizes, and a Hamming
index returns all item windows within the radius. Edits can push every window of a passage outside
the radius, so each item also has anchors: shingles with enough combined weight that any similar
passage must contain at least one. Each window or anchor match is a candidate, which is then
verified exactly: its similarity is the weighted fraction of the item's word shingles contained in
the aligned document passage. Shingles are weighted by inverse item frequency, so boilerplate
shared by every question contributes little.

Words are lowercased runs of letters and digits. Null items, null documents and items shorter than
one shingle never match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.documents import document_key, exclude_documents
from tallyhouse.llm.simhash import HammingIndex, WindowHasher, keys_per_fingerprint
from tallyhouse.llm.words import (
    UNLIMITED_CHUNK_BYTES,
    Texts,
    Words,
    counts_to_bounds,
    iter_chunks,
    ranges,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize, release

# Pairs of (window size in words, consecutive windows per run). Each item uses the largest size for
# which it contains a full run. Odd sizes avoid ties in the SimHash bits.
WINDOWS = (
    (1, 1),
    (3, 1),
    (5, 1),
    (7, 2),
    (11, 2),
    (15, 3),
    (23, 4),
    (31, 6),
    (47, 8),
    (79, 16),
)
_SHORTEST_ITEMS = [size + run_length - 1 for size, run_length in WINDOWS]
# Verification pads both ends of a passage by this fraction of the item length to allow insertions.
SLACK = 0.25
# Very long items index this many evenly spaced runs of windows. Any one run can detect a copy.
MAX_RUNS = 64
# A lookup table on these low bits filters out most shingles before the binary search for anchors.
_ANCHOR_MASK = (1 << 20) - 1


@dataclass(frozen=True)
class LeakSettings:
    """Settings for benchmark leak detection.

    Each index holds about `max_index_keys` 8-byte keys, which bounds the broadcast size. Larger
    benchmarks are split into blocks, and the corpus is scanned once per block. An item window needs
    718 keys for a `radius` of 6 to 8, 67 for 3 to 5, and 3 below that. Items of 15 to 60 words have
    about one window for every four words.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 8
    max_index_keys: int = 16_000_000

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or not 0 <= self.radius < 12
        ):
            raise ValueError(
                "expected shingle_words >= 1, a similarity up to 1 and a radius < 12"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return each matching (`document`, `item_id`) pair with its best passage's `similarity`.

    `benchmark` has the columns `item_id` and `text`. Items are deduplicated by text, keeping the
    smallest id. Rows with the same `doc_id` and text count as one document.
    """
    items = _shingle_items(benchmark, settings)
    n_blocks = _count_index_blocks(items, settings)
    weighted_items = _with_shingle_weights(items)
    block_id = pmod(xxhash64("item"), n_blocks)
    texts = docs.select(document_key(), "text")
    block_leaks = [
        _scan(texts, weighted_items.filter(block_id == i), settings)
        for i in range(n_blocks)
    ]
    release(items)
    return union_all(block_leaks).distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best `item_id` and `similarity` per row."""
    leak_summary = (
        find_leaks(docs, benchmark, settings)
        .groupBy("document")
        .agg(
            F.count("*").alias("n_items"),
            F.min(struct(-col("similarity"), "item_id"))["item_id"].alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    return lookup_join(
        docs.select(document_key()), leak_summary, ["document"], "left"
    ).select(
        "document.doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows of `docs` that contain a `benchmark` item."""
    return exclude_documents(docs, find_leaks(docs, benchmark, settings))


def _tokenize(texts: Texts) -> Words:
    """Split into lowercase alphanumeric words. Beyond ASCII, split only on Latin-1 and general punctuation."""
    (texts,) = iter_chunks(pc.utf8_lower(texts.to_arrow()), UNLIMITED_CHUNK_BYTES)
    data = texts.data
    is_word_byte = texts.between("a", "z") | texts.between("0", "9") | (data >= 0x80)
    latin_punct = np.flatnonzero(data[:-1] == 0xC2)
    general_punct = np.flatnonzero(data[:-2] == 0xE2)
    general_punct = general_punct[data[general_punct + 1] <= 0x81]
    is_word_byte[
        np.concatenate(
            [
                latin_punct,
                latin_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        )
    ] = False
    return texts.words(is_word_byte)


def _shingle_items(benchmark: DataFrame, settings: LeakSettings) -> DataFrame:
    """Return each distinct `text` with its `item_id`, digest (`item`) and shingles (`all`)."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_lists = []
        for words in map(_tokenize, iter_chunks(texts)):
            shingles = words.shingles(settings.shingle_words).view(np.int64)
            counts = np.maximum(words.counts - settings.shingle_words + 1, 0)
            shingle_lists += [
                shingles[start : start + count]
                for start, count in zip(words.bounds, counts)
            ]
        return pa.array(shingle_lists, pa.list_(pa.int64()))

    grouped = benchmark.groupBy(make_valid_utf8("text").alias("text"))
    return materialize(
        grouped.agg(F.min("item_id").alias("item_id")).withColumns(
            {
                "item": sha2("text", 256),
                "all": arrow_udf(compute_shingles, "array<long>")("text"),
            }
        )
    )


def _count_index_blocks(items: DataFrame, settings: LeakSettings) -> int:
    """Return the number of index blocks needed. Each block costs one scan of the corpus."""
    n_words = F.size("all").cast("bigint") + settings.shingle_words - 1
    # A word with its shingle and weight uses about as much memory as three keys.
    keys_per_item = (
        _max_windows(n_words) * keys_per_fingerprint(settings.radius) + 3 * n_words
    )
    (n_keys,) = items.filter(F.size("all") > 0).agg(F.sum(keys_per_item)).first()
    return math.ceil((n_keys or 1) / settings.max_index_keys)


def _max_windows(n_words: Column) -> Column:
    """Return the number of windows indexed per item (an upper bound for very long items)."""
    counts = [
        when(
            n_words >= min_words, least(n_words - size + 1, lit(MAX_RUNS * run_length))
        )
        for min_words, (size, run_length) in zip(_SHORTEST_ITEMS, WINDOWS)
    ]
    return coalesce(*reversed(counts))


def _with_shingle_weights(items: DataFrame) -> DataFrame:
    """Replace `all` with distinct, sorted, weighted `shingles`, dropping items that have none."""
    exploded = items.select("item", explode(array_distinct("all")).alias("shingle"))
    weights = exploded.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    weighted_shingles = (
        lookup_join(exploded, weights, ["shingle"])
        .groupBy("item")
        .agg(sort_array(collect_list(struct("shingle", "weight"))).alias("shingles"))
    )
    return items.drop("all").join(weighted_shingles, "item")


def _scan(texts: DataFrame, block: DataFrame, settings: LeakSettings) -> DataFrame:
    """Find and materialize leaks for one block of items. Spark broadcasts the index with the UDF."""
    index = _ItemIndex(block.toArrow(), settings)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            items = []
            similarities = []
            row_offset = 0
            for words in map(_tokenize, iter_chunks(batch["text"])):
                for (row, item), similarity in index.matches(words).items():
                    rows.append(row_offset + row)
                    items.append(item)
                    similarities.append(similarity)
                row_offset += len(words.counts)
            yield pa.record_batch(
                {
                    "document": batch["document"].take(pa.array(rows, pa.int64())),
                    "item_id": index.item_ids.take(pa.array(items, pa.int64())),
                    "similarity": pa.array(similarities, pa.float64()),
                }
            )

    schema = StructType([texts.schema["document"], block.schema["item_id"]])
    utf8_texts = texts.withColumn("text", make_valid_utf8("text"))
    return materialize(
        utf8_texts.mapInArrow(match_batches, schema.add("similarity", "double"))
    )


class _ItemIndex:
    """An index of the window fingerprints and weighted shingles for a block of items."""

    def __init__(self, items: pa.Table, settings: LeakSettings):
        self.item_ids = items["item_id"].combine_chunks()
        self._settings = settings
        weighted_shingles = items["shingles"].combine_chunks()
        self._bounds = counts_to_bounds(weighted_shingles.value_lengths().to_numpy())
        self._shingles, self._weights = (
            field.to_numpy() for field in weighted_shingles.flatten().flatten()
        )

        (words,) = map(
            _tokenize,
            iter_chunks(items["text"].combine_chunks(), UNLIMITED_CHUNK_BYTES),
        )
        self._lengths, self._windows = words.counts, []
        item_indices = words.owners
        remaining = words.remaining
        hasher = WindowHasher(words.hashes)
        offsets = self._lengths[item_indices] - remaining
        size_buckets = np.searchsorted(_SHORTEST_ITEMS, self._lengths, "right") - 1
        for bucket in np.unique(size_buckets):
            size, run_length = WINDOWS[bucket]
            in_run = (
                offsets % np.ceil(self._lengths / MAX_RUNS)[item_indices] < run_length
            )
            starts = np.flatnonzero(
                (size_buckets[item_indices] == bucket) & (remaining >= size) & in_run
            )
            index = HammingIndex(hasher.every(1, size)[starts], settings.radius)
            self._windows.append((size, index, item_indices[starts], offsets[starts]))

        shingles = words.shingles(settings.shingle_words).view(np.int64)
        is_anchor = np.zeros(len(shingles), bool)
        for item, (start, end) in enumerate(pairwise(words.bounds)):
            is_anchor[start:end] = np.isin(shingles[start:end], self._anchors_of(item))
        positions = np.flatnonzero(is_anchor)
        positions = positions[np.argsort(shingles[positions])]
        self._anchors = shingles[positions], item_indices[positions], offsets[positions]
        self._maybe_anchor = np.zeros(_ANCHOR_MASK + 1, bool)
        self._maybe_anchor[shingles[positions] & _ANCHOR_MASK] = True

    def matches(self, words: Words) -> dict[tuple[int, int], float]:
        """Map each (text index, item index) to its best similarity, if at least `min_similarity`."""
        best_scores = {}
        shingle_size = self._settings.shingle_words
        shingles = words.shingles(shingle_size).view(np.int64)
        for row, item, aligned_start in self._near_windows(words) | self._held_anchors(
            words, shingles
        ):
            if best_scores.get((row, item)) == 1:
                continue
            slack = math.ceil(SLACK * self._lengths[item])
            start = max(aligned_start - slack, words.bounds[row])
            end = min(
                aligned_start + self._lengths[item] + slack, words.bounds[row + 1]
            )
            similarity = self._similarity(
                item, shingles[start : max(end - shingle_size + 1, start)]
            )
            if similarity >= best_scores.get(
                (row, item), self._settings.min_similarity
            ):
                best_scores[row, item] = similarity
        return best_scores

    def _anchors_of(self, item: int) -> np.ndarray:
        """Select enough of the item's top-weighted shingles that the rest cannot reach `min_similarity`."""
        item_slice = slice(self._bounds[item], self._bounds[item + 1])
        shingles = self._shingles[item_slice]
        weights = self._weights[item_slice]
        order = np.argsort(weights, kind="stable")
        cumulative_fractions = np.cumsum(weights[order]) / weights.sum()
        # The tolerance accounts for the rounding of similarities.
        return shingles[
            order[cumulative_fractions >= self._settings.min_similarity - 1e-9]
        ]

    def _near_windows(self, words: Words) -> set[tuple[int, int, int]]:
        """Return (text index, item index, aligned start word) candidates from SimHash matches."""
        hasher = WindowHasher(words.hashes)
        candidates = set()
        for size, index, items, offsets in self._windows:
            windows, hits = index.search(hasher.every(1, size))
            rows = np.searchsorted(words.bounds, windows, "right") - 1
            # Drop windows that cross into the next text, since they would depend on row order.
            in_bounds = windows + size <= words.bounds[rows + 1]
            columns = rows, items[hits], windows - offsets[hits]
            candidates.update(zip(*(column[in_bounds].tolist() for column in columns)))
        return candidates

    def _held_anchors(
        self, words: Words, shingles: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (text index, item index, aligned start word) candidates from anchor matches."""
        anchors, items, offsets = self._anchors
        positions = np.flatnonzero(self._maybe_anchor[shingles & _ANCHOR_MASK])
        starts = np.searchsorted(anchors, shingles[positions])
        counts = np.searchsorted(anchors, shingles[positions], "right") - starts
        positions = np.repeat(positions, counts)
        hits = ranges(starts, counts)
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        return set(
            zip(
                rows.tolist(),
                items[hits].tolist(),
                (positions - offsets[hits]).tolist(),
            )
        )

    def _similarity(self, item: int, passage: np.ndarray) -> float:
        item_slice = slice(self._bounds[item], self._bounds[item + 1])
        shingles = self._shingles[item_slice]
        weights = self._weights[item_slice]
        positions = np.minimum(np.searchsorted(shingles, passage), len(shingles) - 1)
        is_matched = np.zeros(len(shingles), bool)
        is_matched[positions[shingles[positions] == passage]] = True
        return round(float(weights[is_matched].sum() / weights.sum()), 12)
