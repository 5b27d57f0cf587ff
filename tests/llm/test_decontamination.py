import math
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    flag_contaminated,
)
from tallyhouse.llm.simhash import HammingIndex, WindowHasher, keys_per_fingerprint
from tallyhouse.operators.frames import create_local_df
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_edge_case_columns,
    generate_words,
)

# Synthetic items whose lengths exercise every window size.
BENCHMARK_ITEMS = [
    generate_words(Random(length), length) for length in [*range(5, 100), 400]
]


def create_benchmark_df(spark, texts: list):
    return create_local_df(spark, list(enumerate(texts)), "item_id bigint, text string")


def embed_in_random_text(rng: Random, passage: str) -> str:
    return f"{generate_text(rng, rng.randrange(40))} {passage} {generate_text(rng, rng.randrange(40))}"


@pytest.mark.parametrize("radius", [0, 3, 8])
def test_hamming_index_matches_brute_force_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 1 << 64, 200, np.uint64)
    flip_masks = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 5).view(
        np.uint64
    )
    queries = rng.choice(fingerprints, 3000) ^ flip_masks
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(queries), expected)


def test_fingerprint_is_bitwise_majority_of_window_hashes():
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 2000, np.uint64)
    windows = [hashes[start : start + 79].tolist() for start in range(0, 1922, 16)]
    expected = [
        sum((sum(h >> b & 1 for h in w) > 39) << b for b in range(64)) for w in windows
    ]
    assert WindowHasher(hashes).every(16, 79).tolist() == expected


@pytest.mark.parametrize("max_index_keys", [16_000_000, 1_500_000, 400_000])
def test_flags_all_item_copies_without_false_positives(spark, max_index_keys):
    rng, rows, expected = Random(9), [], []
    for item_id, words in enumerate(BENCHMARK_ITEMS):
        first_half = " ".join(words[: len(words) // 2])
        for passage in (
            " ".join(words),
            "!!\n".join(words).upper(),
            f"“{'—'.join(words)}”",
            first_half,
        ):
            expected_values = (
                (False, 0, None, 0.0)
                if passage == first_half
                else (True, 1, item_id, 1.0)
            )
            expected.append((len(rows), *expected_values))
            rows.append((len(rows), embed_in_random_text(rng, passage)))
    # An item split across two adjacent documents must not match either of them.
    clean_texts = [
        " ".join(BENCHMARK_ITEMS[35][:20]),
        " ".join(BENCHMARK_ITEMS[35][20:]),
        *EDGE_CASE_TEXTS,
    ]
    rows += [(None, text) for text in clean_texts] + [rows[0]]
    expected += [(None, False, 0, None, 0.0)] * len(clean_texts) + [expected[0]]
    benchmark_df = create_benchmark_df(
        spark,
        [
            *map(" ".join, BENCHMARK_ITEMS),
            " ".join(BENCHMARK_ITEMS[0]),
            None,
            "",
            "one two",
        ],
    )
    settings = LeakSettings(max_index_keys=max_index_keys)
    assert_same_rows(
        flag_contaminated(
            create_documents_df(spark, rows), benchmark_df, settings
        ).collect(),
        expected,
    )


def test_flags_edited_items_with_exact_similarity(spark):
    rng, rows, expected = Random(10), [], []
    for words in BENCHMARK_ITEMS[30:] * 3:
        edited = list(words)
        position = rng.randrange(4, len(words) - 4)
        edited[position] = rng.choice(["changed", "two more"])
        expected.append((len(rows), 1 - 5 / (len(words) - 4)))
        rows.append((len(rows), embed_in_random_text(rng, " ".join(edited))))
    flagged_df = flag_contaminated(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [*map(" ".join, BENCHMARK_ITEMS)]),
    )
    actual = rows_of(flagged_df.filter("contaminated"), "doc_id", "similarity")
    assert len(actual) >= 0.98 * len(rows)
    assert_same_rows(actual, [expected[doc_id] for doc_id, _ in actual])


@pytest.mark.parametrize("partitions", [1, 7])
def test_flags_all_edits_meeting_similarity_threshold(spark, partitions):
    def get_shingles(words: list[str]) -> set[tuple]:
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    rng, rows, expected = Random(12), [], []
    items = [generate_words(rng, length) for length in [*range(15, 35)] * 5 + [60, 94]]
    for item_id, words in enumerate(items):
        # Synthetic edits: replace one word, replace the suffix, or truncate.
        for position in range(len(words)):
            for suffix in (["changed", *words[position + 1 :]], ["changed"] * 20, []):
                edited = ["before"] * rng.randrange(3) + words[:position] + suffix
                similarity = len(get_shingles(words) & get_shingles(edited)) / len(
                    get_shingles(words)
                )
                if similarity >= 0.8:
                    expected.append((len(rows), item_id, similarity))
                rows.append((len(rows), " ".join(edited)))
    docs_df = create_documents_df(spark, rows).repartition(partitions)
    flagged_df = flag_contaminated(
        docs_df, create_benchmark_df(spark, [*map(" ".join, items)])
    )
    actual = rows_of(
        flagged_df.filter("contaminated"), "doc_id", "item_id", "similarity"
    )
    assert len(actual) == len(expected)
    assert_same_rows(actual, expected)


def test_shared_preamble_alone_is_not_contamination(spark):
    preamble = " ".join(BENCHMARK_ITEMS[55])
    items = [f"{preamble} {' '.join(words)}" for words in BENCHMARK_ITEMS[:8]]
    rows = [(1, preamble), (1, items[0]), (None, items[1]), (None, None)]
    docs_df = with_edge_case_columns(create_documents_df(spark, rows), "item_id")
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, items))
    assert clean_df.columns == docs_df.columns
    assert rows_of(clean_df, "doc_id", "text") == [(None, None), (1, preamble)]


def test_detects_very_long_item_at_every_offset(spark):
    item = " ".join(generate_words(Random(0), 50_000))
    docs_df = create_documents_df(
        spark, [(offset, "word " * offset + item) for offset in range(16)]
    )
    assert drop_contaminated(docs_df, create_benchmark_df(spark, [item])).isEmpty()


def test_uses_minimum_corpus_scans_for_index_size_limit(spark, monkeypatch):
    def spy_hamming_index(fingerprints, radius):
        keys_by_pass[-1] += len(fingerprints) * keys_per_fingerprint(radius)
        return HammingIndex(fingerprints, radius)

    def fake_scan(texts, block, settings):
        keys_by_pass.append(0)
        decontamination._ItemIndex(block.toArrow(), settings)
        return texts

    keys_by_pass = []
    rng = Random(11)
    max_keys = 2_500_000
    monkeypatch.setattr(decontamination, "HammingIndex", spy_hamming_index)
    monkeypatch.setattr(decontamination, "_scan", fake_scan)
    items = [" ".join(generate_words(rng, rng.randint(15, 60))) for _ in range(1000)]
    decontamination.find_leaks(
        create_documents_df(spark, []),
        create_benchmark_df(spark, items),
        LeakSettings(max_index_keys=max_keys),
    )
    assert len(keys_by_pass) == math.ceil(sum(keys_by_pass) / max_keys) > 1
    assert max(keys_by_pass) <= 1.2 * max_keys


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, "a b c d e f")]),
            create_benchmark_df(spark, []),
        ).count()
        == 1
    )
