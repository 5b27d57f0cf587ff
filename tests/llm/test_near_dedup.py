from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_dedup
from tallyhouse.llm.minhash import MinHashSettings, ShingleSets
from tallyhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tallyhouse.llm.words import iter_chunks
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    with_edge_case_columns,
    generate_words,
    split_words,
)


def make_corpus() -> list[tuple]:
    rng = Random(3)

    def replace_random_words(words: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"new{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    base_words = generate_words(rng, 150)
    numbered_words = [f"w{i}" for i in range(400)]
    texts = [replace_random_words(base_words, rng.randrange(8)) for _ in range(60)]
    # A transitive chain of near-duplicates whose first and last documents share no shingles.
    texts += [numbered_words[start : start + 100] for start in range(0, 160, 8)]
    # With 4-word shingles, Jaccard similarity to the first text is exactly 0.8 for the second
    # and just below that threshold for the third.
    boundary_words = [f"e{i}" for i in range(103)]
    texts += [
        boundary_words,
        boundary_words[:83],
        boundary_words[-82:],
        *(generate_words(rng, 40) for _ in range(20)),
    ]
    # One template with increasingly long unique suffixes; these variants can match only the bare template.
    template = generate_words(rng, 83)
    texts += [template + [f"own{n}-{i}" for i in range(n)] for n in (0, *range(12, 26))]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + [" ".join(base_words).upper(), "ONE"]
    )
    rng.shuffle(texts)
    id_edge_cases = [
        (None, " ".join(base_words)),
        (None, "nameless"),
        (0, "other text"),
    ] + [(-1, "a b")] * 3
    return [*enumerate(texts), *id_edge_cases]


def shingle_set(text: str | None, shingle_size: int) -> set:
    words = split_words(ascii_lower(text or ""))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_components(rows: list[tuple], shingle_size: int) -> list[set[int]]:
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    return components


def select_canonical_index(component: set[int], rows: list[tuple]) -> int:
    return min(
        component, key=lambda index: (rows[index][0] is None, rows[index][0], index)
    )


@pytest.mark.parametrize("block_documents", [256, 3])
def test_connected_components_match_brute_force(spark, block_documents):
    rows = make_corpus()
    canonical_ids = [
        rows[select_canonical_index(component, rows)][0]
        for component in brute_force_components(rows, 4)
    ]
    settings = MinHashSettings(shingle_words=4, block_documents=block_documents)
    assert_same_rows(
        find_near_duplicates(create_documents_df(spark, rows), settings).collect(),
        [
            (i, len(shingle_set(text, 4)), canonical_id, i == canonical_id)
            for (i, text), canonical_id in zip(rows, canonical_ids)
        ],
    )


def test_keeps_one_row_per_component(spark):
    rows = make_corpus()
    docs_df = with_edge_case_columns(create_documents_df(spark, rows), "leads", "node")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    canonical_indices = {
        select_canonical_index(component, rows)
        for component in brute_force_components(rows, 5)
    }
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        [rows[index] for index in canonical_indices],
    )


def test_shared_template_does_not_trigger_cross_block_comparisons(spark, monkeypatch):
    def spy_pairs_of_blocks(members, settings):
        block_pairs_df = pairs_of_blocks(members, settings)
        row_counts.append(block_pairs_df.count())
        return block_pairs_df

    row_counts = []
    pairs_of_blocks = near_dedup._pairs_of_blocks
    monkeypatch.setattr(near_dedup, "_pairs_of_blocks", spy_pairs_of_blocks)
    template = " ".join(generate_words(Random(0), 100))
    rows = [
        (n, template + "".join(f" own{n}-{i}" for i in range(15))) for n in range(600)
    ]
    assert (
        find_near_duplicates(create_documents_df(spark, rows)).filter("kept").count()
        == 600
    )
    assert row_counts == [0]


@pytest.mark.parametrize("shared", [20, 50, 80])
def test_minhash_agreement_estimates_jaccard_similarity(shared):
    texts = [
        " ".join(f"{pair}-{i}" for i in range(n))
        for pair in range(200)
        for n in (100, shared)
    ]
    settings = MinHashSettings()
    signatures = ShingleSets.of([*iter_chunks(pa.array(texts))], 1).signatures(settings)
    agreement = np.mean(signatures[::2] == signatures[1::2], axis=1)
    similarity = shared / 100
    assert agreement.mean() == pytest.approx(similarity, abs=0.01)
    assert agreement.var() == pytest.approx(
        similarity * (1 - similarity) / settings.n_hashes, rel=0.3
    )
