from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.quality import assess_quality, drop_low_quality
from tallyhouse.llm.robust_covariance import McdSettings, fit_groups
from tallyhouse.operators.frames import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_edge_case_columns,
    split_words,
)

CLEAN = range(400)
JUNK = range(400, 460)
SHOUTING_SOURCE = range(500, 900)


def make_corpus() -> list[tuple]:
    rng = Random(4)
    # Synthetic low-quality text: all caps, symbol-heavy, formatted as a menu, or missing spaces.
    corruptions = [
        str.upper,
        *(lambda t, sep=sep: t.replace(" ", sep) for sep in ("### ", " | ", "_")),
    ]
    langs = ["en", "de", None]
    rows = [
        (i, generate_text(rng, rng.choice([12, 80, 400])), langs[i % 3], f"s{i % 7}")
        for i in CLEAN
    ]
    rows += [
        (i, corruptions[i % 4](generate_text(rng, 900)), langs[i % 3], f"s{i % 9}")
        for i in JUNK
    ]
    rows += [(i, generate_text(rng, 200), "en", None) for i in range(1000, 2200)]
    rows += [
        (i, generate_text(rng, 200).upper(), "en", "telegrams") for i in SHOUTING_SOURCE
    ]
    repetitive_texts = [
        "a b c d e " * 2 + " ".join(map(str, range(n))) for n in (39, 40)
    ] + ["a " * 6]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        generate_text(rng, 9),
        generate_text(rng, 30_000),
    ]
    return rows + [(None, text, "en", "s0") for text in edge_cases] + [rows[0]]


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def assessed(spark):
    return assess_quality(create_documents_df(spark, make_corpus())).collect()


def test_base_metrics_match_reference(assessed):
    assert_same_rows(
        [(*row[:6], row.base_failed) for row in assessed],
        [
            (doc_id, *reference_quality_metrics(text))
            for doc_id, text, *_ in make_corpus()
        ],
    )
    assert {(row.kept, row.distance) for row in assessed if row.base_failed} == {
        (False, None)
    }


def test_keeps_prose_of_any_length_and_drops_junk_even_from_small_sources(assessed):
    retained_ids = {row.doc_id for row in assessed if row.kept}
    assert retained_ids >= set(CLEAN)
    assert not retained_ids & set(JUNK)


def test_large_source_is_scored_against_its_own_distribution(assessed):
    assert all(row.kept for row in assessed if row.doc_id in SHOUTING_SOURCE)


def test_filter_matches_assessment_and_preserves_columns(spark, assessed):
    docs_df = with_edge_case_columns(
        create_documents_df(spark, make_corpus()[::-1]), "kept", "n_words", "counts"
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [(row.doc_id, "kept") for row in assessed if row.kept]
    assert_same_rows(filtered_df.select("doc_id", "kept").collect(), expected)


def test_mcd_estimates_are_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400, 240], [240, 225]])
    clean = rng.multivariate_normal([10, -20], covariance, 6000)
    contaminated = np.vstack([clean[:4800], rng.normal([200, -200], 5, (1200, 2))])
    rows = [
        (g, v.tolist(), 1.0)
        for g, vectors in enumerate([clean, contaminated])
        for v in vectors
    ]
    vectors_df = create_local_df(
        spark, rows, "`group` int, vector array<double>, precision double"
    )
    for row in fit_groups(vectors_df, 2, McdSettings()).collect():
        cov_factor = np.linalg.inv(np.reshape(row.whitening, (2, 2)))
        assert row.center == pytest.approx([10, -20], abs=1.5)
        # With outliers, the MCD support extends further into the inliers' tails, so loosen the tolerance.
        assert cov_factor @ cov_factor.T == pytest.approx(
            covariance, rel=0.6 if row.group else 0.15
        )
