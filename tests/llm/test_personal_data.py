"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.crf import Crf, marginals, viterbi
from tallyhouse.llm.labelled_sentences import SCHEMA, generate_labelled_sentences
from tallyhouse.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    train_tagger,
)
from tallyhouse.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_edge_case_columns,
)

BOUNDS = np.array([0, 4, 5, 5, 10, 12])


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_labelled_sentences(spark))


def reference_pattern_spans(text: str) -> list[tuple]:
    def get_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_terms = (
            d * (1 + i % 2) for i, d in enumerate(reversed(get_digits(value)))
        )
        return (
            13 <= len(get_digits(value)) <= 19
            and sum(t // 10 + t % 10 for t in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_spans(spark, tagger, texts: list) -> list[list]:
    spans_df = find_personal_data(
        create_documents_df(spark, list(enumerate(texts))), tagger
    )
    return [row.spans for row in sorted(spans_df.collect())]


def score_all_paths(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    return {
        path: sum(
            e[b] + transitions[a, b]
            for e, (a, b) in zip(emissions, pairwise((0, *path)))
        )
        for path in product(range(len(transitions)), repeat=len(emissions))
    }


def test_pattern_spans_match_reference(spark, tagger):
    rng = Random(10)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        ".",
        "1.2",
        "255",
        "256",
        "007",
        " ",
        "-",
        "+4",
        "(",
        "😀",
        "\n",
    ]
    fragments += ["٣", "4111 1111 1111 1111", "+1 (202) 555-0143", "10.0.0.1", "x@y.zz"]
    texts = [
        "".join(rng.choices(fragments, k=25)) for _ in range(1500)
    ] + EDGE_CASE_TEXTS[:-1]
    for text, spans in zip(texts, detect_spans(spark, tagger, texts), strict=True):
        assert [
            span[:3] for span in spans if span.by_pattern
        ] == reference_pattern_spans(text or "")


def test_very_long_tokens_are_scanned_in_linear_time(spark, tagger):
    text = f"{'x' * 500_000} {'1' * 500_000}.1.1.1 {generate_text(Random(0), 30_000)} a@b.cc"
    assert [tuple(s) for s in detect_spans(spark, tagger, [text])[0]] == [
        ("email", len(text) - 6, len(text), True)
    ]


def test_held_out_sentences_are_tagged_accurately(spark, tagger):
    rows = generate_labelled_sentences(spark, 1500, seed=99).collect()
    detected = detect_spans(spark, tagger, [row.text for row in rows])
    # Exclude cards: most random card numbers fail the Luhn check and are correctly ignored.
    expected = {
        (i, *s) for i, row in enumerate(rows) for s in row.spans if s.kind != "card"
    }
    actual = {
        (i, *s[:3])
        for i, spans in enumerate(detected)
        for s in spans
        if s.kind != "card"
    }
    assert len(expected & actual) >= 0.93 * max(len(expected), len(actual))


def test_no_false_positives_in_plain_prose(spark, tagger):
    texts = [generate_text(Random(seed), 500) for seed in range(100)]
    texts.append(
        "On 2021-03-04 New York sold 1,250,000 tickets at $12.50 under Version 2.0."
    )
    texts += [
        "Spam " * 300,
        generate_text(Random(0), 300).title(),
        generate_text(Random(0), 300).upper(),
    ]
    assert not any(detect_spans(spark, tagger, texts))


def test_redacts_pii_not_matched_by_regex(spark, tagger):
    text = "Écrivez: jo@example.org\n"
    text += "Ask Dr. Maria Keller, call (202) 555-0143 or visit 12 Elm Street."
    docs_df = with_edge_case_columns(
        create_documents_df(spark, [(None, text), (None, text), (1, None)]), "spans"
    )
    redacted_df = redact_personal_data(docs_df, tagger)
    assert redacted_df.columns == docs_df.columns
    expected = "Écrivez: [email]\nAsk Dr. [name], call [phone] or visit [address]."
    assert [row.text for row in redacted_df.collect()] == [expected, expected, None]


@pytest.mark.parametrize("seed", range(12))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    emissions[:, 0] += seed / 3
    transitions[0, 2] = -np.inf
    labels = viterbi(emissions, transitions, BOUNDS)
    probabilities, _ = marginals(emissions, transitions, BOUNDS)
    for start, end in pairwise(BOUNDS):
        path_scores = score_all_paths(emissions[start:end], transitions)
        assert tuple(labels[start:end]) == max(path_scores, key=path_scores.get)
        normalizer = sum(map(np.exp, path_scores.values()))
        expected = sum(
            np.eye(3)[list(path)] * np.exp(score) / normalizer
            for path, score in path_scores.items()
        )
        assert probabilities[start:end] == pytest.approx(expected)


def test_log_likelihood_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    features = rng.integers(1, 5, (2, 12), np.uint64)
    labels = rng.integers(0, 3, 12)
    weights, weight_delta = rng.normal(size=(2, 5, 4, 3)) * [[1], [1], [1], [0]] / 3
    transitions, transition_delta = rng.normal(size=(2, 3, 3))

    def make_perturbed_crf(step: float) -> Crf:
        return Crf(
            np.arange(1, 4, dtype=np.uint64),
            weights + step * weight_delta,
            transitions + step * transition_delta,
        )

    def log_likelihood(crf: Crf) -> float:
        total = 0.0
        for start, end in pairwise(np.unique(BOUNDS)):
            emissions = crf.emissions(
                features[:, start:end], np.array([0, end - start])
            )
            path_scores = score_all_paths(emissions, crf.transitions)
            total += path_scores[tuple(labels[start:end])] - np.logaddexp.reduce(
                [*path_scores.values()]
            )
        return total

    weight_grad, transition_grad = make_perturbed_crf(0).gradient(
        features, BOUNDS, labels
    )
    numeric_derivative = (
        log_likelihood(make_perturbed_crf(0.01))
        - log_likelihood(make_perturbed_crf(-0.01))
    ) / 0.02
    analytic_derivative = (weight_grad * weight_delta).sum() + (
        transition_grad * transition_delta
    ).sum()
    assert analytic_derivative == pytest.approx(numeric_derivative, abs=0.01)


def test_training_requires_labelled_spans(spark):
    with pytest.raises(ValueError, match="no spans"):
        train_tagger(
            create_local_df(
                spark, [("plain", []), ("plain", None), (None, None)], SCHEMA
            )
        )
