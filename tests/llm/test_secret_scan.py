"""Tests for secret detection and redaction. All credentials in this file are fake."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import randomness, secret_scan
from tallyhouse.llm.secret_scan import find_secrets, redact_secrets
from tallyhouse.operators.frames import create_local_df
from tests.comparing import executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_edge_case_columns,
    generate_words,
)

ALPHABETS = {name: alphabet for name, _, alphabet in randomness.ENCODINGS}
KEY_ENCODINGS = ("upper_hex", "base32", "base36", "base62", "base64", "base64url")
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
NON_SECRETS = """AbstractSingletonProxyFactoryBean getElementsByTagNameNS internationalization
/usr/local/share/applications/editor MAX_CONNECTIONS_PER_HOST well-known-open-source-licence
abcdefghijklmnopqrstuvwxyz0123456789 AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA 4111111111111111
quarterly_report_2019_final_v2 31415926535897932384626 ---------------------------"""


def reference_secret_spans(text: str) -> list[tuple]:
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) >= 6]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts: list) -> list[list[tuple]]:
    rows = sorted(
        find_secrets(create_documents_df(spark, list(enumerate(texts)))).collect()
    )
    return [list(map(tuple, row.spans)) for row in rows]


def test_known_secret_formats_match_reference_regexes(spark):
    rng = Random(7)
    parts = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "=",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "😀",
        "AKIA",
    ]
    parts += [
        "ABCD2345",
        "0123456789ab",
        "abcdef012345",
        "abc",
        "token=",
        'secret" = "',
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)] + EDGE_CASE_TEXTS
    texts += [
        "token=token: abcdefgh",
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "secret=abcdef " * 5000,
    ]
    for text, spans in zip(texts, detect_spans(spark, texts), strict=True):
        assert [
            span for span in spans if span[0] != "random"
        ] == reference_secret_spans(text or "")


def test_detects_random_keys_without_flagging_long_words(spark):
    rng = Random(8)
    keys = [
        "".join(rng.choices(ALPHABETS[e], k=n))
        for e in KEY_ENCODINGS
        for n in range(24, 64)
    ]
    long_words = [
        " ".join("".join(generate_words(rng, 4)) for _ in range(50)) for _ in range(100)
    ]
    clean_texts = [NON_SECRETS, generate_text(rng, 3000), *long_words]
    detected = detect_spans(spark, [f"é then {key}." for key in keys] + clean_texts)
    true_positives = sum(
        spans == [("random", 7, 7 + len(key))] for key, spans in zip(keys, detected)
    )
    assert true_positives >= 0.95 * len(keys)
    assert not any(detected[len(keys) :])


def test_detects_rare_keys_among_many_slugs(spark):
    rng = Random(12)
    # Fake keys with the same encoding and length as the slug.
    keys = ["".join(rng.choices(ALPHABETS["base64url"], k=63)) + "_" for _ in range(5)]
    slug = "how-to-keep-the-books-of-a-small-company-in-order-for-many-years"
    detected = detect_spans(spark, keys + [f"{slug} " * 50] * 100)
    assert detected == [[("random", 0, 64)]] * 5 + [[]] * 100


def test_fdr_cutoffs_match_benjamini_hochberg(spark, many_partitions):
    rng = Random(13)
    p_values = {
        "spread": [rng.random() ** 4 for _ in range(2000)],
        "rare": [0.0, 5e-324, 4e-9] + [1.0] * 3000,
        "tied": [0.0299] * 6 + [0.0351, 0.5, 0.5, 0.5],
        "none": [0.03, 0.9],
    }
    expected = {
        family: p
        for family, values in p_values.items()
        for rank, p in enumerate(sorted(values), 1)
        if p <= 0.05 * rank / len(values)
    }
    rows = [(family, p) for family, values in p_values.items() for p in values]
    tokens_df = create_local_df(spark, rows, "family string, p_value double")
    assert secret_scan._compute_fdr_cutoffs(tokens_df, 0.05) == expected


def test_scores_of_random_tokens_are_standard_normal(spark):
    rng = Random(9)
    rows = [
        (e, "".join(rng.choices(ALPHABETS[e], k=64)))
        for e in KEY_ENCODINGS
        for _ in range(200)
    ]
    tokens_df = create_local_df(spark, rows, "encoding string, token string")
    inferred_encoding = randomness.detect_encoding(col("token"))
    results = tokens_df.select(
        inferred_encoding,
        randomness.run_randomness_tests(col("token"), col("encoding")),
    ).collect()
    assert (
        np.mean(
            [actual == expected for (actual, _), (expected, _) in zip(results, rows)]
        )
        > 0.9
    )
    squared_scores = np.array([scores for _, scores in results]) ** 2
    assert squared_scores.mean(axis=0) == pytest.approx(
        [1] * randomness.N_TESTS, abs=0.25
    )


def test_redacts_each_secret_once_and_preserves_other_columns(spark):
    key = "".join(Random(0).choices(ALPHABETS["base62"], k=40))
    text = f'é token = "9f86d081884c7d659a2feaa0c55ad015" and {key}.'
    docs_df = with_edge_case_columns(
        create_documents_df(spark, [(None, text), (None, text), (1, None)]), "spans"
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        'é [assign]" and [random].'
    ] * 2 + [None]
    assert "Python" not in executed_plan(redacted_df)
