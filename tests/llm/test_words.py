import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm.spans import format_spans, locate_all, redact_spans
from tallyhouse.llm.words import iter_chunks
from tallyhouse.operators.frames import create_local_df
from tests.llm.corpora import ascii_lower, split_words

TEXTS = st.lists(st.none() | st.text("abAB é😀\x00 \n\t\x1c", max_size=40), max_size=8)


@given(TEXTS, st.integers(1, 200))
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts, chunk_bytes):
    counts, hashes = [], []
    for chunk in iter_chunks(
        pa.array(["skipped", *texts], pa.string())[1:], chunk_bytes
    ):
        words = chunk.lower().words()
        counts += words.counts.tolist()
        hashes += words.hashes.tolist()
    expected = [ascii_lower(word) for text in texts for word in split_words(text)]
    assert counts == [len(split_words(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_shingles_respect_word_order_and_document_boundaries():
    (chunk,) = iter_chunks(pa.array(["a b c", "x a b c", "c b a", "c"]))
    shingles = chunk.words().shingles(3)
    assert shingles[0] == shingles[4] != shingles[7]
    assert np.all(shingles[[2, 6]] == shingles[10])


def test_match_offsets_are_in_code_points(spark):
    texts_df = create_local_df(
        spark, [("1😀22 é333",), ("none",), ("7 " * 20_000,)], "text string"
    )
    unicode_matches, no_matches, repeated_matches = (
        row[0] for row in texts_df.select(locate_all(col("text"), "[0-9]+")).collect()
    )
    assert list(map(tuple, unicode_matches)) == [
        ("1", 0, 1),
        ("22", 2, 4),
        ("333", 6, 9),
    ]
    assert no_matches == []
    assert [match.start for match in repeated_matches] == list(range(0, 40_000, 2))


def test_redaction_merges_overlapping_but_not_adjacent_spans(spark):
    spans = [("c", 6, 8), ("a", 1, 4), ("b", 2, 6), ("inner", 3, 4), ("d", 9, 10)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    input_df = create_local_df(
        spark, [("😀1234567\ufeff9", spans), ("plain", []), (None, [])], schema
    )
    result_df = input_df.select(
        redact_spans(col("text"), col("spans")), format_spans(F.slice("spans", 1, 2))
    )
    assert list(map(tuple, result_df.collect())) == [
        ("😀[a][c]\ufeff[d]", "c:6:8,a:1:4"),
        ("plain", ""),
        (None, ""),
    ]
