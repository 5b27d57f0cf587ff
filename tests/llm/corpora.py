"""Small synthetic corpora and pure-Python reference helpers for testing the operators."""

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tallyhouse.operators.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = (
    "ba con del é fir go hu in jas ke lo mü no pra qui re sto tu ver wo".split()
)

# Edge cases for word and line splitting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two",
    "non\u00a0breaking\u2003spaces\x1cstay\x85inside",
    "Ärger 😀 ÄRGER İ 漢字 \x00 end\n",
    "\n\nsame line\nsame line\n same line\r\n\n",
    "x" * 70_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def generate_words(rng: Random, n_words: int) -> list[str]:
    """Generate synthetic words, about a third of which are stop words."""
    return [
        (
            rng.choice(["the", "of", "a", "in", "and"])
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def generate_text(rng: Random, n_words: int) -> str:
    """Generate a text of `n_words` synthetic words with punctuation and line breaks."""
    text, is_sentence_start = "", True
    for word in generate_words(rng, n_words):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 4, 4, 1])[0]
        text += (word.capitalize() if is_sentence_start else word) + separator
        is_sentence_start = "." in separator
    return text.strip()


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    return create_local_df(
        spark, [(*row, "en", "web")[:4] for row in rows], DOCUMENTS_SCHEMA
    )


def with_edge_case_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the operators' column names, a dotted column and a map column."""
    column_names = ("row", "document", "group", "_serial", "a.b", *names)
    extra_columns = {name: lit(name) for name in column_names}
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})
