"""Word, line and character statistics for text columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.words import GOLDEN_GAMMA, Texts, Words, iter_chunks

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_marks",
    "n_short_words",
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text, all 0 if null. Words split on ASCII whitespace.

    - `n_words`, `word_chars`: words, and the code points in them
    - `n_short_words`: words of up to three bytes, which in prose are mostly function words
    - `n_symbols`: characters in SYMBOLS; `n_marks`: other non-alphanumeric ASCII within words
    - `n_capitals`, `n_digits`: A to Z, and 0 to 9
    - `n_lines`: non-blank lines; `n_dup_lines`: those that duplicate an earlier line
    - `n_repeat_words`: words in a 5-gram that occurs more than once in the text
    """
    count_udf = arrow_udf(_count_batch, ", ".join(f"{name} long" for name in COUNTS))
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return count_udf.asNondeterministic()(text)


def _count_batch(texts: pa.Array) -> pa.Array:
    parts = [_count_chunk(chunk) for chunk in iter_chunks(texts)]
    columns = [
        np.concatenate([part[name] for part in parts]).astype(np.int64)
        for name in COUNTS
    ]
    return pa.StructArray.from_arrays(columns, COUNTS)


def _count_chunk(texts: Texts) -> dict[str, np.ndarray]:
    data, word_mask = texts.data, ~texts.is_space()
    words = texts.words(word_mask)
    text_ids = words.owners

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts))

    symbols = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    capitals = texts.between("A", "Z")
    digits = texts.between("0", "9")
    marks = word_mask > (
        symbols | capitals | digits | texts.between("a", "z") | (data >= 0x80)
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(words.ends - words.starts)
        - texts.count(data & 0xC0 == 0x80),
        "n_symbols": texts.count(symbols),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": sum_per_text(_in_repeated_window(words, text_ids)),
        "n_lines": n_lines,
        "n_capitals": texts.count(capitals),
        "n_digits": texts.count(digits),
        "n_marks": texts.count(marks),
        "n_short_words": sum_per_text(words.ends - words.starts <= 3),
    }


def _count_lines(texts: Texts) -> np.ndarray:
    """Return the total and distinct counts of non-blank lines for each text."""
    content = texts.data.tobytes()
    bounds = texts.bounds.tolist()
    counts = []
    for start, end in zip(bounds, bounds[1:]):
        lines = list(filter(bytes.strip, content[start:end].split(b"\n")))
        counts.append((len(lines), len(set(lines))))
    return np.array(counts, np.int64).reshape(-1, 2).T


def _in_repeated_window(words: Words, text_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW)
    windows = (
        words.shingles(REPEAT_WINDOW) + text_ids.astype(np.uint64) * GOLDEN_GAMMA
    )[starts]
    order = np.argsort(windows)
    duplicates = np.flatnonzero(np.diff(windows[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    covered = np.zeros(len(text_ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return covered
