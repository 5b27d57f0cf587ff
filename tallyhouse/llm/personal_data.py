"""Detect PII using regular expressions and a conditional random field (CRF) over word shapes.

The regexes match e-mail addresses, IPv4 addresses, card numbers and international phone numbers.
The CRF tagger labels every word of every line to detect PII with no fixed format: local phone
numbers, names after a title, street addresses, bank accounts, national ids and obfuscated e-mail
addresses.

Each text is read once and processed independently, with no shuffle. Null text is treated as empty.
"""

import ipaddress
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, struct, xxhash64

from tallyhouse.llm.crf import Crf, CrfSettings
from tallyhouse.llm.spans import redact_spans
from tallyhouse.llm.word_shapes import extract_word_shapes
from tallyhouse.llm.words import UNLIMITED_CHUNK_BYTES, Texts, iter_chunks

# Incomplete matches are consumed without capturing group 1, so the engine does not retry from each
# of their characters. This finds the same spans in linear time.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])++"),
    "phone": re.compile(r"(\+)[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = (*PATTERNS, "national_id", "iban", "name", "address")
MAX_NAME_WORDS = 5
CHUNK_BYTES = 512 << 10
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)
_TRIMMED_SPAN_PATTERN = re.compile(r"(?:[^\W_]|[+(](?=[0-9]))(?:.*[^\W_])?", re.DOTALL)

Span = tuple[str, int, int, bool]


def train_tagger(
    labelled: DataFrame, max_rows: int = 20_000, settings: CrfSettings = CrfSettings()
) -> Crf:
    """Fit the tagger on at most `max_rows` rows of `labelled`, sampled by hash.

    `labelled` has columns `text` and `spans`, an array of (`kind`, `start`, `end`) structs with
    `kind` from KINDS. Labels use BIO encoding: 2k + 1 begins a span of kind k, 2k + 2 continues it.
    """
    rows = labelled.select("text", "spans").filter(isnotnull("text"))
    sample = rows.orderBy(xxhash64("text", "spans")).limit(max_rows).toArrow()
    (texts,) = iter_chunks(sample["text"].combine_chunks(), UNLIMITED_CHUNK_BYTES)
    shapes = extract_word_shapes(texts)
    words = shapes.words
    labels = np.zeros(shapes.features.shape[1], np.intp)
    for row, spans in enumerate(sample["spans"].to_pylist()):
        word_idx = np.arange(words.bounds[row], words.bounds[row + 1])
        starts, ends = _to_code_point_offsets(
            texts, row, np.array([words.starts[word_idx], words.ends[word_idx]])
        )
        for span in spans or ():
            span_words = word_idx[(starts < span["end"]) & (ends > span["start"])]
            labels[span_words] = 2 * KINDS.index(span["kind"]) + 2
            labels[span_words[:1]] -= 1
    if not labels.any():
        raise ValueError("the labelled table has no spans to learn from")
    label_ids = np.arange(2 * len(KINDS) + 1)
    is_inside = (label_ids > 0) & (label_ids % 2 == 0)
    same_kind = (label_ids[:, None] + 1) // 2 == label_ids // 2
    return Crf.fit(
        shapes.features, shapes.lines, labels, ~is_inside | same_kind, settings
    )


def detect_pii_spans(text: Column | str, tagger: Crf) -> Column:
    """Return a text's PII spans with a `by_pattern` flag, sorted by KINDS order and then by start.

    Tagger spans are dropped if they overlap a regex match or fail the validation check for their
    kind.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        batch_spans = [
            spans
            for chunk in iter_chunks(texts, CHUNK_BYTES)
            for spans in _find_spans(chunk, tagger)
        ]
        return pa.array(batch_spans, pa.list_(_SPAN_TYPE))

    return arrow_udf(detect_batch, _SPANS_SCHEMA)(text)


def find_personal_data(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Return each row's `doc_id` and the `spans` found by `detect_pii_spans`."""
    return docs.select("doc_id", detect_pii_spans("text", tagger).alias("spans"))


def redact_personal_data(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Replace each PII span in `docs` with a `[kind]` placeholder. Null text stays null."""
    text_with_spans = struct("text", detect_pii_spans("text", tagger).alias("spans"))
    redacted_text = redact_spans(col("text")["text"], col("text")["spans"])
    return docs.withColumn("text", text_with_spans).withColumn("text", redacted_text)


def _find_spans(texts: Texts, tagger: Crf) -> Iterator[list[Span]]:
    predictions = _predict_spans(texts, tagger)
    has_at = texts.count(texts.data == ord("@"))
    has_digit = texts.count(texts.between("0", "9"))
    for row in range(len(texts)):
        kinds = [
            kind for kind in PATTERNS if (has_at if kind == "email" else has_digit)[row]
        ]
        if not kinds and row not in predictions:
            yield []
            continue
        text = texts.text(row)
        spans = [
            (kind, *match.span(), True)
            for kind in kinds
            for match in PATTERNS[kind].finditer(text)
            if match[1] and _is_valid(kind, match[0])
        ]
        if row in predictions:
            spans += _filter_tagged_spans(
                text, spans, *_to_code_point_spans(texts, row, predictions[row])
            )
        yield sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _predict_spans(texts: Texts, tagger: Crf) -> dict[int, list[tuple[int, int, int]]]:
    """Return the predicted spans as (kind index, start byte, end byte), keyed by row index."""
    shapes = extract_word_shapes(texts)
    words = shapes.words
    labels = tagger.decode(shapes.features, shapes.lines)
    tagged_words = np.flatnonzero(labels)
    is_span_start = labels[tagged_words] % 2 == 1
    first_words = tagged_words[is_span_start]
    last_words = tagged_words[np.roll(is_span_start, -1)]
    rows = np.searchsorted(words.bounds, first_words, "right") - 1
    spans_by_row = defaultdict(list)
    for row, *span in zip(
        rows.tolist(),
        labels[first_words] // 2,
        words.starts[first_words],
        words.ends[last_words],
    ):
        spans_by_row[row].append(span)
    return spans_by_row


def _to_code_point_offsets(texts: Texts, row: int, offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets into `texts.data` to code point offsets within the text at `row`."""
    start, end = texts.bounds[row : row + 2]
    continuations = np.flatnonzero(texts.data[start:end] & 0xC0 == 0x80)
    return offsets - start - np.searchsorted(continuations, offsets - start)


def _to_code_point_spans(
    texts: Texts, row: int, spans: list[tuple[int, int, int]]
) -> list[list[int]]:
    kinds, *offsets = np.array(spans).T
    return [
        kinds.tolist(),
        *_to_code_point_offsets(texts, row, np.array(offsets)).tolist(),
    ]


def _filter_tagged_spans(
    text: str,
    pattern_spans: list[Span],
    kinds: list[int],
    starts: list[int],
    ends: list[int],
) -> list[Span]:
    """Return valid tagger spans that overlap no regex match, trimmed of surrounding punctuation."""
    is_matched = np.zeros(len(text), bool)
    valid_spans = []
    for _, start, end, _ in pattern_spans:
        is_matched[start:end] = True
    for kind, start, end in zip(kinds, starts, ends):
        trimmed = _TRIMMED_SPAN_PATTERN.search(text, start, end)
        if (
            trimmed
            and not is_matched[start:end].any()
            and _is_valid(KINDS[kind], trimmed[0])
        ):
            valid_spans.append((KINDS[kind], *trimmed.span(), False))
    return valid_spans


def _is_valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    match kind:
        case "email":
            return any(at_sign in value for at_sign in ("@", "[at]", "(at)"))
        case "ip":
            return _is_ip_address(value)
        case "card":
            return 13 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15
        case "national_id" | "iban":
            return len(digits) >= 8
        case "address":
            return bool(digits) and 2 <= len(value.split()) <= MAX_NAME_WORDS + 2
    return not digits and len(value.split()) <= MAX_NAME_WORDS


def _is_ip_address(value: str) -> bool:
    """Validate an IP address. Leading zeros are allowed, unlike in the standard library."""
    try:
        ipaddress.ip_address(re.sub(r"(?<![^.])0+(?=[0-9])", "", value))
    except ValueError:
        return False
    return True


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
