"""Remove lines duplicated across documents, such as menus, licences and signatures.

Only 128-bit line hashes are sorted. They are range-partitioned by hash and document to avoid skew
(a line shared by a third of the corpus is spread over many tasks), then sorted by hash, document
and position. A single scan marks first occurrences and counts documents. The result is one
compressed keep bitmap per document, which can be stored and applied later.

Text is split on line feeds, and null or empty text counts as one empty line. Lines are compared by
a normalized key, with ASCII whitespace trimmed and ASCII letters lowercased. Rows with the same
`doc_id` and text count as one document and get the same result.
"""

import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    octet_length,
    replace,
    size,
    struct,
)

from tallyhouse.llm.documents import document_key, pack_rows, unpack_rows
from tallyhouse.llm.words import iter_chunks
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import checkpoint_iteration, materialize

CHUNK_BYTES = 4 << 20
_HASH_COLUMNS = ("hash_high", "hash_low")


@dataclass(frozen=True)
class LineDedupSettings:
    """Thresholds for line deduplication.

    A line is removed if its key has at least `min_chars` code points and occurs in at least
    `min_documents` documents. `keep_first` retains its first occurrence in the document with the
    smallest id.
    """

    min_documents: int = 10
    min_chars: int = 1
    keep_first: bool = False


def drop_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return all rows of `docs` with deduplicated `text`, the original `n_lines` and `n_dropped`."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, settings))


def build_keep_bitmaps(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return `n_dropped` and a `keep` bitmap for each `document` that has lines to remove.

    Bitmaps are zlib-compressed with one bit per line, most significant bit first. A set bit means
    the line is kept.
    """
    texts_df = docs.select(document_key(), col("text").cast("binary"))
    schema = f"{texts_df.select('document').schema.toDDL()}, position int, n_lines int"
    schema += ", hash_high long, hash_low long"
    lines_df = materialize(
        texts_df.mapInArrow(partial(_hash_lines, settings.min_chars), schema)
    )
    sorted_df = lines_df.repartitionByRange(
        *_HASH_COLUMNS, "document"
    ).sortWithinPartitions(*_HASH_COLUMNS, "document", "position")
    flags_schema = "opens_key boolean, opens_document boolean, at_edge boolean"
    scan_partition = partial(_mark_first_occurrences, settings.min_documents)
    marked_df = checkpoint_iteration(
        lines_df, sorted_df.mapInArrow(scan_partition, f"{schema}, {flags_schema}")
    )

    at_boundary = col("at_edge")
    repeated_df = marked_df.filter(~at_boundary).unionByName(
        _resolve_batch_boundaries(marked_df.filter(at_boundary), settings)
    )
    dropped_df = (
        repeated_df.filter(~col("opens_key")) if settings.keep_first else repeated_df
    )
    dropped_positions_df = dropped_df.groupBy("document", "n_lines").agg(
        collect_set("position").alias("lost")
    )
    bitmap = arrow_udf(_encode_bitmaps, "binary")("n_lines", "lost")
    n_dropped = size("lost").cast("bigint").alias("n_dropped")
    return checkpoint_iteration(
        marked_df,
        dropped_positions_df.select("document", n_dropped, bitmap.alias("keep")),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of `docs` with bitmaps from `build_keep_bitmaps`. Null text becomes empty."""
    joined_df = lookup_join(
        pack_rows(docs, document_key()), bitmaps, ["document"], "left"
    )
    text = coalesce("row.text", lit(""))
    filtered_text = arrow_udf(_filter_lines, "binary")(
        text.cast("binary"), "keep"
    ).cast("string")
    n_lines = octet_length(text) - octet_length(replace(text, lit("\n"))) + 1
    cleaned_df = joined_df.withColumns(
        {"n_lines": n_lines, "row": col("row").withField("text", filtered_text)}
    )
    return unpack_rows(
        cleaned_df,
        n_lines=col("n_lines").cast("bigint"),
        n_dropped=coalesce("n_dropped", lit(0)),
    )


def _hash_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        document_keys = batch["document"]
        for texts in iter_chunks(batch["text"], CHUNK_BYTES):
            line_metadata, digests = array("i"), bytearray()
            for row in range(len(texts)):
                lines = texts.content(row).lower().split(b"\n")
                for position, key in enumerate(map(bytes.strip, lines)):
                    # A UTF-8 code point takes at most four bytes, so long keys need no decoding.
                    if (
                        len(key) >= 4 * min_chars
                        or len(key.decode(errors="replace")) >= min_chars
                    ):
                        line_metadata.extend((row, position, len(lines)))
                        digests += xxhash.xxh3_128_digest(key)
            rows, positions, n_lines = (
                np.frombuffer(line_metadata, np.int32).reshape(-1, 3).T
            )
            hash_high, hash_low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                [document_keys.take(rows), positions, n_lines, hash_high, hash_low],
                ["document", "position", "n_lines", *_HASH_COLUMNS],
            )
            document_keys = document_keys[len(texts) :]


def _mark_first_occurrences(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Flag first occurrences in sorted lines and yield those with frequent keys, batch by batch.

    The first and last key of a batch may continue in another batch or task. Their lines are
    emitted with `at_edge` set, regardless of frequency, so they can be counted globally later.
    """
    previous_row = None
    for batch in filter(len, batches):
        hash_high, hash_low = (batch[name].to_numpy() for name in _HASH_COLUMNS)
        is_key_start = np.r_[
            True, (hash_high[1:] != hash_high[:-1]) | (hash_low[1:] != hash_low[:-1])
        ]
        is_document_start = is_key_start.copy()
        for field in batch["document"].flatten():
            codes = field.dictionary_encode(null_encoding="encode").indices.to_numpy()
            is_document_start[1:] |= codes[1:] != codes[:-1]
        first_row, last_row = (
            batch.select([*_HASH_COLUMNS, "document"])
            .take([0, len(batch) - 1])
            .to_pylist()
        )
        is_document_start[0], previous_row = first_row != previous_row, last_row

        key_ids = np.cumsum(is_key_start) - 1
        is_frequent = np.bincount(key_ids, is_document_start)[key_ids] >= min_documents
        at_boundary = (key_ids == 0) | (key_ids == key_ids[-1])
        marked_batch = pa.record_batch(
            [*batch.columns, is_key_start, is_document_start, at_boundary],
            [*batch.schema.names, "opens_key", "opens_document", "at_edge"],
        )
        # Duplicate input rows produce the same line more than once.
        is_new = is_document_start | (
            np.diff(batch["position"].to_numpy(), prepend=-1) != 0
        )
        yield marked_batch.filter((is_frequent | at_boundary) & is_new)


def _resolve_batch_boundaries(
    lines_df: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return batch-boundary lines with frequent keys, flagging each key's global first occurrence."""
    location = struct("document", "position")
    frequent_keys_df = (
        lines_df.groupBy(*_HASH_COLUMNS)
        .agg(
            count_if("opens_document").alias("n_documents"),
            F.min(location).alias("first"),
        )
        .filter(col("n_documents") >= settings.min_documents)
    )
    resolved_df = lookup_join(lines_df, frequent_keys_df, _HASH_COLUMNS).withColumn(
        "opens_key", location == col("first")
    )
    return resolved_df.select(lines_df.columns)


def _encode_bitmaps(n_lines: pa.Array, lost: pa.Array) -> pa.Array:
    def encode(line_count: int, dropped_positions: list[int]) -> bytes:
        keep_mask = np.ones(line_count, bool)
        keep_mask[dropped_positions] = False
        return zlib.compress(np.packbits(keep_mask).tobytes())

    return pa.array(map(encode, n_lines.to_pylist(), lost.to_pylist()), pa.binary())


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def apply_bitmap(text: bytes, bitmap: bytes | None) -> bytes:
        if bitmap is None:
            return text
        keep_mask = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        return b"\n".join(compress(text.split(b"\n"), keep_mask.tolist()))

    return pa.array(
        map(apply_bitmap, texts.to_pylist(), bitmaps.to_pylist()), pa.binary()
    )
