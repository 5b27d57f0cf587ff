"""Column expressions for arrays of spans, which are structs of `kind`, `start` and `end`.

Offsets are zero-based and measured in code points. `end` is exclusive.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    format_string,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.expressions import let, prefix_sums


def locate_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of `value`, `start` and `end`.

    `pattern` must not match an empty string. Offsets are derived from the lengths of the matches
    and the gaps between them, so the text is scanned twice regardless of the number of matches.
    """

    def with_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = when(size(values) > 0, prefix_sums(strides)).otherwise(array())
        return zip_with(
            values,
            ends,
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), with_offsets)


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given `kind`."""
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def format_spans(spans: Column) -> Column:
    """Format `spans` as comma-separated `kind:start:end` entries, preserving their order."""
    items = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(items, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with `[kind]`. Overlaps merge and take the first span's kind."""
    sorted_bounds = array_sort(
        flatten(
            transform(
                spans,
                lambda s: array(
                    _span_boundary(s, "start", 1), _span_boundary(s, "end", -1)
                ),
            )
        )
    )

    def redact(inputs: Column) -> Column:
        utf32, bounds = inputs["wide"], inputs["edges"]

        def render_segment(depth: Column, index: Column) -> Column:
            bound = bounds[index]
            end_byte = coalesce(4 * get(bounds, index + 1)["at"], length(utf32))
            segment = substring(utf32, 4 * bound["at"] + 1, end_byte - 4 * bound["at"])
            decoded = decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")
            is_start = (depth == 1) & (bound["step"] == 1)
            return when(depth == 0, decoded).when(
                is_start, format_string("[%s]", bound["kind"])
            )

        segments = transform(prefix_sums(bounds["step"]), render_segment)
        return concat(left(text, bounds[0]["at"]), array_join(segments, ""))

    # UTF-32 uses four bytes per code point, so slicing does not have to scan from the start.
    packed = struct(encode(text, "UTF-32").alias("wide"), sorted_bounds.alias("edges"))
    return when(size(spans) > 0, let(packed, redact)).otherwise(text)


def _span_boundary(span: Column, field: str, delta: int) -> Column:
    return struct(
        span[field].alias("at"), lit(delta).alias("step"), span["kind"].alias("kind")
    )
