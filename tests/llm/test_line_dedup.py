import zlib
from collections import defaultdict
from random import Random

import pytest

from tallyhouse.llm.line_dedup import (
    LineDedupSettings,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    with_edge_case_columns,
)


def make_corpus() -> list[tuple]:
    rng, rows = Random(8), []
    for doc_id in range(120):
        lines = [
            f"line {int(rng.paretovariate(0.4))}" for _ in range(rng.randint(1, 15))
        ]
        lines += ["Menu", " \tMENU\r", "", "é", "É"] * (doc_id % 3 == 0)
        lines += ["in nine"] * 4 * (doc_id < 9) + ["in ten"] * (doc_id < 10)
        rows.append((doc_id, "\n".join(rng.sample(lines, len(lines)))))
    return (
        rows
        + [(None, text) for text in EDGE_CASE_TEXTS]
        + [rows[3], (5, "own"), (200, "menu\n" * 3000)]
    )


def reference_line_dedup(rows: list[tuple], settings: LineDedupSettings) -> list[tuple]:
    def split_keyed_lines(text: str | None) -> list[tuple]:
        return [
            (ascii_lower(line.strip(" \t\r\v\f")), line)
            for line in (text or "").split("\n")
        ]

    occurrences = defaultdict(list)
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        for position, (key, _) in enumerate(split_keyed_lines(text)):
            occurrences[key].append(((doc_id, text), position))
    doc_frequency = {
        key: len({document for document, _ in locations})
        for key, locations in occurrences.items()
    }

    def should_keep(key: str, location: tuple) -> bool:
        below_threshold = (
            len(key) < settings.min_chars or doc_frequency[key] < settings.min_documents
        )
        return below_threshold or (
            settings.keep_first and location == occurrences[key][0]
        )

    deduped_rows = []
    for row in rows:
        lines = split_keyed_lines(row[1])
        retained_lines = [
            line
            for position, (key, line) in enumerate(lines)
            if should_keep(key, (row, position))
        ]
        deduped_rows.append(
            (
                row[0],
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return deduped_rows


@pytest.mark.parametrize("batch_rows", [7, 10_000])
@pytest.mark.parametrize(
    "settings", [LineDedupSettings(), LineDedupSettings(2, 2, keep_first=True)]
)
def test_results_are_independent_of_partition_and_batch_boundaries(
    spark, configure, many_partitions, settings, batch_rows
):
    docs_df = with_edge_case_columns(
        create_documents_df(spark, make_corpus()), "keep", "n_lines"
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    deduped_df = drop_repeated_lines(docs_df, settings)
    assert deduped_df.columns == [
        *docs_df.drop("n_lines").columns,
        "n_lines",
        "n_dropped",
    ]
    rows = deduped_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert_same_rows(rows, reference_line_dedup(make_corpus(), settings))


def test_builds_bitmaps_only_for_documents_with_dropped_lines(spark):
    docs_df = create_documents_df(
        spark, [(1, "a\nshared\nb"), (2, "shared"), (3, "own")]
    )
    bitmaps = build_keep_bitmaps(docs_df, LineDedupSettings(min_documents=2)).collect()
    actual = {row.document.doc_id: zlib.decompress(row.keep) for row in bitmaps}
    assert actual == {1: bytes([0b1010_0000]), 2: bytes([0])}
