"""Tests for the built-in queries and the corpus pipeline on sample and empty tables."""

import html
import re
import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.sources.extract import read_table
from tallyhouse.sources.scratch import (
    materialize_with_cleanup,
    scratch_root,
    scratch_scope,
)
from tests.comparing import (
    assert_matches_sql,
    start_checks_concurrently,
    create_duckdb_connection,
)
from tests.llm.test_near_dedup import brute_force_components

QUERIES = [
    name
    for name, f in vars(queries).items()
    if getattr(f, "__module__", 0) == queries.__name__
]


@pytest.fixture(scope="module")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def empty(sample, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ("documents.parquet", "pages.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample}/{table}").empty_table(), data_dir / table
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty):
    def assert_empty_result(name: str) -> None:
        assert getattr(queries, name)(spark, empty).collect() == []

    yield from start_checks_concurrently(request, assert_empty_result)


@pytest.fixture(scope="module")
def stages(spark, sample) -> dict[str, list]:
    docs_df = read_table(spark, sample, "documents")
    results = {"raw": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize_with_cleanup(stage, spark, docs_df, sample)
        results[name] = docs_df.collect()
    return results


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(empty_runs, name):
    empty_runs[name].result()


@pytest.mark.parametrize("name", ["url_verdicts", "repeated_lines"])
def test_query_matches_reference_sql(spark, sample_data, name):
    data_dir = str(sample_data / "sf0.01")
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, data_dir), sql, data_dir)


def test_page_texts_extracts_article_text(spark, sample):
    texts = {
        row.page_id: row.text for row in queries.page_texts(spark, sample).collect()
    }
    for page_id, page in (
        create_duckdb_connection(sample)
        .sql("SELECT page_id, html FROM pages")
        .fetchall()
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        assert texts[page_id] == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_shard_layout_matches_written_documents(spark, sample):
    docs_df = read_table(spark, sample, "documents")
    with scratch_scope():
        layout_df = queries.shard_layout(spark, sample)
        shard_dirs = {
            Path(urlparse(file).path).parent for file in layout_df.inputFiles()
        }
        assert {path.name for path in shard_dirs} == {
            f"shard={shard}" for shard in range(16)
        }
        (output_dir,) = {path.parent for path in shard_dirs}
        written_rows = (
            spark.read.parquet(str(output_dir))
            .select(*docs_df.columns, "shard", "slot")
            .collect()
        )
        layout_rows = layout_df.select(
            "doc_id", "size", "text_crc32", "shard", "slot"
        ).collect()
    assert Counter(row[:-2] for row in written_rows) == Counter(docs_df.collect())
    assert Counter(layout_rows) == Counter(
        (
            row.doc_id,
            len(row.text.encode()) + 1,
            zlib.crc32(row.text.encode()),
            row.shard,
            row.slot,
        )
        for row in written_rows
    )
    assert not output_dir.exists()


def test_quality_stage_agrees_with_labels(stages, sample):
    retained_ids = {row.doc_id for row in stages["quality_rules"]}
    labels = (
        create_duckdb_connection(sample)
        .sql("SELECT doc_id, quality = 1 FROM labels")
        .fetchall()
    )
    assert sum(
        (doc_id in retained_ids) == label for doc_id, label in labels
    ) >= 0.93 * len(labels)


def test_dedup_stage_keeps_lowest_doc_id_per_component(stages):
    input_docs = sorted((row.doc_id, row.text) for row in stages["quality_rules"])
    expected_ids = {
        input_docs[min(component)][0]
        for component in brute_force_components(input_docs, 5)
    }
    assert sorted(row.doc_id for row in stages["near_dedup"]) == sorted(expected_ids)
    assert len(expected_ids) < len(input_docs)


def test_decontamination_stage_drops_documents_containing_benchmark_items(
    stages, sample
):
    items = [
        text
        for (text,) in create_duckdb_connection(sample)
        .sql("SELECT text FROM benchmark")
        .fetchall()
    ]
    expected = [
        row
        for row in stages["near_dedup"]
        if not any(item in row.text for item in items)
    ]
    assert (
        sorted(stages["decontamination"])
        == sorted(expected)
        != sorted(stages["near_dedup"])
    )


def test_mixing_resamples_rows_and_sharding_preserves_them(stages):
    row_counts = Counter(stages["mixing"])
    assert (
        set(row_counts) < set(stages["decontamination"])
        and 1 < max(row_counts.values()) <= 3
    )
    assert Counter(row[:-2] for row in stages["sharding"]) == row_counts


def test_pipeline_cleans_up_intermediate_results(spark, empty):
    scratch_dir = Path(scratch_root(spark))
    existing_paths = set(scratch_dir.glob("*"))
    result_df = corpus_pipeline.run(spark, empty)
    assert result_df.collect() == [] and result_df.columns[-2:] == ["shard", "slot"]
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1
