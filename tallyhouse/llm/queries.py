"""Queries that run each operator on a full table in a data directory and return comparable metrics.

The directory contains `documents` (doc_id, text, lang, source), `pages` (page_id, url, html) and
`benchmark` (item_id, text). Queries expressible in plain SQL are followed by their SQL equivalent.
"""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2

from tallyhouse.llm import (
    decontamination,
    html_extraction,
    line_dedup,
    mixing,
    near_dedup,
    personal_data,
    quality,
    secret_scan,
    sharding,
    spans,
    url_filter,
)
from tallyhouse.llm.labelled_pages import generate_labelled_pages
from tallyhouse.llm.labelled_sentences import generate_labelled_sentences
from tallyhouse.llm.minhash import MinHashSettings
from tallyhouse.sources.extract import read_table
from tallyhouse.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_LOWER = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, using cyclic source weights 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "rate"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = url_filter.classify_urls(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, verdict FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule_host || rule_path) DESC LIMIT 1
) ON true
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(docs, MinHashSettings(shingle_words=4))


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality result relative to its language and source."""
    assessed = quality.assess_quality(read_table(spark, data_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on the built-in labelled pages."""
    model = html_extraction.train_extractor(generate_labelled_pages(spark))
    extracted = html_extraction.extract_main_text(
        read_table(spark, data_dir, "pages"), model
    )
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 16 shuffled shards whose row counts differ by at most one.

    Shards are written to the scratch folder. Sizes and checksums are computed from the stored text.
    """
    sharded = sharding.assign_shards(read_table(spark, data_dir, "documents"))
    path = create_scratch_folder(spark).path
    sharding.write_shards(sharded, path)
    stored = spark.read.schema(sharded.schema).parquet(path)
    return stored.select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the regex matches, plus all spans."""
    findings = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    pattern_spans = F.filter(
        "spans", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return findings.select(
        "doc_id",
        *(
            spans.count_spans(pattern_spans, kind).alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(spans.format_spans(pattern_spans), 256).alias("base_sha256"),
        spans.format_spans(col("spans")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents and return line counts and a hash of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_repeated_lines(docs)
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


REPEATED_LINES_SQL = rf"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, (doc_id, md5(text)) AS document, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
),
lines AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_LOWER}) AS key
    FROM (SELECT row_id, document, doc_id, unnest(parts) AS line,
                 generate_subscripts(parts, 1) AS place FROM split)
),
frequent AS (
    SELECT key, true AS dropped FROM lines WHERE key <> ''
    GROUP BY key HAVING count(DISTINCT document) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), ''))
           AS kept_sha256
FROM lines LEFT JOIN frequent USING (key)
GROUP BY row_id, doc_id
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the most similar item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the regex matches, plus all spans."""
    tagger = personal_data.train_tagger(generate_labelled_sentences(spark))
    findings = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents"), tagger
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return findings.select(
        "doc_id",
        *(
            spans.count_spans(pattern_spans, kind).alias(f"n_{kind}")
            for kind in personal_data.PATTERNS
        ),
        sha2(spans.format_spans(pattern_spans), 256).alias("base_sha256"),
        spans.format_spans(col("spans")).alias("spans"),
    )
