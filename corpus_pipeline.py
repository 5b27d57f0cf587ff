"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shuffle.

Each stage consumes the full output of the previous one. All stages preserve the input schema except
the last, which adds the `shard` and `slot` columns. To write shards:

    spark-submit corpus_pipeline.py DATA_FOLDER NEW_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import decontamination, mixing, near_dedup, quality, sharding
from tallyhouse.llm.queries import SOURCE_WEIGHTS
from tallyhouse.session import build_session
from tallyhouse.sources.extract import read_table
from tallyhouse.sources.scratch import materialize_with_cleanup, release, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers for their language and source."""
    return quality.drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near-duplicate texts (80% overlap of 5-word shingles)."""
    return near_dedup.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclically assigned weights of 5, 2 and 1, upsampling at most 3x."""
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including upsampled copies, a random position in one of 16 shards."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in scratch storage."""
    return _apply_stages(spark, sf_dir, STAGES)


def _apply_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    docs = raw_docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        stage_input = docs
        docs = materialize_with_cleanup(stage, spark, docs, sf_dir)
        if stage_input is not raw_docs:
            release(stage_input)
    return docs


@scratch_scope()
def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline, writing the final stage directly to one subdirectory per shard."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="new folder for the shards")
    options = parser.parse_args(arguments)
    spark = build_session()
    mixed_docs = _apply_stages(spark, options.source, STAGES[:-1])
    sharding.write_shards(
        shuffle_into_shards(spark, mixed_docs, options.source), options.target
    )


if __name__ == "__main__":
    main()
