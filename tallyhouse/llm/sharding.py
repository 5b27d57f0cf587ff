"""Randomly permute a corpus and split it into shards using a two-pass external shuffle.

The first pass distributes records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random
permutation of all records (Sanders, Information Processing Letters 1998), which is split into
shards whose row counts differ by at most one.

The order depends only on the rows and the settings, never on partitions, retries or the cluster.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    flatten,
    get,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from tallyhouse.llm.expressions import powers_of_two, let
from tallyhouse.operators.ordered import scan_in_order
from tallyhouse.sources.scratch import materialize, release

# A row with more exact duplicates than this is exploded across multiple tasks.
COPIES_PER_TASK = 10_000
_RECORD_KEY = ("hash_high", "hash_low")


@dataclass(frozen=True)
class ShardSettings:
    """Settings for shuffling and sharding a corpus.

    A bucket holds about `bucket_bytes` of text or `bucket_rows` rows, whichever comes first.
    `min_buckets` keeps all cores busy on a small corpus.
    """

    n_shards: int = 16
    seed: int = 0
    bucket_bytes: int = 64 << 20
    bucket_rows: int = 50_000
    min_buckets: int = 1024

    def __post_init__(self):
        if (
            min(self.n_shards, self.bucket_bytes, self.bucket_rows, self.min_buckets)
            < 1
        ):
            raise ValueError("counts and sizes must be at least 1")


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null), plus one byte for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def assign_shards(
    docs: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both numbered consecutively from 0.

    Any column may be null. Exact duplicates are distributed like distinct rows, at the cost of an
    extra shuffle to number them. Existing `shard` and `slot` columns are replaced.
    """
    docs = docs.drop("shard", "slot")
    payload = [f"column_{index}" for index in range(len(docs.columns))]
    records = _with_hashes(
        docs.select("*", record_size()).toDF(*payload, "size"), settings.seed
    )
    key_stats = materialize(
        records.groupBy(*_RECORD_KEY).agg(
            count("*").alias("copies"), F.sum("size").alias("bytes")
        )
    )
    totals = key_stats.agg(F.sum("copies"), F.sum("bytes"), F.max("copies")).first()
    n_rows, n_bytes, max_copies = (total or 0 for total in totals)
    n_buckets = max(
        math.ceil(n_bytes / settings.bucket_bytes),
        math.ceil(n_rows / settings.bucket_rows),
        settings.min_buckets,
    )
    bucket = pmod(xxhash64(*_RECORD_KEY, "copy"), lit(n_buckets)).alias("bucket")
    counts = (
        _explode_copies(key_stats, max_copies)
        .groupBy(bucket)
        .agg(count("*").alias("n"))
    )
    buckets = scan_in_order(counts, ["bucket"], sums={"end": col("n")})
    release(key_stats)

    if max_copies > 1:
        values = (first(name).alias(name) for name in payload)
        deduped = records.groupBy(*_RECORD_KEY).agg(count("*").alias("copies"), *values)
    else:
        deduped = records.withColumn("copies", lit(1).cast("bigint"))
    bucketed = _explode_copies(deduped, max_copies).withColumn("bucket", bucket)
    shuffled = _shuffle_buckets(bucketed, buckets, settings.seed)
    shard = f"position * {settings.n_shards} DIV {max(n_rows, 1)}"
    slot = f"position - (({shard}) * {n_rows} + {settings.n_shards - 1}) DIV {settings.n_shards}"
    sharded = shuffled.selectExpr(*payload, f"CAST({shard} AS INT)", slot)
    return sharded.toDF(*docs.columns, "shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to the new directory `path`, partitioned by shard.

    Each task writes the buckets it shuffled, so every Parquet file is sorted by `slot`.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def fisher_yates(draws: Column) -> Column:
    """Return each item's final position after swapping i and `draws[i]`, for i from 0 to n - 1.

    `draws[i]` must be in [0, i]. Swapping in an immutable array would copy it at every step, so the
    moves are traced in O(n log n) instead. Step i puts item i at `draws[i]`. An item stays at a
    position until a later step j draws that position and moves it to j, where the same rule holds.
    """

    def make_visit(position: Column, step: Column, drawn: bool) -> Column:
        return struct(
            position.alias("place"), step.alias("step"), lit(drawn).alias("drawn")
        )

    def with_next_step(visits: Column) -> Column:
        def link_to_next(visit: Column, index: Column) -> Column:
            successor = get(visits, index + 1)
            return visit.withField(
                "next", when(successor["place"] == visit["place"], successor["step"])
            )

        return transform(visits, link_to_next)

    def trace_moves(visits: Column) -> Column:
        initial_visits = F.filter(visits, lambda v: ~v["drawn"])
        pointers = transform(initial_visits, lambda v: coalesce(v["next"], v["place"]))
        resolved_pointers = aggregate(
            powers_of_two(size(visits)),
            pointers,
            lambda acc, _: transform(acc, lambda i: acc[i]),
        )

        def get_final_positions(dest: Column) -> Column:
            return transform(
                F.filter(visits, lambda v: v["drawn"]),
                lambda v: struct(
                    v["step"], coalesce(dest[v["next"]], v["place"]).alias("end")
                ),
            )

        return sort_array(let(resolved_pointers, get_final_positions))["end"]

    # Each step visits two positions. When they are equal, the drawn visit sorts last.
    visit_pairs = transform(
        draws, lambda j, i: array(make_visit(i, i, False), make_visit(j, i, True))
    )
    return let(let(sort_array(flatten(visit_pairs)), with_next_step), trace_moves)


def _with_hashes(records: DataFrame, seed: int) -> DataFrame:
    """Add a seeded 128-bit hash that identifies each distinct row."""
    hash_inputs = []
    for field in records.schema:
        is_primitive = (
            isinstance(field.dataType, AtomicType) and field.dataType != VariantType()
        )
        value = col(field.name) if is_primitive else to_json(struct(field.name))
        hash_inputs += [value, isnull(field.name)]
    hash_cols = {
        name: xxhash64(lit(seed), lit(name), *hash_inputs) for name in _RECORD_KEY
    }
    return records.withColumns(hash_cols)


def _explode_copies(df: DataFrame, max_copies: int) -> DataFrame:
    """Repeat each row `copies` times, numbering the duplicates in `copy`."""
    copies = col("copies")
    start = col("first_copy")
    chunk_starts = sequence(lit(1).cast("bigint"), copies, lit(COPIES_PER_TASK))
    chunks = df.withColumn("first_copy", explode(chunk_starts))
    if max_copies > COPIES_PER_TASK:
        # An explicit partition count stops Spark from coalescing the chunks, which are still tiny.
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(n_partitions, *_RECORD_KEY, start)
    copy_numbers = sequence(start, least(start + COPIES_PER_TASK - 1, copies))
    return chunks.withColumn("copy", explode(copy_numbers))


def _shuffle_buckets(records: DataFrame, buckets: DataFrame, seed: int) -> DataFrame:
    """Add each record's global `position`. The join reuses the window's shuffle."""
    draws = transform(
        sequence(lit(0), col("n").cast("int") - 1),
        lambda step: pmod(xxhash64(lit(seed), "bucket", step), step + 1).cast("int"),
    )
    permutations = buckets.repartition("bucket").select(
        "bucket",
        (col("end") - col("n")).alias("start"),
        fisher_yates(draws).alias("places"),
    )
    row_index = (
        row_number().over(Window.partitionBy("bucket").orderBy(*_RECORD_KEY, "copy"))
        - 1
    )
    joined = records.withColumn("arrival", row_index).join(
        permutations.hint("merge"), "bucket"
    )
    return joined.withColumn("position", col("start") + col("places")[col("arrival")])
