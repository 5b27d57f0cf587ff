from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tallyhouse.llm.sharding import (
    ShardSettings,
    assign_shards,
    fisher_yates,
    write_shards,
)
from tallyhouse.operators.frames import create_local_df
from tests.comparing import assert_same_rows, executed_plan, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_edge_case_columns,
)

ROWS = [(i, f"text {i}") for i in range(1000)] + [
    (None, text) for text in EDGE_CASE_TEXTS
]
FEW_BUCKETS = ShardSettings(bucket_rows=100, min_buckets=1)


def reference_shuffle_positions(draws: list[int]) -> list[int]:
    items = list(range(len(draws)))
    for i, j in enumerate(draws):
        items[i], items[j] = items[j], items[i]
    return np.argsort(items).tolist()


def assert_balanced_and_contiguous(
    assignments: list[tuple], num_shards: int = 16
) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(counts) - min(counts) <= 1 and len(slots_by_shard) == num_shards
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_fisher_yates_positions_match_reference_shuffle(spark):
    rng = Random(6)
    draws = [
        list(d) for n in range(1, 6) for d in product(*(range(i + 1) for i in range(n)))
    ]
    draws += [[rng.randint(0, i) for i in range(5000)], [0] * 64, [0, *range(999)]]
    draws_df = create_local_df(spark, [(d,) for d in draws], "draws array<int>")
    positions = draws_df.select(fisher_yates(col("draws"))).collect()
    assert [row[0] for row in positions] == [
        reference_shuffle_positions(d) for d in draws
    ]


def test_row_order_is_random_and_depends_only_on_seed(spark):
    sharded_df = assign_shards(create_documents_df(spark, ROWS), FEW_BUCKETS)
    assignments = rows_of(sharded_df, "shard", "slot", "doc_id", "text")
    assert_balanced_and_contiguous([row[:2] for row in assignments])
    assert_same_rows([row[2:] for row in assignments], ROWS)
    ids = [doc_id for _, _, doc_id, _ in assignments if doc_id is not None]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.1
    assert "Python" not in executed_plan(sharded_df)

    reordered_df = create_documents_df(spark, ROWS[::-1]).repartition(5)
    for seed, should_match in ((0, True), (1, False)):
        resharded_df = assign_shards(
            reordered_df, ShardSettings(seed=seed, bucket_rows=100, min_buckets=1)
        )
        assert (
            rows_of(resharded_df, "shard", "slot", "doc_id", "text") == assignments
        ) is should_match


def test_exact_duplicates_are_distributed_across_all_shards(spark):
    rows = [(i, "unique") for i in range(24_000)] + [(None, None)] * 12_000
    docs_df = with_edge_case_columns(
        create_documents_df(spark, rows), "shard", "copies", "bucket"
    )
    sharded_df = assign_shards(docs_df)
    assert sharded_df.columns == [*docs_df.drop("shard").columns, "shard", "slot"]
    assignments = sharded_df.select("shard", "slot", "doc_id", "copies").collect()
    assert_balanced_and_contiguous([row[:2] for row in assignments])
    assert Counter(row[2:] for row in assignments) == Counter(
        (i, "copies") for i, _ in rows
    )
    duplicates_by_shard = Counter(
        row.shard for row in assignments if row.doc_id is None
    )
    assert all(650 < duplicates_by_shard[shard] < 850 for shard in range(16))


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, ROWS), ShardSettings(3)),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(rows_of(written_df, "doc_id", "text"), ROWS)
    assert_balanced_and_contiguous(rows_of(written_df, "shard", "slot"), 3)
    for file in tmp_path.rglob("*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_fewer_rows_than_shards(spark):
    assert_balanced_and_contiguous(
        rows_of(assign_shards(create_documents_df(spark, ROWS[:5])), "shard", "slot")
    )
