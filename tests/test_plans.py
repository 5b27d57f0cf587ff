"""Test the physical plan properties needed to scale to large inputs."""

import datetime
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from tallyhouse import Source
from tallyhouse.finance.corrections import read_corrections
from tallyhouse.finance.dashboards import revenue_view
from tallyhouse.operators.frames import deduplicate_with_counts
from tallyhouse.operators.joins import lookup_join, lookup_join_grouped
from tallyhouse.operators.keyset import KeySet
from tallyhouse.operators.ordered import has_small_groups, scan_in_order
from tallyhouse.plans import monitoring
from tallyhouse.queries import (
    analysis,
    marts,
    profiling,
    questions,
    reconciliation,
    validation,
)
from tallyhouse.sources.blocks import KeyBlocks
from tests.comparing import executed_plan, rows_of

NUM_ROWS = 60_000


@pytest.fixture
def as_if_large(configure) -> None:
    """Make Spark plan small inputs as if they were too large to broadcast or sort in one task."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    return spark.range(NUM_ROWS, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("x")
    )


def max_task_row_fraction(df) -> float:
    partition_ids = df.select(spark_partition_id().alias("task"), "*").toPandas().task
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize(
    "kinds",
    ["inner left", "left left", "semi left", "anti inner", "semi anti", "left semi"],
)
def test_chained_lookup_joins_distribute_hot_key_across_tasks(
    as_if_large, lopsided, kinds
):
    df = lopsided
    for step, how in enumerate(kinds.split()):
        lookup_df = lopsided.where("key % 10 = 1" if how == "anti" else "true")
        df = lookup_join(
            df,
            deduplicate_with_counts(lookup_df, "key").toDF("key", f"count_{step}"),
            ["key"],
            how,
        )
    assert max_task_row_fraction(df) < 0.15


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_distributes_duplicate_rows_across_tasks(
    as_if_large, lopsided, how
):
    duplicates_df = lopsided.withColumn("x", xxhash64("key") % 1000)
    lookup_df = duplicates_df.where("key % 10 = 1" if how == "anti" else "true")
    assert (
        max_task_row_fraction(
            lookup_join(
                duplicates_df, deduplicate_with_counts(lookup_df, "key"), ["key"], how
            )
        )
        < 0.15
    )


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_grouped_lookup_join_distributes_hot_key_across_tasks(
    as_if_large, lopsided, hot
):
    df = lopsided.selectExpr(f"if(key = 0, {hot}, key) AS key")
    counts_df = deduplicate_with_counts(
        lopsided.where("key % 10 != 1"), col("key").alias("theirs")
    )
    joined_df = lookup_join_grouped(df, counts_df, "key", "theirs", "left")
    assert max_task_row_fraction(joined_df) < 0.15
    assert rows_of(joined_df) == rows_of(
        lookup_join(df, counts_df, {"key": "theirs"}, "left")
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (reconciliation.order_reconciliation, 2),
        (marts.gold_yearly_revenue, 3),
        (marts.gold_customer_revenue, 5),
    ],
)
def test_aggregates_are_joined_without_extra_shuffle(
    spark, folders, as_if_large, query, shuffles
):
    final_plan = executed_plan(query(spark, folders["sample"])).partition(
        "== Initial Plan =="
    )[0]
    assert final_plan.count("Exchange") == shuffles


def test_skewed_group_is_sorted_by_multiple_tasks(as_if_large, lopsided):
    assert has_small_groups(lopsided.where("key > 0"), ["key"])
    assert not has_small_groups(lopsided, ["key"])
    numbered_df = scan_in_order(
        lopsided, ["x"], group_by=["key"], sums={"number": lit(1)}
    )
    materialized_df = lopsided.sparkSession.read.parquet(*numbered_df.inputFiles())
    (max_file_rows,) = (
        deduplicate_with_counts(materialized_df, "_metadata.file_name")
        .agg(F.max("copies"))
        .first()
    )
    assert max_file_rows < 0.15 * NUM_ROWS
    assert numbered_df.agg(F.max("number")).first()[0] == NUM_ROWS // 2


def test_skewed_block_is_written_by_multiple_tasks(as_if_large, lopsided):
    assert max_task_row_fraction(KeyBlocks("key", 1000).arrange(lopsided)) < 0.15


def test_duplicate_rows_are_written_by_multiple_tasks(as_if_large, lopsided):
    assert (
        max_task_row_fraction(KeyBlocks("key", 1000).arrange(lopsided.select("key")))
        < 0.15
    )


def scanned_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each file scan in the plan."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: (.*)", plan)
    ]


def test_mart_prunes_unused_columns(spark, folders):
    scans = scanned_columns(
        executed_plan(marts.gold_customer_revenue(spark, folders["tidy"]))
    )
    assert sorted(map(sorted, scans)) == [
        ["c_custkey", "c_mktsegment", "c_name"],
        ["l_discount", "l_extendedprice", "l_orderkey"],
        ["o_custkey", "o_orderkey"],
    ]


def test_report_year_filter_is_pushed_down(spark, folders):
    plan = executed_plan(questions.revenue_bridge(spark, folders["tidy"]))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(o_orderdate,1997-01-01\)", plan
    )


@pytest.mark.parametrize(
    "query", [validation.check_predicate, profiling.profile_columns]
)
def test_validation_and_profiling_scan_each_table_once(spark, folders, query):
    assert len(scanned_columns(executed_plan(query(spark, folders["tidy"])))) == 8


@pytest.mark.parametrize(
    "query",
    [
        questions.top_customers,
        questions.top_suppliers,
        reconciliation.worst_discrepancies,
    ],
)
def test_top_k_avoids_global_sort_and_broadcast(spark, folders, as_if_large, query):
    plan = executed_plan(query(spark, folders["tidy"]))
    assert "TakeOrderedAndProject" in plan
    assert not re.search("rangepartitioning|Broadcast|CartesianProduct|Python", plan)


def test_grouped_top_k_uses_partial_window_group_limit(spark, folders):
    plan = executed_plan(analysis.top_customers_by_segment_year(spark, folders["tidy"]))
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan)


def test_key_set_ranges_are_pushed_down(spark, folders):
    lineitem_df = Source.folder(spark, folders["tidy"])["lineitem"]
    plan = executed_plan(KeySet(spark.range(13, 14)).pick(lineitem_df, "l_orderkey"))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(l_orderkey,13\)", plan)


def test_backfill_month_filters_are_pushed_down(spark, folders):
    corrections = read_corrections(
        Source.folder(spark, folders["tidy"]), folders["tidy"]
    )
    months = [datetime.date(1997, month, 1) for month in (1, 2, 6)]
    plan = executed_plan(monitoring.get_orders_in_months(corrections, months))
    for start, end in (("01-01", "02-28"), ("06-01", "06-30")):
        assert re.search(
            rf"PushedFilters: .*1997-{start}\),LessThanOrEqual\(o_orderdate,1997-{end}",
            plan,
        )


def test_lookup_join_pushes_down_not_null_key_filters(spark, folders):
    plan = executed_plan(reconciliation.order_reconciliation(spark, folders["tidy"]))
    not_null_columns = re.findall(r"PushedFilters: \[IsNotNull\((\w+)", plan)
    assert sorted(not_null_columns) == ["l_orderkey", "o_orderkey"]


def test_top_customers_computes_total_without_expand(spark, folders, as_if_large):
    assert "Expand" not in executed_plan(
        questions.top_customers(spark, folders["tidy"])
    )


def test_revenue_view_is_aggregated_before_grain_expansion(spark, folders):
    source = Source.folder(spark, folders["sample"])
    view = revenue_view(*marts.load_customers_and_revenue(source))
    assert view.source.count() < 0.6 * source["orders"].count()
    assert "Expand" not in executed_plan(
        replace(view, overall={}, derived={}).by("year")
    )
