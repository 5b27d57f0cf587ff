"""Test that rows with no matching key are not shuffled, even when the keys cannot be broadcast."""

import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse import Source
from tallyhouse.finance.triage import triage_tables
from tallyhouse.ledger import LINE_CHANGES, ORDER_CHANGES
from tallyhouse.operators import screening
from tallyhouse.operators.changes import apply_changes
from tallyhouse.operators.diff import diff_loads
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans import refresh, silver
from tallyhouse.queries import layers, refreshes
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lakehouse import Layer
from tests.comparing import assert_matches_sql, max_shuffle_rows, rows_of
from tests.ledgers import (
    make_change,
    create_df,
    create_table_dfs,
    make_line_item,
    make_clean_ledger,
)

NUM_ROWS = 20_000


@pytest.fixture(autouse=True)
def no_broadcasts(configure) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def crowded_filter(monkeypatch) -> None:
    """Shrink the key filter so that it saturates and produces many false positives."""
    monkeypatch.setattr(screening, "FILTER_WORDS", 1)


@pytest.fixture
def table(spark):
    return spark.range(NUM_ROWS).selectExpr("nullif(id, 0) AS key", "id * 3 AS x")


@pytest.fixture
def sample(spark, folders) -> Source:
    return Source.folder(spark, folders["sample"])


@pytest.mark.parametrize("nulls_match", [False, True])
def test_false_positives_and_mixed_key_types_do_not_affect_results(
    spark, table, crowded_filter, nulls_match
):
    keys_df = spark.range(12).selectExpr("int(nullif(id, 0) * 7) AS other")
    on = {"key": "other"}
    for how, filter_rows in (
        ("semi", screening.rows_among),
        ("anti", screening.rows_outside),
    ):
        expected_df = lookup_join(table, keys_df, on, how, nulls_match=nulls_match)
        assert rows_of(
            filter_rows(table, keys_df, on, nulls_match=nulls_match)
        ) == rows_of(expected_df)


def test_unchanged_rows_are_not_shuffled(table, lake):
    changes_df = table.filter("key % 100 = 1").selectExpr(
        "key AS change_id", "'U' AS op", "0 AS changed_at", "key", "-x AS x"
    )
    updated_df = apply_changes(table, changes_df, ["key"])
    assert (updated_df.count(), updated_df.filter("x < 0").count()) == (
        NUM_ROWS,
        NUM_ROWS // 100,
    )
    assert 0 < max_shuffle_rows(updated_df) < NUM_ROWS / 20

    lake.replace(Layer.CURRENT, "numbers", table)
    matched_df = KeyedTable(lake, Layer.CURRENT, "numbers", ["key"]).rows_of(changes_df)
    assert matched_df.count() == NUM_ROWS // 100
    assert 0 < max_shuffle_rows(matched_df) < NUM_ROWS / 20


def test_valid_line_items_are_accepted_without_shuffle(sample):
    accepted_df = triage_tables(sample.open_all())["lineitem"].accepted
    assert max_shuffle_rows(accepted_df) < sample["lineitem"].count() / 4


def test_silver_is_partitioned_into_key_blocks_on_second_refresh(spark, lake):
    silver.publish_valid_rows(create_table_dfs(spark, make_clean_ledger()), lake)
    for change_id, has_blocks in ((2, False), (3, True)):
        line_changes = [
            make_change(
                change_id,
                "U",
                change_id,
                make_line_item(14, 1, "45.00", quantity=change_id),
            )
        ]
        feeds = create_df(spark, ORDER_CHANGES, []), create_df(
            spark, LINE_CHANGES, line_changes
        )
        refresh.refresh_silver(*feeds, lake)
        silver_df = lake.read(Layer.SILVER, "lineitem")
        assert rows_of(silver_df, "l_quantity") == [(1,)] * 4 + [(change_id,)]
        assert bool(lake.blocks(Layer.SILVER, "lineitem")) == has_blocks


def test_quarantine_release_aggregates_only_rejected_keys(spark, folders, sample):
    released_df = refreshes.quarantine_release(spark, folders["sample"])
    assert_matches_sql(released_df, refreshes.QUARANTINE_RELEASE_SQL, folders["sample"])
    assert max_shuffle_rows(released_df) < sample["lineitem"].count() / 2


def test_diff_loads_does_not_shuffle_full_unchanged_rows(table):
    after_df = table.withColumn("x", expr("if(key % 100 = 1, 0, x)"))
    diff_df = diff_loads(table, after_df, ["key"], col("x"))
    assert rows_of(diff_df, "changed_columns") == [(["x"],)] * (NUM_ROWS // 100)
    assert max_shuffle_rows(diff_df) < NUM_ROWS / 20


def test_false_positives_do_not_add_changed_columns_to_deleted_rows(
    table, crowded_filter
):
    after_df = table.filter("key % 2 = 1").withColumn("x", lit(0))
    diff_df = diff_loads(table, after_df, ["key"], col("x"))
    change_types_df = diff_df.select("change_type", "changed_columns").distinct()
    assert rows_of(change_types_df) == [("deleted", []), ("updated", ["x"])]


def test_triage_does_not_materialize_outcomes_for_valid_line_items(
    lake, sample, stored_by_triage
):
    silver.publish_valid_rows(sample.open_all(), lake)
    assert max(stored_by_triage) < sample["lineitem"].count() / 4


def test_false_positives_do_not_affect_quarantine_outcomes(
    spark, folders, crowded_filter
):
    counts_df = layers.silver_quarantine(spark, folders["unruly"])
    assert_matches_sql(counts_df, layers.SILVER_QUARANTINE_SQL, folders["unruly"])


def test_revenue_is_summed_by_outcome_without_shuffling_line_items(
    spark, folders, sample
):
    revenue_df = layers.quarantined_revenue(spark, folders["sample"])
    assert_matches_sql(revenue_df, layers.QUARANTINED_REVENUE_SQL, folders["sample"])
    assert max_shuffle_rows(revenue_df) < sample["lineitem"].count() / 4
