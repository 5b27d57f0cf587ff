"""Test sources, lakehouse storage, keyed updates and the scratch directory."""

import uuid
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import xxhash64

from tallyhouse import Lakehouse, Source
from tallyhouse.concurrency import run_concurrently
from tallyhouse.ledger import ORDERS
from tallyhouse.operators.clipping import sigma_clip
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import create_local_df
from tallyhouse.sources import files, keyed
from tallyhouse.sources.blocks import BLOCK_BYTES, MAX_BLOCKS, KeyBlocks
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lakehouse import Layer
from tallyhouse.sources.scratch import materialize, scratch_root, scratch_scope
from tests.comparing import rows_of
from tests.ledgers import create_df, make_clean_ledger

NOTES_TABLE = (Layer.CURRENT, "notes")
KEY_BLOCKS_OF_TEN = KeyBlocks("key", 10)
INITIAL_ROWS = [(None, "no key"), (1, "a"), (1, "a"), (2, "b"), (15, "c"), (27, "d")]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job failure."""


def create_notes_df(spark, rows):
    return create_local_df(spark, rows, "key bigint, note string")


def keys(spark, *values):
    return create_local_df(spark, zip(values), "key bigint")


def test_source_reads_catalog_tables_and_orc_files(spark, lake, tmp_path):
    orders_df = create_df(spark, ORDERS, make_clean_ledger()["orders"])
    orders_df.write.saveAsTable(f"{lake.namespace}.orders")
    orders_df.write.orc(f"{tmp_path}/raw_orders.orc")
    catalog_source = Source.catalog(spark, lake.namespace)
    orc_source = Source.folder(spark, str(tmp_path), prefix="raw_", file_format="orc")
    assert (
        rows_of(catalog_source["orders"])
        == rows_of(orc_source["orders"])
        == rows_of(orders_df)
    )
    assert catalog_source.origin("orders") == f"{lake.namespace}.orders"
    assert "invoices" not in catalog_source


@pytest.mark.parametrize("blocks", [None, KEY_BLOCKS_OF_TEN])
@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_overwrites_entire_table(spark, lake, configure, blocks, session_mode):
    configure("spark.sql.sources.partitionOverwriteMode", session_mode)
    lake.replace(*NOTES_TABLE, create_notes_df(spark, INITIAL_ROWS), KEY_BLOCKS_OF_TEN)
    assert rows_of(lake.replace(*NOTES_TABLE, keys(spark, 3), blocks)) == [(3,)]
    assert rows_of(spark.table(f"{lake.namespace}.finance_current_notes"), "key") == [
        (3,)
    ]
    assert (lake.tables(Layer.CURRENT), lake.tables(Layer.GOLD)) == (["notes"], [])


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_new_catalog_discovers_existing_tables(spark, lake, tmp_path, file_format):
    location = str(tmp_path / "it's a lake")
    first_lake = Lakehouse(
        spark, f"{lake.namespace}_a", location, file_format=file_format
    )
    first_lake.replace(
        *NOTES_TABLE, create_notes_df(spark, INITIAL_ROWS), KEY_BLOCKS_OF_TEN
    )
    first_lake.replace(Layer.GOLD, "plain", keys(spark, 1))
    first_lake.replace(Layer.GOLD, "empty", keys(spark), KEY_BLOCKS_OF_TEN)

    second_lake = Lakehouse(
        spark, f"{lake.namespace}_b", location, file_format=file_format
    )
    KeyedTable(second_lake, *NOTES_TABLE, ["key"]).upsert(
        create_notes_df(spark, [(40, "e")])
    )
    assert rows_of(second_lake.read(*NOTES_TABLE)) == [*INITIAL_ROWS, (40, "e")]
    assert rows_of(second_lake.read(Layer.GOLD, "plain")) == [(1,)]
    assert second_lake.read(Layer.GOLD, "empty").columns == ["key"]


@pytest.mark.parametrize("blocks", [None, KEY_BLOCKS_OF_TEN])
def test_replace_keys_updates_inserts_and_deletes(spark, lake, blocks):
    lake.replace(*NOTES_TABLE, create_notes_df(spark, INITIAL_ROWS), blocks)
    for _ in range(2):
        table = KeyedTable(lake, *NOTES_TABLE, ["key"])
        table.replace_keys(
            keys(spark, 1, 15, 99, -50), create_notes_df(spark, [(1, "x"), (-50, "y")])
        )
        assert rows_of(table.read()) == [
            INITIAL_ROWS[0],
            (-50, "y"),
            (1, "x"),
            (2, "b"),
            (27, "d"),
        ]


def test_upsert_does_not_rewrite_unchanged_blocks(spark, lake):
    existing_files = set(
        lake.replace(
            *NOTES_TABLE, create_notes_df(spark, INITIAL_ROWS), KEY_BLOCKS_OF_TEN
        ).inputFiles()
    )
    KeyedTable(lake, *NOTES_TABLE, ["key"]).upsert(create_notes_df(spark, [(16, "e")]))
    changed_files = existing_files ^ set(lake.read(*NOTES_TABLE).inputFiles())
    assert {Path(file).parent.name for file in changed_files} == {"key_block_of_10=1"}


def simulate_failure_during_rewrite(spark, lake, monkeypatch):
    """Simulate an upsert failing between Spark's delete and rename, leaving the target empty."""
    original_save = DataFrameWriter.save

    def discard_output_and_fail(writer, path, *args, **options):
        root = Path(urlparse(path).path)
        existing_files = set(root.rglob("*.parquet"))
        original_save(writer, path, *args, **options)
        for file in set(root.rglob("*.parquet")) - existing_files:
            file.unlink()
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(DataFrameWriter, "save", discard_output_and_fail)
        KeyedTable(lake, *NOTES_TABLE, ["key"]).upsert(
            create_notes_df(spark, [(1, "x")])
        )


def test_interrupted_rewrite_loses_no_rows(spark, lake, monkeypatch):
    lake.replace(*NOTES_TABLE, create_notes_df(spark, INITIAL_ROWS), KEY_BLOCKS_OF_TEN)
    simulate_failure_during_rewrite(spark, lake, monkeypatch)
    for note in ("x", "later"):
        KeyedTable(lake, *NOTES_TABLE, ["key"]).upsert(
            create_notes_df(spark, [(1, note)])
        )
        reopened = KeyedTable(lake, *NOTES_TABLE, ["key"])
        assert rows_of(reopened.read()) == [
            INITIAL_ROWS[0],
            (1, note),
            *INITIAL_ROWS[3:],
        ]


def test_interrupted_rewrite_of_unpartitioned_table_loses_no_rows(
    spark, lake, monkeypatch
):
    lake.replace(*NOTES_TABLE, create_notes_df(spark, INITIAL_ROWS))
    simulate_failure_during_rewrite(spark, lake, monkeypatch)
    assert rows_of(lake.read(*NOTES_TABLE)) == INITIAL_ROWS
    KeyedTable(lake, *NOTES_TABLE, ["key"]).upsert(create_notes_df(spark, [(1, "x")]))
    assert rows_of(KeyedTable(lake, *NOTES_TABLE, ["key"]).read()) == [
        INITIAL_ROWS[0],
        (1, "x"),
        *INITIAL_ROWS[3:],
    ]


def test_interrupted_rewrite_does_not_affect_replaced_table(spark, lake, monkeypatch):
    lake.replace(*NOTES_TABLE, create_notes_df(spark, INITIAL_ROWS), KEY_BLOCKS_OF_TEN)
    simulate_failure_during_rewrite(spark, lake, monkeypatch)
    lake.replace(
        *NOTES_TABLE, create_notes_df(spark, [(5, "fresh")]), KEY_BLOCKS_OF_TEN
    )
    assert rows_of(KeyedTable(lake, *NOTES_TABLE, ["key"]).read()) == [(5, "fresh")]


def test_block_width_adapts_to_table_size_and_key_distribution(spark, configure):
    configure(BLOCK_BYTES, 800_000)
    sparse_df = spark.range(1000).select(xxhash64("id").alias("key"))
    assert len(KeyBlocks.fit(sparse_df, "key").holding(sparse_df)) <= 4
    assert max(KeyBlocks("key").holding(sparse_df)) < MAX_BLOCKS
    large_df = spark.range(0, 10**9, 1000).toDF("key").union(keys(spark, 2**62))
    assert 10 <= len(KeyBlocks.fit(large_df, "key").holding(large_df)) <= 13
    larger_df = spark.range(0, 5 * 10**9, 1000).toDF("key")
    assert KeyBlocks.fit(larger_df, "key").width == pytest.approx(10**8, rel=0.03)


def reopen_lakehouse(lake: Lakehouse, managed: bool = False) -> Lakehouse:
    """Reopen the lakehouse in a new session, reusing its catalog namespace only if managed."""
    namespace = lake.namespace if managed else f"test_{uuid.uuid4().hex}"
    return Lakehouse(lake.spark.newSession(), namespace, lake.location, managed=managed)


def collect_gold_tables(lake: Lakehouse) -> dict[str, list]:
    return {table: rows_of(df) for table, df in lake.read_all(Layer.GOLD).items()}


@pytest.mark.parametrize("managed", [False, True])
def test_failed_task_or_audit_leaves_layer_unchanged(spark, lake, managed):
    lake = Lakehouse(spark, lake.namespace, managed=managed)
    lake.replace_all(
        Layer.GOLD, {"a": keys(spark, 1), "b": keys(spark, 2)}, {"b": KEY_BLOCKS_OF_TEN}
    )
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('disk full')) AS key"
    )
    with pytest.raises(Exception, match="disk full"):
        lake.replace_all(Layer.GOLD, {"a": keys(spark, 3), "b": failing_df})
    with pytest.raises(SimulatedJobFailure), lake.together() as staged:
        assert rows_of(staged.replace(Layer.GOLD, "a", keys(spark, 4))) == [(4,)]
        staged.replace(Layer.GOLD, "c", keys(spark, 5))
        raise SimulatedJobFailure
    assert (
        collect_gold_tables(lake)
        == collect_gold_tables(reopen_lakehouse(lake, managed))
        == {"a": [(1,)], "b": [(2,)]}
    )

    lake.replace_all(Layer.GOLD, {"a": lake.read(Layer.GOLD, "b"), "b": keys(spark, 6)})
    assert (
        collect_gold_tables(lake)
        == collect_gold_tables(reopen_lakehouse(lake, managed))
        == {"a": [(2,)], "b": [(6,)]}
    )
    table_types = [
        table.tableType for table in spark.catalog.listTables(lake.namespace)
    ]
    assert table_types == ["MANAGED" if managed else "EXTERNAL"] * 2


@pytest.mark.parametrize("managed", [False, True])
def test_next_session_completes_interrupted_table_swap(
    spark, lake, monkeypatch, managed
):
    lake = Lakehouse(spark, lake.namespace, managed=managed)
    original_sql = spark.sql
    lake.replace_all(Layer.GOLD, {"a": keys(spark, 1), "b": keys(spark, 2)})

    def fail_on_second_table(statement):
        if statement.startswith("ALTER TABLE") and "gold_b" in statement:
            raise SimulatedJobFailure
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(spark, "sql", fail_on_second_table)
        lake.replace_all(Layer.GOLD, {"a": keys(spark, 3), "b": keys(spark, 4)})
    reopened = Lakehouse(spark, lake.namespace, managed=managed)
    assert (
        collect_gold_tables(reopened)
        == collect_gold_tables(reopen_lakehouse(lake, managed))
        == {"a": [(3,)], "b": [(4,)]}
    )


def test_pointers_from_incomplete_load_are_ignored(spark, lake, monkeypatch):
    lake.replace_all(Layer.GOLD, {"a": keys(spark, 1), "b": keys(spark, 2)})
    original_write_text = files.write_text

    def truncate_second_pointer_and_fail(session, path, text):
        original_write_text(session, path, text[:20] if "gold_b" in path else text)
        if "gold_b" in path:
            raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(files, "write_text", truncate_second_pointer_and_fail)
        lake.replace_all(Layer.GOLD, {"a": keys(spark, 3), "b": keys(spark, 4)})
    assert (
        collect_gold_tables(lake)
        == collect_gold_tables(reopen_lakehouse(lake))
        == {"a": [(1,)], "b": [(2,)]}
    )


def test_upsert_rewrites_block_once_and_insert_writes_only_new_rows(
    spark, lake, monkeypatch
):
    def count_rows_written(operation) -> int:
        root = Path(urlparse(lake.location).path)
        existing_files = set(root.rglob("*.parquet"))
        operation()
        return sum(
            pq.read_metadata(f).num_rows
            for f in set(root.rglob("*.parquet")) - existing_files
        )

    lake.replace(*NOTES_TABLE, create_notes_df(spark, INITIAL_ROWS), KEY_BLOCKS_OF_TEN)
    table = KeyedTable(lake, *NOTES_TABLE, ["key"])
    assert (
        count_rows_written(lambda: table.upsert(create_notes_df(spark, [(2, "x")])))
        == 4
    )
    assert (
        count_rows_written(
            lambda: table.insert_new(create_notes_df(spark, [(2, "y"), (3, "z")]))
        )
        == 1
    )
    monkeypatch.setattr(keyed, "MAX_FILES_PER_BLOCK", 2)
    table.insert_new(create_notes_df(spark, [(4, "merged")]))
    assert (
        len(table.near(keys(spark, 4)).inputFiles()) == 1 and table.read().count() == 8
    )


def test_append_to_emptied_block_does_not_restore_deleted_rows(spark, lake):
    lake.replace(
        *NOTES_TABLE, create_notes_df(spark, INITIAL_ROWS[-2:]), KEY_BLOCKS_OF_TEN
    )
    table = KeyedTable(lake, *NOTES_TABLE, ["key"])
    table.replace_keys(keys(spark, 15), create_notes_df(spark, []))
    table.append(create_notes_df(spark, [(16, "e")]))
    assert (
        rows_of(table.read())
        == rows_of(reopen_lakehouse(lake).read(*NOTES_TABLE))
        == [(16, "e"), (27, "d")]
    )


def test_iterative_operators_clean_up_intermediate_scratch_files(spark):
    root = Path(scratch_root(spark))
    edges_df = spark.range(20).selectExpr("id", "id + 1 AS next")
    values_df = spark.range(50).selectExpr("1 AS brand", "if(id = 0, 999, id) AS x")
    for run_operator in (
        lambda: connected_components(edges_df),
        lambda: sigma_clip(values_df, "brand", "x"),
    ):
        existing_dirs = set(root.glob("*"))
        result_dirs = {
            Path(urlparse(file).path).parent for file in run_operator().inputFiles()
        }
        assert set(root.glob("*")) - existing_dirs == result_dirs


def test_scratch_files_remain_in_checkpoint_dir_until_scope_exits(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(3)))
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_file.exists() and not scoped_file.parent.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
