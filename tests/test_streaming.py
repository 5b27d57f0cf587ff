"""Test that streaming job results are independent of batch boundaries and failure points."""

import random
import uuid
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import Future
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import Lakehouse, Source
from tallyhouse.ledger import LINE_CHANGES, ORDER_CHANGES
from tallyhouse.operators import ordered
from tallyhouse.queries import streams
from tallyhouse.sources.blocks import BLOCK_BYTES
from tallyhouse.sources.extract import read_feed
from tallyhouse.streaming import line_feed, microbatch, order_views
from tests.comparing import assert_matches_sql, start_checks_concurrently, rows_of
from tests.ledgers import (
    to_arrow_table,
    make_change,
    create_table_dfs,
    make_line_item,
    make_order,
    make_clean_ledger,
    make_dirty_ledger,
)

INGESTED_SQL = "SELECT DISTINCT *, 'line_changes' AS _source_table FROM line_changes"

# Job name -> (start function taking (source, order feed, line feed, lake), reader, reference SQL).
JOBS = {
    "ingest": (
        lambda _, __, line_stream, lake: line_feed.start_ingest(line_stream, lake),
        lambda lake: lake.read(*line_feed.INGESTED).drop(
            "_ingested_at", microbatch.BATCH
        ),
        INGESTED_SQL,
    ),
    "validation": (
        lambda _, __, line_stream, lake: line_feed.start_validation(line_stream, lake),
        line_feed.daily_checks,
        streams.STREAM_LINE_VALIDATION_SQL,
    ),
    "suppliers": (
        lambda source, _, line_stream, lake: line_feed.start_supplier_revenue(
            source["lineitem"], line_stream, lake
        ),
        line_feed.supplier_revenue,
        streams.STREAM_SUPPLIER_REVENUE_SQL,
    ),
    "states": (
        lambda _, order_stream, __, lake: order_views.start_order_states(
            order_stream, lake
        ),
        lambda lake: lake.read(*order_views.STATES),
        streams.STREAM_ORDERS_UPSERT_SQL,
    ),
    "verdicts": (
        lambda source, *args: order_views.start_order_reconciliation(
            source["lineitem"], *args
        ),
        lambda lake: lake.read(*order_views.VERDICTS),
        streams.STREAM_ORDER_RECONCILIATION_SQL,
    ),
    "alerts": (
        lambda source, *args: order_views.start_mismatch_alerts(
            source["orders"], source["lineitem"], *args
        ),
        lambda lake: lake.read(*order_views.ALERTS),
        streams.STREAM_MISMATCH_ALERTS_SQL,
    ),
    "orphans": (
        lambda source, *args: order_views.start_orphan_lines(source["orders"], *args),
        lambda lake: lake.read(*order_views.ORPHANS),
        streams.STREAM_ORPHAN_LINES_SQL,
    ),
}


def write_feed_files(input_dir: Path, order_changes=(), line_changes=()) -> None:
    """Write one new Parquet file to each change feed."""
    for feed, rows in ((ORDER_CHANGES, order_changes), (LINE_CHANGES, line_changes)):
        feed_dir = input_dir / f"{feed.name}.parquet"
        feed_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(feed, rows), feed_dir / f"{uuid.uuid4().hex}.parquet"
        )


def run_streaming_job(name: str, source, input_dir: Path, lake: Lakehouse) -> None:
    feeds = (
        read_feed(lake.spark, str(input_dir), feed)
        for feed in (ORDER_CHANGES, LINE_CHANGES)
    )
    JOBS[name][0](source, *feeds, lake).awaitTermination()


@pytest.fixture(scope="class")
def bumpy_runs(
    request, spark, folders, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    ledger = make_dirty_ledger(seed=1)
    root = tmp_path_factory.mktemp("streams")
    failed_jobs = set()

    def follow_with_injected_failure(stream, lake, job, process_batch, every):
        def fail_once_before_commit(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and job not in failed_jobs:
                failed_jobs.add(job)
                raise InterruptedError("stopped by the test")

        return microbatch.follow(stream, lake, job, fail_once_before_commit, every)

    def check_job_recovery(name: str) -> None:
        source = Source.folder(spark, folders["unruly"])
        input_dir = root / name / "inbox"

        def restart_job() -> Lakehouse:
            lake = Lakehouse(
                spark, f"test_{uuid.uuid4().hex}", str(root / name / "lake")
            )
            run_streaming_job(name, source, input_dir, lake)
            return lake

        def write_changes(row_slice: slice) -> None:
            write_feed_files(
                input_dir,
                ledger["order_changes"][row_slice],
                ledger["line_changes"][row_slice],
            )

        write_changes(slice(0, 50))
        restart_job()
        write_changes(slice(40, 100))
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            restart_job()
        write_changes(slice(100, None))
        write_changes(slice(0, 10))
        lake = restart_job()
        _, read_output, sql = JOBS[name]
        assert_matches_sql(read_output(lake), sql, folders["unruly"])
        if name == "validation":
            assert_each_change_accepted_or_rejected(lake, ledger["line_changes"])

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(line_feed, "follow", follow_with_injected_failure)
        patch.setattr(order_views, "follow", follow_with_injected_failure)
        yield from start_checks_concurrently(request, check_job_recovery)


def assert_each_change_accepted_or_rejected(
    lake: Lakehouse, changes: list[dict]
) -> None:
    accepted_df = lake.read(*line_feed.ACCEPTED)
    rejected_df = lake.read(*line_feed.REJECTED)
    stored_ids = rows_of(accepted_df, "change_id") + rows_of(rejected_df, "change_id")
    assert sorted(stored_ids) == sorted({(row["change_id"],) for row in changes})
    assert all(row.failed_checks and row.op != "D" for row in rejected_df.collect())


class TestBatchesAndRestarts:
    @pytest.mark.parametrize("name", JOBS)
    def test_output_matches_batch_query_over_full_feed(self, bumpy_runs, name):
        bumpy_runs[name].result()


def test_alerts_are_unchanged_when_order_groups_are_split(
    spark, folders, many_partitions, monkeypatch
):
    monkeypatch.setattr(ordered, "SMALL_GROUP", 0)
    alerts_df = streams.stream_mismatch_alerts(spark, folders["unruly"])
    assert_matches_sql(alerts_df, streams.STREAM_MISMATCH_ALERTS_SQL, folders["unruly"])


def test_late_arriving_change_retracts_alert(spark, lake, tmp_path):
    source = create_table_dfs(spark, make_clean_ledger())
    write_feed_files(
        tmp_path, line_changes=[make_change(1, "U", 5, make_line_item(14, 1, "60.00"))]
    )
    run_streaming_job("alerts", source, tmp_path, lake)
    assert rows_of(lake.read(*order_views.ALERTS), "status", "difference") == [
        ("ALERT", 15)
    ]
    write_feed_files(
        tmp_path, order_changes=[make_change(1, "U", 5, make_order(14, 1, "60.00"))]
    )
    run_streaming_job("alerts", source, tmp_path, lake)
    assert lake.read(*order_views.ALERTS).isEmpty()


def test_stale_change_does_not_restore_deleted_order_after_compaction(
    lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(microbatch, "COMPACT_EVERY", 2)
    batches = [
        [
            make_change(3, "D", 3, {"o_orderkey": 1}),
            make_change(4, "I", 4, make_order(2, 1, "4")),
        ],
        [make_change(2, "U", 2, make_order(1, 1, "2"))],
        [
            make_change(1, "I", 1, make_order(1, 1, "1")),
            make_change(5, "U", 0, make_order(2, 1, "5")),
        ],
    ]
    for changes in batches:
        write_feed_files(tmp_path, changes)
        run_streaming_job("states", None, tmp_path, lake)
    columns = ("o_orderkey", "is_deleted", "o_totalprice", "change_count")
    states = rows_of(lake.read(*order_views.STATES), *columns)
    assert states == [(1, True, None, 3), (2, False, 4, 2)]


@pytest.fixture(scope="class")
def long_runs(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    file_counts = defaultdict(list)
    original_read_partitions = Lakehouse.read_partitions
    # Each batch targets the next range of about a million IDs; the extract is unsorted.
    keys = random.Random(0).sample(range(0, 6 << 20, 1 << 14), 6 << 6)
    source = create_table_dfs(
        spark, {"lineitem": [make_line_item(key, 1, "1") for key in keys]}
    )

    def read_and_count_files(lake, *args):
        df = original_read_partitions(lake, *args)
        # A batch reads from multiple threads, so append counts to avoid a race on a running total.
        file_counts[lake.namespace].append(len(df.inputFiles()))
        return df

    def check_files_per_batch(name: str) -> None:
        lake = Lakehouse.scratch(spark)
        input_dir = root / name
        files_per_batch = []
        for key in range(0, 6 << 20, 1 << 20):
            write_feed_files(
                input_dir,
                *(
                    [make_change(key, "U", 1, row)]
                    for row in (make_order(key, 1, 2), make_line_item(key, 1, 2))
                ),
            )
            # After the first run, a job reads its own copy of the extract.
            run_streaming_job(
                name, create_table_dfs(spark, {}) if key else source, input_dir, lake
            )
            files_per_batch.append(sum(file_counts.pop(lake.namespace, [])))
        assert files_per_batch == files_per_batch[:1] * 6 and files_per_batch[0] <= 1
        output_df = JOBS[name][1](lake)
        assert (
            output_df.filter(
                "status = 'matched'" if name == "verdicts" else "true"
            ).count()
            == 6
        )

    root = tmp_path_factory.mktemp("long")
    spark.conf.set(BLOCK_BYTES, 1000)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Lakehouse, "read_partitions", read_and_count_files)
        yield from start_checks_concurrently(request, check_files_per_batch)
    spark.conf.unset(BLOCK_BYTES)


class TestLongHistories:
    @pytest.mark.parametrize("name", ["ingest", "verdicts"])
    def test_file_count_per_batch_is_constant(self, long_runs, name):
        long_runs[name].result()


def test_job_with_trigger_interval_stays_active(spark, lake, tmp_path):
    write_feed_files(
        tmp_path, line_changes=[make_change(1, "I", 1, make_line_item(1, 1, "1"))] * 2
    )
    line_stream = read_feed(spark, str(tmp_path), LINE_CHANGES)
    query = line_feed.start_ingest(line_stream, lake, every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and lake.read(*line_feed.INGESTED).count() == 1
    finally:
        query.stop()


@pytest.mark.parametrize("folder", ["sample", "empty"])
def test_bronze_ingest_returns_each_change_with_lineage(spark, folders, folder):
    ingested_df = streams.stream_bronze_ingest(spark, folders[folder])
    assert ingested_df.filter("_ingested_at IS NULL").isEmpty()
    actual_df = ingested_df.drop("_ingested_at")
    sql = f"SELECT {', '.join(actual_df.columns)} FROM ({INGESTED_SQL})"
    assert_matches_sql(actual_df, sql, folders[folder])
