"""Tests that streaming jobs are idempotent and independent of micro-batch boundaries."""

import time
from dataclasses import replace
from datetime import datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from ledgerlake.plans.replay import restore_snapshot
from ledgerlake.schema import (
    BRONZE,
    BUY,
    DIM_INSTRUMENT,
    FACT_CASH,
    FACT_TRADES,
    FILE_LOG,
    REJECTS,
    STAGING,
)
from ledgerlake.scratch import materialize
from ledgerlake.sources.landing import list_files
from ledgerlake.sources.snapshot import Snapshot
from ledgerlake.specification import load_specification_sql
from ledgerlake.streaming import (
    ingest,
    monitors,
    positions,
    queries,
    reexports,
    runner,
    summaries,
)
from ledgerlake.streaming.replay import replay_rows
from ledgerlake.streaming.sources import TableFeed, watch_landing
from ledgerlake.warehouse.upkeep import compact
from tests.awkward import RECORD
from tests.plain_exports import new_files, flatten_records
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_export_csv,
    make_df,
    read_rows,
    collect_rows,
    run_sql,
    staged,
)

ORDERED_JOBS = {
    "stream_position_changes": (
        positions.POSITION_CHANGES_JOB,
        STAGING,
        positions.POSITION_EVENTS,
    ),
    "stream_late_bookings": (monitors.LATE_BOOKINGS_JOB, STAGING, monitors.LATE_ALERTS),
    "stream_drop_reexports": (
        reexports.DROP_REEXPORTS_JOB,
        BRONZE,
        reexports.FIRST_DELIVERIES,
    ),
    "stream_load_runs": (monitors.LOAD_RUNS_JOB, BRONZE, monitors.LOAD_RUNS_TABLE),
}


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_job_handles_split_loads_and_duplicate_batches(
    spark, awkward, warehouse, tmp_path, monkeypatch, name
):
    original_commit = runner.StreamJob.commit_batch

    def commit_twice(job, target, batch_df, batch_id):
        materialized_df = materialize(batch_df, spark)
        original_commit(job, target, materialized_df, batch_id)
        original_commit(job, target, materialized_df, batch_id)

    monkeypatch.setattr(runner.StreamJob, "commit_batch", commit_twice)
    job, source, output = ORDERED_JOBS[name]
    rows = read_rows(
        awkward, "stg_transactions" if source == STAGING else "bronze_transactions"
    )
    rows.sort(key=lambda row: (row["loaded_at"], row[source.columns[0]]))
    stream = spark.readStream.schema(source.ddl).parquet(str(tmp_path))
    for i, (start, end) in enumerate(pairwise([0, 300, 300, 305, 555, len(rows)])):
        pq.write_table(
            make_arrow_table(source.types, rows[start:end]), tmp_path / f"{i}.parquet"
        )
        job.start(warehouse.reopen(), stream).awaitTermination()
    expected = run_sql(awkward, load_specification_sql(name))
    assert_same_rows(warehouse.read(output).select(*expected[0]), expected)


def test_bronze_to_silver_routing_is_idempotent(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    warehouse = restore_snapshot(snapshot, STAGING, DIM_INSTRUMENT)
    row_counts = []
    for batch_id in (0, 0, 1):
        ingest.BRONZE_TO_SILVER_JOB.commit_batch(warehouse, snapshot.bronze, batch_id)
        row_counts.append(
            [
                warehouse.read(table).count()
                for table in (FACT_TRADES, FACT_CASH, REJECTS)
            ]
        )
    assert all(row_counts[0]) and row_counts[0] == row_counts[1] == row_counts[2]


def test_crash_between_commit_and_checkpoint_does_not_double_count(
    spark, awkward, warehouse, monkeypatch
):
    original_commit = runner.StreamJob.commit_batch
    original_start = runner.StreamJob.start
    crashed_batch_ids = []

    def commit_then_crash(job, target, batch_df, batch_id):
        original_commit(job, target, batch_df, batch_id)
        if batch_id == 1 and not crashed_batch_ids:
            crashed_batch_ids.append(batch_id)
            raise RuntimeError("power cut")

    def start_with_retry(job, *args):
        query = original_start(job, *args)
        try:
            query.awaitTermination()
            return query
        except Exception as error:
            assert "power cut" in str(error)
            return original_start(job, *args)

    monkeypatch.setattr(runner.StreamJob, "commit_batch", commit_then_crash)
    monkeypatch.setattr(runner.StreamJob, "start", start_with_retry)
    replay_rows(
        warehouse, summaries.INSTRUMENT_UPSERT_JOB, Snapshot(spark, awkward).staging
    )
    assert crashed_batch_ids
    expected = run_sql(awkward, load_specification_sql("stream_instrument_upsert"))
    assert_same_rows(summaries.INSTRUMENT_SPANS.current(warehouse.latest()), expected)


def test_file_stream_ingests_each_record_exactly_once(spark, snapshot):
    expected = [
        {column: value for column, value in record.items() if column != "record_no"}
        for record in flatten_records(new_files(snapshot))
    ]
    assert_same_rows(queries.stream_exports_to_bronze(spark, snapshot), expected)


def write_landing_file(landing, name: str, content: bytes) -> None:
    (landing.parent / "draft").write_bytes(content)
    (landing.parent / "draft").rename(landing / name)


def wait_until(condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_running_watcher_ingests_new_files_and_retries_modified_files(
    spark, warehouse, landing
):
    job = ingest.exports_to_bronze(str(landing))
    batches = []

    def record_and_apply(txn, files_df):
        batches.append([row.file_name for row in files_df.collect()])
        job.apply(txn, files_df)

    input_files = [
        ("_zero.csv", b""),
        ("[1].csv", make_export_csv("2024-01-01;A", headers=["Datum", "Konto"])),
        ("_zero.csv", make_export_csv(RECORD)),
    ]
    query = replace(job, apply=record_and_apply).start(
        warehouse, watch_landing(spark, str(landing)), "100 milliseconds"
    )
    try:
        for count, input_file in enumerate(input_files, 1):
            write_landing_file(landing, *input_file)
            wait_until(
                lambda count=count: warehouse.reopen().latest().row_count(FILE_LOG)
                == count
            )
    finally:
        query.stop()
    assert [names for names in batches if names] == [[name] for name, _ in input_files]
    assert sorted(row["konto"] for row in collect_rows(warehouse.read(BRONZE))) == [
        "A",
        "ISK 1",
    ]
    assert sorted(row["status"] for row in collect_rows(warehouse.read(FILE_LOG))) == [
        "empty",
        "loaded",
        "loaded",
    ]


def test_unreadable_file_logs_error_and_loads_once_on_retry(spark, warehouse, landing):
    job = ingest.exports_to_bronze(str(landing))
    write_landing_file(landing, "a.csv", make_export_csv(RECORD))
    files_df = materialize(list_files(spark, str(landing)))
    (landing / "a.csv").rename(landing / "away")
    job.commit_batch(warehouse, files_df, 0)
    (landing / "away").rename(landing / "a.csv")
    job.commit_batch(warehouse, files_df.limit(0), 1)
    job.commit_batch(warehouse, files_df, 1)
    failed, loaded = collect_rows(warehouse.read(FILE_LOG).orderBy("run_no"))
    assert (failed["status"], loaded["status"], warehouse.read(BRONZE).count()) == (
        "io_error",
        "loaded",
        1,
    )
    assert "No such file" in failed["error_text"]


def test_table_feed_emits_each_committed_row_exactly_once(spark, awkward, warehouse):
    rows = sorted(
        read_rows(awkward, "stg_transactions"),
        key=lambda row: row["stg_transaction_id"],
    )
    feed = TableFeed(warehouse, STAGING, "weekly")
    for start, end in pairwise([0, 0, 400, 400, len(rows)]):
        with pytest.raises(RuntimeError), warehouse.transaction() as txn:
            txn.append(STAGING, make_df(spark, STAGING.types, rows))
            raise RuntimeError("never published")
        with warehouse.transaction() as txn:
            txn.append(STAGING, make_df(spark, STAGING.types, rows[start:end]))
        compact(warehouse)
        forwarding_query = feed.forward_every("100 milliseconds")
        wait_until(lambda query=forwarding_query: query.lastProgress)
        forwarding_query.stop()
        summaries.WEEKLY_RESULTS_JOB.start(warehouse, feed.stream()).awaitTermination()
    expected = run_sql(awkward, load_specification_sql("stream_weekly_results"))
    with warehouse.transaction() as txn:
        summaries.WEEKLY_TOTALS.drop_superseded(txn)
    assert txn.row_count(summaries.WEEKLY_TOTALS.revisions) == len(expected)
    assert_same_rows(summaries.WEEKLY_TOTALS.current(warehouse.latest()), expected)


@pytest.mark.parametrize(
    "job, table",
    [
        (summaries.WEEKLY_RESULTS_JOB, summaries.WEEKLY_TOTALS),
        (summaries.INSTRUMENT_UPSERT_JOB, summaries.INSTRUMENT_SPANS),
        (monitors.LATE_BOOKINGS_JOB, monitors.ACCOUNT_PROGRESS),
    ],
)
def test_late_arriving_row_writes_single_revision(
    spark, warehouse, tmp_path, job, table
):
    trade = {"transaction_type": BUY, "transaction_date": "2024-01-10"}
    history = [trade | {"account": str(i), "isin": str(i)} for i in range(20)]
    rows = staged(*history, history[3] | {"loaded_at": datetime(2026, 1, 1)})
    for i, batch in enumerate((rows[:-1], rows[-1:])):
        pq.write_table(
            make_arrow_table(STAGING.types, batch), tmp_path / f"{i}.parquet"
        )
        job.start(
            warehouse, spark.readStream.schema(STAGING.ddl).parquet(str(tmp_path))
        ).awaitTermination()
    version = warehouse.latest()
    assert (version.row_count(table.revisions), table.current(version).count()) == (
        21,
        20,
    )
