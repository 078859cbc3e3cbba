"""Tests for atomic warehouse commits and the shared scratch directory."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, raise_error, when

from ledgerlake.operators.numbering import with_row_number
from ledgerlake.schema import Table
from ledgerlake.scratch import materialize, new_folder, temporary_tables
from ledgerlake.warehouse.store import ConcurrentLoadError, Warehouse
from ledgerlake.warehouse.upkeep import compact, find_orphan_folders

FIRST_TABLE = Table("silver.first", {"id": "bigint"})
SECOND_TABLE = Table("silver.second", {"id": "bigint"})


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_transaction_commits_tables_atomically(spark, warehouse):
    with warehouse.transaction() as txn:
        assert txn.append(FIRST_TABLE, spark.range(2)) == 2
        txn.append(SECOND_TABLE, txn.read(FIRST_TABLE))
        assert not warehouse.latest().has(FIRST_TABLE)
    version = warehouse.reopen().latest()
    assert (
        version.number,
        ids(version.read(FIRST_TABLE)),
        ids(version.read(SECOND_TABLE)),
    ) == (1, [0, 1], [0, 1])


def test_task_failure_rolls_back_transaction(spark, warehouse):
    warehouse.store(FIRST_TABLE.name, spark.range(2))
    failing_df = spark.range(100, numPartitions=4).select(
        when(col("id") < 90, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(Exception, match="lost"), warehouse.transaction() as txn:
        txn.append(FIRST_TABLE, spark.range(5, 6))
        txn.replace(FIRST_TABLE, failing_df)
    assert ids(warehouse.read(FIRST_TABLE)) == [0, 1]


def test_retried_tasks_write_and_count_rows_exactly_once(spark, warehouse):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost")
            yield batch

    table = Table(
        "silver.numbered", {"id": "bigint", "number": "bigint"}, ids=("number",)
    )
    df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    with warehouse.transaction() as txn:
        numbered_df = (
            with_row_number(df, ["id"], "number")
            .coalesce(2)
            .mapInArrow(fail_on_first_attempt, table.ddl)
        )
        assert txn.append(table, numbered_df) == txn.highest(table, "number") == 100_000
    assert ids(warehouse.read(table).filter("number = id + 1")) == list(range(100_000))


def test_store_overwrites_table_without_affecting_existing_readers(spark, warehouse):
    original_df = warehouse.store(FIRST_TABLE.name, spark.range(2))
    assert ids(warehouse.store(FIRST_TABLE.name, spark.range(5, 6))) == [5]
    assert ids(original_df) == [0, 1]


def test_concurrent_loads_conflict_only_on_same_table(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append(FIRST_TABLE, spark.range(1))
        warehouse.store(SECOND_TABLE.name, spark.range(2))
    with pytest.raises(ConcurrentLoadError), warehouse.transaction() as txn:
        txn.append(SECOND_TABLE, spark.range(9))
        warehouse.store(SECOND_TABLE.name, spark.range(3))
    assert (ids(warehouse.read(FIRST_TABLE)), ids(warehouse.read(SECOND_TABLE))) == (
        [0],
        [0, 1, 2],
    )


def test_delete_rewrites_only_parts_with_matching_rows(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append(FIRST_TABLE, spark.range(3))
        (unaffected_part,) = txn.parts(FIRST_TABLE).values()
        txn.append(FIRST_TABLE, spark.range(3, 6))
        txn.delete(FIRST_TABLE, spark.range(4, 9))
    assert ids(warehouse.read(FIRST_TABLE)) == [0, 1, 2, 3]
    assert unaffected_part in warehouse.latest().parts(FIRST_TABLE).values()


def test_delete_does_not_rewrite_unaffected_files_in_same_folder(
    spark, warehouse, tmp_path
):
    table = Table("silver.numbered", {"id": "bigint"}, ids=("id",))
    folder = tmp_path / "old 100% rows"
    folder.mkdir()
    for i, name in enumerate(["a 1", "b,[2]", "c", "d"]):
        pq.write_table(pa.table({"id": [2 * i, 2 * i + 1]}), folder / f"{name}.parquet")
    with warehouse.transaction() as txn:
        txn.adopt(table, str(folder))
        for deleted_id in (0, 4):
            txn.delete(table, spark.range(deleted_id, deleted_id + 1))
        assert ids(txn.read_parts(table, list(txn.parts(table))[1:])) == [1, 5]
        txn.delete(table, spark.range(2, 3))
    warehouse.register()
    assert (
        ids(warehouse.read(table))
        == ids(spark.table(warehouse.catalog.name(table.name)))
        == [1, 3, 5, 6, 7]
    )
    assert warehouse.latest().row_count(table) == 5


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    assert new_folder(spark, "x").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )
    outer_df = materialize(spark.range(3))
    with temporary_tables(spark):
        temp_files = materialize(spark.range(3)).inputFiles()
    assert temp_files and not any(
        Path(path.removeprefix("file://")).exists() for path in temp_files
    )
    assert ids(outer_df) == [0, 1, 2]


def test_metadata_tracks_row_counts_and_id_high_water_marks(spark, warehouse):
    table = Table("silver.numbered", {"id": "bigint"}, ids=("id",))
    with warehouse.transaction() as txn:
        assert txn.highest(table, "id") == 0
        for start, end in ((-5, -2), (0, 0), (10, 14)):
            txn.append(table, spark.range(start, end, numPartitions=1))
    version = warehouse.latest()
    assert (version.row_count(table), version.highest(table, "id")) == (7, 13)
    incremental_df = version.read_above(table, "id", 11)
    assert (ids(incremental_df), len(incremental_df.inputFiles())) == ([12, 13], 1)
    with warehouse.transaction() as txn:
        txn.delete(table, incremental_df)
    assert (txn.row_count(table), txn.highest(table, "id")) == (5, 13)


def test_compaction_merges_small_folders_without_deleting_files(spark, warehouse):
    with warehouse.transaction() as txn:
        for start, end in ((0, 2), (2, 12), (12, 13)):
            txn.append(FIRST_TABLE, spark.range(start, end))
    before = warehouse.latest()
    compact(warehouse, small_rows=10)
    first_small, large, second_small = before.parts(FIRST_TABLE).values()
    active_parts = list(warehouse.latest().parts(FIRST_TABLE).values())
    assert len(active_parts) == 2 and large in active_parts
    assert (
        ids(warehouse.read(FIRST_TABLE))
        == ids(before.read(FIRST_TABLE))
        == list(range(13))
    )
    assert find_orphan_folders(warehouse) == sorted([first_small, second_small])


def test_catalog_reflects_commits_and_rejects_prefix_reuse(spark, warehouse, tmp_path):
    warehouse.store(FIRST_TABLE.name, spark.range(2))
    warehouse.register()
    with Warehouse(spark, warehouse.root).transaction() as txn:
        txn.append(FIRST_TABLE, spark.range(2, 3))
        txn.replace_partitions(SECOND_TABLE, spark.range(2), col("id"))
        assert ids(spark.table(warehouse.catalog.name(FIRST_TABLE.name))) == [0, 1]
    assert [
        ids(spark.table(warehouse.catalog.name(table.name)))
        for table in (FIRST_TABLE, SECOND_TABLE)
    ] == [[0, 1, 2], [0, 1]]
    with pytest.raises(ValueError, match="another catalog prefix"):
        Warehouse(spark, str(tmp_path), warehouse.catalog.prefix).register()


def test_tables_are_registered_and_resolved_without_running_a_job(spark, warehouse):
    warehouse.store(FIRST_TABLE.name, spark.range(2))
    status_tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(warehouse.root, "naming")
    try:
        warehouse.register()
        df = spark.table(warehouse.catalog.name(FIRST_TABLE.name))
        assert ids(df) == [0, 1]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(status_tracker.getJobIdsForGroup(warehouse.root)) <= 1
    ), "only reading the rows takes a job"


def test_catalog_drops_old_table_versions_and_retains_their_files(spark, warehouse):
    warehouse.register()
    version_dfs = [
        warehouse.store(FIRST_TABLE.name, spark.range(i, i + 1)) for i in range(4)
    ]
    assert (
        spark.sql(f"SHOW TABLES IN {warehouse.catalog.name('files')}")
        .filter("NOT isTemporary")
        .count()
        == 2
    )
    assert ids(spark.table(warehouse.catalog.name(FIRST_TABLE.name))) == [3]
    assert [ids(df) for df in version_dfs] == [[0], [1], [2], [3]]
