from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from spendmart.session import create_small_df
from spendmart.storage import scratch
from spendmart.storage.warehouse import ConcurrentWriteError, Table, Warehouse
from tests.support.compare import collect_sorted

NUMBERS_TABLE = Table("numbers", "id bigint", {"tens": "id div 10"})
NOTES_TABLE = Table("notes", "note string")


def test_unwritten_table_is_missing_and_reset_table_is_empty(warehouse):
    assert warehouse.find("numbers") is None
    with warehouse.transaction() as transaction:
        transaction.reset(NUMBERS_TABLE)
    assert warehouse.find("numbers").dtypes == [("id", "bigint")]
    assert warehouse.find("numbers").count() == 0


def test_multi_table_commit_is_atomic_and_old_snapshots_stay_readable(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace(NUMBERS_TABLE, spark.range(3))
    previous_df = warehouse.read(NUMBERS_TABLE)
    with warehouse.transaction() as transaction:
        transaction.replace(
            NUMBERS_TABLE, transaction.read(NUMBERS_TABLE).filter("id > 0")
        )
        transaction.append(
            NOTES_TABLE, create_small_df(spark, [("new",)], NOTES_TABLE.columns)
        )
        assert transaction.read(NUMBERS_TABLE).count() == 2
        assert warehouse.snapshot().table_names == ["numbers"]
        assert warehouse.read(NUMBERS_TABLE).count() == 3
    assert warehouse.snapshot().table_names == ["notes", "numbers"]
    assert (
        warehouse.read(NUMBERS_TABLE).count(),
        previous_df.count(),
        warehouse.snapshot(1).read(NUMBERS_TABLE).count(),
    ) == (2, 3, 3)


def test_failed_write_rolls_back_transaction(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace(NUMBERS_TABLE, spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('made-up failure'), 'fine') AS note"
    )
    with pytest.raises(SparkRuntimeException), warehouse.transaction() as transaction:
        transaction.replace(NUMBERS_TABLE, spark.range(50))
        transaction.replace(NOTES_TABLE, failing_df)
    assert collect_sorted(warehouse.read(NUMBERS_TABLE)) == [(0,), (1,)]


def test_concurrent_writes_to_different_tables_both_commit(warehouse):
    with warehouse.transaction() as outer_transaction:
        outer_transaction.reset(NOTES_TABLE)
        with warehouse.transaction() as inner_transaction:
            inner_transaction.reset(NUMBERS_TABLE)
    assert warehouse.snapshot().table_names == ["notes", "numbers"]


def test_concurrent_writes_to_same_table_fail_on_second_commit(spark, warehouse):
    with pytest.raises(
        ConcurrentWriteError
    ), warehouse.transaction() as outer_transaction:
        outer_transaction.reset(NOTES_TABLE)
        outer_transaction.append(NUMBERS_TABLE, spark.range(1))
        with warehouse.transaction() as inner_transaction:
            inner_transaction.append(NUMBERS_TABLE, spark.range(2))
    assert (
        warehouse.snapshot().table_names,
        warehouse.read(NUMBERS_TABLE).count(),
    ) == (["numbers"], 2)


def test_commit_retries_with_next_version_on_version_conflict(
    spark, warehouse, monkeypatch
):
    filesystem = warehouse.files._fs

    def fail_first_rename(source, target):
        monkeypatch.undo()
        with Warehouse(spark, warehouse.root).transaction() as concurrent_transaction:
            concurrent_transaction.reset(NOTES_TABLE)
        return False

    with warehouse.transaction() as transaction:
        transaction.reset(NUMBERS_TABLE)
        methods = {
            name: getattr(filesystem, name) for name in ("exists", "create", "open")
        }
        monkeypatch.setattr(
            warehouse.files, "_fs", SimpleNamespace(rename=fail_first_rename, **methods)
        )
    assert (warehouse.snapshot().version, warehouse.snapshot().table_names) == (
        2,
        ["notes", "numbers"],
    )


def test_snapshot_resolves_latest_version_after_each_commit(warehouse):
    for version in range(1, 19):
        with warehouse.transaction() as transaction:
            transaction.marks["count"] = version
        assert warehouse.snapshot().version == version


def test_superseded_folders_are_listed_but_not_removed(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace(NUMBERS_TABLE, spark.range(20))
        [superseded] = transaction.folders(NUMBERS_TABLE, {(1,)})
    with warehouse.transaction() as transaction:
        transaction.replace_partitions(NUMBERS_TABLE, {(1,)}, spark.range(15, 17))
    assert warehouse.read(NUMBERS_TABLE).count() == 12
    assert warehouse.unused_folders(keep_versions=1) == []
    assert warehouse.unused_folders(keep_versions=2, min_age=timedelta(0)) == []
    assert warehouse.unused_folders(keep_versions=1, min_age=timedelta(0)) == [
        f"{warehouse.root}/numbers/{superseded}"
    ]
    assert warehouse.snapshot(1).read(NUMBERS_TABLE).count() == 20


def test_compaction_merges_folders_and_preserves_rows(spark, warehouse):
    with warehouse.transaction() as transaction:
        for _ in range(3):
            transaction.append(NUMBERS_TABLE, spark.range(2))
    warehouse.compact("numbers")
    assert (
        len(warehouse.snapshot().folders(NUMBERS_TABLE)),
        warehouse.read(NUMBERS_TABLE).count(),
    ) == (1, 6)


def test_workspace_uses_scratch_root_and_removes_only_its_own_directory(spark):
    scratch_root = Path(scratch.get_scratch_root(spark).removeprefix("file:"))
    with scratch.Workspace(spark) as workspace:
        assert workspace.stage(spark.range(5)).count() == 5
        workspace_dir = Path(workspace.folder.removeprefix("file:"))
        assert workspace_dir.is_dir() and workspace_dir.parent == scratch_root
    assert scratch_root.is_dir() and not workspace_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        scratch.get_scratch_root(
            SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": "/a/"})
        )
        == "/a"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
