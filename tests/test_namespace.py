"""Tests for transactional table writes and scratch storage."""

from operator import methodcaller
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from reelstar.sources.namespace import (
    MAX_PARTS,
    ConcurrentWriteError,
    Namespace,
    TableExistsError,
)
from reelstar.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from tests.support import rows_of


def list_data_dirs(namespace):
    return sorted(Path(namespace.root.uri).glob("data/*"))


def test_commit_is_atomic_and_old_snapshots_stay_readable(spark, namespace):
    namespace.store("a", spark.range(1))
    old_snapshot = namespace.snapshot()
    with namespace.transaction() as txn:
        txn.replace("a", txn.table("a").union(spark.range(2)))
        txn.create("b", spark.range(4))
        assert namespace.snapshot().names() == ["a"]
    assert [namespace.table(name).count() for name in "ab"] == [3, 4]
    assert old_snapshot.table("a").count() == 1
    assert len(namespace.superseded_paths()) == 1


def test_failed_create_rolls_back_transaction(spark, namespace):
    namespace.store("a", spark.range(1))
    original_dirs = list_data_dirs(namespace)
    with pytest.raises(TableExistsError), namespace.transaction() as txn:
        txn.replace("b", spark.range(2))
        txn.create("a", spark.range(2))
    assert (namespace.snapshot().names(), list_data_dirs(namespace)) == (
        ["a"],
        original_dirs,
    )


def test_concurrent_write_fails_second_commit(spark, namespace):
    with pytest.raises(ConcurrentWriteError), namespace.transaction() as txn:
        txn.replace("a", spark.range(1))
        namespace.store("a", spark.range(2))
    assert (namespace.table("a").count(), len(list_data_dirs(namespace))) == (2, 1)


def test_drop_deletes_only_data_written_by_current_run(spark, namespace, monkeypatch):
    with monkeypatch.context() as earlier_run:
        earlier_run.setattr("reelstar.sources.namespace._own_folders", {})
        Namespace(spark, namespace.root.uri).store("theirs", spark.range(1))
    earlier_run_dirs = list_data_dirs(namespace)
    namespace.store("ours", spark.range(1))
    with namespace.transaction() as txn:
        for name in ("theirs", "ours", "absent"):
            txn.drop(name)
    assert (namespace.snapshot().names(), list_data_dirs(namespace)) == (
        [],
        earlier_run_dirs,
    )


def test_snapshot_reads_latest_commit(namespace):
    for num_commits in range(1, 20):
        with namespace.transaction() as txn:
            txn.marks["commits"] = txn.marks.get("commits", 0) + 1
        assert namespace.snapshot().marks == {"commits": num_commits}


def test_rejects_writes_that_would_corrupt_a_table(spark, namespace):
    df = spark.range(2)
    with namespace.transaction() as txn:
        txn.append("a", df)
        with pytest.raises(ValueError, match="holds"):
            txn.append("a", df.toDF("other"))
        with pytest.raises(ValueError, match="not a valid table name"):
            txn.replace("../a", df)
        with pytest.raises(ValueError, match="undeclared"):
            txn.append_routed(df, lit("b"), {"a": df.schema})


def test_compacts_small_appends_without_rewriting_large_part(spark, namespace):
    large_part_files = set(
        namespace.store("log", spark.range(100, 200_000)).inputFiles()
    )
    for row_id in range(100):
        with namespace.transaction() as txn:
            txn.append("log", spark.range(row_id, row_id + 1, numPartitions=1))
            assert txn.part_count("log") <= MAX_PARTS
    df = namespace.table("log")
    assert (
        large_part_files < set(df.inputFiles())
        and df.count() == df.distinct().count() == 200_000
    )


@pytest.mark.parametrize("room, spared_files", [(100, 2), (1, 0)])
def test_update_rewrites_only_affected_files(
    spark, namespace, monkeypatch, room, spared_files
):
    def get_file_names():
        return {
            *namespace.table("a").select("_metadata.file_name").distinct().collect()
        }

    monkeypatch.setattr("reelstar.sources.namespace.MAX_RETIRED_FILES", room)
    namespace.store("a", spark.range(40, numPartitions=4))
    original_files = get_file_names()
    for should_delete in (col("id") == 5, col("id") == 6, col("id") == 35, lit(False)):
        with namespace.transaction() as txn:
            txn.update(
                "a",
                methodcaller("where", should_delete),
                methodcaller("where", ~should_delete),
            )
    assert rows_of(namespace.table("a")) == [
        (n,) for n in range(40) if n not in (5, 6, 35)
    ]
    assert len(get_file_names() & original_files) == spared_files
    assert namespace.snapshot(1).table("a").count() == 40


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (file_uri,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
