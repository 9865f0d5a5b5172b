"""Tests for result stores and scratch space."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from lensmood import workspace
from lensmood.operators.ranking import latest_per_key
from lensmood.sources import store as store_module
from lensmood.sources.store import MergeOnReadTable, ResultStore
from tests.builders import make_df, to_sorted_tuples


def test_interrupted_commit_preserves_previous_results(spark, tmp_path):
    with ResultStore(spark, tmp_path).commit() as commit:
        commit.save("numbers", spark.range(2))
    with pytest.raises(KeyboardInterrupt), ResultStore(
        spark, tmp_path
    ).commit() as commit:
        commit.save("numbers", spark.range(5))
        commit.save("more", spark.range(5))
        raise KeyboardInterrupt
    store = ResultStore(spark, tmp_path)
    assert to_sorted_tuples(store.read("numbers")) == [(0,), (1,)]
    assert "more" not in store


def test_rerun_replaces_results_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "mine.txt").write_text("keep")
    for count in (3, 1):
        with ResultStore(spark, f"file://{tmp_path}/").commit() as commit:
            commit.save("numbers", spark.range(count))
    store = ResultStore(spark, tmp_path)
    assert to_sorted_tuples(store.read("numbers")) == [(0,)]
    assert [
        spark.read.parquet(directory).count() for directory in store.superseded()
    ] == [3]
    assert (tmp_path / "numbers" / "mine.txt").read_text() == "keep"


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, tmp_path):
    for _ in range(2):
        with ResultStore(spark, tmp_path).commit() as commit:
            commit.save("numbers", spark.range(2))
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path / "numbers"))


def test_last_concurrent_commit_fails_with_conflict(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Another run"), ResultStore(
        spark, tmp_path
    ).commit("slow"):
        with ResultStore(spark, tmp_path).commit("quick"):
            pass
    assert ResultStore(spark, tmp_path).step == "quick"


def test_compaction_limits_part_count_and_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", 2)
    latest_table = MergeOnReadTable(
        "newest", partial(latest_per_key, keys=["key"], order=["n"])
    )
    store = ResultStore(spark, tmp_path)
    for n in range(5):
        with store.commit() as commit:
            df = make_df(spark, "key int, n int", [(n % 2, n)])
            assert to_sorted_tuples(commit.append("log", df)) == [(n % 2, n)]
            latest_table.upsert(commit, df)
    assert len(store.folders("log")) == len(store.folders("newest")) == 2
    assert to_sorted_tuples(store.read("log"), "n") == [(n,) for n in range(5)]
    assert to_sorted_tuples(latest_table.read(store)) == [(0, 4), (1, 3)]
    assert to_sorted_tuples(
        latest_table.lookup(store, make_df(spark, "key int", [(1,), (1,), (7,)]))
    ) == [(1, 3)]


def test_overwrites_only_specified_partitions(spark, tmp_path):
    days = [date(2025, 3, day) for day in (1, 2, 3)]
    store = ResultStore(spark, tmp_path)
    with store.commit() as commit:
        commit.save_partitions(
            "daily",
            make_df(spark, "day date, n int", [(day, 1) for day in days]),
            "day",
        )
    with store.commit() as commit:
        commit.save_partitions(
            "daily",
            make_df(spark, "day date, n int", [(days[1], 2)]),
            "day",
            only=days[1:],
        )
    assert to_sorted_tuples(store.read("daily")) == [(days[0], 1), (days[1], 2)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.short_lived_tables():
        scoped_df, count = workspace.materialize_and_count(spark.range(4))
        table_dir = Path(scoped_df.inputFiles()[0].removeprefix("file://")).parent
        assert count == 4 and table_dir.parents[1] == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not table_dir.exists() and outer_df.count() == 3


def test_shared_dir_supports_hadoop_only_filesystems(spark, tmp_path, monkeypatch):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./shared", tmp_path.as_uri()
    )
    monkeypatch.setattr(workspace, "shared_folder", lambda _: "viewfs://test/shared")
    with workspace.short_lived_tables():
        assert workspace.materialize(spark.range(3)).count() == 3 and list(
            tmp_path.rglob("part-*")
        )
    assert not list(tmp_path.rglob("part-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_deleter_rejects_paths_not_created_by_current_run(spark, tmp_path):
    external_file = tmp_path / "foreign.txt"
    scratch_dir = Path(workspace.new_folder(spark, "test"))
    external_file.write_text("keep")
    (scratch_dir / "link").symlink_to(tmp_path)
    with pytest.raises(ValueError, match="not made by this run"):
        workspace.make_scratch_deleter(str(tmp_path))
    for path in (
        str(external_file),
        f"{scratch_dir}/link/foreign.txt",
        f"{scratch_dir}{'/..' * len(scratch_dir.parts)}{external_file}",
    ):
        with pytest.raises(PermissionError):
            workspace.make_scratch_deleter(str(scratch_dir))(path)
    assert external_file.exists()
