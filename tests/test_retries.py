"""Tests that jobs with side effects are idempotent when tasks fail midway and are retried."""

import os

from pyspark import TaskContext

from lensmood.jobs.cleanup import empty_buckets
from lensmood.jobs.transfer import upload_objects
from lensmood.sources.buckets import BucketFolders
from lensmood.workspace import materialize_and_count
from tests.builders import read_files_under, stored, to_sorted_tuples

OBJECTS = [stored(f"folder/{n}", b"four") for n in range(40)]


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted them."""

    def yield_then_fail(batches):
        for batch in batches:
            yield from (batch.slice(offset, 1) for offset in range(len(batch)))
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retries_do_not_double_count_rows(spark):
    df, count = materialize_and_count(fail_first_task_attempt(spark.range(100)))
    assert count == df.count() == 100


def test_upload_and_cleanup_count_each_object_once_on_retry(spark, table, tmp_path):
    def delete_then_fail(path):
        os.remove(path)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    store = upload_objects(
        fail_first_task_attempt(table("stored_objects", OBJECTS)),
        tmp_path / "buckets",
        tmp_path / "log",
    )
    assert to_sorted_tuples(store.read("manifest"), "outcome") == [("written",)] * 40
    assert read_files_under(tmp_path / "buckets" / "a") == {
        row[1]: b"four" for row in OBJECTS
    }
    store = empty_buckets(
        BucketFolders(spark, tmp_path / "buckets"),
        tmp_path / "log",
        delete=delete_then_fail,
    )
    assert to_sorted_tuples(store.read("status")) == [
        ("a", 200, "Bucket emptied successfully.", 40, 160, 0)
    ]
