"""Jobs that empty buckets and delete expired objects.

This library never deletes user files itself. A cleanup lists, selects, verifies and reports;
deletion is delegated to the caller's `delete` callback, which executors invoke with each file's
location (from multiple threads on remote storage). Without a callback, the cleanup is a dry run
that saves its `plan`.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when, zeroifnull

from lensmood.functions.keys import object_path
from lensmood.operators import IMAGE_KEY
from lensmood.operators.listings import select_expired
from lensmood.operators.partitioning import (
    MIN_OBJECTS_PER_TASK,
    repartition_materialized,
    get_task_count_for_paths,
)
from lensmood.sources import files
from lensmood.sources.buckets import BucketFolders
from lensmood.sources.object_files import delete_with_callback
from lensmood.sources.store import Commit, ResultStore
from lensmood.workspace import materialize_and_count

Deleter = Callable[[str], None]

# Status code and message for each outcome of emptying a bucket.
STATUS_EMPTIED = (200, "Bucket emptied successfully.")
STATUS_ALREADY_EMPTY = (200, "Bucket already empty.")
STATUS_NOT_EMPTIED = (500, "Some objects could not be deleted.")


def delete_expired_objects(
    buckets: BucketFolders,
    output: str,
    cutoff: datetime | None = None,
    names: Sequence[str] | None = None,
    delete: Deleter | None = None,
) -> ResultStore:
    """Delete objects modified before `cutoff` (default: all objects) from the buckets in `names` (default: all).

    A dry run saves the `plan`. A real run saves `deletions`, with an `error` for each file that was not deleted.
    """
    store = _open_store_outside_buckets(buckets, output)
    expired = select_expired(buckets.list(names), cutoff)
    with store.commit() as commit:
        if delete is None:
            commit.save("plan", expired)
        else:
            commit.save(
                "deletions",
                _delete_objects(buckets, *materialize_and_count(expired), delete),
            )
    return store


def empty_buckets(
    buckets: BucketFolders,
    output: str,
    names: Sequence[str] | None = None,
    delete: Deleter | None = None,
) -> ResultStore:
    """Empty the buckets in `names` (default: all), keeping their folders. Saves `deletions` and a per-bucket `status`."""
    if delete is None:
        return delete_expired_objects(buckets, output, names=names)
    store = _open_store_outside_buckets(buckets, output)
    with store.commit() as commit:
        commit.save("status", empty_and_verify(commit, buckets, names, delete))
    return store


def empty_and_verify(
    commit: Commit, buckets: BucketFolders, names: Sequence[str] | None, delete: Deleter
) -> DataFrame:
    """Empty buckets, append to the commit's `deletions`, re-list the buckets to verify and return their status."""
    target_buckets = buckets.buckets(names)
    listing = buckets.list(names)
    n_objects = listing.count()
    if not n_objects and "deletions" in commit:
        return build_cleanup_status(
            target_buckets, commit.read("deletions").limit(0), left=listing
        )
    deletions = commit.append(
        "deletions", _delete_objects(buckets, listing, n_objects, delete)
    )
    # On an object store, a folder disappears when its last file is deleted.
    remaining_names = None if names is None else sorted(buckets.names(names))
    return build_cleanup_status(
        target_buckets, deletions, left=buckets.list(remaining_names)
    )


def ending(n_deleted: Column, has_failed: Column) -> Column:
    """Return the final status of emptying a bucket as a struct of `status_code` and `body`."""

    def status_struct(code: int, body: str) -> Column:
        return struct(lit(code).alias("status_code"), lit(body).alias("body"))

    success_status = when(n_deleted > 0, status_struct(*STATUS_EMPTIED)).otherwise(
        status_struct(*STATUS_ALREADY_EMPTY)
    )
    return when(has_failed, status_struct(*STATUS_NOT_EMPTIED)).otherwise(
        success_status
    )


def build_cleanup_status(
    buckets: DataFrame, deletions: DataFrame, left: DataFrame
) -> DataFrame:
    """Summarize each bucket's status, deletions and remaining objects (`left`). Any remaining object is a failure."""
    return (
        deletions.selectExpr(
            "bucket_name", "if(error IS NULL, size_bytes, NULL) AS freed", "error"
        )
        .unionByName(
            left.selectExpr("bucket_name", "object_key AS left_key"),
            allowMissingColumns=True,
        )
        .unionByName(buckets, allowMissingColumns=True)
        .groupBy("bucket_name")
        .agg(
            count("freed").alias("n_deleted"),
            zeroifnull(F.sum("freed")).alias("bytes_deleted"),
            count("error").alias("n_failed"),
            count("left_key").alias("n_left"),
        )
        .withColumn("ending", ending(col("n_deleted"), expr("n_failed + n_left > 0")))
        .select("bucket_name", "ending.*", "n_deleted", "bytes_deleted", "n_left")
    )


def _delete_objects(
    buckets: BucketFolders, objects: DataFrame, n_objects: int, delete: Deleter
) -> DataFrame:
    objects = repartition_materialized(
        objects,
        get_task_count_for_paths(buckets.spark, n_objects, MIN_OBJECTS_PER_TASK),
        *IMAGE_KEY
    )
    return objects.withColumn(
        "error", delete_with_callback(buckets.location, object_path(*IMAGE_KEY), delete)
    )


def _open_store_outside_buckets(buckets: BucketFolders, output: str) -> ResultStore:
    store = ResultStore(buckets.spark, output)
    files.require_outside(store.location, buckets.location, "record of a cleanup")
    return store
