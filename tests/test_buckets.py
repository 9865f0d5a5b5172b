"""Tests for uploading, listing, fetching and deleting objects in bucket folders."""

import hashlib
import os

import pytest

from lensmood.jobs.cleanup import empty_buckets, delete_expired_objects
from lensmood.jobs.transfer import fetch_receipts, upload_objects
from lensmood.operators import partitioning
from lensmood.sources import object_files
from lensmood.sources.buckets import BucketFolders
from tests.builders import (
    at,
    read_files_under,
    make_df,
    list_part_files,
    stored,
    to_sorted_tuples,
)
from tests.picture_files import make_solid_png

OBJECTS = {
    "a/_first.png": make_solid_png((1, 2, 3)),
    "a/.hidden": b"dot",
    "a/deep/er/still/100% [a+b]: é.jpg": b"punctuation",
    "a/deep/%20.gz": b"not compressed",
    "a/Case": b"upper",
    "a/case": b"",
    "b/only": b"one",
}


@pytest.fixture
def root(tmp_path):
    for path, content in OBJECTS.items():
        (tmp_path / "buckets" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "buckets" / path).write_bytes(content)
    (tmp_path / "buckets" / "empty").mkdir()
    return tmp_path / "buckets"


def collect_paths(df):
    return sorted(f"{row['bucket_name']}/{row['object_key']}" for row in df.collect())


def test_upload_writes_only_safe_keys_and_is_idempotent(table, tmp_path):
    valid = [
        stored(path[2:], content, bucket=path[0], content_type="x/y")
        for path, content in OBJECTS.items()
    ]
    unsafe = [
        stored("../../out"),
        stored("a//b"),
        stored("dir/"),
        stored("x", bucket=".."),
        stored("x", bucket="a/b"),
    ]
    unwritable = [stored("n" * 300), stored("nul\0")]
    objects_df = table("stored_objects", valid + unsafe + unwritable)
    (tmp_path / "buckets" / "b").mkdir(parents=True)
    (tmp_path / "buckets" / "b" / "only").write_bytes(b"an older and longer file")
    for _ in range(2):
        store = upload_objects(objects_df, tmp_path / "buckets", tmp_path / "log")
        non_log_files = {
            path: data
            for path, data in read_files_under(tmp_path).items()
            if not path.startswith("log/")
        }
        assert non_log_files == {
            f"buckets/{path}": content for path, content in OBJECTS.items()
        }
    expected = (
        [
            (row[1], "written", hashlib.sha256(row[4]).hexdigest(), "x/y")
            for row in valid
        ]
        + [(row[1], "unsafe_key", None, None) for row in unsafe]
        + [(row[1], "failed", None, None) for row in unwritable]
    )
    manifest = to_sorted_tuples(
        store.read("manifest"), "object_key", "outcome", "sha256", "content_type"
    )
    assert manifest == sorted(expected, key=repr)


def test_upload_path_conflict_fails_only_the_conflicting_key(table, root, tmp_path):
    objects_df = table(
        "stored_objects", [stored("deep"), stored("Case/below"), stored("fine")]
    )
    manifest_df = upload_objects(objects_df, root, tmp_path / "log").read("manifest")
    outcomes = dict(to_sorted_tuples(manifest_df, "object_key", "outcome"))
    assert outcomes == {"deep": "failed", "Case/below": "failed", "fine": "written"}
    assert read_files_under(root) == {**OBJECTS, "a/fine": b""}


@pytest.mark.parametrize("entries_per_task", [1, 1000])
def test_listing_is_complete_regardless_of_entries_per_task(
    spark, root, entries_per_task
):
    listing_df = BucketFolders(spark, root).list(entries_per_task=entries_per_task)
    sizes = to_sorted_tuples(
        listing_df, "concat(bucket_name, '/', object_key)", "size_bytes"
    )
    assert sorted(sizes) == sorted(
        (path, len(content)) for path, content in OBJECTS.items()
    )


def test_flat_bucket_listing_is_distributed_across_tasks(spark, root):
    for n in range(300):
        (root / "empty" / str(n)).write_bytes(b"x" * n)
    listing_df = BucketFolders(spark, root).list(["empty"], entries_per_task=10)
    assert sorted(to_sorted_tuples(listing_df, "int(object_key)", "size_bytes")) == [
        (n, n) for n in range(300)
    ]
    assert (
        max(
            n
            for _, n in listing_df.selectExpr("input_file_name() AS part")
            .groupBy("part")
            .count()
            .collect()
        )
        < 150
    )


def test_small_cleanup_on_cluster_caps_tasks_at_core_count(
    spark, root, tmp_path, monkeypatch
):
    cluster_session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    cluster_session.conf.set("spark.sql.shuffle.partitions", 200)
    monkeypatch.setattr(partitioning, "is_local", lambda _: False)
    for n in range(300):
        (root / "empty" / str(n)).write_bytes(b"x")
    buckets = BucketFolders(cluster_session, root)
    assert len(buckets.list(["empty"], entries_per_task=10).inputFiles()) <= 1 + cores
    store = empty_buckets(buckets, tmp_path / "log", ["empty"], os.remove)
    assert (
        store.read("deletions").count() == 300
        and len(list_part_files(store.folder("deletions"))) <= cores
    )


def test_listing_returns_no_rows_for_empty_bucket_and_raises_for_missing_bucket(
    spark, root
):
    assert BucketFolders(spark, root).list(["empty"]).isEmpty()
    for name in ("absent", ".."):
        with pytest.raises(FileNotFoundError):
            BucketFolders(spark, root).list([name])


def test_fetch_reports_missing_and_unsafe_keys(spark, root, monkeypatch):
    monkeypatch.setattr(object_files, "BATCH_BYTES", 4)
    expected = {path: ("fetched", len(content)) for path, content in OBJECTS.items()}
    expected |= {
        "a/deep": ("missing", None),
        "a/C*": ("missing", None),
        "a/../b/only": ("unsafe_key", None),
    }
    keys_df = make_df(
        spark,
        "bucket_name string, object_key string",
        [tuple(path.split("/", 1)) for path in expected],
    )
    receipts = fetch_receipts(BucketFolders(spark, root), keys_df).collect()
    assert {
        f"{row[0]}/{row[1]}": (row["outcome"], row["size_bytes"]) for row in receipts
    } == expected
    assert [row["content_type"] for row in receipts if row["content_type"]] == [
        "image/png"
    ]


def test_empty_buckets_preserves_bucket_folder_and_external_files(
    spark, root, tmp_path
):
    (root / "a" / "shortcut").symlink_to(root / "b")
    for expected in [("Bucket emptied successfully.", 7), ("Bucket already empty.", 0)]:
        store = empty_buckets(
            BucketFolders(spark, root), tmp_path / "log", ["a"], delete=os.remove
        )
        assert to_sorted_tuples(
            store.read("status"), "status_code", "body", "n_deleted", "n_left"
        ) == [(200, *expected, 0)]
    assert read_files_under(root) == {"b/only": b"one"} and (root / "a").is_dir()
    assert store.read("deletions").count() == 7


def test_empty_buckets_succeeds_when_folder_is_removed_with_last_file(
    spark, root, tmp_path
):
    def delete_like_object_store(location):
        os.remove(location)
        os.rmdir(os.path.dirname(location))

    store = empty_buckets(
        BucketFolders(spark, root),
        tmp_path / "log",
        ["b"],
        delete=delete_like_object_store,
    )
    assert to_sorted_tuples(store.read("status")) == [
        ("b", 200, "Bucket emptied successfully.", 1, 3, 0)
    ]


def test_empty_buckets_reports_failure_on_concurrent_upload(spark, root, tmp_path):
    def delete_with_concurrent_upload(location):
        os.remove(location)
        (root / "b" / "new").write_bytes(b"")

    store = empty_buckets(
        BucketFolders(spark, root),
        tmp_path / "log",
        ["b"],
        delete=delete_with_concurrent_upload,
    )
    assert to_sorted_tuples(
        store.read("status"), "status_code", "n_deleted", "n_left"
    ) == [(500, 1, 1)]


def test_empty_buckets_is_dry_run_without_delete_function(spark, root, tmp_path):
    store = empty_buckets(BucketFolders(spark, root), tmp_path / "log")
    assert collect_paths(store.read("plan")) == sorted(OBJECTS)
    assert read_files_under(root) == OBJECTS and "status" not in store


def test_empty_buckets_reports_failed_deletes_but_tolerates_missing_files(
    spark, root, tmp_path
):
    def flaky_delete(location):
        if location.endswith("/Case"):
            raise PermissionError("refused")
        if not location.endswith("/.hidden"):
            os.remove(location)
            raise FileNotFoundError(location)

    status_df = empty_buckets(
        BucketFolders(spark, root), tmp_path / "log", delete=flaky_delete
    ).read("status")
    outcomes = to_sorted_tuples(
        status_df, "bucket_name", "status_code", "n_deleted", "n_left"
    )
    assert outcomes == [("a", 500, 4, 2), ("b", 200, 1, 0), ("empty", 200, 0, 0)]


def test_expiration_deletes_only_objects_strictly_older_than_cutoff(
    spark, table, root, tmp_path
):
    catalog_df = table(
        "stored_objects",
        [stored(".hidden", minutes=-1), stored("case", minutes=-1), stored("Case")],
    )
    buckets = BucketFolders(spark, root, catalog_df)
    assert collect_paths(
        delete_expired_objects(buckets, tmp_path / "log", at(0)).read("plan")
    ) == ["a/.hidden", "a/case"]
    assert read_files_under(root) == OBJECTS
    for expected in (["a/.hidden", "a/case"], []):
        assert (
            collect_paths(
                delete_expired_objects(
                    buckets, tmp_path / "log", at(0), delete=os.remove
                ).read("deletions")
            )
            == expected
        )
    assert read_files_under(root).keys() == OBJECTS.keys() - {"a/.hidden", "a/case"}


def test_rejects_log_path_inside_bucket_root(spark, table, root):
    with pytest.raises(ValueError, match="outside"):
        delete_expired_objects(BucketFolders(spark, root), root / "a" / "log")
    with pytest.raises(ValueError, match="outside"):
        upload_objects(table("stored_objects", []), root, root / "log")
