"""Tests for backlog resizing, bucket backfills, image format repair and the daily cycle."""

import hashlib
import os
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import PythonException

from lensmood.functions.times import utc_now
from lensmood.jobs.daily_cycle import run_daily_cycle
from lensmood.jobs.resizing import backfill_copies, resize_backlog, resize_table
from lensmood.jobs.transfer import CATALOG, upload_objects
from lensmood.plans.images.resizing import image_format_repair
from lensmood.sources.buckets import BucketFolders
from lensmood.sources.object_tables import ObjectTable
from lensmood.sources.store import ResultStore
from tests.awkward_tables import write_tables
from tests.builders import (
    at,
    read_files_under,
    make_notification,
    record,
    stored,
    to_sorted_tuples,
)
from tests.picture_files import converted, make_solid_png, png, read_png

RED, BLUE = (255, 0, 0), (0, 0, 255)
MINUTES_PER_DAY = 24 * 60
OBJECTS = [
    stored("shared.jpg", make_solid_png(RED), bucket="a", content_type="image/jpeg"),
    stored(
        "shared.jpg", make_solid_png(BLUE), bucket="b", content_type="declared/type"
    ),
    stored("shared.jpg", make_solid_png(RED)[:-9], bucket="c"),
    stored("two words.png", make_solid_png(RED)),
    stored("../escape.png", make_solid_png(RED)),
]


@pytest.mark.parametrize("from_folders", [False, True])
def test_key_conflict_resolves_to_latest_decodable_image(
    spark, table, tmp_path, from_folders
):
    source = ObjectTable(table("stored_objects", OBJECTS))
    if from_folders:
        manifest = upload_objects(
            source.objects, tmp_path / "buckets", tmp_path / "upload"
        ).read("manifest")
        source = BucketFolders(spark, tmp_path / "buckets", manifest)
    events = [
        make_notification(
            1, record("shared.jpg", "a"), record("shared.jpg", "b"), record(None)
        ),
        make_notification(
            2,
            record("shared.jpg", "c"),
            record("two+words.png"),
            record("../escape.png"),
        ),
        (3, at(3), "{"),
    ]
    duplicated_events_df = table("upload_events", events * 2)
    results = []
    for _ in range(2):
        store = resize_backlog(
            duplicated_events_df, source, tmp_path / "copies", tmp_path / "log", (4, 3)
        )
        manifest = to_sorted_tuples(
            store.read("manifest"),
            "bucket_name",
            "object_key",
            "outcome",
            "content_type",
            "width",
        )
        results.append((manifest, read_files_under(tmp_path / "copies")))
    assert results[0] == results[1]
    assert manifest == [
        ("a", "../escape.png", "unsafe_key", None, None),
        ("a", "shared.jpg", "superseded", None, None),
        ("a", "two+words.png", "missing", None, None),
        ("b", "shared.jpg", "resized", "declared/type", 4),
        ("c", "shared.jpg", "undecodable", None, None),
    ]
    copies = {
        key: read_png(content).tolist()
        for key, content in read_files_under(tmp_path / "copies").items()
    }
    assert copies == {"shared.jpg": [[[*BLUE, 255]] * 4] * 3}
    assert to_sorted_tuples(store.read("quarantine"), "outcome", "payload") == [
        ("incomplete", events[0][2]),
        ("malformed", "{"),
    ]
    assert not (tmp_path / "escape.png").exists()


def test_keys_can_be_url_decoded(table, tmp_path):
    events_df = table("upload_events", [make_notification(1, record("two+words.png"))])
    source = ObjectTable(table("stored_objects", OBJECTS))
    resize_backlog(
        events_df, source, tmp_path / "copies", tmp_path / "log", decode_keys=True
    )
    assert list(read_files_under(tmp_path / "copies")) == ["two words.png"]


@pytest.mark.parametrize(
    ("destination", "output"),
    [("in/buckets/copies", "log"), ("in", "log"), ("out", "out/log")],
)
def test_rejects_overlapping_source_destination_and_output_paths(
    spark, table, tmp_path, destination, output
):
    source = BucketFolders(spark, tmp_path / "in" / "buckets")
    with pytest.raises(ValueError, match="outside"):
        resize_backlog(
            table("upload_events", []),
            source,
            tmp_path / destination,
            tmp_path / output,
        )


def test_resize_table_separates_thumbnails_from_failures(table, tmp_path):
    store = resize_table(
        table("stored_objects", [*OBJECTS[1:3], stored("text", b"words")]), tmp_path
    )
    assert to_sorted_tuples(
        store.read("thumbnails"), "bucket_name", "content_type"
    ) == [("b", "declared/type")]
    assert to_sorted_tuples(store.read("failed"), "bucket_name", "error") == [
        ("a", "unsupported_format"),
        ("c", "undecodable"),
    ]


def test_daily_cycle_resumes_without_double_counting(spark, table, tmp_path):
    events = [
        make_notification(1, record("shared.jpg", "a")),
        make_notification(2, record("shared.jpg", "b")),
        make_notification(3, record("absent.png"), record("shared.jpg")),
        make_notification(4, record("shared.jpg"), minutes=2 * MINUTES_PER_DAY),
    ]
    inputs = table("upload_events", events * 2), ObjectTable(
        table("stored_objects", OBJECTS)
    )

    def delete_or_fail_on_last_day(path):
        if (tmp_path / "log" / "CURRENT.json").exists():
            raise RuntimeError("stopped")
        os.remove(path)

    with pytest.raises(PythonException, match="stopped"):
        run_daily_cycle(
            *inputs,
            tmp_path / "copies",
            tmp_path / "log",
            delete_or_fail_on_last_day,
            days_at_once=1,
        )
    assert ResultStore(spark, tmp_path / "log").read("days").count() == 2
    assert list(read_files_under(tmp_path / "copies")) == ["shared.jpg"]
    for _ in range(2):
        store = run_daily_cycle(
            *inputs, tmp_path / "copies", tmp_path / "log", os.remove
        )
    assert to_sorted_tuples(store.read("days")) == [
        (date(2025, 3, 10), 2, 1, 1, 200, "Bucket emptied successfully."),
        (date(2025, 3, 11), 0, 0, 0, 200, "Bucket already empty."),
        (date(2025, 3, 12), 1, 0, 1, 200, "Bucket emptied successfully."),
    ]
    assert not read_files_under(tmp_path / "copies")


def test_daily_cycle_adds_no_commits_for_empty_days_and_stops_at_end_date(
    table, tmp_path
):
    events = [
        make_notification(n, record("shared.jpg"), minutes=days * MINUTES_PER_DAY)
        for n, days in enumerate((-999, 0, 1))
    ]
    inputs = table("upload_events", events), ObjectTable(
        table("stored_objects", OBJECTS)
    )
    store = run_daily_cycle(
        *inputs,
        tmp_path / "copies",
        tmp_path / "log",
        os.remove,
        through=date(2025, 3, 10),
    )
    assert store.version == 2
    assert to_sorted_tuples(
        store.read("days"), "count(DISTINCT sweep_date)", "sum(n_deleted)"
    ) == [(1000, 2)]


def test_daily_cleanup_sees_only_same_day_copies_under_original_keys(table, tmp_path):
    def log_and_delete(path):
        with open(tmp_path / "seen", "a") as log_file:
            print(path, *os.listdir(tmp_path / "copies"), file=log_file)
        os.remove(path)

    events = [
        make_notification(n, record(f"{n}.png"), minutes=n * MINUTES_PER_DAY)
        for n in range(2)
    ]
    source = ObjectTable(
        table(
            "stored_objects",
            [stored(f"{n}.png", make_solid_png(RED)) for n in range(2)],
        )
    )
    run_daily_cycle(
        table("upload_events", events),
        source,
        tmp_path / "copies",
        tmp_path / "log",
        log_and_delete,
    )
    assert (tmp_path / "seen").read_text().splitlines() == [
        f"{tmp_path}/copies/{n}.png {n}.png" for n in range(2)
    ]


def test_daily_cycle_rerun_counts_late_events_and_excludes_today(table, tmp_path):
    source = ObjectTable(table("stored_objects", OBJECTS))
    now = utc_now()
    yesterday = now - timedelta(days=1)
    _, _, payload = make_notification(0, record("shared.jpg"))
    events = [
        (n, timestamp, payload)
        for n, timestamp in enumerate([now, yesterday, yesterday])
    ]
    for events_df in (
        table("upload_events", events[:2]),
        table("upload_events", events),
    ):
        store = run_daily_cycle(
            events_df, source, tmp_path / "copies", tmp_path / "log", os.remove
        )
    assert to_sorted_tuples(store.read("days")) == [
        (yesterday.date(), 2, 0, 2, 200, "Bucket emptied successfully.")
    ]


def test_backfill_writes_only_missing_or_stale_copies(spark, table, tmp_path):
    def upload_and_backfill(*objects):
        upload_store = upload_objects(
            table("stored_objects", objects), tmp_path / "buckets", tmp_path / "uploads"
        )
        buckets = BucketFolders(spark, tmp_path / "buckets", CATALOG.read(upload_store))
        return backfill_copies(buckets, tmp_path / "copies", tmp_path / "log", (2, 2))

    upload_and_backfill(
        *(
            stored(key, make_solid_png(RED), content_type="x/y")
            for key in ("same", "beaten", "unbeaten", "lost")
        )
    )
    original_mtime = (tmp_path / "copies" / "same").stat().st_mtime_ns
    (tmp_path / "copies" / "lost").unlink()
    store = upload_and_backfill(
        stored("beaten", make_solid_png(BLUE), "b", minutes=1),
        stored("unbeaten", b"text", "b", minutes=1),
    )
    assert to_sorted_tuples(
        store.read("manifest"), "object_key", "action", "bucket_name", "content_type"
    ) == [
        ("beaten", "replaced", "b", None),
        ("lost", "created", "a", "x/y"),
        ("same", "kept", "a", "x/y"),
        ("unbeaten", "kept", "a", "x/y"),
    ]
    assert to_sorted_tuples(store.read("failed"), "object_key", "error") == [
        ("unbeaten", "undecodable")
    ]
    assert (tmp_path / "copies" / "same").stat().st_mtime_ns == original_mtime
    assert read_png((tmp_path / "copies" / "beaten").read_bytes())[0, 0].tolist() == [
        *BLUE,
        255,
    ]


def test_format_repair_renames_or_converts_images_that_labelling_would_skip(
    spark, tmp_path
):
    red_png = make_solid_png(RED, 2, 1)
    jpeg = converted(spark, make_solid_png(RED), "JPEG")
    transparent_gif = converted(
        spark, png(np.array([[[0], [1]]]), [(9, 9, 9, 0), (*BLUE, 255)]), "GIF"
    )
    bmp = converted(spark, red_png, "BMP")
    contents = {
        "ok.JPG": red_png,
        "photo": jpeg,
        "a.png": transparent_gif,
        "b": bmp,
        "cut.png": red_png[:-1],
    }
    data_dir = write_tables(
        {"stored_objects": [stored(*item) for item in contents.items()]}, tmp_path
    )

    def sha256(content):
        return hashlib.sha256(bytes(content)).hexdigest()

    assert to_sorted_tuples(
        image_format_repair(spark, data_dir).drop("bucket_name")
    ) == [
        (
            "a.png",
            "converted",
            "a.png.png",
            "image/png",
            2,
            1,
            sha256([0, 0, 0, 0, *BLUE, 255]),
        ),
        ("b", "converted", "b.png", "image/png", 2, 1, sha256([*RED, 255] * 2)),
        ("cut.png", "unusable", *[None] * 5),
        ("ok.JPG", "ready", *[None] * 5),
        ("photo", "renamed", "photo.jpg", "image/jpeg", 8, 6, sha256(jpeg)),
    ]
