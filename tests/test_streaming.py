"""Tests for streaming jobs that are stopped and restarted after each batch of input."""

import os
import uuid
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException
from lensmood.models.lexicon import LexiconScorer
from lensmood.sources import files
from lensmood.sources.object_tables import ObjectTable
from lensmood.sources.store import ResultStore
from lensmood.sources.tables import SCHEMAS, read_arrivals, read_notification_files
from lensmood.streaming import arrivals, monitors, overdue, sessions
from lensmood.streaming.run import Run
from tests.builders import (
    make_arrow_table,
    at,
    read_files_under,
    make_label_call,
    make_notification,
    list_part_files,
    record,
    make_sentiment_response,
    stored,
    to_sorted_tuples,
    tweet,
)
from tests.picture_files import make_solid_png, read_png


class StreamFeeder:
    """Writes rows as Parquet files, then runs a streaming job until all available input is processed."""

    def __init__(self, spark, base_dir, start):
        self.spark = spark
        self.folder = Path(base_dir)
        self.start = start
        self.run = Run(f"{base_dir}/results", f"{base_dir}/progress")

    def deliver(self, **rows_by_table):
        for name, rows in rows_by_table.items():
            (self.folder / name).mkdir(exist_ok=True)
            if rows:
                parquet.write_table(
                    make_arrow_table(SCHEMAS[name], rows),
                    self.folder / name / f"{uuid.uuid4()}.parquet",
                )
        streams = [
            read_arrivals(self.spark, str(self.folder / name), name)
            for name in rows_by_table
        ]
        self.start(*streams, self.run).awaitTermination()
        return ResultStore(self.spark, self.run.output)


def test_late_notification_does_not_overwrite_newer_copy(spark, table, tmp_path):
    shade_by_bucket = {"old": 10, "new": 20, "newest": 30}
    objects = [
        stored("x.png", make_solid_png((shade,)), bucket)
        for bucket, shade in shade_by_bucket.items()
    ]
    source = ObjectTable(
        table("stored_objects", [*objects, stored("x.png", b"text", "broken")])
    )
    feeder = StreamFeeder(
        spark,
        tmp_path,
        lambda events_df, config: arrivals.start_resize_stream(
            events_df, source, tmp_path / "copies", config
        ),
    )

    def read_copy_shades():
        return {
            key: read_png(content)[0, 0, 0]
            for key, content in read_files_under(tmp_path / "copies").items()
        }

    failing_events = [
        make_notification(8, record("x.png", "broken"), record("x.png", "newest")),
        (9, at(9), None),
    ]
    feeder.deliver(
        upload_events=[make_notification(5, record("x.png", "new")), *failing_events]
    )
    feeder.deliver(
        upload_events=[
            make_notification(1, record("x.png", "old")),
            make_notification(2, record("gone")),
            *failing_events,
        ]
    )
    assert read_copy_shades() == {"x.png": 20}
    store = feeder.deliver(
        upload_events=[make_notification(6, record("x.png", "newest"))]
    )
    assert read_copy_shades() == {"x.png": 30}
    assert to_sorted_tuples(
        arrivals.COPIES.read(store), "event_id", "bucket_name", "width"
    ) == [(6, "newest", 300)]
    reasons = to_sorted_tuples(arrivals.QUARANTINE.read(store), "event_id", "reason")
    assert reasons == [(2, "missing"), (8, "undecodable"), (9, "malformed")]


def test_failure_between_writing_copies_and_commit_loses_no_data(
    spark, table, tmp_path, monkeypatch
):
    objects = [
        stored("x.png", make_solid_png((len(bucket),)), bucket)
        for bucket in ("old", "newer")
    ]
    source = ObjectTable(table("stored_objects", objects))
    feeder = StreamFeeder(
        spark,
        tmp_path,
        lambda events_df, config: arrivals.start_resize_stream(
            events_df, source, tmp_path / "copies", config
        ),
    )

    def inject_failure(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(arrivals, "_quarantine", inject_failure)
        feeder.deliver(upload_events=[make_notification(2, record("x.png", "newer"))])
    assert list(read_files_under(tmp_path / "copies")) == [
        "x.png"
    ] and "copies" not in ResultStore(spark, feeder.run.output)
    store = feeder.deliver(upload_events=[make_notification(1, record("x.png", "old"))])
    assert to_sorted_tuples(arrivals.COPIES.read(store), "event_id", "bucket_name") == [
        (2, "newer")
    ]
    assert read_png((tmp_path / "copies" / "x.png").read_bytes())[0, 0, 0] == len(
        "newer"
    )


def start_resize_for_files(spark, table, base_dir, file_names):
    """Write a notification for the same image to each named file, then start the resize stream."""
    for name in file_names:
        files.write(
            f"{base_dir}/inbox/{name}",
            make_notification(0, record("x.png"))[2].encode(),
            staging=f"{base_dir}/drafts",
        )
    source = ObjectTable(
        table("stored_objects", [stored("x.png", make_solid_png((255, 0, 0)))])
    )
    stream_df = read_notification_files(spark, f"{base_dir}/inbox")
    config = Run(f"{base_dir}/results", f"{base_dir}/progress")
    return arrivals.start_notification_file_resize_stream(
        stream_df, source, f"{base_dir}/copies", config
    )


def test_notification_stream_does_not_launch_one_task_per_file(spark, table, tmp_path):
    file_names = [
        *(f"{n}.json" for n in range(600)),
        "deep/er/a b%.json",
        ".draft.json",
        "_temporary/x.json",
    ]
    query = start_resize_for_files(spark, table, tmp_path, file_names)
    query.awaitTermination()
    copies_df = arrivals.NOTIFIED_COPIES.read(ResultStore(spark, tmp_path / "results"))
    assert to_sorted_tuples(copies_df, "n_notifications") == [(601,)]
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert 0 < sum(stage.numTasks for stage in stages if stage) < 300


def test_files_arriving_before_micro_batch_replay_are_counted_once(
    spark, table, tmp_path, monkeypatch
):
    original_write = files.write

    def fail_after_commit(path, *args, **kwargs):
        original_write(path, *args, **kwargs)
        if path.endswith("CURRENT.json"):
            raise RuntimeError("stopped")

    for name in ("first.json", "second.json"):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(files, "write", fail_after_commit)
            start_resize_for_files(spark, table, tmp_path, [name]).awaitTermination()
    for file_names in ([], ["third.json"], []):
        start_resize_for_files(spark, table, tmp_path, file_names).awaitTermination()
    store = ResultStore(spark, tmp_path / "results")
    assert (
        store.version,
        to_sorted_tuples(arrivals.NOTIFIED_COPIES.read(store), "n_notifications"),
    ) == (3, [(3,)])


@pytest.mark.parametrize("stop_after_commit", [False, True])
def test_tweets_are_appended_exactly_once_on_failure_before_or_after_commit(
    spark, table, tmp_path, monkeypatch, stop_after_commit
):
    scorer = LexiconScorer(table("sentiment_lexicon", [("good", "en", "positive")]))
    feeder = StreamFeeder(
        spark,
        tmp_path,
        lambda tweets_df, config: arrivals.start_sentiment_stream(
            tweets_df, scorer, config
        ),
    )
    original_write = files.write

    def inject_failure(*args, **kwargs):
        if stop_after_commit:
            original_write(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "write", inject_failure)
        feeder.deliver(tweets=[tweet(1, "good"), tweet(1, "good"), tweet(2, "")])
    store = feeder.deliver(
        tweets=[tweet(1, "good"), tweet(2, ""), tweet(3, minutes=-99_999)]
    )
    assert to_sorted_tuples(store.read("results"), "tweet_id", "sentiment") == [
        (1, "POSITIVE"),
        (3, "NEUTRAL"),
    ]
    assert to_sorted_tuples(store.read("quarantine"), "tweet_id", "error") == [
        (2, "empty_text")
    ]


def test_late_uploads_are_counted_in_their_event_time_hour(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, monitors.monitor_upload_rate)
    first_batch = [
        make_notification(1, record("x", size=5), minutes=10),
        make_notification(2, record("x", minutes=9000), minutes=9000),
    ]
    feeder.deliver(upload_events=first_batch)
    store = feeder.deliver(
        upload_events=[
            *first_batch,
            make_notification(3, record("y", minutes=59, size=None), minutes=9001),
        ]
    )
    assert to_sorted_tuples(monitors.HOURLY_UPLOADS.read(store)) == [
        ("a", at(0), 2, 5, 1),
        ("a", at(9000), 1, 1, 0),
    ]


def test_late_responses_can_clear_alert(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, monitors.monitor_negative_spikes)
    negative_responses = [
        (n, 1, at(0), make_sentiment_response("NEGATIVE"), None) for n in range(5)
    ]
    store = feeder.deliver(sentiment_responses=negative_responses)
    assert (
        to_sorted_tuples(monitors.NEGATIVE_WINDOWS.read(store), "alert")
        == [(True,)] * 4
    )
    late_responses = [
        (n, 1, at(15), make_sentiment_response("MIXED"), None) for n in range(5, 10)
    ]
    store = feeder.deliver(sentiment_responses=negative_responses + late_responses)
    assert to_sorted_tuples(monitors.NEGATIVE_WINDOWS.read(store).filter("alert")) == [
        (at(-45), 5, 5, 1.0, True)
    ]


def test_newer_response_retracts_previous_image_labels(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, monitors.monitor_label_counts)
    first_batch = [
        make_label_call(5, "x", [("Tram", 80.1), ("Gull", 90)]),
        make_label_call(6, "y", [("Tram", 70.3)]),
    ]
    feeder.deliver(label_responses=first_batch)
    store = feeder.deliver(
        label_responses=[
            make_label_call(7, "x", []),
            make_label_call(1, "y", [("Stale", 99)]),
        ]
    )
    assert to_sorted_tuples(
        store.read("label_counts"), "label_name", "n_images", "mean_confidence"
    ) == [("Tram", 1, 70.3)]


def test_late_upload_merges_two_sessions(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, sessions.track_upload_sessions)
    first_batch = [
        make_notification(
            1, record("x", minutes=0), record("y", minutes=60), record("x", minutes=200)
        )
    ]
    assert (
        sessions.UPLOAD_SESSIONS.read(feeder.deliver(upload_events=first_batch)).count()
        == 3
    )
    feeder.deliver(
        upload_events=[
            make_notification(2, record("x", minutes=30), record("y", minutes=60))
        ]
    )
    store = feeder.deliver(
        upload_events=[
            make_notification(3, record("z", minutes=-30), record("x", uploader="bob"))
        ]
    )
    assert set(to_sorted_tuples(sessions.UPLOAD_SESSIONS.read(store))) == {
        ("ann", at(-30), at(60), 4, 3),
        ("ann", at(200), at(200), 1, 1),
        ("bob", at(0), at(0), 1, 1),
    }


def test_overdue_tracking_handles_early_and_late_responses(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, overdue.track_overdue_tweets)
    response = make_sentiment_response("MIXED")
    failed_call = (2, 3, at(1), None, "throttled")
    store = feeder.deliver(
        tweets=[tweet(1), tweet(3)],
        sentiment_responses=[(1, 2, at(5), response, None), failed_call],
    )
    assert to_sorted_tuples(overdue.find_overdue_tweets(store), "tweet_id") == [
        (1,),
        (3,),
    ]
    feeder.deliver(
        tweets=[],
        sentiment_responses=[
            (3, 1, at(10), response, None),
            (4, 3, at(10.001), response, None),
        ],
    )
    store = feeder.deliver(
        tweets=[tweet(1), tweet(2)],
        sentiment_responses=[failed_call, (5, 3, at(9), None, "unreachable")],
    )
    assert to_sorted_tuples(overdue.find_overdue_tweets(store)) == [
        (3, at(0), 2, "unreachable")
    ]


def response_at(minute):
    return make_label_call(minute, "x", [("Tram", 80)])


def upload_at(minute):
    return make_notification(minute, record("x", minutes=minute))


@pytest.mark.parametrize(
    ("start", "name", "row", "summaries"),
    [
        (monitors.monitor_label_counts, "label_responses", response_at, "label_counts"),
        (sessions.track_upload_sessions, "upload_events", upload_at, "upload_sessions"),
    ],
)
def test_micro_batch_reads_summaries_without_scanning_history(
    spark, tmp_path, start, name, row, summaries
):
    feeder = StreamFeeder(spark, tmp_path, start)
    store = feeder.deliver(**{name: [row(1)]})
    for history_table in store.results.keys() - {summaries}:
        for part_file in list_part_files(store.folder(history_table)):
            part_file.write_bytes(b"no longer readable")
    assert feeder.deliver(**{name: [row(2)]}).version == 2


def test_stream_with_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    for key in ("x", "y"):
        (tmp_path / key).mkdir()
        feeder = StreamFeeder(spark, tmp_path / key, monitors.monitor_label_counts)
        feeder.run = Run(f"{tmp_path}/results", feeder.run.progress)
        store = feeder.deliver(
            label_responses=[make_label_call(1, key, [("Tram", 80)])]
        )
    assert to_sorted_tuples(store.read("label_counts"), "n_images") == [(2,)]


def test_running_stream_preserves_retractions_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lensmood.sources.store.PARTS_PER_MERGE", 2)
    (tmp_path / "inbox").mkdir()
    for n, minutes in enumerate((60, 0, 30, 500, 90)):
        arrow_table = make_arrow_table(
            SCHEMAS["upload_events"],
            [make_notification(n, record("x", minutes=minutes))],
        )
        parquet.write_table(arrow_table, tmp_path / "inbox" / f"{n}.parquet")
        os.utime(tmp_path / "inbox" / f"{n}.parquet", (n + 1, n + 1))
    config = Run(
        f"{tmp_path}/results", f"{tmp_path}/progress", every="100 milliseconds"
    )
    query = sessions.track_upload_sessions(
        read_arrivals(spark, f"{tmp_path}/inbox", "upload_events", 1), config
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    store = ResultStore(spark, config.output)
    assert store.version == 5
    actual = to_sorted_tuples(sessions.UPLOAD_SESSIONS.read(store))
    assert actual == [("ann", at(0), at(90), 4, 1), ("ann", at(500), at(500), 1, 1)]
