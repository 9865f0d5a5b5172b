"""Streaming jobs that resize and label uploaded images and score tweet sentiment."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from lensmood.functions import pictures
from lensmood.functions.labels import (
    MAX_LABELS,
    MIN_CONFIDENCE,
    select_top_labels,
    round_confidences,
)
from lensmood.functions.sentiment import round_scores
from lensmood.jobs.copies import (
    SUCCESS_OUTCOMES,
    validate_destination,
    mark_outdated,
    write_copies,
)
from lensmood.jobs.sentiment import classify, with_text_errors
from lensmood.models import Labeller, Scorer
from lensmood.operators import IMAGE_KEY
from lensmood.operators.errors import split_valid_and_failed
from lensmood.operators.images import THUMBNAIL_SIZE
from lensmood.operators.listings import filter_image_keys
from lensmood.operators.notifications import (
    NOTIFICATION_ORDER,
    use_raw_keys,
    get_latest_request_per_object,
    parse_notifications,
)
from lensmood.operators.ranking import latest_per_key
from lensmood.operators.sentiment_responses import deduplicate_tweets
from lensmood.session import run_concurrently
from lensmood.sources.object_tables import ObjectSource
from lensmood.sources.store import Commit, MergeOnReadTable, Snapshot
from lensmood.streaming.run import Run
from lensmood.workspace import materialize

COPIES = MergeOnReadTable(
    "copies", partial(latest_per_key, keys=["object_key"], order=NOTIFICATION_ORDER)
)
NOTIFIED_COPIES = MergeOnReadTable(
    "copies",
    lambda df: latest_per_key(
        df, ["object_key"], ["written_in"], n_notifications=F.sum("n_notifications")
    ),
)
LABELS = MergeOnReadTable(
    "image_labels", partial(latest_per_key, keys=IMAGE_KEY, order=NOTIFICATION_ORDER)
)
QUARANTINE = MergeOnReadTable("quarantine", lambda df: df.distinct())

_RECORD_COLUMNS = [*NOTIFICATION_ORDER, *IMAGE_KEY, "outcome", "payload"]


def start_resize_stream(
    events: DataFrame,
    source: ObjectSource,
    destination: str,
    run: Run,
    size: tuple[int, int] = THUMBNAIL_SIZE,
    all_records: bool = False,
    decode_keys: bool = False,
) -> StreamingQuery:
    """Write a resized copy of each upload under its key in `destination` and upsert the results into `COPIES`.

    By default, only the first record of each notification is processed and its key is not URL-decoded. A notification
    older than the one that produced the current copy does not overwrite the file. Failures go to `QUARANTINE`.
    """
    destination = validate_destination(
        events.sparkSession, destination, source, run.output, run.progress
    )
    pictures.register(events.sparkSession)

    def process_batch(batch: DataFrame, before: Snapshot, commit: Commit) -> None:
        records = materialize(batch)
        requests = _mark_outdated_requests(
            get_latest_request_per_object(records), before
        )
        outcomes = materialize(write_copies(requests, source, destination, size))
        copies = outcomes.filter("outcome = 'resized'").drop("outcome", "outdated")
        failed = outcomes.filter(
            ~col("outcome").isin(*SUCCESS_OUTCOMES)
        ).withColumnRenamed("outcome", "error")
        run_concurrently(
            commit.spark,
            lambda: COPIES.upsert(commit, copies),
            lambda: _quarantine(commit, records, failed),
        )

    records = parse_notifications(events, first_only=not all_records)
    return run.start(
        (records if decode_keys else use_raw_keys(records)).selectExpr(
            *_RECORD_COLUMNS
        ),
        process_batch,
    )


def _mark_outdated_requests(requests: DataFrame, before: Snapshot) -> DataFrame:
    if COPIES.name not in before:
        return requests
    could_be_newer = (
        col("received_at") >= requests.select(F.min("received_at")).scalar()
    )
    existing_copies = COPIES.lookup(
        before, requests.select("object_key"), could_be_newer
    )
    return mark_outdated(requests, existing_copies, NOTIFICATION_ORDER)


def start_notification_file_resize_stream(
    notifications: DataFrame,
    source: ObjectSource,
    destination: str,
    run: Run,
    size: tuple[int, int] = THUMBNAIL_SIZE,
) -> StreamingQuery:
    """Resize images from the raw files streamed by `read_notification_files` and upsert into `NOTIFIED_COPIES`.

    Only the first record of each file is processed and its key is not URL-decoded. The files have no ID or receipt
    time, so key conflicts are resolved by latest `event_time` (nulls last), then by first bucket. `n_notifications`
    counts the successfully processed files per key. Failed files go to `QUARANTINE`.
    """
    destination = validate_destination(
        notifications.sparkSession, destination, source, run.output, run.progress
    )
    pictures.register(notifications.sparkSession)

    def process_batch(records: DataFrame, before: Snapshot, commit: Commit) -> None:
        valid_by_image = records.filter("outcome = 'ok'").groupBy(*IMAGE_KEY)
        requests = valid_by_image.agg(
            F.max("event_time").alias("event_time"), count("*").alias("n_notifications")
        )
        if NOTIFIED_COPIES.name in before:
            existing_copies = NOTIFIED_COPIES.lookup(
                before, requests.select("object_key")
            )
            requests = mark_outdated(requests, existing_copies, ["event_time"])
        outcomes = materialize(
            write_copies(requests, source, destination, size, order=["event_time"])
        )
        succeeded = col("outcome").isin(*SUCCESS_OUTCOMES)
        write_version = when(col("outcome") == "resized", commit.version)
        copies = (
            outcomes.filter(succeeded)
            .withColumn("written_in", write_version)
            .drop("outcome", "outdated")
        )
        NOTIFIED_COPIES.upsert(commit, copies)
        _quarantine(
            commit,
            records,
            outcomes.filter(~succeeded).withColumnRenamed("outcome", "error"),
        )

    records = use_raw_keys(parse_notifications(notifications, first_only=True))
    return run.start(
        records.select("file", "event_time", *IMAGE_KEY, "outcome", "payload"),
        process_batch,
        key="file",
    )


def start_labelling_stream(
    events: DataFrame,
    source: ObjectSource,
    labeller: Labeller,
    run: Run,
    max_labels: int = MAX_LABELS,
    min_confidence: float = MIN_CONFIDENCE,
) -> StreamingQuery:
    """Label each uploaded image and upsert the results into `LABELS`. Failures go to `QUARANTINE`."""
    pictures.register(events.sparkSession)
    labels = round_confidences(
        select_top_labels("scores", min_confidence, max_labels)
    ).alias("labels")

    def process_batch(batch: DataFrame, _: Snapshot, commit: Commit) -> None:
        records = materialize(batch)
        requests = get_latest_request_per_object(filter_image_keys(records))
        valid, failed = split_valid_and_failed(
            labeller(source.fetch(requests)).select(*requests.columns, labels, "error")
        )
        run_concurrently(
            commit.spark,
            lambda: LABELS.upsert(commit, valid),
            lambda: _quarantine(commit, records, failed),
        )

    return run.start(
        parse_notifications(events).selectExpr(*_RECORD_COLUMNS), process_batch
    )


def _quarantine(commit: Commit, records: DataFrame, failed: DataFrame) -> None:
    """Quarantine, with a `reason`, the records that reference no object or an object in `failed`."""
    failed_records = records.filter("outcome = 'ok'").join(
        failed.selectExpr(*IMAGE_KEY, "error AS reason"), IMAGE_KEY
    )
    invalid_records = records.filter("outcome <> 'ok'").withColumn(
        "reason", col("outcome")
    )
    QUARANTINE.upsert(
        commit, invalid_records.unionByName(failed_records).drop("outcome")
    )


def start_sentiment_stream(
    tweets: DataFrame, scorer: Scorer, run: Run
) -> StreamingQuery:
    """Append each tweet's class and scores to `results` exactly once. Null and empty texts go to `quarantine`."""

    def process_batch(batch: DataFrame, _: Snapshot, commit: Commit) -> None:
        valid, failed = split_valid_and_failed(with_text_errors(batch))
        scored = classify(valid, scorer).withColumn(
            "scores", round_scores(col("scores"))
        )
        results = scored.select("tweet_id", "post_date", "sentiment", "scores.*")
        run_concurrently(
            commit.spark,
            lambda: commit.append("results", results),
            lambda: commit.append("quarantine", failed),
        )

    return run.start(
        deduplicate_tweets(
            tweets.selectExpr("tweet_id", "date(posted_at) AS post_date", "tweet")
        ),
        process_batch,
    )
