"""Jobs that resize images into a table, or into files for a notification backlog or entire buckets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lensmood.jobs.copies import (
    COPY_METADATA_COLUMNS,
    SUCCESS_OUTCOMES,
    validate_destination,
    mark_outdated,
    write_copies,
)
from lensmood.operators import IMAGE_KEY
from lensmood.operators.images import (
    THUMBNAIL_SIZE,
    repair_image_formats,
    resize_images,
)
from lensmood.operators.notifications import (
    NOTIFICATION_ORDER,
    use_raw_keys,
    get_latest_request_per_object,
    parse_notifications,
)
from lensmood.session import run_concurrently
from lensmood.sources import files
from lensmood.sources.buckets import BucketFolders
from lensmood.sources.object_tables import ObjectSource
from lensmood.sources.store import ResultStore
from lensmood.workspace import materialize

UPLOAD_KEY = [*IMAGE_KEY, "modified_at"]


def resize_table(
    objects: DataFrame, output: str, size: tuple[int, int] = THUMBNAIL_SIZE
) -> ResultStore:
    """Resize a table of objects into `thumbnails`, in one pass and without a shuffle. Failures go to `failed`."""
    resized = resize_images(
        objects.select(*IMAGE_KEY, "content_type", "content_bytes"), size
    )
    store = ResultStore(objects.sparkSession, output)
    with store.commit() as commit:
        commit.save_split("thumbnails", "failed", resized)
    return store


def repair_formats(objects: DataFrame, output: str) -> ResultStore:
    """Save repaired `copies` of the images that labelling would skip or reject, without a shuffle.

    `copies` is a table of objects, each with its `source_key` and `outcome`. Objects that need no repair
    are listed in `ready`, and those that are not images in `unusable`, with an `error`.
    """
    repaired = materialize(repair_image_formats(objects))
    copies = repaired.filter("new_key IS NOT NULL").withColumnRenamed(
        "object_key", "source_key"
    )
    store = ResultStore(objects.sparkSession, output)
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.save(
                "copies",
                copies.withColumnRenamed("new_key", "object_key").drop("error"),
            ),
            lambda: commit.save(
                "ready",
                repaired.filter("outcome = 'ready'").select(*IMAGE_KEY, "outcome"),
            ),
            lambda: commit.save(
                "unusable",
                repaired.filter("error IS NOT NULL").select(
                    *IMAGE_KEY, "outcome", "error"
                ),
            ),
        )
    return store


def resize_backlog(
    events: DataFrame,
    source: ObjectSource,
    destination: str,
    output: str,
    size: tuple[int, int] = THUMBNAIL_SIZE,
    decode_keys: bool = False,
) -> ResultStore:
    """Write a resized copy of every object referenced by the notifications to `destination`, under its object key.

    `manifest` records each object's outcome, and `quarantine` holds the records that reference no object.
    Keys are decoded only if `decode_keys` is set. The job is idempotent: a rerun produces the same files.
    """
    store = ResultStore(events.sparkSession, output)
    destination = validate_destination(store.spark, destination, source, store.location)
    records = parse_notifications(events)
    records = records if decode_keys else use_raw_keys(records)
    records = materialize(
        records.select(*NOTIFICATION_ORDER, *IMAGE_KEY, "outcome", "payload")
    )
    requests = get_latest_request_per_object(records)
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.save(
                "manifest", write_copies(requests, source, destination, size)
            ),
            lambda: commit.save(
                "quarantine", records.filter("outcome <> 'ok'").distinct()
            ),
        )
    return store


def backfill_copies(
    buckets: BucketFolders,
    destination: str,
    output: str,
    size: tuple[int, int] = THUMBNAIL_SIZE,
    bucket_names: Sequence[str] | None = None,
) -> ResultStore:
    """Backfill `destination` with a resized copy of the latest image per key in `bucket_names` (default: all buckets).

    `manifest` lists every current copy with its source and this run's `action`: `created`, `replaced` or `kept`.
    A copy is kept without reading its source if the previous manifest lists it at this size, its file and source
    still exist, and no other image supersedes that source. Objects that cannot be resized go to `failed`.
    """
    store = ResultStore(buckets.spark, output)
    destination = validate_destination(
        store.spark, destination, buckets, store.location
    )
    files.make_folder(destination)
    destination_folders, destination_bucket = BucketFolders.around(
        store.spark, destination
    )
    existing_keys = destination_folders.list([destination_bucket]).select("object_key")
    requests = materialize(buckets.list(bucket_names).select(*UPLOAD_KEY))
    reusable_copies = None
    if "manifest" in store:
        same_size_copies = store.read("manifest").filter(
            (col("width") == size[0]) & (col("height") == size[1])
        )
        reusable_copies = materialize(
            same_size_copies.join(requests, UPLOAD_KEY, "left_semi").join(
                existing_keys, "object_key", "left_semi"
            )
        )
        requests = (
            mark_outdated(requests, reusable_copies, ["modified_at"])
            .filter("NOT outdated")
            .drop("outdated")
        )

    outcomes = materialize(
        write_copies(requests, buckets, destination, size, order=["modified_at"])
    )
    written = outcomes.filter("outcome = 'resized'")
    manifest = written.join(
        existing_keys.withColumn("action", lit("replaced")), "object_key", "left"
    )
    manifest = manifest.fillna({"action": "created"}).select(
        *UPLOAD_KEY, "action", *COPY_METADATA_COLUMNS
    )
    if reusable_copies is not None:
        unchanged_copies = reusable_copies.join(written, "object_key", "left_anti")
        manifest = manifest.unionByName(
            unchanged_copies.withColumn("action", lit("kept"))
        )
    failed = outcomes.filter(~col("outcome").isin(*SUCCESS_OUTCOMES))
    with store.commit() as commit:
        commit.save("manifest", manifest)
        commit.save("failed", failed.selectExpr(*UPLOAD_KEY, "outcome AS error"))
    return store
