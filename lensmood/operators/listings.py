"""Summaries, diffs and retention queries over bucket listings.

A listing is the set of rows sharing a `bucket_name` and `listed_at`. An empty listing is one row with a null key.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    min_by,
    struct,
    when,
    zeroifnull,
)

from lensmood.functions.keys import (
    LABELLED_EXTENSIONS,
    RESIZED_EXTENSIONS,
    folders_above,
    is_image_key,
)
from lensmood.functions.times import interval_literal, timestamp_literal
from lensmood.operators.partitioning import broadcast_if_small

LISTING_KEYS = ["bucket_name", "listed_at"]


def filter_image_keys(
    objects: DataFrame, extensions: Sequence[str] = LABELLED_EXTENSIONS
) -> DataFrame:
    """Return the rows whose `object_key` ends in one of `extensions` (case-insensitive)."""
    return objects.filter(is_image_key("object_key", extensions))


def select_expired(listing: DataFrame, cutoff: datetime | None = None) -> DataFrame:
    """Return the objects modified strictly before `cutoff`, or all objects if `cutoff` is None."""
    objects = listing.filter("object_key IS NOT NULL")
    return (
        objects
        if cutoff is None
        else objects.filter(col("modified_at") < timestamp_literal(cutoff))
    )


def get_latest_objects(listings: DataFrame) -> DataFrame:
    """Return the deduplicated objects in the latest listing of each bucket."""
    latest = listings.groupBy("bucket_name").agg(F.max("listed_at").alias("listed_at"))
    return (
        listings.filter("object_key IS NOT NULL")
        .distinct()
        .join(broadcast_if_small(latest), LISTING_KEYS, "left_semi")
    )


def summarise_listings(listings: DataFrame) -> DataFrame:
    """Count objects, images and image bytes per listing, and set `state` to `empty`, `no_images` or `has_images`."""
    is_image = is_image_key("object_key")
    state = (
        when(col("n_objects") == 0, "empty")
        .when(col("n_images") == 0, "no_images")
        .otherwise("has_images")
    )
    return (
        listings.select(*LISTING_KEYS, "object_key", "size_bytes")
        .distinct()
        .groupBy(*LISTING_KEYS)
        .agg(
            count("object_key").alias("n_objects"),
            count_if(is_image).alias("n_images"),
            zeroifnull(F.sum(when(is_image, col("size_bytes")))).alias("image_bytes"),
        )
        .withColumn("state", state)
    )


def diff_consecutive_listings(listings: DataFrame) -> DataFrame:
    """Return the keys `added`, `removed` or `changed` since each bucket's previous listing.

    Each row is emitted as the new side of its own listing's diff and the old side of the next, so a
    single aggregation compares all consecutive listings and also removes duplicates.
    """
    bucket_window = Window.partitionBy("bucket_name").orderBy("listed_at")
    adjacent_listings = (
        listings.select(*LISTING_KEYS)
        .distinct()
        .withColumns(
            {
                "before": lag("listed_at").over(bucket_window),
                "after": lead("listed_at").over(bucket_window),
            }
        )
    )
    diff_sides = (
        listings.filter("object_key IS NOT NULL")
        .join(broadcast_if_small(adjacent_listings), LISTING_KEYS)
        .selectExpr(
            "bucket_name",
            "object_key",
            "size_bytes",
            "modified_at",
            "stack(2, true, listed_at, before, false, after, listed_at) AS (is_new, listed_at, previous_listed_at)",
        )
        .filter("listed_at IS NOT NULL AND previous_listed_at IS NOT NULL")
    )
    compared = diff_sides.groupBy(
        *LISTING_KEYS, "object_key", "previous_listed_at"
    ).agg(
        expr("bool_and(is_new) AS only_new"),
        expr("bool_and(NOT is_new) AS only_old"),
        expr("max(if(is_new, NULL, size_bytes)) AS old_size"),
        expr("max(if(is_new, size_bytes, NULL)) AS new_size"),
        expr(
            "max(if(is_new, NULL, modified_at)) <=> max(if(is_new, modified_at, NULL)) AS same_time"
        ),
    )
    change_kind = (
        when(col("only_new"), "added")
        .when(col("only_old"), "removed")
        .when(expr("NOT (same_time AND old_size <=> new_size)"), "changed")
    )
    return compared.select(
        *LISTING_KEYS,
        "object_key",
        "previous_listed_at",
        change_kind.alias("change_kind"),
        "old_size",
        "new_size"
    ).filter("change_kind IS NOT NULL")


def reconcile_copies(listings: DataFrame, copy_bucket: str) -> DataFrame:
    """Classify the resized copy of each key as `current`, `stale`, `missing` or `orphan`.

    If several buckets contain an image with the same key, the most recently modified one is the source.
    """
    is_copy = col("bucket_name") == copy_bucket
    newest_first = expr(
        "struct(modified_at IS NULL, TIMESTAMP_NTZ '1970-01-01' - modified_at, bucket_name)"
    )
    source = min_by(struct("bucket_name", "modified_at"), when(~is_copy, newest_first))
    state = (
        when(~col("has_copy"), "missing")
        .when(col("source").isNull(), "orphan")
        .when(expr("copy_modified_at < source.modified_at"), "stale")
        .otherwise("current")
    )
    return (
        get_latest_objects(listings)
        .filter(is_copy | is_image_key("object_key", RESIZED_EXTENSIONS))
        .groupBy("object_key")
        .agg(
            source.alias("source"),
            bool_or(is_copy).alias("has_copy"),
            F.max(when(is_copy, col("modified_at"))).alias("copy_modified_at"),
        )
        .select(
            "object_key",
            col("source.bucket_name").alias("source_bucket"),
            col("source.modified_at").alias("source_modified_at"),
            "copy_modified_at",
            state.alias("state"),
        )
    )


def summarise_usage_by_folder(
    listings: DataFrame, retention: timedelta = timedelta(days=7)
) -> DataFrame:
    """Roll up objects, images, total bytes and bytes older than `retention` for every folder in the latest listings."""
    is_expired = col("modified_at") < col("listed_at") - interval_literal(retention)
    return (
        get_latest_objects(listings)
        .withColumns(
            {
                "is_image": is_image_key("object_key"),
                "expired_bytes": when(is_expired, col("size_bytes")),
            }
        )
        .withColumn("folder", explode(folders_above("object_key")))
        .groupBy("bucket_name", "folder")
        .agg(
            count("*").alias("n_objects"),
            count_if("is_image").alias("n_images"),
            zeroifnull(F.sum("size_bytes")).alias("total_bytes"),
            zeroifnull(F.sum("expired_bytes")).alias("expired_bytes"),
        )
    )
