"""Queries on bucket contents, based on periodic listing snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lensmood.operators import listings
from lensmood.sources.tables import Tables

COPY_BUCKET = "thumbnails"
RETENTION_CUTOFF = datetime(2025, 3, 24)


def listing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects and images per listing, distinguishing empty buckets from those with no images."""
    return listings.summarise_listings(Tables(spark, data_dir)["bucket_listings"])


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects added, changed and removed between consecutive listings of each bucket."""
    return listings.diff_consecutive_listings(
        Tables(spark, data_dir)["bucket_listings"]
    )


def thumbnail_reconcile(
    spark: SparkSession, data_dir: str, copy_bucket: str = COPY_BUCKET
) -> DataFrame:
    """Classify resized copies as current, stale, missing or orphaned."""
    return listings.reconcile_copies(
        Tables(spark, data_dir)["bucket_listings"], copy_bucket
    )


def storage_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the objects, images and bytes per folder, and the storage a seven-day retention policy would free."""
    return listings.summarise_usage_by_folder(
        Tables(spark, data_dir)["bucket_listings"]
    )


def image_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects in the latest listings that a labelling run would select by file extension."""
    return listings.filter_image_keys(
        listings.get_latest_objects(Tables(spark, data_dir)["bucket_listings"])
    )


def retention_select(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Return the objects in the latest listings that a retention cleanup with `cutoff` would delete."""
    return listings.select_expired(
        listings.get_latest_objects(Tables(spark, data_dir)["bucket_listings"]), cutoff
    )
