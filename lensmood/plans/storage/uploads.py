"""Queries on uploads and upload notifications."""

from pyspark.sql import DataFrame, SparkSession

from lensmood.jobs.ingest import ingest_notifications
from lensmood.jobs.transfer import upload_objects
from lensmood.operators import notifications
from lensmood.sources.tables import Tables
from lensmood.workspace import new_folder


def bulk_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every stored object as a file under its bucket and key, and verify each by size and hash."""
    objects = Tables(spark, data_dir).spread("stored_objects")
    store = upload_objects(
        objects, new_folder(spark, "buckets"), new_folder(spark, "upload")
    )
    return store.read("manifest").drop("modified_at")


def upload_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse notifications into typed records, including the outcome of those that reference no object."""
    store = ingest_notifications(
        Tables(spark, data_dir).spread("upload_events"),
        new_folder(spark, "notifications"),
    )
    return (
        store.read("records")
        .unionByName(store.read("quarantine").drop("error"))
        .drop("received_at", "payload")
    )


def first_record_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resize target (bucket and raw key) from each notification's first record."""
    records = notifications.parse_notifications(
        Tables(spark, data_dir).spread("upload_events"), first_only=True
    )
    return (
        records.filter("outcome = 'ok'")
        .select("event_id", "bucket_name", "raw_key")
        .distinct()
    )


def latest_upload_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest upload and the write count for each object key."""
    return notifications.get_latest_uploads(
        Tables(spark, data_dir).spread("upload_events")
    )


def missed_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether event-driven resizing with default settings covers each stored object, and if not, why."""
    tables = Tables(spark, data_dir)
    return notifications.audit_notification_coverage(
        tables["stored_objects"], tables.spread("upload_events")
    )
