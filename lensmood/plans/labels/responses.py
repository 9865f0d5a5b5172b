"""Queries on labelling service responses and service health."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lensmood.functions.times import timestamp_literal
from lensmood.jobs.ingest import ingest_label_calls
from lensmood.jobs.label_exports import read_label_json
from lensmood.jobs.labelling import (
    CURRENT_LABELS,
    drop_deleted_images,
    label_from_responses,
    merge_responses,
)
from lensmood.jobs.reporting import publish_report
from lensmood.operators import (
    IMAGE_KEY,
    boxes,
    label_responses,
    reports,
    service_health,
)
from lensmood.operators.candidates import explode_ranked_labels
from lensmood.sources.tables import Tables
from lensmood.workspace import new_folder

SECOND_BATCH_START = datetime(2025, 3, 17)


def _read_label_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).spread("label_responses")


def label_results_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write JSON and CSV results from each stored image's latest valid response, and return the JSON's labels."""
    objects = Tables(spark, data_dir)["stored_objects"]
    store = label_from_responses(
        objects, _read_label_responses(spark, data_dir), new_folder(spark, "labels")
    )
    return explode_ranked_labels(read_label_json(store))


def label_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid responses into one row per label entry, with its position, name and confidence."""
    return label_responses.explode_response_labels(
        _read_label_responses(spark, data_dir)
    )


def label_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each label's parents, categories and aliases from the responses."""
    return label_responses.explode_response_details(
        _read_label_responses(spark, data_dir)
    )


def label_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of each high-confidence object in thumbnail coordinates."""
    return boxes.thumbnail_boxes(_read_label_responses(spark, data_dir))


def label_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the human-readable labelling report, and return its lines."""
    store = publish_report(
        reports.label_blocks(_read_label_responses(spark, data_dir)),
        new_folder(spark, "report"),
    )
    return reports.numbered_lines(store.read("blocks"))


def label_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images pending for an incremental labelling run, with the reason for each."""
    return label_responses.find_pending_images(
        Tables(spark, data_dir)["stored_objects"],
        _read_label_responses(spark, data_dir),
    )


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's label set history, with a validity interval per version (SCD Type 2)."""
    return label_responses.build_label_set_history(
        _read_label_responses(spark, data_dir)
    )


def label_results_upsert(
    spark: SparkSession, data_dir: str, split_at: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Load the earlier responses, upsert the later ones, replay the first batch, then drop deleted images.

    `merge_action` records the second batch's effect on each image: `kept`, `inserted` or `updated`.
    """
    responses = _read_label_responses(spark, data_dir)
    output = new_folder(spark, "current-labels")
    is_first_batch = col("analyzed_at") < timestamp_literal(split_at)
    for batch_no, batch_filter in (
        (1, is_first_batch),
        (2, ~is_first_batch),
        (1, is_first_batch),
    ):
        merge_responses(responses.filter(batch_filter), batch_no, output)
    return CURRENT_LABELS.read(
        drop_deleted_images(Tables(spark, data_dir)["stored_objects"], output)
    ).selectExpr(
        *IMAGE_KEY,
        "response_id",
        "analyzed_at",
        "first_analyzed_at",
        "labels.name AS labels",
        "CASE WHEN last_batch = 1 THEN 'kept' WHEN first_batch = 2 THEN 'inserted' ELSE 'updated' END AS merge_action",
    )


def service_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split failed labelling calls from successful ones, and count failures and recoveries by day and reason."""
    store = ingest_label_calls(
        _read_label_responses(spark, data_dir), new_folder(spark, "calls")
    )
    return service_health.count_daily_failures(store.read("good"), store.read("failed"))


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when the labelling or sentiment service was unreachable."""
    tables = Tables(spark, data_dir)
    return service_health.detect_outages(
        {
            "labels": tables["label_responses"].withColumnRenamed(
                "analyzed_at", "called_at"
            ),
            "sentiment": tables["sentiment_responses"].withColumnRenamed(
                "scored_at", "called_at"
            ),
        }
    )


def upload_to_label_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each upload to its first valid label response."""
    return service_health.compute_label_latency(
        Tables(spark, data_dir).spread("upload_events"),
        _read_label_responses(spark, data_dir),
    )
