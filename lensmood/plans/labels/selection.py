"""Queries that select image labels from raw model scores and compare settings and model versions."""

from pyspark.sql import DataFrame, SparkSession

from lensmood.functions.labels import MAX_LABELS, MIN_CONFIDENCE, round_confidence
from lensmood.jobs.label_exports import (
    convert_json_arrays,
    export_json_arrays,
    read_label_csv,
)
from lensmood.jobs.training import calibrate_confidence
from lensmood.operators import candidates, label_quality, label_stats
from lensmood.operators.candidates import VERSIONED_IMAGE_KEY
from lensmood.sources.tables import Tables
from lensmood.workspace import new_folder


def _read_label_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["label_candidates"]


def label_min_confidence(
    spark: SparkSession, data_dir: str, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the label candidates whose unrounded confidence meets the threshold."""
    return candidates.filter_confident_candidates(
        _read_label_candidates(spark, data_dir), min_confidence
    )


def label_top_k(
    spark: SparkSession,
    data_dir: str,
    min_confidence: float = MIN_CONFIDENCE,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return the top labels by confidence for each image and model version."""
    ranked = candidates.top_labels(
        _read_label_candidates(spark, data_dir),
        min_confidence,
        max_labels,
        VERSIONED_IMAGE_KEY,
    )
    return ranked.select(
        *VERSIONED_IMAGE_KEY,
        "label_rank",
        "label_name",
        round_confidence("confidence").alias("confidence")
    )


def label_nest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested result per image, across all model versions."""
    return candidates.nest_labels(_read_label_candidates(spark, data_dir))


def label_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested results into one row per image and label."""
    return candidates.flatten_labels(label_nest(spark, data_dir))


def label_json_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export nested results as JSON array documents, convert them to CSV, and return the CSV rows."""
    output = new_folder(spark, "export")
    json_dir = export_json_arrays(label_nest(spark, data_dir), output).folder("json")
    return read_label_csv(convert_json_arrays(spark, json_dir, output))


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many labels are retained under different confidence thresholds and per-image limits."""
    return label_stats.sweep_thresholds_and_caps(
        _read_label_candidates(spark, data_dir)
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence quantiles per model version and label."""
    return label_stats.compute_confidence_quantiles(
        _read_label_candidates(spark, data_dir)
    )


def label_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample for human review: three images per label and confidence band."""
    return label_stats.stratified_sample(_read_label_candidates(spark, data_dir))


def label_version_drift(
    spark: SparkSession, data_dir: str, old: str = "v1", new: str = "v2"
) -> DataFrame:
    """Report the labels added, removed and changed between two model versions."""
    return label_quality.compute_version_drift(
        _read_label_candidates(spark, data_dir), old, new
    )


def label_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and average precision per model version and label, against human reviews."""
    return label_quality.compute_precision_recall(
        _read_label_candidates(spark, data_dir),
        Tables(spark, data_dir)["image_reviews"],
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a calibration mapping from confidence to the probability that a label is correct."""
    reviews = Tables(spark, data_dir)["image_reviews"]
    return calibrate_confidence(
        _read_label_candidates(spark, data_dir),
        reviews,
        new_folder(spark, "calibration"),
    ).read("mapping")
