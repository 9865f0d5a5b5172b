"""Column expressions for label confidences and arrays of (`name`, `confidence`) structs."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, expr, struct, transform

# By default, keep up to ten labels per image with at least 70% confidence, reported to two decimal places.
MAX_LABELS = 10
MIN_CONFIDENCE = 70
CONFIDENCE_DECIMALS = 2

LABEL_LIST_SCHEMA = "array<struct<name: string, confidence: double>>"


def is_confident(
    name: Column, confidence: Column, min_confidence: float = MIN_CONFIDENCE
) -> Column:
    """Check that a label has a name and an unrounded confidence in [`min_confidence`, 100]. NaN fails the check."""
    return name.isNotNull() & confidence.between(min_confidence, 100)


def round_confidence(confidence: Column | str) -> Column:
    """Round a confidence for reporting, using half-even rounding."""
    return bround(confidence, CONFIDENCE_DECIMALS)


def label_struct(name: Column, confidence: Column) -> Column:
    """Build a (`name`, `confidence`) struct for a label array."""
    return struct(name.alias("name"), confidence.alias("confidence"))


def select_top_labels(
    labels: str, min_confidence: float = MIN_CONFIDENCE, max_labels: int = MAX_LABELS
) -> Column:
    """Return the top `max_labels` labels that meet the threshold, ordered by descending confidence, then name.

    Labels are deduplicated by name, keeping the highest confidence. Confidences are not rounded.
    """
    filtered = f"filter({labels}, e -> e.name IS NOT NULL AND e.confidence BETWEEN {float(min_confidence)}D AND 100)"
    ordered = f"sort_array(transform({filtered}, e -> struct(-e.confidence AS place, e.name AS name)))"
    deduplicated = """if(size(array_distinct(ranked.name)) = size(ranked), ranked,
        filter(ranked, (e, i) -> array_position(ranked.name, e.name) = i + 1))"""
    top_labels = f"slice(transform(array({ordered}), ranked -> {deduplicated})[0], 1, {int(max_labels)})"
    return expr(
        f"transform({top_labels}, e -> struct(e.name AS name, -e.place AS confidence))"
    )


def round_confidences(labels: Column | str) -> Column:
    """Round every confidence in a label array for reporting."""
    return transform(
        labels,
        lambda label: label_struct(
            label["name"], round_confidence(label["confidence"])
        ),
    )
