"""Parse stored labelling service calls and derive each image's current and historical labels.

A call is valid if its response is well-formed JSON with a `Labels` array, even an empty one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, posexplode, sort_array

from lensmood.functions.documents import parse_json_object
from lensmood.functions.labels import MAX_LABELS, MIN_CONFIDENCE, select_top_labels
from lensmood.operators import IMAGE_KEY
from lensmood.operators.listings import filter_image_keys
from lensmood.operators.ranking import latest_per_key
from lensmood.operators.timeline import find_value_runs

LABEL_NAME_FIELDS = "Name: string, Confidence: double"
DETAIL_ARRAY_FIELDS = {
    "parent": "Parents",
    "category": "Categories",
    "alias": "Aliases",
}
LABEL_CALL_ORDER = ["analyzed_at", "response_id"]

# Non-retryable error code: repeating the call would fail the same way.
PERMANENT_ERROR = "invalid_image_format"


def with_label_entries(calls: DataFrame, fields: str = LABEL_NAME_FIELDS) -> DataFrame:
    """Parse the given `fields` of each response's labels into `entries`, in order. Invalid calls get null."""
    parsed_calls = calls.withColumn(
        "entries", parse_json_object("response", f"Labels: array<struct<{fields}>>")
    )
    return parsed_calls.withColumn("entries", col("entries.Labels"))


def filter_valid_calls(calls: DataFrame, fields: str = LABEL_NAME_FIELDS) -> DataFrame:
    """Return the image key, timestamp, response ID and `entries` of each valid call, without deduplicating."""
    return (
        with_label_entries(calls, fields)
        .filter("entries IS NOT NULL")
        .select(*IMAGE_KEY, *LABEL_CALL_ORDER, "entries")
    )


def extract_call_labels(
    calls: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return the valid calls with `entries` replaced by their top `labels`, confidences unrounded."""
    labels = select_top_labels("entries", min_confidence, max_labels)
    return filter_valid_calls(calls).withColumn("labels", labels).drop("entries")


def get_latest_call_per_image(calls: DataFrame) -> DataFrame:
    """Return the latest of the given calls for each image."""
    return latest_per_key(calls, IMAGE_KEY, LABEL_CALL_ORDER)


def explode_response_labels(calls: DataFrame) -> DataFrame:
    """Explode valid responses to one row per label entry, with its position, name and unrounded confidence."""
    return (
        filter_valid_calls(calls)
        .dropDuplicates(["response_id"])
        .select(
            "response_id", *IMAGE_KEY, posexplode("entries").alias("index", "entry")
        )
        .selectExpr(
            "response_id",
            "index + 1 AS label_pos",
            *IMAGE_KEY,
            "entry.Name AS label_name",
            "entry.Confidence AS confidence",
        )
    )


def explode_response_details(calls: DataFrame) -> DataFrame:
    """Explode valid responses to one row per parent, category and alias of each named label entry."""
    detail_schema = ", ".join(
        f"{field}: array<struct<Name: string>>"
        for field in DETAIL_ARRAY_FIELDS.values()
    )
    stack_args = ", ".join(
        f"'{kind}', entry.{field}.Name" for kind, field in DETAIL_ARRAY_FIELDS.items()
    )
    return (
        filter_valid_calls(calls, f"Name: string, {detail_schema}")
        .dropDuplicates(["response_id"])
        .selectExpr("*", "posexplode(entries) AS (label_index, entry)")
        .filter("entry.Name IS NOT NULL")
        .selectExpr(
            "*", f"stack({len(DETAIL_ARRAY_FIELDS)}, {stack_args}) AS (kind, names)"
        )
        .selectExpr("*", "posexplode(names) AS (detail_index, detail_name)")
        .selectExpr(
            "response_id",
            "label_index + 1 AS label_pos",
            "kind",
            "detail_index + 1 AS detail_pos",
            *IMAGE_KEY,
            "entry.Name AS label_name",
            "detail_name",
        )
    )


def build_label_set_history(calls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each image's set of top label names, with one row per validity period."""
    label_sets = (
        extract_call_labels(calls)
        .withColumn("labels", sort_array(col("labels.name")))
        .dropDuplicates(["response_id"])
    )
    return find_value_runs(
        label_sets, IMAGE_KEY, LABEL_CALL_ORDER, "labels"
    ).selectExpr(
        *IMAGE_KEY,
        "int(run_no) AS version_no",
        "labels",
        "started_at AS valid_from",
        "next_started_at AS valid_to",
        "n_rows AS n_responses",
    )


def find_pending_images(objects: DataFrame, calls: DataFrame) -> DataFrame:
    """Find the images that still need a call, with a `reason`: `new`, `overwritten` since the last call, or `retry`."""
    images = filter_image_keys(objects).select(*IMAGE_KEY, "modified_at")
    is_final = col("entries").isNotNull() | col("error_code").eqNullSafe(
        PERMANENT_ERROR
    )
    attempts = (
        with_label_entries(calls, "Name: string")
        .select(*IMAGE_KEY, *LABEL_CALL_ORDER, is_final.alias("is_final"))
        .distinct()
        .join(images, IMAGE_KEY)
    )
    is_current = expr("analyzed_at >= modified_at")
    reason = expr(
        "CASE WHEN last_call_at IS NULL THEN 'new' WHEN n_attempts = 0 THEN 'overwritten' ELSE 'retry' END"
    )
    # Spark can split a skewed key (an image with many calls) in an inner join but not an outer join, hence the union.
    return (
        attempts.unionByName(images, allowMissingColumns=True)
        .groupBy(*IMAGE_KEY)
        .agg(
            count_if(is_current).alias("n_attempts"),
            count_if(is_current & col("is_final")).alias("n_final"),
            F.max("analyzed_at").alias("last_call_at"),
        )
        .filter("n_final = 0")
        .select(*IMAGE_KEY, reason.alias("reason"), "n_attempts", "last_call_at")
    )
