"""Extract bounding boxes and crops for the objects a labelling service detected in each image."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    expr,
    flatten,
    inline,
    struct,
    transform,
    when,
)

from lensmood.functions import pictures
from lensmood.functions.labels import MIN_CONFIDENCE, is_confident
from lensmood.operators import IMAGE_KEY
from lensmood.operators.images import THUMBNAIL_SIZE, decode_error
from lensmood.operators.label_responses import (
    LABEL_NAME_FIELDS,
    get_latest_call_per_image,
    filter_valid_calls,
)

BOX_FIELDS = f"""{LABEL_NAME_FIELDS}, Instances: array<struct<
    BoundingBox: struct<Left: double, Top: double, Width: double, Height: double>, Confidence: double>>"""


def get_latest_instances(
    calls: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the `instances` of confident labels from each image's latest valid response.

    Only boxes with all four values and a positive size are kept, and images with none are dropped.
    Positions are 1-based and refer to the original response.
    """

    def extract_instances(entry: Column, label_index: Column) -> Column:
        def parse_instance(instance: Column, index: Column) -> Column:
            left, top, width, height = (
                instance["BoundingBox"][name]
                for name in ("Left", "Top", "Width", "Height")
            )
            edges = {
                "left": left,
                "top": top,
                "right": left + width,
                "bottom": top + height,
            }
            record = struct(
                (label_index + 1).alias("label_pos"),
                (index + 1).alias("instance_pos"),
                entry["Name"].alias("label_name"),
                instance["Confidence"].alias("instance_confidence"),
                struct(*(edge.alias(name) for name, edge in edges.items())).alias(
                    "box"
                ),
            )
            return when(
                left.isNotNull() & top.isNotNull() & (width > 0) & (height > 0), record
            )

        meets_threshold = is_confident(
            entry["Name"], entry["Confidence"], min_confidence
        )
        return when(meets_threshold, transform(entry["Instances"], parse_instance))

    instances = array_compact(
        flatten(array_compact(transform("entries", extract_instances)))
    )
    calls_with_instances = (
        filter_valid_calls(calls, BOX_FIELDS)
        .withColumn("instances", instances)
        .drop("entries")
    )
    return get_latest_call_per_image(calls_with_instances).filter("size(instances) > 0")


def thumbnail_boxes(
    calls: DataFrame, size: tuple[int, int] = THUMBNAIL_SIZE
) -> DataFrame:
    """Return one row per detected object, with its box clipped to the image and scaled to thumbnail pixels."""
    width, height = size

    def to_pixels(edge: str, length: int) -> Column:
        return expr(f"least(greatest(box.{edge}, 0D), 1D)") * length

    return (
        get_latest_instances(calls)
        .select(*IMAGE_KEY, inline("instances"))
        .withColumns(
            {
                "x_min": to_pixels("left", width),
                "x_max": to_pixels("right", width),
                "y_min": to_pixels("top", height),
                "y_max": to_pixels("bottom", height),
            }
        )
        .filter("x_min < x_max AND y_min < y_max")
        .drop("box")
    )


def crop_instances(images: DataFrame) -> DataFrame:
    """Crop each image to its `instances`, returning one row per non-empty crop with a PNG in `crop_bytes`.

    The image content must already be fetched, and each image is decoded once. An image that cannot be
    cropped yields one row with an `error`, which is `overwritten` if it was modified after analysis.
    """
    error = when(expr("modified_at > analyzed_at"), "overwritten").otherwise(
        decode_error("crops")
    )
    return (
        pictures.with_image_column(
            images, "crops", pictures.crops("content_bytes", col("instances.box"))
        )
        .withColumn("error", error)
        .selectExpr(
            *IMAGE_KEY,
            "error",
            "inline_outer(if(error IS NULL, arrays_zip(instances, crops), NULL)) AS (at, png)",
        )
        .filter("png IS NOT NULL OR error IS NOT NULL")
        .selectExpr(
            *IMAGE_KEY,
            "at.label_pos",
            "at.instance_pos",
            "at.label_name",
            "png AS crop_bytes",
            "error",
        )
    )
