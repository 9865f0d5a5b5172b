"""Image operators for stored objects with their file content in `content_bytes`. None triggers a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from lensmood.functions import pictures
from lensmood.functions.formats import (
    LABELLED_FORMATS,
    RESIZED_FORMATS,
    named_format,
    real_format,
    infer_content_type,
)
from lensmood.operators import IMAGE_KEY

# Thumbnail width and height, in pixels.
THUMBNAIL_SIZE = (300, 300)
QUADRANTS = ("top_left", "top_right", "bottom_left", "bottom_right")


def decode_error(
    result_col: str, formats: tuple[str, ...] = LABELLED_FORMATS
) -> Column:
    """Return the error code for rows where `result_col` is null: `missing`, `unsupported_format` or `undecodable`."""
    reason = (
        when(isnull("content_bytes"), "missing")
        .when(isnull(real_format("content_bytes", formats)), "unsupported_format")
        .otherwise("undecodable")
    )
    return when(isnull(result_col), reason)


def validate_formats(objects: DataFrame) -> DataFrame:
    """Compare each object's detected format with its file extension and check whether labelling supports it.

    `verdict` is `ok`, `swapped` (a JPEG with a PNG extension or vice versa), `rejected` (a JPEG or PNG
    extension on other content), `overlooked` (a JPEG or PNG without either extension) or `other`.
    """
    has_image_extension = col("named_format").isNotNull()
    is_supported = col("supported")
    verdict = (
        when(expr("real_format = named_format"), "ok")
        .when(is_supported & has_image_extension, "swapped")
        .when(has_image_extension, "rejected")
        .when(is_supported, "overlooked")
        .otherwise("other")
    )
    return (
        objects.select(
            *IMAGE_KEY,
            coalesce(real_format("content_bytes"), lit("UNKNOWN")).alias("real_format"),
            named_format("object_key").alias("named_format"),
        )
        .withColumn("supported", col("real_format").isin(*LABELLED_FORMATS))
        .withColumn("verdict", verdict)
    )


def check_image_sizes(
    objects: DataFrame,
    max_pixels: int = 250_000,
    size: tuple[int, int] = THUMBNAIL_SIZE,
) -> DataFrame:
    """Report which images are oversized and which a resize would upscale or distort, reading only headers."""
    width = col("size.width")
    height = col("size.height")
    return (
        pictures.with_image_column(
            objects, "size", pictures.read_header_dimensions("content_bytes")
        )
        .filter("size IS NOT NULL")
        .select(
            *IMAGE_KEY,
            real_format("content_bytes").alias("image_format"),
            width,
            height,
            (width.cast("bigint") * height > max_pixels).alias("oversized"),
            ((width < size[0]) | (height < size[1])).alias("enlarged"),
            (greatest(width, height) / least(width, height)).alias("distortion"),
        )
    )


def resize_images(
    objects: DataFrame, size: tuple[int, int] = THUMBNAIL_SIZE
) -> DataFrame:
    """Stretch each image in `content_bytes` to `size`, keeping its format. Failures get null and an `error`."""
    return (
        pictures.with_image_column(
            objects, "_resized", pictures.resized("content_bytes", *size)
        )
        .withColumns(
            {
                "error": decode_error("_resized", RESIZED_FORMATS),
                "content_bytes": col("_resized"),
            }
        )
        .drop("_resized")
    )


def repair_image_formats(objects: DataFrame) -> DataFrame:
    """Add each object's `outcome` and, if labelling needs a copy, the copy's `new_key`, content type and bytes.

    A JPEG or PNG is `ready` if its key has an image extension and `renamed` otherwise, with its bytes unchanged.
    A GIF or BMP is `converted` to PNG. Anything else is `unusable` and has an `error`.
    """
    is_supported = real_format("content_bytes", LABELLED_FORMATS).isNotNull()
    decodable_bytes = when(
        pictures.colour_grid("content_bytes", 1).isNotNull(), col("content_bytes")
    )
    usable_bytes = when(is_supported, decodable_bytes).otherwise(
        pictures.as_png("content_bytes")
    )
    outcome = (
        when(isnull("usable"), "unusable")
        .when(~is_supported, "converted")
        .when(named_format("object_key").isNull(), "renamed")
        .otherwise("ready")
    )
    repaired_bytes = when(outcome.isin("converted", "renamed"), col("usable"))
    extension = expr("map('JPEG', '.jpg', 'PNG', '.png')")[real_format("content_bytes")]
    return (
        pictures.with_image_column(objects, "usable", usable_bytes)
        .withColumns(
            {
                "outcome": outcome,
                "error": decode_error("usable", RESIZED_FORMATS),
                "content_bytes": repaired_bytes,
            }
        )
        .withColumn("new_key", concat("object_key", extension))
        .withColumn("content_type", infer_content_type("content_bytes"))
        .drop("usable")
    )


def describe_images(objects: DataFrame) -> DataFrame:
    """Replace `content_bytes` with the image's format, dimensions, alpha flag and mean brightness per quadrant."""
    brightness_cols = [
        expr(
            f"aggregate(slice(grid.colours, {3 * index + 1}, 3), 0D, (sum, value) -> sum + value) / 3 AS {quadrant}"
        )
        for index, quadrant in enumerate(QUADRANTS)
    ]
    grid = pictures.colour_grid("content_bytes", 2, RESIZED_FORMATS)
    return pictures.with_image_column(objects, "grid", grid).select(
        *objects.drop("content_bytes").columns,
        real_format("content_bytes").alias("image_format"),
        "grid.width",
        "grid.height",
        "grid.has_alpha",
        *brightness_cols,
    )
