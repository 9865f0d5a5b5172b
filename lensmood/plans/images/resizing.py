"""Queries for image validation and resizing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, when

from lensmood.functions import pictures
from lensmood.jobs.daily_cycle import run_daily_cycle
from lensmood.jobs.resizing import repair_formats, resize_backlog, resize_table
from lensmood.operators import IMAGE_KEY, images
from lensmood.sources.tables import Tables
from lensmood.workspace import new_folder, make_scratch_deleter


def image_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each object's actual format and whether labelling would reject or skip it."""
    return images.validate_formats(Tables(spark, data_dir)["stored_objects"])


def image_format_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compatible copies of images that labelling would miss, and return metadata for each copy.

    `sha256` hashes the file bytes for a renamed image and the pixel data for a converted one.
    """
    store = repair_formats(
        Tables(spark, data_dir).spread("stored_objects"), new_folder(spark, "repaired")
    )
    digest = when(col("outcome") == "converted", pictures.pixel_sha256("content_bytes"))
    metadata = pictures.read_header_dimensions("content_bytes").withField(
        "sha256", digest.otherwise(sha2("content_bytes", 256))
    )
    result = pictures.with_image_column(
        store.read("copies"), "facts", metadata
    ).selectExpr(
        "bucket_name",
        "source_key AS object_key",
        "outcome",
        "object_key AS new_key",
        "content_type",
        "facts.*",
    )
    for name in ("ready", "unusable"):
        result = result.unionByName(
            store.read(name).drop("error"), allowMissingColumns=True
        )
    return result


def image_size_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read image dimensions from file headers, flagging oversized images and those a square resize would distort."""
    return images.check_image_sizes(Tables(spark, data_dir)["stored_objects"])


def image_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize every stored image into a thumbnail table, and return the thumbnails' metadata."""
    store = resize_table(
        Tables(spark, data_dir).spread("stored_objects"),
        new_folder(spark, "thumbnails"),
    )
    objects = store.read("thumbnails").unionByName(store.read("failed").drop("error"))
    return images.describe_images(
        objects.selectExpr(
            *IMAGE_KEY, "content_bytes IS NOT NULL AS resized", "content_bytes"
        )
    )


def resize_event_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize every object referenced by an upload notification into one directory, and return the manifest."""
    tables = Tables(spark, data_dir)
    destination = new_folder(spark, "copies")
    output = new_folder(spark, "backlog")
    store = resize_backlog(
        tables.spread("upload_events"), tables.object_source(), destination, output
    )
    return store.read("manifest").drop("received_at", "record_pos")


def resize_and_nightly_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each day's uploads, then delete the resized copies, and return the daily counts."""
    tables = Tables(spark, data_dir)
    events = tables.spread("upload_events")
    source = tables.object_source()
    destination = new_folder(spark, "copies")
    output = new_folder(spark, "cycle")
    return run_daily_cycle(
        events, source, destination, output, make_scratch_deleter(destination)
    ).read("days")
