"""Write resized copies under their object keys, resolving key conflicts between buckets.

Each request identifies one object. On conflict, the request with the highest `order` values wins, with ties
going to the first bucket by name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from lensmood.functions import pictures
from lensmood.functions.formats import real_format
from lensmood.functions.keys import is_safe_key
from lensmood.operators.images import resize_images
from lensmood.operators.notifications import NOTIFICATION_ORDER
from lensmood.sources import files
from lensmood.sources.object_files import write_file
from lensmood.sources.object_tables import ObjectSource
from lensmood.workspace import materialize

SUCCESS_OUTCOMES = ("resized", "superseded")
COPY_METADATA_COLUMNS = ["content_type", "image_format", "width", "height"]
HEADER_BYTES = 2048


def validate_destination(
    spark: SparkSession, destination: str, source: ObjectSource, *records: str
) -> str:
    """Return the qualified destination, rejecting one that overlaps the source or contains the job's own `records`."""
    destination = files.qualify_location(spark, destination)
    if source.location is not None:
        files.require_outside(
            destination, files.qualify_location(spark, source.location), "destination"
        )
        files.require_outside(
            files.qualify_location(spark, source.location), destination, "source"
        )
    for location in records:
        files.require_outside(
            files.qualify_location(spark, location), destination, "job's record"
        )
    return destination


def mark_outdated(
    requests: DataFrame, current_requests: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Add an `outdated` flag for requests that do not outrank the one that produced their key's current copy."""
    current = current_requests.select(
        "object_key",
        struct(*order).alias("rival"),
        col("bucket_name").alias("rival_bucket"),
    )
    sort_key = struct(*order)
    is_stale = (sort_key < col("rival")) | (sort_key == col("rival")) & (
        col("bucket_name") >= col("rival_bucket")
    )
    outdated = coalesce(is_stale, lit(False)).alias("outdated")
    return requests.join(current, "object_key", "left").select(
        *requests.columns, outdated
    )


def write_copies(
    requests: DataFrame,
    source: ObjectSource,
    destination: str,
    size: tuple[int, int],
    order: Sequence[str] = NOTIFICATION_ORDER,
) -> DataFrame:
    """Fetch, resize and write the requested objects. Conflicting keys are written lazily, when the result is saved.

    `outcome` is `resized`, `unsafe_key`, `missing`, `undecodable`, `unwritable`, or `superseded` when a
    newer request targets the same file or the request is flagged `outdated`. The `COPY_METADATA_COLUMNS`
    other than the content type are read back from the written file.

    Each copy is written by the task that fetched its source. Only copies with conflicting keys are shuffled.
    """
    is_uncontested = ~col("contested")
    attempted = _write_winning_rows(
        fetch_and_resize(requests, source, size), destination, is_uncontested
    )
    attempted = materialize(
        attempted.withColumn(
            "content_bytes", when(~is_uncontested, col("content_bytes"))
        )
    )
    return _resolve_outcomes(
        attempted.filter(is_uncontested),
        attempted.filter(~is_uncontested),
        destination,
        order,
        requests.columns,
    )


def fetch_and_resize(
    requests: DataFrame, source: ObjectSource, size: tuple[int, int], *scope: str
) -> DataFrame:
    """Add the resized `content_bytes` or an `error`, and a `contested` flag for duplicate keys within `scope`."""
    contested = count("*").over(Window.partitionBy(*scope, "object_key")) > 1
    # Null out the bucket for unsafe keys so that the fetch skips them.
    bucket_columns = {
        "bucket_name": when(is_safe_key("object_key"), col("bucket_name")),
        "named": col("bucket_name"),
    }
    fetched = source.fetch(
        requests.withColumns({"contested": contested, **bucket_columns})
    )
    return resize_images(
        fetched.withColumn("bucket_name", col("named")).drop("named"), size
    )


def write_resized_copies(
    resized: DataFrame, destination: str, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Like `write_copies`, but for the output of `fetch_and_resize`. The result includes `passthrough_columns`."""
    uncontested = _write_winning_rows(
        resized.filter("NOT contested"), destination, lit(True)
    )
    return _resolve_outcomes(
        uncontested,
        resized.filter("contested"),
        destination,
        NOTIFICATION_ORDER,
        passthrough_columns,
    )


def _write_winning_rows(
    resized: DataFrame, destination: str, should_write: Column
) -> DataFrame:
    """Write the rows that match `should_write` and are not outdated, and add the `header` of each written file."""
    if "outdated" in resized.columns:
        should_write &= ~col("outdated")
    path = when(col("wins"), col("object_key"))
    header = write_file(
        destination, path, "content_bytes", "content_type", read_back=HEADER_BYTES
    )
    return resized.withColumn("wins", should_write).withColumn("header", header)


def _resolve_outcomes(
    uncontested: DataFrame,
    contested: DataFrame,
    destination: str,
    order: Sequence[str],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Write the top-ranked row for each conflicting key, and return every row's outcome and metadata.

    Each key has at most one candidate per bucket.
    """
    key_window = Window.partitionBy("object_key").orderBy(
        isnotnull("error"), *map(desc, order), "bucket_name"
    )
    written = uncontested.unionByName(
        _write_winning_rows(contested, destination, row_number().over(key_window) == 1)
    )
    has_file = col("header").isNotNull()
    outcome = (
        when(has_file, "resized")
        .when(~is_safe_key("object_key"), "unsafe_key")
        .when(col("error") == "missing", "missing")
        .when(col("error").isNotNull(), "undecodable")
        .when(col("wins"), "unwritable")
        .otherwise("superseded")
    )
    return pictures.with_image_column(
        written, "size", pictures.read_header_dimensions("header")
    ).select(
        *passthrough_columns,
        outcome.alias("outcome"),
        when(has_file, col("content_type")).alias("content_type"),
        real_format("header").alias("image_format"),
        "size.width",
        "size.height",
    )
