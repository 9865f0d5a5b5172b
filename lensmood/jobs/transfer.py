"""Jobs that upload, list and fetch objects in bucket folders."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, sha2, when

from lensmood.functions.keys import is_image_key, is_safe_key, object_path
from lensmood.operators import IMAGE_KEY
from lensmood.operators.ranking import latest_per_key
from lensmood.sources import files
from lensmood.sources.buckets import BucketFolders
from lensmood.sources.object_files import write_file
from lensmood.sources.store import MergeOnReadTable, ResultStore

# Metadata of uploaded objects that plain files cannot store. `BucketFolders` accepts it as its catalog.
CATALOG = MergeOnReadTable(
    "catalog", partial(latest_per_key, keys=IMAGE_KEY, order=["upload_no"])
)


def upload_objects(objects: DataFrame, root: str, output: str) -> ResultStore:
    """Write each object to `<root>/<bucket_name>/<object_key>`. A rerun completes an interrupted upload.

    `manifest` holds each object's metadata columns, its `outcome` (`written`, `unsafe_key` or
    `failed`), and the size and SHA-256 of the file as read back. `CATALOG` stores the declared
    `content_type` and `modified_at` of every object ever uploaded with this `output`.
    """
    store = ResultStore(objects.sparkSession, output)
    root = files.qualify_location(objects.sparkSession, root)
    files.require_outside(store.location, root, "manifest")
    written_bytes = write_file(
        root, object_path(*IMAGE_KEY), "content_bytes", "content_type"
    )
    with store.commit() as commit:
        receipts = _build_receipts(
            objects.withColumn("content_bytes", written_bytes), "written", "failed"
        )
        written = commit.save("manifest", receipts).filter("outcome = 'written'")
        metadata_columns = [
            name for name in ("content_type", "modified_at") if name in objects.columns
        ]
        CATALOG.upsert(
            commit,
            written.select(
                *IMAGE_KEY, *metadata_columns, lit(commit.version).alias("upload_no")
            ),
        )
    return store


def list_inventory(
    buckets: BucketFolders, bucket_names: Sequence[str] | None = None
) -> DataFrame:
    """List the objects in `bucket_names` (default: all buckets) with size, modification time and `is_image_key`."""
    return buckets.list(bucket_names).withColumn(
        "is_image_key", is_image_key("object_key")
    )


def fetch_receipts(buckets: BucketFolders, keys: DataFrame) -> DataFrame:
    """Fetch objects by key and return each one's `outcome` (`fetched`, `unsafe_key` or `missing`), size and hash."""
    return _build_receipts(buckets.fetch(keys), "fetched", "missing")


def _build_receipts(
    objects: DataFrame, success_outcome: str, failure_outcome: str
) -> DataFrame:
    has_file = col("content_bytes").isNotNull()
    outcome = (
        when(has_file, success_outcome)
        .when(is_safe_key(object_path(*IMAGE_KEY)), failure_outcome)
        .otherwise("unsafe_key")
    )
    return objects.select(
        *objects.drop("content_bytes", "content_type").columns,
        outcome.alias("outcome"),
        length("content_bytes").cast("bigint").alias("size_bytes"),
        sha2("content_bytes", 256).alias("sha256"),
        when(has_file, col("content_type")).alias("content_type"),
    )
