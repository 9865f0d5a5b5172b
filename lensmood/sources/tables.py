"""Schemas and readers for the input tables, each a Parquet file or directory named `<name>.parquet`.

All timestamps are UTC, stored without a time zone. An object, or image, is keyed by (`bucket_name`, `object_key`).
"""

from pyspark.sql import DataFrame, SparkSession

from lensmood.operators.partitioning import spread
from lensmood.sources.object_tables import ParquetObjects
from lensmood.sources.watched import watch_files

SCHEMAS = {
    "stored_objects": """bucket_name string, object_key string, modified_at timestamp_ntz,
        content_type string, content_bytes binary""",
    "upload_events": "event_id bigint, received_at timestamp_ntz, payload string",
    "bucket_listings": """bucket_name string, listed_at timestamp_ntz, object_key string,
        size_bytes bigint, modified_at timestamp_ntz""",
    "label_responses": """response_id bigint, bucket_name string, object_key string,
        analyzed_at timestamp_ntz, response string, error_code string""",
    "label_candidates": """bucket_name string, object_key string, model_version string,
        scored_at timestamp_ntz, label_name string, confidence double""",
    "label_taxonomy": "label_name string, category string, parents array<string>, aliases array<string>",
    "label_model": "label_name string, bias double, red_weight double, green_weight double, blue_weight double",
    "image_reviews": "bucket_name string, object_key string, label_name string, is_present boolean",
    "tweets": """tweet_id bigint, author_id bigint, posted_at timestamp_ntz, lang string, tweet string,
        reply_to_id bigint, media array<struct<bucket_name: string, object_key: string>>""",
    "sentiment_responses": """response_id bigint, tweet_id bigint, scored_at timestamp_ntz,
        response string, error_code string""",
    "sentiment_lexicon": "word string, lang string, polarity string",
    "tweet_reviews": "tweet_id bigint, sentiment string",
}


class Tables:
    """Access the input tables in a directory by name: `Tables(spark, input_dir)["tweets"]`."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = input_dir

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location(name), name)

    def spread(self, name: str) -> DataFrame:
        """Read a table and partition it across all cores for subsequent decoding or parsing."""
        return spread(self[name])

    def object_source(self) -> ParquetObjects:
        """Return the `stored_objects` table as a source for fetching objects by key."""
        return ParquetObjects(self["stored_objects"], self.location("stored_objects"))


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read Parquet files using the schema of table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(location)


def read_arrivals(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive under `input_dir`, using the schema of table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def read_notification_files(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they arrive under `input_dir`, with each file's location as `file` and its text as `payload`.

    Setting `files_per_batch` switches to Spark's built-in file source, which does not scale to millions of files.
    """
    if files_per_batch is None:
        return watch_files(spark, input_dir).selectExpr(
            "file", "string(content_bytes) AS payload"
        )
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxFilesPerTrigger=files_per_batch,
    )
    return reader.text(input_dir, wholetext=True).selectExpr(
        "_metadata.file_path AS file", "value AS payload"
    )
