"""Parse upload notifications into records and aggregate them per object."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, when, zeroifnull

from lensmood.functions.documents import parse_json_object
from lensmood.functions.keys import url_decoded
from lensmood.operators import IMAGE_KEY
from lensmood.operators.ranking import latest_per_key

PAYLOAD_FIELDS = """Records: array<struct<
    eventTime: string,
    userIdentity: struct<principalId: string>,
    s3: struct<bucket: struct<name: string>, object: struct<key: string, size: bigint>>>>"""

# Upload timestamps are valid only in the format 2025-03-04T05:06:07.089Z.
EVENT_TIME_PATTERN = r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3})Z\z"

NOTIFICATION_ORDER = ["received_at", "event_id", "record_pos"]


def parse_notifications(events: DataFrame, first_only: bool = False) -> DataFrame:
    """Explode notifications into one row per record (only the first if `first_only`), keeping the input columns.

    `raw_key` is the original key and `object_key` is its URL-decoded form. `outcome` is `ok` if the
    record has a bucket and key, and `incomplete` otherwise. A notification without records yields one row,
    with `record_pos` 0 and the outcome `malformed` or `no_records`. `payload` is set to null on `ok` rows.
    Duplicates are not removed. Supports streaming DataFrames.
    """
    records_expr = "slice(_body.Records, 1, 1)" if first_only else "_body.Records"
    return (
        events.withColumn("_body", parse_json_object("payload", PAYLOAD_FIELDS))
        .selectExpr(
            *events.columns,
            "_body IS NULL AS _malformed",
            f"posexplode_outer({records_expr}) AS (_index, _record)",
        )
        .selectExpr(
            *events.columns,
            "coalesce(_index + 1, 0) AS record_pos",
            """CASE
                WHEN _malformed THEN 'malformed'
                WHEN _index IS NULL THEN 'no_records'
                WHEN _record.s3.bucket.name IS NULL OR _record.s3.object.key IS NULL THEN 'incomplete'
                ELSE 'ok'
            END AS outcome""",
            "_record.s3.bucket.name AS bucket_name",
            "_record.s3.object.key AS raw_key",
            "_record.s3.object.key AS object_key",
            "_record.s3.object.size AS size_bytes",
            f"try_cast(regexp_extract(_record.eventTime, r'{EVENT_TIME_PATTERN}') AS timestamp_ntz) AS event_time",
            "_record.userIdentity.principalId AS uploader",
        )
        .withColumn("object_key", url_decoded(col("object_key")))
        .withColumn("payload", expr("if(outcome = 'ok', NULL, payload)"))
    )


def use_raw_keys(records: DataFrame) -> DataFrame:
    """Replace `object_key` with `raw_key`, the notification's key before URL decoding."""
    return records.withColumn("object_key", col("raw_key"))


def parse_upload_records(events: DataFrame) -> DataFrame:
    """Parse notifications and return the records that have a bucket and key."""
    return (
        parse_notifications(events).filter("outcome = 'ok'").drop("outcome", "payload")
    )


def parse_timestamped_uploads(events: DataFrame) -> DataFrame:
    """Parse notifications and return the records that have a bucket, a key and a valid `event_time`."""
    return parse_upload_records(events).filter("event_time IS NOT NULL")


def get_latest_request_per_object(records: DataFrame) -> DataFrame:
    """Return the latest notification for each object in the parsed records."""
    valid_records = records.filter("outcome = 'ok'").select(
        *IMAGE_KEY, *NOTIFICATION_ORDER
    )
    return latest_per_key(valid_records, IMAGE_KEY, NOTIFICATION_ORDER)


def get_latest_uploads(events: DataFrame) -> DataFrame:
    """Return the latest upload for each raw key, with the key's first upload time and count of distinct upload times."""
    order_cols = ["event_time", "event_id", "record_pos"]
    return latest_per_key(
        use_raw_keys(parse_timestamped_uploads(events)).select(
            *IMAGE_KEY, "event_id", "event_time", "size_bytes", "record_pos"
        ),
        IMAGE_KEY,
        order_cols,
        n_uploads=count_distinct("event_time"),
        first_event_time=F.min("event_time"),
    ).drop("record_pos")


def audit_notification_coverage(objects: DataFrame, events: DataFrame) -> DataFrame:
    """Check whether each object would be processed by a handler that reads only first records and does not decode keys.

    `finding` is `reached`, `encoded_key`, `later_record` or `never_announced`.
    """
    notification_stats = (
        parse_upload_records(events)
        .groupBy(*IMAGE_KEY)
        .agg(
            count_distinct("event_id").alias("n_notifications"),
            expr("bool_or(record_pos = 1) AS came_first"),
            expr("bool_or(record_pos = 1 AND raw_key = object_key) AS reached"),
        )
    )
    finding = (
        when(col("n_notifications").isNull(), "never_announced")
        .when(col("reached"), "reached")
        .when(col("came_first"), "encoded_key")
        .otherwise("later_record")
    )
    return (
        objects.select(*IMAGE_KEY)
        .join(notification_stats, IMAGE_KEY, "left")
        .select(
            *IMAGE_KEY,
            zeroifnull("n_notifications").alias("n_notifications"),
            finding.alias("finding"),
        )
    )
