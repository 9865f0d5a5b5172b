"""Jobs that ingest raw inputs into typed tables and quarantine invalid records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from lensmood.functions.text import is_scorable
from lensmood.operators.errors import split_valid_and_failed
from lensmood.operators.notifications import parse_notifications
from lensmood.operators.service_health import with_call_errors
from lensmood.sources.csv_records import read_csv_records
from lensmood.sources.store import ResultStore
from lensmood.workspace import materialize

TWEET_EXPORT_SCHEMA = (
    "tweet_id bigint, posted_at timestamp_ntz, lang string, tweet string"
)


def ingest_notifications(events: DataFrame, output: str) -> ResultStore:
    """Save records that reference an object to `records`, and the rest to `quarantine` with their payload."""
    records = (
        parse_notifications(events)
        .distinct()
        .withColumn("error", expr("nullif(outcome, 'ok')"))
    )
    store = ResultStore(events.sparkSession, output)
    with store.commit() as commit:
        commit.save_split("records", "quarantine", records)
    return store


def ingest_label_calls(calls: DataFrame, output: str) -> ResultStore:
    """Deduplicate labelling calls and save valid ones to `good` and the rest to `failed` with an `error`."""
    store = ResultStore(calls.sparkSession, output)
    with store.commit() as commit:
        commit.save_split("good", "failed", with_call_errors(calls))
    return store


def ingest_csv(
    spark: SparkSession,
    path: str,
    output: str,
    schema: str = TWEET_EXPORT_SCHEMA,
    id_column: str = "tweet_id",
    text_column: str = "tweet",
) -> ResultStore:
    """Load a CSV export into the `texts` table, deduplicated by id and with the text unmodified.

    The id and text columns are renamed to `tweet_id` and `tweet`; `n_copies` and `scorable` are added.
    Records go to `quarantine` if they cannot be parsed (`malformed`), have a null id (`no_id`), or differ
    from another record with the same id (`conflicting_id`).
    """
    error = expr(
        "CASE WHEN bad_record IS NOT NULL THEN 'malformed' WHEN tweet_id IS NULL THEN 'no_id' END"
    )
    records = read_csv_records(spark, path, schema).withColumnsRenamed(
        {id_column: "tweet_id", text_column: "tweet"}
    )
    valid, invalid = split_valid_and_failed(records.withColumn("error", error))
    data_columns = [f"`{name}`" for name in valid.drop("bad_record").columns]
    deduplicated = materialize(
        valid.groupBy(data_columns).agg(count("*").alias("n_copies"))
    )
    conflicting_ids = materialize(
        deduplicated.groupBy("tweet_id").agg(count("*").alias("n")).filter("n > 1")
    )
    texts = deduplicated.join(conflicting_ids, "tweet_id", "left_anti").withColumn(
        "scorable", is_scorable("tweet")
    )
    conflicting_records = valid.join(
        conflicting_ids, "tweet_id", "left_semi"
    ).withColumn("error", lit("conflicting_id"))
    store = ResultStore(spark, output)
    with store.commit() as commit:
        commit.save("texts", texts)
        commit.save("quarantine", invalid.unionByName(conflicting_records))
    return store


def texts_from_list(spark: SparkSession, texts: Sequence[str]) -> DataFrame:
    """Create a DataFrame from a short list of texts. `tweet_id` is the 1-based index, so duplicates stay distinct."""
    return spark.createDataFrame(
        list(enumerate(texts, 1)), "tweet_id bigint, tweet string"
    )
