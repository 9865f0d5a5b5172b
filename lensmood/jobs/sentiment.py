"""Jobs that export sentiment results as nested JSON, from a scorer or from saved service responses."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, to_date

from lensmood.functions.sentiment import SCORE_SCHEMA, round_scores, top_class
from lensmood.jobs.reporting import publish_report
from lensmood.models import Scorer
from lensmood.operators.attachments import enrich_tweets
from lensmood.operators.errors import require_no_failures, split_valid_and_failed
from lensmood.operators.reports import sentiment_blocks
from lensmood.operators.sentiment_responses import (
    deduplicate_tweets,
    get_latest_response_per_tweet,
    parse_responses,
)
from lensmood.session import run_concurrently
from lensmood.sources import exports
from lensmood.sources.store import ResultStore, Snapshot

# Schema of an exported JSON record.
JSON_RECORD_SCHEMA = (
    f"tweet_id bigint, tweet string, sentiment string, scores {SCORE_SCHEMA}"
)


def with_text_errors(tweets: DataFrame) -> DataFrame:
    """Add an `error` column set to `null_text` or `empty_text` for tweets with no text to score."""
    error = expr(
        "CASE WHEN tweet IS NULL THEN 'null_text' WHEN tweet = '' THEN 'empty_text' END"
    )
    return tweets.withColumn("error", error)


def classify(texts: DataFrame, scorer: Scorer) -> DataFrame:
    """Add the scorer's `scores` and a `sentiment` column with the highest-scoring class."""
    return scorer(texts).withColumn("sentiment", top_class(col("scores")))


def build_export_records(classified: DataFrame) -> DataFrame:
    """Select the sentiment export columns and round the scores."""
    return classified.select(
        "tweet_id", "tweet", "sentiment", round_scores(col("scores")).alias("scores")
    )


def score_tweets(
    tweets: DataFrame,
    scorer: Scorer,
    output: str,
    strict: bool = False,
    json_arrays: bool = False,
    report_path: str | None = None,
) -> ResultStore:
    """Deduplicate and score tweets, writing the results to `json`. Null and empty texts go to `quarantine`.

    With `strict`, a null or empty text raises `FailedRowsError` before anything is written. The output is
    JSON Lines or, with `json_arrays`, one array per file. If `report_path` is given, the same results are
    also published there as a text report.
    """
    tweets = tweets.select("tweet_id", "tweet")
    records = build_export_records(
        classify(deduplicate_tweets(tweets.filter("tweet <> ''")), scorer)
    )
    invalid = with_text_errors(tweets.filter("tweet IS NULL OR tweet = ''").distinct())
    if strict:
        require_no_failures(invalid)
    store = _publish_results(records, output, json_arrays, quarantine=invalid)
    if report_path is not None:
        publish_report(sentiment_blocks(read_sentiment_json(store)), report_path)
    return store


def score_from_responses(
    tweets: DataFrame,
    calls: DataFrame,
    output: str,
    strict: bool = False,
    json_arrays: bool = False,
) -> ResultStore:
    """Write the latest valid response for each tweet to `json`.

    Invalid responses go to `quarantine` with an `error`, and tweets without a result to `unscored`.
    With `strict`, an unscored tweet raises `FailedRowsError` before anything is written.
    """
    parsed = parse_responses(calls).withColumn(
        "response", expr("if(error IS NULL, NULL, response)")
    )
    valid, invalid = split_valid_and_failed(parsed)
    latest_responses = get_latest_response_per_tweet(valid, "sentiment", "scores")
    unscored = (
        tweets.select("tweet_id")
        .distinct()
        .join(latest_responses, "tweet_id", "left_anti")
    )
    unscored = unscored.withColumn("error", lit("no_valid_response"))
    if strict:
        require_no_failures(unscored)
    records = build_export_records(
        deduplicate_tweets(tweets.select("tweet_id", "tweet")).join(
            latest_responses, "tweet_id"
        )
    )
    quarantine = invalid.select(*calls.columns, "error").distinct()
    return _publish_results(
        records, output, json_arrays, quarantine=quarantine, unscored=unscored
    )


def _publish_results(
    records: DataFrame, output: str, json_arrays: bool, **tables: DataFrame
) -> ResultStore:
    write_fn = exports.write_json_arrays if json_arrays else exports.write_json
    store = ResultStore(records.sparkSession, output)
    with store.commit() as commit:
        save_tasks = [partial(commit.save, name, df) for name, df in tables.items()]
        run_concurrently(
            store.spark,
            partial(write_fn, records, commit.new_folder("json", arrays=json_arrays)),
            *save_tasks,
        )
    return store


def read_sentiment_json(snapshot: Snapshot) -> DataFrame:
    """Read the sentiment records from a snapshot's `json` folder."""
    return exports.read_json(
        snapshot.spark,
        snapshot.folder("json"),
        JSON_RECORD_SCHEMA,
        snapshot.describe("json")["arrays"],
    )


def publish_enriched_tweets(
    tweets: DataFrame,
    sentiment_calls: DataFrame,
    label_calls: DataFrame,
    output: str,
    dates: Sequence[date] | None = None,
) -> ResultStore:
    """Save `enriched_tweets` partitioned by `post_date`. Given `dates`, recompute and overwrite only those partitions."""
    if dates is not None:
        tweets = tweets.filter(to_date("posted_at").isin(list(dates)))
    enriched = enrich_tweets(tweets, sentiment_calls, label_calls).hint(
        "rebalance", "post_date"
    )
    store = ResultStore(tweets.sparkSession, output)
    with store.commit() as commit:
        commit.save_partitions("enriched_tweets", enriched, "post_date", only=dates)
    return store
