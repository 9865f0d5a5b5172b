"""Stream-stream join that detects tweets with no successful sentiment response within a deadline."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from lensmood.functions.times import interval_literal, time_bucket
from lensmood.operators.sentiment_responses import with_sentiment_class
from lensmood.sources.store import MergeOnReadTable, Snapshot
from lensmood.streaming.run import Run

TWEET_KEYS = ["tweet_id", "posted_at"]


def _merge_call_stats(calls: DataFrame) -> DataFrame:
    return calls.groupBy(*TWEET_KEYS).agg(
        F.sum("n_calls").alias("n_calls"),
        F.max("newest").alias("newest"),
        F.max("succeeded").alias("succeeded"),
    )


TIMELY_CALLS = MergeOnReadTable("timely_calls", _merge_call_stats)


def track_overdue_tweets(
    tweets: DataFrame,
    calls: DataFrame,
    run: Run,
    deadline: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Maintain `TIMELY_CALLS`: per-tweet statistics for the calls made within `deadline` of posting.

    Only event time matters. A response may arrive before its tweet, or arrive days late and retract the overdue
    status, which a stream-stream outer join cannot do. An inner join is used instead: Spark looks up its state
    by key, and each micro-batch upserts only its own tweets and matches.
    """
    tweet_keys = tweets.select(*TWEET_KEYS)
    responses = with_sentiment_class(calls).selectExpr(
        "tweet_id",
        "scored_at",
        "response_id",
        "error_code",
        "sentiment IS NOT NULL AS succeeded",
    )
    matched = timely_calls(
        tweet_keys.dropDuplicates(), responses.dropDuplicates(["response_id"]), deadline
    )
    updates = matched.unionByName(
        tweet_keys.selectExpr("*", "0L AS n_calls", "false AS succeeded"),
        allowMissingColumns=True,
    )
    return run.start(
        updates,
        lambda batch, _, commit: TIMELY_CALLS.upsert(commit, _merge_call_stats(batch)),
    )


def find_overdue_tweets(snapshot: Snapshot) -> DataFrame:
    """Return tweets with no successful call within the deadline, with their failed call count and last error."""
    overdue = TIMELY_CALLS.read(snapshot).filter("NOT succeeded")
    return overdue.selectExpr(
        *TWEET_KEYS, "n_calls AS n_failed_calls", "newest.error_code AS last_error"
    )


def timely_calls(
    tweets: DataFrame, responses: DataFrame, deadline: timedelta
) -> DataFrame:
    """Return responses within `deadline` of their tweet. The join key includes a time bucket to reduce skew."""
    posted_bucket = time_bucket(col("posted_at"), deadline)
    return (
        responses.withColumn("slice", time_bucket(col("scored_at"), deadline))
        .join(
            tweets.withColumn(
                "slice", explode(array(posted_bucket, posted_bucket + 1))
            ),
            ["tweet_id", "slice"],
        )
        .filter(
            col("scored_at").between(
                col("posted_at"), col("posted_at") + interval_literal(deadline)
            )
        )
        .selectExpr(
            *TWEET_KEYS,
            "1L AS n_calls",
            "struct(scored_at, response_id, error_code) AS newest",
            "succeeded"
        )
    )
