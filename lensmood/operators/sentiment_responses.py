"""Parse and validate stored sentiment service responses, and select the latest one for each tweet.

A response has a class if it is well-formed JSON whose `Sentiment` exactly matches one of the four
classes. It is valid if, in addition, all four scores are between 0 and 1 inclusive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, when

from lensmood.functions.documents import parse_json_object
from lensmood.functions.sentiment import (
    SCORE_SCHEMA,
    SCORES,
    is_valid_sentiment,
    score_sum,
    score_values,
    top_class,
    top_score,
)
from lensmood.operators.ranking import latest_per_key

CLASS_FIELD = "Sentiment: string"
SCORE_FIELD = "SentimentScore: struct<Positive: double, Negative: double, Neutral: double, Mixed: double>"
SENTIMENT_RESPONSE_ORDER = ["scored_at", "response_id"]


def with_sentiment_class(calls: DataFrame) -> DataFrame:
    """Add `sentiment`: the response's class, or null if it has none. The scores are not parsed."""
    parsed = calls.withColumn("sentiment", parse_json_object("response", CLASS_FIELD))
    return parsed.withColumn(
        "sentiment",
        when(is_valid_sentiment("sentiment.Sentiment"), col("sentiment.Sentiment")),
    )


def parse_responses(calls: DataFrame) -> DataFrame:
    """Add the response's raw `sentiment` and `scores`, and `error`: the validation failure reason, or null if valid."""
    scores = col("scores")
    error = (
        when(col("response").isNull(), "no_response")
        .when(col("_body").isNull(), "malformed")
        .when(~is_valid_sentiment("sentiment"), "bad_class")
        .when(score_sum(scores).isNull(), "missing_score")
        .when(
            (least(*score_values(scores)) < 0) | (top_score(scores) > 1), "out_of_range"
        )
    )
    return (
        calls.withColumn(
            "_body", parse_json_object("response", f"{CLASS_FIELD}, {SCORE_FIELD}")
        )
        .selectExpr(
            "*",
            "_body.Sentiment AS sentiment",
            f"cast(_body.SentimentScore AS {SCORE_SCHEMA}) AS scores",
        )
        .withColumn("error", error)
        .drop("_body")
    )


def audit_responses(calls: DataFrame, sum_tolerance: float = 0.001) -> DataFrame:
    """Report each distinct response's first failed check as `finding`: its `error`, `bad_sum` or `class_not_top`; else `ok`."""
    scores = col("scores")
    total = score_sum(scores)
    finding = (
        when(col("error").isNotNull(), col("error"))
        .when(F.abs(total - 1) > sum_tolerance, "bad_sum")
        .when(_predicted_class_score(scores) < top_score(scores), "class_not_top")
        .otherwise("ok")
    )
    return (
        parse_responses(calls)
        .select(
            "response_id",
            "tweet_id",
            col("sentiment").alias("given_class"),
            when(total.isNotNull(), top_class(scores)).alias("top_class"),
            total.alias("score_sum"),
            finding.alias("finding"),
        )
        .distinct()
    )


def _predicted_class_score(scores: Column) -> Column:
    return coalesce(
        *(when(col("sentiment") == name.upper(), scores[name]) for name in SCORES)
    )


def get_latest_response_per_tweet(responses: DataFrame, *columns: str) -> DataFrame:
    """Return `tweet_id` and `columns` from each tweet's latest row in `responses`."""
    projected = responses.select("tweet_id", *SENTIMENT_RESPONSE_ORDER, *columns)
    return latest_per_key(projected, ["tweet_id"], SENTIMENT_RESPONSE_ORDER).drop(
        *SENTIMENT_RESPONSE_ORDER
    )


def get_latest_tweet_scores(calls: DataFrame) -> DataFrame:
    """Return `sentiment` and `scores` from each tweet's latest valid response."""
    return get_latest_response_per_tweet(
        parse_responses(calls).filter("error IS NULL"), "sentiment", "scores"
    )


def tweet_classes(calls: DataFrame) -> DataFrame:
    """Return `sentiment` from each tweet's latest response that has a class."""
    return get_latest_response_per_tweet(
        with_sentiment_class(calls).filter("sentiment IS NOT NULL"), "sentiment"
    )


def deduplicate_tweets(tweets: DataFrame) -> DataFrame:
    """Deduplicate by `tweet_id`. Rows with the same ID are identical, so it does not matter which is kept."""
    return tweets.dropDuplicates(["tweet_id"])


def join_tweet_sentiment(
    tweets: DataFrame, calls: DataFrame, keep_unscored: bool = False
) -> DataFrame:
    """Join deduplicated tweets to their latest `sentiment`. If `keep_unscored`, keep unmatched tweets with a null."""
    return deduplicate_tweets(tweets).join(
        tweet_classes(calls), "tweet_id", "left" if keep_unscored else "inner"
    )
