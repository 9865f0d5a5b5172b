"""Queries that evaluate the quality of the sentiment service."""

from pyspark.sql import DataFrame, SparkSession

from lensmood.jobs.sentiment import classify
from lensmood.models.lexicon import LexiconScorer
from lensmood.operators import sentiment_quality
from lensmood.operators.sentiment_responses import (
    audit_responses,
    join_tweet_sentiment,
    get_latest_tweet_scores,
)
from lensmood.sources.tables import Tables


def sentiment_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each response is complete, its scores sum to one, and its class has the highest score."""
    return audit_responses(Tables(spark, data_dir).spread("sentiment_responses"))


def sentiment_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of service predictions against human reviews, per declared language."""
    tables = Tables(spark, data_dir)
    tweets = join_tweet_sentiment(
        tables["tweets"], tables.spread("sentiment_responses")
    )
    return sentiment_quality.compute_confusion_matrix(tweets, tables["tweet_reviews"])


def sentiment_score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the service's scores are calibrated as probabilities."""
    tables = Tables(spark, data_dir)
    return sentiment_quality.compute_calibration(
        get_latest_tweet_scores(tables.spread("sentiment_responses")),
        tables["tweet_reviews"],
    )


def sentiment_scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the English lexicon scorer and the service, per declared language."""
    tables = Tables(spark, data_dir)
    tweets = join_tweet_sentiment(
        tables["tweets"].filter("tweet <> ''"), tables.spread("sentiment_responses")
    )
    predictions = classify(
        tweets.withColumnRenamed("sentiment", "service_class"),
        LexiconScorer(tables["sentiment_lexicon"]),
    )
    return sentiment_quality.agreement(predictions, "sentiment", "service_class")


def sentiment_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 20 most uncertain unreviewed predictions per day."""
    tables = Tables(spark, data_dir)
    scores = get_latest_tweet_scores(tables.spread("sentiment_responses"))
    return sentiment_quality.select_uncertain_tweets(
        tables["tweets"], scores, tables["tweet_reviews"]
    )
