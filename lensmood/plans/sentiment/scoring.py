"""Queries that score tweet sentiment using a lexicon, service responses or a trained model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lensmood.functions.sentiment import top_class
from lensmood.jobs.reporting import publish_report
from lensmood.jobs.sentiment import (
    read_sentiment_json,
    score_from_responses,
    score_tweets,
)
from lensmood.jobs.training import train_sentiment_model
from lensmood.models.lexicon import LexiconScorer, score_by_declared_language
from lensmood.operators import reports
from lensmood.operators.sentiment_quality import get_human_classes
from lensmood.operators.sentiment_responses import (
    deduplicate_tweets,
    parse_responses,
    tweet_classes,
    get_latest_tweet_scores,
)
from lensmood.sources.tables import Tables
from lensmood.workspace import new_folder

TRAINING_CUTOFF = datetime(2025, 3, 24)


def detect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four unrounded English lexicon scores for each non-empty tweet."""
    tables = Tables(spark, data_dir)
    tweets = deduplicate_tweets(tables["tweets"].filter("tweet <> ''"))
    return LexiconScorer(tables["sentiment_lexicon"])(tweets).select(
        "tweet_id", "scores.*"
    )


def score_tweet_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every tweet with the English lexicon, write the results as JSON, and return the records."""
    tables = Tables(spark, data_dir)
    store = score_tweets(
        tables["tweets"],
        LexiconScorer(tables["sentiment_lexicon"]),
        new_folder(spark, "sentiment"),
    )
    return read_sentiment_json(store).select(
        "tweet_id", "tweet", "sentiment", "scores.*"
    )


def sentiment_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tweet with the lexicon for its declared language, or report why it is unclassified."""
    tables = Tables(spark, data_dir)
    return score_by_declared_language(
        deduplicate_tweets(tables["tweets"]), tables["sentiment_lexicon"]
    )


def sentiment_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the class and the four unrounded scores from every valid response."""
    valid_responses = parse_responses(
        Tables(spark, data_dir).spread("sentiment_responses")
    ).filter("error IS NULL")
    return valid_responses.select(
        "response_id", "tweet_id", "sentiment", "scores.*"
    ).distinct()


def sentiment_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring class and the reported class from each tweet's latest valid response."""
    latest_scores = get_latest_tweet_scores(
        Tables(spark, data_dir).spread("sentiment_responses")
    )
    return latest_scores.withColumn(
        "top_class", top_class(latest_scores["scores"])
    ).drop("scores")


def sentiment_results_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tweet's latest valid response as JSON, and return the records."""
    tables = Tables(spark, data_dir)
    store = score_from_responses(
        tables["tweets"],
        tables.spread("sentiment_responses"),
        new_folder(spark, "sentiment"),
    )
    return read_sentiment_json(store).select(
        "tweet_id", "tweet", "sentiment", "scores.*"
    )


def sentiment_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the human-readable sentiment report, and return its lines."""
    tables = Tables(spark, data_dir)
    results = deduplicate_tweets(tables["tweets"]).join(
        get_latest_tweet_scores(tables.spread("sentiment_responses")), "tweet_id"
    )
    store = publish_report(
        reports.sentiment_blocks(results), new_folder(spark, "report")
    )
    return reports.numbered_lines(store.read("blocks"))


def sentiment_naive_bayes(
    spark: SparkSession, data_dir: str, split_at: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train naive Bayes on human-reviewed tweets from before `split_at`, and score the later tweets."""
    tables = Tables(spark, data_dir)
    training_labels = get_human_classes(tables["tweet_reviews"]).withColumnRenamed(
        "human_class", "sentiment"
    )
    store = train_sentiment_model(
        tables["tweets"], training_labels, new_folder(spark, "model"), split_at
    )
    return store.read("scores").select("tweet_id", "sentiment", "scores.*")


def sentiment_model_from_responses(
    spark: SparkSession, data_dir: str, split_at: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model on the service's predictions for tweets from before `split_at`, and score the later tweets."""
    tables = Tables(spark, data_dir)
    training_labels = tweet_classes(tables.spread("sentiment_responses"))
    store = train_sentiment_model(
        tables["tweets"],
        training_labels,
        new_folder(spark, "model"),
        split_at,
        "negation_aware",
    )
    return store.read("scores").select("tweet_id", "sentiment", "scores.*")
