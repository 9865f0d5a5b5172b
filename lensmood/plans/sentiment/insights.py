"""Sentiment analytics by time, author and topic, based on the service's predicted classes."""

from pyspark.sql import DataFrame, SparkSession

from lensmood.jobs.reporting import store_author_sketches
from lensmood.jobs.sentiment import publish_enriched_tweets
from lensmood.models.topics import discover_topics
from lensmood.operators import attachments, sentiment_stats, vocabulary
from lensmood.operators.sentiment_responses import join_tweet_sentiment
from lensmood.sources.tables import Tables
from lensmood.workspace import new_folder


def _read_classified_tweets(
    spark: SparkSession, data_dir: str, keep_unscored: bool = False
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return join_tweet_sentiment(
        tables["tweets"], tables.spread("sentiment_responses"), keep_unscored
    )


def _read_negative_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_classified_tweets(spark, data_dir).filter("sentiment = 'NEGATIVE'")


def sentiment_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets per class and day, with the net sentiment and its seven-day trend."""
    return sentiment_stats.compute_daily_trend(
        _read_classified_tweets(spark, data_dir, keep_unscored=True)
    )


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tweet sentiment by hashtag."""
    return sentiment_stats.aggregate_by_hashtag(
        _read_classified_tweets(spark, data_dir)
    )


def author_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each author's sentiment, identifying shifts to negative and repeated negative tweets."""
    return sentiment_stats.build_author_profiles(
        _read_classified_tweets(spark, data_dir)
    )


def reply_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each reply thread's size, depth, and initial and final sentiment."""
    return sentiment_stats.summarise_reply_threads(
        _read_classified_tweets(spark, data_dir, keep_unscored=True)
    )


def approx_sentiment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily author sketches, and use them to estimate distinct authors per sentiment class."""
    store = store_author_sketches(
        _read_classified_tweets(spark, data_dir), new_folder(spark, "reach")
    )
    return sentiment_stats.reach(store.read("sketches"))


def sentiment_class_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most distinctive words per class, flagging whether each is in the lexicon."""
    return vocabulary.find_distinctive_words(
        _read_classified_tweets(spark, data_dir),
        Tables(spark, data_dir)["sentiment_lexicon"],
    )


def approx_complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams that make up at least 0.5% of all bigrams in each week's negative tweets."""
    return vocabulary.find_frequent_bigrams(
        _read_negative_tweets(spark, data_dir)
    ).withColumnRenamed("n_occurrences", "approx_count")


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each negative tweet's topic distribution, its dominant topic and that topic's top words."""
    topics, topic_distributions = discover_topics(
        _read_negative_tweets(spark, data_dir).filter("tweet IS NOT NULL")
    )
    tweet_topics = topic_distributions.join(
        topics.hint("broadcast"), "topic_id", "left"
    )
    return tweet_topics.select("tweet_id", "topic_id", "top_words", "topic_mix")


def sentiment_by_image_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tweet sentiment by the labels of attached images."""
    tables = Tables(spark, data_dir)
    responses = tables.spread("sentiment_responses")
    return attachments.sentiment_by_label(
        tables["tweets"], responses, tables["label_candidates"]
    )


def enriched_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tweets enriched with their sentiment class and their image labels as of posting time."""
    tables = Tables(spark, data_dir)
    sentiment_responses = tables.spread("sentiment_responses")
    label_responses = tables.spread("label_responses")
    store = publish_enriched_tweets(
        tables["tweets"],
        sentiment_responses,
        label_responses,
        new_folder(spark, "enriched"),
    )
    return store.read("enriched_tweets")
