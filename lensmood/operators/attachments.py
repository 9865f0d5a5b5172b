"""Join tweets to their attached images and the labels of those images."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    size,
    sort_array,
    when,
)

from lensmood.functions.labels import select_top_labels
from lensmood.functions.sentiment import SCORES, class_counts
from lensmood.operators import IMAGE_KEY
from lensmood.operators.candidates import image_labels
from lensmood.operators.label_responses import LABEL_CALL_ORDER, extract_call_labels
from lensmood.operators.sentiment_responses import join_tweet_sentiment
from lensmood.operators.sentiment_stats import net_sentiment, sum_class_counts
from lensmood.operators.timeline import as_of_join
from lensmood.workspace import materialize


def _has_image_key(entry: Column) -> Column:
    return entry["bucket_name"].isNotNull() & entry["object_key"].isNotNull()


def explode_attachments(tweets: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per tweet and attached image, including the tweet columns in `extra_cols`."""
    return tweets.select(
        "tweet_id", *extra_cols, inline(F.filter("media", _has_image_key))
    ).distinct()


def count_tweets_per_image(tweets: DataFrame) -> DataFrame:
    """Count the tweets that reference each image, as `n_tweets`."""
    return (
        explode_attachments(tweets)
        .groupBy(*IMAGE_KEY)
        .agg(count("*").alias("n_tweets"))
    )


def sentiment_by_label(
    tweets: DataFrame, sentiment_calls: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Aggregate tweet sentiment by image label, counting each tweet once per label.

    Tweets with the same set of images are pre-aggregated to avoid skew, so an image shared a million
    times is joined to its labels only once.
    """
    image_keys = sort_array(array_distinct(F.filter("media", _has_image_key)))
    tweets_with_images = tweets.filter("size(media) > 0").select(
        "tweet_id", image_keys.alias("pictures")
    )
    attachment_counts = materialize(
        join_tweet_sentiment(tweets_with_images, sentiment_calls)
        .groupBy("pictures")
        .agg(
            F.min("tweet_id").alias("first_tweet"),
            count("*").alias("n_tweets"),
            *class_counts(),
        )
        .select("*", inline("pictures"))
        .drop("pictures")
    )
    labels = image_labels(candidates)
    counts_by_label = (
        attachment_counts.join(labels, IMAGE_KEY)
        .drop(*IMAGE_KEY, "confidence")
        .distinct()
        .groupBy("label_name")
    )
    images_by_label = labels.join(
        attachment_counts.select(*IMAGE_KEY).distinct(), IMAGE_KEY
    ).groupBy("label_name")
    return (
        counts_by_label.agg(*sum_class_counts())
        .join(images_by_label.agg(count("*").alias("n_images")), "label_name")
        .withColumn("net_sentiment", net_sentiment())
        .select(
            "label_name",
            "n_tweets",
            "n_images",
            *(f"n_{name}" for name in SCORES),
            "net_sentiment",
        )
    )


def enrich_tweets(
    tweets: DataFrame, sentiment_calls: DataFrame, label_calls: DataFrame
) -> DataFrame:
    """Return one row per tweet with its sentiment and the top labels of its images as of posting time.

    A label outside an image's own top ten cannot be in the combined top ten of several images,
    so responses are truncated to their top ten before the shuffle.
    """
    labels_as_of_post = as_of_join(
        explode_attachments(tweets, "posted_at"),
        extract_call_labels(label_calls),
        IMAGE_KEY,
        "posted_at",
        LABEL_CALL_ORDER,
    )
    merged_labels = when(
        size("lists") > 1, select_top_labels("flatten(lists)")
    ).otherwise(flatten("lists"))
    tweet_labels = (
        labels_as_of_post.groupBy("tweet_id")
        .agg(
            expr("int(count(*)) AS n_images"),
            collect_list("match.labels").alias("lists"),
        )
        .withColumn("n_analysed", size("lists"))
        .withColumn("labels", merged_labels)
    )
    return (
        join_tweet_sentiment(tweets, sentiment_calls, keep_unscored=True)
        .join(tweet_labels, "tweet_id", "left")
        .selectExpr(
            "tweet_id",
            "date(posted_at) AS post_date",
            "sentiment",
            "coalesce(n_images, 0) AS n_images",
            "coalesce(n_analysed, 0) AS n_analysed",
            "coalesce(labels.name, array()) AS labels",
        )
    )
