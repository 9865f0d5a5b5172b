"""Aggregate sentiment by day, hashtag, author and thread. `tweets` must be deduplicated and include `sentiment`."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    row_number,
    sequence,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from lensmood.functions.sentiment import SCORES, class_counts
from lensmood.functions.text import hashtags
from lensmood.functions.times import week_start
from lensmood.operators.graphs import find_roots
from lensmood.operators.timeline import (
    DEFAULT_SLICE_WIDTH,
    build_date_spine,
    with_time_slices,
)
from lensmood.workspace import materialize

# HyperLogLog sketches with 2^14 registers: about 8 kB each, with a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def net_sentiment() -> Column:
    """Return the positive minus the negative tweet count, as a fraction of `n_tweets`."""
    return expr("(n_positive - n_negative) / n_tweets")


def sum_class_counts() -> list[Column]:
    """Return aggregate expressions that roll up `n_tweets` and the four class counts from finer-grained groups."""
    return [F.sum(f"n_{name}").alias(f"n_{name}") for name in ("tweets", *SCORES)]


def compute_daily_trend(tweets: DataFrame, window_days: int = 7) -> DataFrame:
    """Count tweets per class for every date, with daily net sentiment and rolling net sentiment over `window_days` days."""
    daily = materialize(
        tweets.groupBy(to_date("posted_at").alias("post_date")).agg(
            *class_counts(), expr("count_if(sentiment IS NULL) AS n_unscored")
        )
    )
    net_count = expr("n_positive - n_negative")
    n_scored = expr("n_positive + n_negative + n_neutral + n_mixed")
    rolling = (
        daily.withColumn(
            "post_date",
            explode(sequence("post_date", date_add("post_date", window_days - 1))),
        )
        .groupBy("post_date")
        .agg(try_divide(F.sum(net_count), F.sum(n_scored)).alias(f"net_{window_days}d"))
    )
    return (
        build_date_spine(daily, "post_date")
        .join(daily, "post_date", "left")
        .fillna(0)
        .withColumn("net_sentiment", try_divide(net_count, n_scored))
        .join(rolling, "post_date", "left")
    )


def aggregate_by_hashtag(tweets: DataFrame) -> DataFrame:
    """Compute tweet, distinct author and class counts, and net sentiment, per hashtag."""
    n_tweets, *class_totals = sum_class_counts()
    return (
        tweets.select(
            explode(hashtags("tweet")).alias("hashtag"), "author_id", "sentiment"
        )
        .groupBy("hashtag", "author_id")
        .agg(count("*").alias("n_tweets"), *class_counts())
        .groupBy("hashtag")
        .agg(n_tweets, count("author_id").alias("n_authors"), *class_totals)
        .withColumn("net_sentiment", net_sentiment())
    )


def build_author_profiles(
    tweets: DataFrame, slice_width: timedelta = DEFAULT_SLICE_WIDTH
) -> DataFrame:
    """Compute each author's positive-to-negative transition count, longest negative run and latest class.

    To limit skew from high-volume authors, tweets are sorted only within time slices. Each slice records its
    leading (`head`) and trailing (`tail`) negative run lengths, which are used to merge runs across slices.
    """
    slice_window = Window.partitionBy("author_id", "slice").orderBy(
        "posted_at", "tweet_id"
    )
    is_negative = col("sentiment") == "NEGATIVE"
    position = col("place")
    authored_tweets = tweets.filter("author_id IS NOT NULL").select(
        "author_id", "posted_at", "tweet_id", "sentiment"
    )
    slice_stats = (
        with_time_slices(authored_tweets, ["author_id"], col("posted_at"), slice_width)
        .withColumnRenamed("_slice", "slice")
        .withColumns(
            {
                "place": row_number().over(slice_window),
                "before": lag("sentiment").over(slice_window),
            }
        )
        .withColumn(
            "run",
            position
            - zeroifnull(F.max(when(~is_negative, position)).over(slice_window)),
        )
        .groupBy("author_id", "slice")
        .agg(
            count("*").alias("n_tweets"),
            count_if(is_negative).alias("n_negative"),
            count_if(is_negative & (col("before") == "POSITIVE")).alias("n_turns"),
            expr("max(run) AS longest"),
            expr("count_if(run = place) AS head"),
            expr("max_by(run, place) AS tail"),
            expr("max_by(sentiment, place) AS last_class"),
            expr("max(posted_at) AS last_posted_at"),
        )
    )
    author_window = Window.partitionBy("author_id").orderBy("slice")
    preceding_window = author_window.rowsBetween(Window.unboundedPreceding, -1)
    last_break = F.max(
        expr("if(tail < n_tweets, n_earlier + n_tweets - tail, NULL)")
    ).over(preceding_window)
    return (
        slice_stats.withColumn(
            "n_earlier", zeroifnull(F.sum("n_tweets").over(preceding_window))
        )
        .withColumns(
            {
                "last_break": zeroifnull(last_break),
                "before": lag("last_class").over(author_window),
            }
        )
        .groupBy("author_id")
        .agg(
            expr("sum(n_tweets) AS n_tweets"),
            expr("sum(n_negative) AS n_negative"),
            expr(
                "sum(n_turns) + count_if(head > 0 AND before = 'POSITIVE') AS n_turns"
            ),
            expr(
                "max(greatest(longest, n_earlier - last_break + head)) AS longest_negative_run"
            ),
            expr("max_by(last_class, slice) AS last_class"),
            expr("max(last_posted_at) AS last_posted_at"),
        )
    )


def summarise_reply_threads(tweets: DataFrame) -> DataFrame:
    """Compute the size, depth and sentiment of each thread of two or more tweets. `sentiment` may be null.

    A reply is linked to its parent only if the parent exists and is older, which prevents cycles.
    """
    posts = materialize(
        tweets.select("tweet_id", "reply_to_id", "posted_at", "sentiment")
    )
    parent_edges = (
        posts.join(
            posts.selectExpr("tweet_id AS reply_to_id", "posted_at AS parent_at"),
            "reply_to_id",
        )
        .filter(
            "parent_at < posted_at OR (parent_at = posted_at AND reply_to_id < tweet_id)"
        )
        .selectExpr("tweet_id AS node", "reply_to_id AS parent")
    )
    reply_stats = (
        find_roots(parent_edges)
        .join(posts, expr("node = tweet_id"))
        .groupBy("root")
        .agg(
            expr("count(*) AS n_replies"),
            expr("int(max(depth)) AS max_depth"),
            expr(
                "max_by(sentiment, if(sentiment IS NULL, NULL, struct(posted_at, tweet_id))) AS last_reply"
            ),
            *class_counts(),
        )
    )
    return reply_stats.join(posts, expr("root = tweet_id")).selectExpr(
        "root AS root_id",
        "n_replies + 1 AS n_tweets",
        "max_depth",
        "n_positive + int(sentiment <=> 'POSITIVE') AS n_positive",
        "n_negative + int(sentiment <=> 'NEGATIVE') AS n_negative",
        "sentiment AS root_class",
        "coalesce(last_reply, sentiment) AS last_class",
    )


def build_daily_author_sketches(tweets: DataFrame) -> DataFrame:
    """Compute the tweet count and a mergeable HyperLogLog sketch of authors for each class and date."""
    return (
        tweets.filter("author_id IS NOT NULL")
        .groupBy("sentiment", to_date("posted_at").alias("post_date"))
        .agg(
            count("*").alias("n_tweets"),
            hll_sketch_agg("author_id", SKETCH_LG_CONFIG_K).alias("authors"),
        )
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into tweet counts and approximate distinct authors per class at `day`, `week` and `all` grain."""
    return (
        sketches.withColumn("monday", week_start(col("post_date")))
        .selectExpr(
            "*",
            "stack(3, 'day', post_date, 'week', monday, 'all', NULL) AS (grain, period)",
        )
        .groupBy("sentiment", "grain", "period")
        .agg(
            coalesce("period", F.min("post_date")).alias("period_start"),
            F.sum("n_tweets").alias("n_tweets"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors"),
        )
        .drop("period")
    )
