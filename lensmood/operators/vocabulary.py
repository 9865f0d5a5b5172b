"""Word and bigram statistics for sentiment classes. `tweets` must have one row per tweet, with its `sentiment`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    to_date,
)

from lensmood.functions.documents import once
from lensmood.functions.sentiment import SCORES, class_counts
from lensmood.functions.text import word_pairs, words
from lensmood.functions.times import week_start
from lensmood.operators.ranking import top_k_per_group


def find_distinctive_words(
    tweets: DataFrame,
    lexicon: DataFrame,
    words_per_class: int = 50,
    min_tweets: int = 3,
) -> DataFrame:
    """Return each class's top words by smoothed in-class to out-of-class tweet count ratio, flagging lexicon words."""
    stack_args = ", ".join(f"'{name.upper()}', n_{name}" for name in SCORES)
    ratios = (
        tweets.select(
            "sentiment", explode(array_distinct(words("tweet"))).alias("word")
        )
        .groupBy("word")
        .agg(count("*").alias("n_tweets"), *class_counts())
        .selectExpr(
            "word",
            "n_tweets",
            f"stack({len(SCORES)}, {stack_args}) AS (sentiment, n_inside)",
        )
        .filter(col("n_inside") >= min_tweets)
        .withColumn("n_outside", expr("n_tweets - n_inside"))
        .withColumn("ratio", expr("(n_inside + 1) / (n_outside + 1)"))
    )
    lexicon_words = lexicon.selectExpr(
        "lower(word) AS word", "true AS in_lexicon"
    ).distinct()
    return (
        top_k_per_group(
            ratios, ["sentiment"], [desc("ratio"), "word"], words_per_class, "word_rank"
        )
        .join(lexicon_words, "word", "left")
        .fillna({"in_lexicon": False})
        .select(
            "sentiment",
            "word_rank",
            "word",
            "n_inside",
            "n_outside",
            "ratio",
            "in_lexicon",
        )
    )


def find_frequent_bigrams(tweets: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return bigrams that make up at least `min_share` of a week's bigrams, with `n_occurrences` and `week_total`.

    Counts are exact. Map-side partial aggregation keeps frequent bigrams from causing skew.
    """
    counts = (
        tweets.select(
            week_start(to_date("posted_at")).alias("week_start"),
            once(words("tweet")).alias("words"),
        )
        .select("week_start", explode(word_pairs(col("words"))).alias("phrase"))
        .groupBy("week_start", "phrase")
        .agg(count("*").alias("n_occurrences"))
    )
    totals = counts.groupBy("week_start").agg(
        F.sum("n_occurrences").alias("week_total")
    )
    # At most 1 / min_share bigrams can reach the threshold, so the top-k limit drops none that qualify.
    top_bigrams = top_k_per_group(
        counts, ["week_start"], [desc("n_occurrences")], int(1 / min_share) + 1, "place"
    )
    return (
        top_bigrams.join(totals, "week_start")
        .filter(expr("n_occurrences / week_total") >= min_share)
        .drop("place")
    )
