"""Evaluate sentiment scorers against human reviews and against each other."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    sort_array,
    to_date,
    try_divide,
)

from lensmood.functions.sentiment import (
    CLASSES,
    SCORES,
    is_valid_sentiment,
    score_values,
)
from lensmood.operators.ranking import top_k_per_group

UNDETERMINED_LANGUAGE = "und"


def _language_or_default() -> Column:
    return coalesce("lang", lit(UNDETERMINED_LANGUAGE)).alias("lang")


def get_human_classes(reviews: DataFrame) -> DataFrame:
    """Return `tweet_id` and `human_class` for reviews with one of the four valid sentiment classes."""
    return reviews.filter(is_valid_sentiment("sentiment")).selectExpr(
        "tweet_id", "sentiment AS human_class"
    )


def compute_confusion_matrix(tweets: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the full confusion matrix of human classes against the predicted `sentiment`, per language."""
    cells_sql = ", ".join(
        f"struct('{human}', '{service}', count_if(human_class = '{human}' AND sentiment = '{service}'))"
        for human in CLASSES
        for service in CLASSES
    )

    def normalize_by(class_col: str) -> Column:
        return try_divide(
            "n_tweets", F.sum("n_tweets").over(Window.partitionBy("lang", class_col))
        )

    return (
        tweets.join(get_human_classes(reviews), "tweet_id")
        .groupBy(_language_or_default())
        .agg(expr(f"array({cells_sql}) AS cells"))
        .select(
            "lang", inline("cells").alias("human_class", "service_class", "n_tweets")
        )
        .withColumns(
            {
                "share_of_human": normalize_by("human_class"),
                "share_of_service": normalize_by("service_class"),
            }
        )
    )


def compute_calibration(
    scores: DataFrame, reviews: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compute the observed frequency in human reviews and the Brier score for each class and score bin."""
    stack_args = ", ".join(f"'{name.upper()}', scores.{name}" for name in SCORES)
    return (
        scores.join(get_human_classes(reviews), "tweet_id")
        .selectExpr(
            "human_class", f"stack({len(SCORES)}, {stack_args}) AS (sentiment, score)"
        )
        .withColumn("hit", expr("double(human_class = sentiment)"))
        .groupBy(
            "sentiment",
            expr(f"int(least(floor({n_bins} * score), {n_bins - 1}))").alias("band"),
        )
        .agg(
            expr("count(*) AS n_tweets"),
            expr("avg(score) AS mean_score"),
            expr("avg(hit) AS observed_share"),
            expr("avg((score - hit) * (score - hit)) AS brier"),
        )
    )


def agreement(tweets: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Compute the agreement rate and Cohen's kappa between two class columns, per language."""
    chance_agreement_sql = " + ".join(
        f"(count_if({first_col} = '{name}') / count(*)) * (count_if({second_col} = '{name}') / count(*))"
        for name in CLASSES
    )
    return (
        tweets.groupBy(_language_or_default())
        .agg(
            count("*").alias("n_tweets"),
            expr(f"count_if({first_col} = {second_col}) / count(*) AS agreement"),
            expr(f"{chance_agreement_sql} AS chance"),
        )
        .selectExpr(
            "lang",
            "n_tweets",
            "agreement",
            "try_divide(agreement - chance, 1 - chance) AS kappa",
        )
    )


def select_uncertain_tweets(
    tweets: DataFrame, scores: DataFrame, reviews: DataFrame, per_day: int = 20
) -> DataFrame:
    """Return each day's unreviewed tweets with the smallest `margin` between their top two scores."""
    sorted_scores = sort_array(array(*score_values(col("scores"))), asc=False)
    margins = (
        tweets.filter("tweet IS NOT NULL")
        .groupBy("tweet_id")
        .agg(to_date(F.min("posted_at")).alias("post_date"))
        .join(reviews, "tweet_id", "left_anti")
        .join(
            scores.withColumn("margin", sorted_scores[0] - sorted_scores[1]), "tweet_id"
        )
    )
    return top_k_per_group(
        margins, ["post_date"], ["margin", "tweet_id"], per_day, "queue_rank"
    ).select("post_date", "queue_rank", "tweet_id", "sentiment", "margin")
