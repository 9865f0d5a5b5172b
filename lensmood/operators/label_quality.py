"""Evaluate labelling model versions against each other and against human reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from lensmood.functions.labels import MIN_CONFIDENCE
from lensmood.operators import IMAGE_KEY
from lensmood.operators.candidates import (
    VERSIONED_IMAGE_KEY,
    filter_confident_candidates,
    image_labels,
)
from lensmood.operators.partitioning import packed
from lensmood.operators.ranking import with_descending_running_totals
from lensmood.workspace import materialize


def filter_conclusive_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the reviews with a definite (non-null) `is_present` verdict."""
    return reviews.filter("is_present IS NOT NULL")


def version_scores(candidates: DataFrame) -> DataFrame:
    """Return the maximum valid confidence per model version, image and label, with no threshold applied."""
    return image_labels(candidates, 0, VERSIONED_IMAGE_KEY)


def compute_version_drift(
    candidates: DataFrame,
    old_version: str,
    new_version: str,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Count the images that keep, lose and gain each label between two versions, among images scored by both.

    The `mean_<version>` columns average only the images where both versions have a score for the label.
    """
    is_old = col("model_version") == old_version
    is_new = col("model_version") == new_version
    scored_by_both = (
        candidates.groupBy(packed(*IMAGE_KEY))
        .agg((F.max(is_old) & F.max(is_new)).alias("by_both"))
        .filter("by_both")
    )
    in_old, in_new = (
        coalesce(col(name) >= min_confidence, lit(False))
        for name in ("old_score", "new_score")
    )
    return (
        filter_confident_candidates(candidates, 0)
        .groupBy(*IMAGE_KEY, "label_name")
        .agg(
            F.max(when(is_old, col("confidence"))).alias("old_score"),
            F.max(when(is_new, col("confidence"))).alias("new_score"),
        )
        .join(scored_by_both.select("key.*"), IMAGE_KEY)
        .groupBy("label_name")
        .agg(
            count_if(in_old & in_new).alias("n_both"),
            count_if(in_old & ~in_new).alias("n_lost"),
            count_if(~in_old & in_new).alias("n_gained"),
            try_divide(count_if(in_old & in_new), count_if(in_old | in_new)).alias(
                "agreement"
            ),
            expr("avg(if(new_score IS NULL, NULL, old_score))").alias(
                f"mean_{old_version}"
            ),
            expr("avg(if(old_score IS NULL, NULL, new_score))").alias(
                f"mean_{new_version}"
            ),
        )
        .filter("agreement IS NOT NULL")
    )


def compute_precision_recall(
    candidates: DataFrame, reviews: DataFrame, threshold: int = MIN_CONFIDENCE
) -> DataFrame:
    """Compute the confusion matrix, precision and recall at `threshold`, and average precision per version and label.

    A version is evaluated on the reviews of every image it scored. A label it did not predict scores 0.
    """
    group_cols = ["model_version", "label_name"]
    counts_by_score = materialize(
        filter_conclusive_reviews(reviews)
        .join(candidates.select(*VERSIONED_IMAGE_KEY).distinct(), IMAGE_KEY)
        .join(version_scores(candidates), [*VERSIONED_IMAGE_KEY, "label_name"], "left")
        .groupBy(*group_cols, zeroifnull("confidence").alias("score"))
        .agg(
            count_if("is_present").alias("present"),
            count_if(~col("is_present")).alias("absent"),
        )
    )
    return (
        with_descending_running_totals(
            counts_by_score,
            group_cols,
            "score",
            expr("floor(score * 100)"),
            ["present", "absent"],
        )
        .withColumn("predicted", col("score") >= threshold)
        .groupBy(*group_cols)
        .agg(
            expr("sum(if(predicted, present, 0)) AS tp"),
            expr("sum(if(predicted, absent, 0)) AS fp"),
            expr("sum(if(predicted, 0, present)) AS fn"),
            expr("sum(if(predicted, 0, absent)) AS tn"),
            expr(
                "sum(present * (present_so_far / (present_so_far + absent_so_far))) AS summed_precision"
            ),
        )
        .withColumns(
            {
                f"precision_at_{threshold}": expr("try_divide(tp, tp + fp)"),
                f"recall_at_{threshold}": expr("try_divide(tp, tp + fn)"),
                "average_precision": expr("try_divide(summed_precision, tp + fn)"),
            }
        )
        .drop("summed_precision")
    )


def compute_auc(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row with the ROC `auc`: the probability that a positive example scores above a negative one.

    Ties count as half. Confidences are rounded to two decimals, so the global window sorts at most 10,001 rows.
    """
    counts_by_score = (
        scores.join(filter_conclusive_reviews(reviews), [*IMAGE_KEY, "label_name"])
        .groupBy(F.round("confidence", 2).alias("level"))
        .agg(
            count_if("is_present").alias("present"),
            count_if(~col("is_present")).alias("absent"),
        )
    )
    negatives_below = F.sum("absent").over(Window.orderBy("level")) - col("absent") / 2
    return counts_by_score.withColumn("beaten", negatives_below).selectExpr(
        "zeroifnull(sum(present + absent)) AS n_verdicts",
        "try_divide(sum(present * beaten), double(sum(present)) * sum(absent)) AS auc",
    )
