"""Label statistics for an image collection, including the effect of the confidence threshold and label cap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from lensmood.operators import IMAGE_KEY
from lensmood.operators.candidates import (
    VERSIONED_IMAGE_KEY,
    filter_confident_candidates,
    image_labels,
    image_labels_with_unlabelled,
)
from lensmood.operators.ranking import top_k_per_group
from lensmood.workspace import materialize

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_label_frequencies(candidates: DataFrame) -> DataFrame:
    """Compute each label's image count and share, mean confidence, count as the top label, and frequency rank."""
    labels_with_unlabelled = image_labels_with_unlabelled(candidates)
    top_label_per_image = labels_with_unlabelled.groupBy(*IMAGE_KEY).agg(
        expr(
            "min_by(label_name, struct(label_name IS NULL, -confidence, label_name)) AS label_name"
        )
    )
    totals = materialize(
        labels_with_unlabelled.unionByName(
            top_label_per_image.withColumn("leads", lit(True)), allowMissingColumns=True
        )
        .groupBy("label_name")
        .agg(
            count("confidence").alias("n_images"),
            avg("confidence").alias("mean_confidence"),
            count("leads").alias("n_leading"),
        )
    )
    # Every image has exactly one top label (null if unlabelled), so this sum is the total image count.
    total_images = totals.select(F.sum("n_leading")).scalar()
    label_totals = totals.filter("label_name IS NOT NULL")
    # The global window sorts only distinct counts, and n rows produce at most sqrt(2n) of those.
    cumulative_label_count = F.sum("count").over(Window.orderBy(desc("n_images")))
    ranks = (
        label_totals.groupBy("n_images")
        .count()
        .select(
            "n_images",
            (cumulative_label_count - col("count") + 1)
            .cast("int")
            .alias("frequency_rank"),
        )
    )
    image_share = (col("n_images") / total_images).alias("image_share")
    return label_totals.join(ranks, "n_images").select(
        "label_name",
        "n_images",
        image_share,
        "mean_confidence",
        "n_leading",
        "frequency_rank",
    )


def sweep_thresholds_and_caps(
    candidates: DataFrame,
    thresholds: Sequence[int] = range(50, 100, 5),
    caps: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Count the labels that each combination of threshold and cap would keep, per model version.

    A single pass counts each image's labels at every threshold. The caps are applied to a histogram of those counts.
    """
    threshold_counts = [
        struct(lit(threshold), count_if(col("confidence") >= threshold))
        for threshold in thresholds
    ]
    return (
        image_labels_with_unlabelled(candidates, min(thresholds), VERSIONED_IMAGE_KEY)
        .groupBy(*VERSIONED_IMAGE_KEY)
        .agg(array(*threshold_counts).alias("counts"))
        .select("model_version", inline("counts").alias("min_confidence", "passing"))
        .groupBy("model_version", "min_confidence", "passing")
        .agg(count("*").alias("images"))
        .withColumn("max_labels", explode(lit(list(caps))))
        .groupBy("model_version", "min_confidence", "max_labels")
        .agg(
            expr("sum(images) AS n_images"),
            expr("sum(images * least(passing, max_labels)) AS n_labels"),
            expr("sum(if(passing = 0, images, 0)) AS n_unlabelled"),
            expr("sum(if(passing > max_labels, images, 0)) AS n_capped"),
        )
    )


def compute_confidence_quantiles(
    candidates: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Compute the exact count, min and max and the approximate quantiles of confidence per model version and label."""
    approx_quantiles = percentile_approx(
        "confidence", list(QUANTILES.values()), round(1 / relative_error)
    )
    return (
        filter_confident_candidates(candidates, 0)
        .groupBy("model_version", "label_name")
        .agg(
            count("*").alias("n_scores"),
            F.min("confidence").alias("lowest"),
            F.max("confidence").alias("highest"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def stratified_sample(
    candidates: DataFrame, per_stratum: int = 3, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` images for each label and ten-point confidence band, with sampling weights.

    The images with the smallest hashes are selected, so the sample is independent of row order and task retries.
    """
    stratum_cols = ["label_name", "band"]
    banded_labels = image_labels(candidates).withColumn(
        "band", expr("int(least(floor(confidence) div 10, 9) * 10)")
    )
    sample_hash = xxhash64(lit(seed), *stratum_cols, *IMAGE_KEY)
    stratum_sizes = banded_labels.groupBy(*stratum_cols).agg(
        count("*").alias("n_in_stratum")
    )
    weight = col("n_in_stratum") / least("n_in_stratum", lit(per_stratum))
    return (
        top_k_per_group(
            banded_labels,
            stratum_cols,
            [sample_hash, *IMAGE_KEY],
            per_stratum,
            "pick_no",
        )
        .join(stratum_sizes, stratum_cols)
        .select(
            *stratum_cols, "pick_no", *IMAGE_KEY, "n_in_stratum", weight.alias("weight")
        )
    )
