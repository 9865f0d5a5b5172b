"""Suggest missing labels for images, using association rules mined from all images.

There are many times more votes than labels, so votes are aggregated on numeric keys: a surrogate `id` for each
image and a 64-bit hash for each label. Names are joined back only after the top suggestions are selected.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    size,
    xxhash64,
)

from lensmood.operators import IMAGE_KEY
from lensmood.operators.candidates import image_labels
from lensmood.operators.cooccurrence import count_label_pairs
from lensmood.operators.partitioning import broadcast_if_small, get_task_count
from lensmood.operators.ranking import top_k_per_group
from lensmood.workspace import materialize


def suggest_labels(
    candidates: DataFrame, per_image: int = 3, min_rule_confidence: float = 0.1
) -> DataFrame:
    """Return the `per_image` most likely missing labels for each labelled image, ranked best first.

    A rule A -> B is used if at least `min_rule_confidence` of the images with A also have B. A label's score is
    the sum of the confidences of the image's matching rules. Remaining slots fall back to the most frequent
    labels: for an image with n labels, the top n + `per_image` always include enough that it lacks.
    """
    labels = materialize(image_labels(candidates).drop("confidence"))
    images = materialize(
        labels.groupBy(*IMAGE_KEY)
        .agg(collect_list(xxhash64("label_name")).alias("labels"))
        .withColumns(
            {"id": monotonically_increasing_id(), "reach": size("labels") + per_image}
        )
    )
    label_counts = (
        labels.groupBy("label_name").count().withColumn("label", xxhash64("label_name"))
    )
    existing_label_exclusions = label_counts.selectExpr(
        "label AS cue", "label", "double('-inf') AS vote"
    )
    fallback_rules = _suggest_popular_labels(
        label_counts, images.select(F.max("reach")).first()[0] or 0
    )
    rules = (
        _mine_association_rules(labels, min_rule_confidence)
        .unionByName(fallback_rules)
        .unionByName(existing_label_exclusions)
    )
    scored = (
        images.repartition(get_task_count(images.sparkSession), "id")
        .selectExpr("id", "explode(concat(labels, sequence(1L, reach))) AS cue")
        .join(broadcast_if_small(rules), "cue")
        .groupBy("id", "label")
        .agg(expr("float(sum(vote)) AS score"))
        .filter("score > 0")
    )
    return (
        top_k_per_group(
            scored, ["id"], [desc("score"), "label"], per_image, "suggestion_rank"
        )
        .join(images, "id")
        .join(label_counts, "label")
        .select(*IMAGE_KEY, "suggestion_rank", "label_name")
    )


def _mine_association_rules(labels: DataFrame, min_confidence: float) -> DataFrame:
    """Return association rules with the antecedent as `cue`, the consequent as `label` and the confidence as `vote`."""
    return (
        count_label_pairs(labels)
        .selectExpr(
            "xxhash64(label_a) AS a", "xxhash64(label_b) AS b", "n_both", "n_a", "n_b"
        )
        .selectExpr(
            "stack(2, a, b, n_both / n_a, b, a, n_both / n_b) AS (cue, label, vote)"
        )
        .filter(col("vote") >= min_confidence)
    )


def _suggest_popular_labels(label_counts: DataFrame, top_n: int) -> DataFrame:
    """Return fallback rules with a label's frequency rank as `cue` and a `vote` too small to outweigh a mined rule."""
    order = [desc("count"), "label_name"]
    ranked = (
        label_counts.orderBy(*order)
        .limit(top_n)
        .withColumn("cue", row_number().over(Window.orderBy(*order)))
    )
    return ranked.selectExpr("cue", "label", "1e-6 / cue AS vote")
