"""Calibration of label confidence scores to probabilities, fitted on human reviews."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from lensmood.operators import IMAGE_KEY
from lensmood.operators.label_quality import filter_conclusive_reviews, version_scores

MAPPING_SCHEMA = "model_version string, score_level int, n_reviews bigint, n_present bigint, probability double"


def fit_calibration(candidates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fit an isotonic regression of review verdicts on integer confidence levels for each model version.

    Verdicts are pre-aggregated by level, so each fit receives at most 101 rows.
    """
    return (
        version_scores(candidates)
        .join(filter_conclusive_reviews(reviews), [*IMAGE_KEY, "label_name"])
        .groupBy("model_version", expr("int(floor(confidence))").alias("score_level"))
        .agg(count("*").alias("n_reviews"), count_if("is_present").alias("n_present"))
        .groupBy("model_version")
        .applyInArrow(_pool_adjacent_violators, MAPPING_SCHEMA)
    )


def _pool_adjacent_violators(levels: pa.Table) -> pa.Table:
    levels = levels.sort_by("score_level")
    pools: list[tuple[int, int, int]] = []
    for n_present, n_reviews in zip(
        levels["n_present"].to_pylist(), levels["n_reviews"].to_pylist()
    ):
        n_levels = 1
        while pools and pools[-1][0] * n_reviews > n_present * pools[-1][1]:
            prev_present, prev_reviews, prev_levels = pools.pop()
            n_present, n_reviews, n_levels = (
                n_present + prev_present,
                n_reviews + prev_reviews,
                n_levels + prev_levels,
            )
        pools.append((n_present, n_reviews, n_levels))
    fitted = [
        n_present / n_reviews
        for n_present, n_reviews, n_levels in pools
        for _ in range(n_levels)
    ]
    return levels.append_column("probability", pa.array(fitted, pa.float64()))
