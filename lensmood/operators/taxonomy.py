"""Operators that join image labels to a taxonomy of categories, parent labels and aliases.

Spark broadcasts the taxonomy while its measured size is below the session's broadcast threshold.
Above that, adaptive query execution splits the join partitions that are skewed by common labels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    lower,
    zeroifnull,
)

from lensmood.operators import IMAGE_KEY
from lensmood.operators.candidates import filter_confident_candidates, image_labels
from lensmood.operators.graphs import shortest_paths
from lensmood.operators.ranking import top_k_per_group

NO_CATEGORY = "(none)"


def compute_category_totals(candidates: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count distinct images, labels and image-label pairs by bucket and category, with all subtotals.

    Subtotal rows have a null in each rolled-up column. Images and labels are pre-aggregated, so
    the cube expands those counts rather than the individual pairs.
    """
    group_cols = ["bucket_name", "category"]

    def with_category(df: DataFrame) -> DataFrame:
        categories = taxonomy.select("label_name", "category")
        return df.join(categories, "label_name", "left").fillna(
            {"category": NO_CATEGORY}
        )

    pairs = image_labels(candidates)
    label_counts = (
        with_category(pairs.groupBy("bucket_name", "label_name").count())
        .cube(*group_cols)
        .agg(
            count_distinct("label_name").alias("n_labels"),
            F.sum("count").alias("n_pairs"),
        )
    )
    image_counts = (
        with_category(pairs)
        .groupBy(*IMAGE_KEY)
        .agg(collect_set("category").alias("categories"))
        .selectExpr(
            "bucket_name", "explode(array_append(categories, string(NULL))) AS category"
        )
        .groupBy(*group_cols)
        .count()
        .groupingSets([group_cols, ["category"]], *group_cols)
        .agg(F.sum("count").alias("n_images"))
    )
    grand_total_row = candidates.sparkSession.sql("SELECT string(NULL) AS bucket_name")
    return (
        image_counts.unionByName(label_counts, allowMissingColumns=True)
        .unionByName(grand_total_row, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *(
                zeroifnull(F.max(name)).alias(name)
                for name in ("n_images", "n_labels", "n_pairs")
            )
        )
    )


def build_search_index(
    candidates: DataFrame, taxonomy: DataFrame, hits_per_term: int = 20
) -> DataFrame:
    """Map each lowercased label name or alias to its top images by confidence and its total match count."""
    matches = (
        filter_confident_candidates(candidates)
        .join(taxonomy.select("label_name", "aliases"), "label_name", "left")
        .withColumn(
            "term",
            expr("explode(array_prepend(coalesce(aliases, array()), label_name))"),
        )
        .filter("term IS NOT NULL")
        .groupBy(lower("term").alias("term"), *IMAGE_KEY)
        .agg(F.max("confidence").alias("confidence"))
    )
    match_counts = matches.groupBy("term").agg(count("confidence").alias("n_matches"))
    return (
        top_k_per_group(
            matches,
            ["term"],
            [desc("confidence"), *IMAGE_KEY],
            hits_per_term,
            "hit_rank",
        )
        .join(match_counts, "term")
        .select("term", "hit_rank", *IMAGE_KEY, "confidence", "n_matches")
    )


def with_ancestors(candidates: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Expand each image's labels with their ancestors, keeping the minimum distance and maximum confidence."""
    edges = taxonomy.selectExpr("label_name AS source", "explode(parents) AS target")
    ancestors = shortest_paths(edges).withColumnRenamed("source", "label_name")
    labels = image_labels(candidates)
    return (
        labels.join(ancestors, "label_name")
        .unionByName(labels.selectExpr("*", "label_name AS target", "0 AS steps"))
        .groupBy(*IMAGE_KEY, col("target").alias("label_name"))
        .agg(F.min("steps").alias("n_steps"), F.max("confidence").alias("confidence"))
    )
