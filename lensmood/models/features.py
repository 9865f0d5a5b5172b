"""Feature hashing for term arrays, avoiding a vocabulary that could be truncated or exceed one machine's memory."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    explode,
    expr,
    unwrap_udt,
)

FEATURES_PER_TERM = 8
# Hash collisions increase once this cap is reached, but no terms are dropped.
MAX_FEATURES = 1 << 18


def build_term_hasher(df: DataFrame, terms_col: str, binary: bool = False) -> HashingTF:
    """Return a `HashingTF` from the array column `terms_col` to `features`, sized to keep collisions rare."""
    (n_terms,) = (
        df.select(explode(terms_col).alias("term"))
        .agg(approx_count_distinct("term"))
        .first()
    )
    n_features = min(
        1 << max((FEATURES_PER_TERM * n_terms).bit_length(), 10), MAX_FEATURES
    )
    return HashingTF(
        inputCol=terms_col, outputCol="features", numFeatures=n_features, binary=binary
    )


def most_frequent_terms(df: DataFrame, hasher: HashingTF) -> DataFrame:
    """Map each `feature` index in use to the most frequent `term` that hashes to it."""
    terms_col = hasher.getInputCol()
    counts = df.select(explode(terms_col).alias("term")).groupBy("term").count()
    feature = unwrap_udt("features")["indices"][0].alias("feature")
    hashed = hasher.transform(counts.withColumn(terms_col, array("term")))
    return hashed.groupBy(feature).agg(
        expr("min_by(term, struct(-count, term)) AS term")
    )
