"""Multinomial naive Bayes over the four sentiment classes, stored as a table of word counts.

The vocabulary is never collected to the driver or truncated: training is one aggregation and scoring is one join.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    exp,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    log,
    when,
)

from lensmood.functions.sentiment import SCORES, class_counts, score_struct, score_sum
from lensmood.functions.text import negation_aware_words, words

TOKENIZERS: dict[str, Callable[[str], Column]] = {
    "words": words,
    "negation_aware": negation_aware_words,
}
MIN_PROBABILITY = 1e-12

# Log-likelihoods are summed in fixed point, as two integers, so the result is independent of row order.
_FIXED_POINT_SCALE = float(1 << 24)


def count_words(examples: DataFrame, tokenizer: str = "words") -> DataFrame:
    """Build the model by counting each word's occurrences per class in texts labelled with `sentiment`.

    The row with a null word holds the number of texts per class.
    """
    tokens = array_append(TOKENIZERS[tokenizer]("tweet"), lit(None).cast("string"))
    counts = (
        examples.select("sentiment", explode(tokens).alias("word"))
        .groupBy("word")
        .agg(*class_counts())
    )
    return counts.withColumn("tokenizer", lit(tokenizer))


class NaiveBayesScorer:
    """Computes posterior probabilities from a `count_words` table with add-one smoothing, ignoring unseen words."""

    def __init__(self, model: DataFrame):
        totals = model.selectExpr(
            "count(word) AS vocabulary",
            "coalesce(max(tokenizer), 'words') AS tokenizer",
            *(
                f"zeroifnull(sum(if(word IS NULL, n_{name}, 0))) AS {name}_texts"
                for name in SCORES
            ),
            *(
                f"zeroifnull(sum(if(word IS NULL, 0, n_{name}))) AS {name}_words"
                for name in SCORES
            ),
        ).first()
        self.tokenize = TOKENIZERS[totals["tokenizer"]]
        self.log_priors = {
            name: math.log(totals[f"{name}_texts"] + 1) for name in SCORES
        }
        denominators = {
            name: max(1, totals[f"{name}_words"] + totals["vocabulary"])
            for name in SCORES
        }
        self.log_likelihoods = model.select(
            "word",
            *(
                (
                    log((col(f"n_{name}") + 1) / denominators[name])
                    * _FIXED_POINT_SCALE
                ).alias(name)
                for name in SCORES
            ),
        )

    def __call__(self, texts: DataFrame) -> DataFrame:
        return texts.join(self.scores(texts), "tweet_id")

    def scores(self, texts: DataFrame) -> DataFrame:
        """Return only `tweet_id` and `scores`, avoiding the join back to `texts`."""

        def log_joint(name: str) -> Column:
            integer_part = f"bigint({name})"
            fractional_part = (
                f"bigint(({name} - bigint({name})) * {_FIXED_POINT_SCALE}D)"
            )
            return (
                expr(
                    f"zeroifnull(sum({integer_part}) + sum({fractional_part}) / {_FIXED_POINT_SCALE}D) / {_FIXED_POINT_SCALE}D"
                )
                + self.log_priors[name]
            )

        def probability(name: str) -> Column:
            posterior = col("odds")[name] / score_sum(col("odds"))
            return when(posterior >= MIN_PROBABILITY, posterior).otherwise(0.0)

        return (
            texts.select(
                "tweet_id", explode_outer(self.tokenize("tweet")).alias("word")
            )
            .join(self.log_likelihoods, "word", "left")
            .groupBy("tweet_id")
            .agg(*(log_joint(name).alias(name) for name in SCORES))
            .withColumn(
                "odds", score_struct(lambda name: exp(col(name) - greatest(*SCORES)))
            )
            .select("tweet_id", score_struct(probability).alias("scores"))
        )
