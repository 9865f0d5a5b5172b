"""Column expressions for sentiment classes and their score structs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

# Sentiment classes, their score field names, and the number of decimal places in reported scores.
CLASSES = ("POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED")
SCORES = ("positive", "negative", "neutral", "mixed")
SCORE_DECIMALS = 4

SCORE_SCHEMA = (
    "struct<positive: double, negative: double, neutral: double, mixed: double>"
)


def is_valid_sentiment(sentiment: str) -> Column:
    """Check whether the value exactly matches one of `CLASSES`. Returns false for null."""
    return expr(f"coalesce({sentiment} IN {CLASSES}, false)")


def score_struct(score: Callable[[str], Column]) -> Column:
    """Build a struct of the four scores by calling `score` with each field name."""
    return struct(*(score(name).alias(name) for name in SCORES))


def score_values(scores: Column) -> list[Column]:
    """Return the four scores in the order of `CLASSES`."""
    return [scores[name] for name in SCORES]


def score_sum(scores: Column) -> Column:
    """Return the sum of the four scores, or null if any is null."""
    positive, negative, neutral, mixed = score_values(scores)
    return positive + negative + neutral + mixed


def top_score(scores: Column) -> Column:
    """Return the highest of the four scores."""
    return greatest(*score_values(scores))


def top_class(scores: Column) -> Column:
    """Return the class with the highest score, breaking ties alphabetically."""
    max_score = top_score(scores)
    return coalesce(
        *(when(scores[name] == max_score, name.upper()) for name in sorted(SCORES))
    )


def round_score(score: Column) -> Column:
    """Round a score for reporting, using half-even rounding."""
    return bround(score, SCORE_DECIMALS)


def round_scores(scores: Column) -> Column:
    """Round each score independently. The results may not sum to exactly 1."""
    return score_struct(lambda name: round_score(scores[name]))


def lexicon_scores(n_positive: Column, n_negative: Column) -> Column:
    """Compute normalized scores from positive and negative word counts.

    Each word has weight 2, and neutral has a constant weight of 1. Each positive-negative pair counts as mixed.
    """
    n_pairs = least(n_positive, n_negative)
    weights = {
        "positive": 2 * (n_positive - n_pairs),
        "negative": 2 * (n_negative - n_pairs),
        "neutral": lit(1),
        "mixed": 4 * n_pairs,
    }
    total_weight = 2 * (n_positive + n_negative) + 1
    return score_struct(lambda name: weights[name] / total_weight)


def class_counts() -> list[Column]:
    """Return the count aggregates `n_positive`, `n_negative`, `n_neutral` and `n_mixed` over `sentiment`."""
    return [
        expr(f"count_if(sentiment = '{name.upper()}') AS n_{name}") for name in SCORES
    ]
