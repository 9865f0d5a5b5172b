"""Statistical randomness tests for tokens, with p-value cutoffs that control the false discovery rate.

The combined p-value is approximately uniform for random tokens and concentrated near 0 for names,
paths and words. The tests have low power on short tokens, so a separate cutoff is fitted for each
stratum (encoding and length band), using all distinct tokens in the corpus.
"""

import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    cbrt,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    floor,
    get,
    inline,
    least,
    length,
    lit,
    log2,
    position,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from lensmood.llm.columns import bind_once, array_sum

# Character classes of each encoding, from narrowest to widest alphabet. A token uses the first encoding it matches.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "lower_base32": ("234567", ascii_lowercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "url_base64": (digits + "_-", ascii_uppercase, ascii_lowercase),
}
# Plain words and numbers, alone or joined by separators, are not treated as encoded data.
PLAIN_TOKEN_PATTERN = "^(?:[A-Z]?[a-z+/_-]*|[A-Z+/_-]*|[0-9+/_-]*)$"

MIN_CUTOFF = 0.002
P_VALUE_BINS = 100
LENGTH_BANDS_PER_DOUBLING = 2


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of the token's `stratum` (encoding and length band) and `p_value`, or null if it has no encoding."""
    encoding_matches = [
        when(
            token.rlike(f"^[{re.escape(''.join(ENCODINGS[name]))}]+$"),
            _encoding_properties(name),
        )
        for name in ENCODINGS
    ]
    length_band = floor(LENGTH_BANDS_PER_DOUBLING * log2(length(token)))

    def run_tests(encoding: Column) -> Column:
        symbol_indices = transform(
            split(token, ""), lambda symbol: position(symbol, encoding.alphabet) - 1
        )
        p_value = bind_once(
            symbol_indices, lambda values: _combined_p_value(values, encoding)
        )
        result = struct(
            concat_ws(":", encoding.label, length_band).alias("stratum"),
            p_value.alias("p_value"),
        )
        return when(encoding.isNotNull(), result)

    return when(
        ~token.rlike(PLAIN_TOKEN_PATTERN),
        bind_once(coalesce(*encoding_matches), run_tests),
    )


def looks_random(token: Column, cutoffs: dict[str, float]) -> Column:
    """Return whether the token's p-value is at or above the cutoff for its stratum."""

    def meets_cutoff(result: Column) -> Column:
        stratum_cutoffs = [
            when(result.stratum == stratum, cutoff)
            for stratum, cutoff in cutoffs.items()
        ]
        return coalesce(
            result.p_value >= coalesce(*stratum_cutoffs, lit(MIN_CUTOFF)), lit(False)
        )

    return bind_once(run_randomness_tests(token), meets_cutoff)


def fit_cutoffs(tokens: DataFrame, false_discovery_rate: float) -> dict[str, float]:
    """Fit a cutoff for each stratum of the `token` column and return those above `MIN_CUTOFF`.

    Only a histogram is collected to the driver: at most `P_VALUE_BINS` rows per stratum.
    """
    distinct_tokens = (
        tokens.filter(~col("token").rlike(PLAIN_TOKEN_PATTERN))
        .select("token")
        .distinct()
    )
    results = distinct_tokens.select(
        inline(array(run_randomness_tests(col("token"))))
    ).filter(col("p_value") >= MIN_CUTOFF)
    p_bin = least(floor(col("p_value") * P_VALUE_BINS), lit(P_VALUE_BINS - 1))
    histograms = defaultdict(lambda: [0] * P_VALUE_BINS)
    for stratum, bin_index, n_tokens in (
        results.groupBy("stratum", p_bin).count().collect()
    ):
        histograms[stratum][bin_index] = n_tokens
    cutoffs = {
        stratum: find_lowest_cutoff(counts, false_discovery_rate)
        for stratum, counts in histograms.items()
    }
    return {
        stratum: cutoff
        for stratum, cutoff in sorted(cutoffs.items())
        if cutoff > MIN_CUTOFF
    }


def find_lowest_cutoff(histogram: list[int], false_discovery_rate: float) -> float:
    """Return the lowest p-value cutoff whose estimated false discovery rate is within the target.

    Random tokens are split evenly between the lower and upper halves of the bins above a cutoff. Any excess
    in the lower half, beyond one standard deviation of sampling noise, therefore estimates the false discoveries.
    """
    for start in range(len(histogram)):
        tail_bins = histogram[start:]
        half = len(tail_bins) // 2
        n_discoveries = sum(tail_bins)
        excess = sum(tail_bins[:half]) - sum(tail_bins[len(tail_bins) - half :])
        if excess - n_discoveries**0.5 <= false_discovery_rate * n_discoveries:
            return start / len(histogram)
    return 1.0


def _encoding_properties(name: str) -> Column:
    """Return a struct of the alphabet, each symbol's class, and the probabilities that two or three symbols share a class."""
    classes = ENCODINGS[name]
    alphabet = "".join(classes)
    class_probs = [len(symbols) / len(alphabet) for symbols in classes]
    class_indices = [
        class_index for class_index, symbols in enumerate(classes) for _ in symbols
    ]
    return expr(f"""named_struct('label', '{name}', 'alphabet', '{alphabet}',
            'class_of', array({", ".join(map(str, class_indices))}),
            'shares', array({", ".join(f"{prob}D" for prob in class_probs)}),
            'two_alike', {sum(prob**2 for prob in class_probs)}D,
            'three_alike', {sum(prob**3 for prob in class_probs)}D)""")


def _combined_p_value(values: Column, encoding: Column) -> Column:
    """Combine the tests into one p-value. They are nearly independent, so their squared scores sum to a chi-squared statistic."""
    n_symbols = length(encoding.alphabet)
    symbol_statistic = F.pow(_uniformity_score(values, n_symbols), 2) + F.pow(
        _serial_score(values, n_symbols), 2
    )
    class_statistic = bind_once(
        transform(values, lambda value: encoding.class_of[value]),
        lambda classes: _chi_squared(classes, encoding.shares)
        + F.pow(_runs_score(classes, encoding), 2),
    )
    z_score = _normal_score(
        symbol_statistic + class_statistic, size(encoding.shares) + 2
    )
    # Page's logistic approximation of the normal tail.
    return bind_once(
        z_score, lambda z: 1 / (1 + exp(1.5976 * z + 0.070566 * F.pow(z, 3)))
    )


def _chi_squared(outcomes: Column, probs: Column) -> Column:
    """Compute Pearson's chi-squared statistic for zero-based outcomes with the given expected probabilities."""

    def term(prob: Column, outcome: Column) -> Column:
        expected = prob * size(outcomes)
        return (
            F.pow(size(outcomes) - size(array_remove(outcomes, outcome)) - expected, 2)
            / expected
        )

    return array_sum(transform(probs, term))


def _uniformity_score(values: Column, n_symbols: Column) -> Column:
    """Return the z-score of a symbol frequency test. Overly uniform input, such as a counting sequence, scores far below 0."""
    return _normal_score(
        _chi_squared(values, array_repeat(1 / n_symbols, n_symbols)), n_symbols - 1
    )


def _runs_score(classes: Column, encoding: Column) -> Column:
    """Return the z-score of a runs test on the character classes (digits, uppercase and lowercase)."""
    n = size(classes)
    p_pair = encoding.two_alike
    p_triple = encoding.three_alike
    n_transitions = size(F.filter(classes, lambda x, i: x != get(classes, i + 1)))
    return (n_transitions - (n - 1) * (1 - p_pair)) / sqrt(
        (n - 1) * p_pair * (1 - p_pair) + 2.0 * (n - 2) * (p_triple - p_pair * p_pair)
    )


def _serial_score(values: Column, n_symbols: Column) -> Column:
    """Return the z-score of the serial correlation between adjacent symbols."""
    mean = (n_symbols - 1) / 2
    variance = (n_symbols * n_symbols - 1) / 12
    products = transform(
        values, lambda x, i: (x - mean) * (coalesce(get(values, i + 1), mean) - mean)
    )
    return array_sum(products) / (variance * sqrt(size(values) - 1))


def _normal_score(chi_squared: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transform."""
    variance = 2 / (9 * degrees_of_freedom)
    return (cbrt(chi_squared / degrees_of_freedom) - 1 + variance) / sqrt(variance)
