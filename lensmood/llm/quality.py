"""Rule-based text quality filtering with host-level verdicts, using only built-in Spark functions.

Each host's failure rate is shrunk towards a beta prior fitted to all hosts (empirical Bayes), so a host
with three bad documents is not treated like one with three thousand.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from lensmood.llm.columns import (
    WORD_PATTERN,
    bind_once,
    null_to_empty,
    array_sum,
    words,
)
from lensmood.llm.frames import PassthroughColumns
from lensmood.operators.partitioning import broadcast_if_small
from lensmood.workspace import materialize

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT_COLUMNS = [
    *METRIC_COLUMNS,
    "base_failed",
    "kept",
    "failed_rules",
    "host_failure_rate",
    "host_verdict",
]
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# A document that fails a base rule is always dropped. The other rules apply through its host's verdict.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
}
RULES = BASE_RULES | {
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 2 AND 50 * n_dup_lines > n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

# Minimum and maximum prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


def filter_documents(
    docs: DataFrame, host: Column | str = "source", **thresholds: float
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_documents` marks as `kept`, with all columns unchanged."""
    passthrough = PassthroughColumns(docs.columns, replaced=[])
    return (
        _add_verdicts(docs, host, passthrough, **thresholds)
        .filter("kept")
        .select(passthrough.restored)
    )


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    carry: Sequence[str] = ("doc_id",),
    **thresholds: float
) -> DataFrame:
    """Return the columns in `carry` followed by `VERDICT_COLUMNS` for each row of `docs`.

    A document is `kept` unless it fails a base rule, its host is rejected, or its host is suspect and it
    fails any rule. `thresholds` are passed to `evaluate_hosts`.

    Null and empty texts score 0 on every metric and fail `too_short`. Long texts are processed in full, in
    O(n log n) time. Documents with a null host are excluded from host statistics and their host is trusted.
    Duplicate rows are each counted and get the same verdict; ids are not used. Empty input returns an empty
    result. Columns in `carry` with the same name as an output column are overwritten.
    """
    passthrough = PassthroughColumns(carry, replaced=VERDICT_COLUMNS)
    return _add_verdicts(docs, host, passthrough, **thresholds).select(
        *passthrough.restored, *VERDICT_COLUMNS
    )


def evaluate_hosts(
    doc_metrics: DataFrame, suspect_above: float = 0.35, reject_above: float = 0.6
) -> DataFrame:
    """Aggregate `METRIC_COLUMNS` by `host` into `n_docs`, smoothed failure rates and `host_verdict`.

    Each rule gets a rate column with the rule's name. `host_failure_rate` is the rate of failing any rule and
    determines the verdict: `trusted`, `suspect` or `rejected`. Both thresholds are exclusive.
    """
    failure_conditions = {name: expr(rule) for name, rule in RULES.items()} | {
        "host_failure_rate": violates_any_rule(RULES)
    }
    failure_counts = [
        count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    host_stats = materialize(
        doc_metrics.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("n_docs"), *failure_counts)
    )
    priors = host_stats.agg(
        *[
            _beta_prior(col(name), col("n_docs")).alias(name)
            for name in failure_conditions
        ]
    ).first()
    smoothed_rates = {
        name: (col(name) + prior.mean * prior.strength)
        / (col("n_docs") + prior.strength)
        for name, prior in priors.asDict().items()
    }
    rate = col("host_failure_rate")
    verdict = (
        when(rate > reject_above, "rejected")
        .when(rate > suspect_above, "suspect")
        .otherwise("trusted")
    )
    return host_stats.withColumns(smoothed_rates).withColumn("host_verdict", verdict)


def text_metrics(text: Column | str) -> Column:
    """Return a generator expression that produces one row of `METRIC_COLUMNS` per text.

    `word_chars` counts code points in words. `n_dup_lines` counts lines that contain a word and duplicate an
    earlier line. `n_repeat_words` counts words covered by a 5-gram that occurs more than once.
    """
    text = null_to_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(tokens: Column) -> Column:
        values = [
            size(tokens),
            length(concat_ws("", tokens)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            bind_once(lines, lambda arr: size(arr) - size(array_distinct(arr))),
            when(
                size(tokens) > REPEAT_WINDOW,
                bind_once(_word_ngrams(tokens), _count_repeated_words),
            ).otherwise(0),
        ]
        return struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            ]
        )

    return inline(transform(array(words(text)), compute_metrics))


def violates_any_rule(rules: dict[str, str]) -> Column:
    """Return a condition that is true if a row of `METRIC_COLUMNS` violates any of `rules`."""
    return reduce(or_, map(expr, rules.values()))


def _add_verdicts(
    docs: DataFrame,
    host: Column | str,
    passthrough: PassthroughColumns,
    **thresholds: float
) -> DataFrame:
    host = col(host) if isinstance(host, str) else host
    doc_metrics = materialize(
        docs.select(*passthrough.hidden, host.alias("host"), text_metrics("text"))
    )
    host_verdicts = evaluate_hosts(doc_metrics, **thresholds).select(
        "host", "host_failure_rate", "host_verdict"
    )
    evaluated = doc_metrics.join(
        broadcast_if_small(host_verdicts), "host", "left"
    ).withColumns(
        {
            "host_verdict": coalesce("host_verdict", lit("trusted")),
            "base_failed": violates_any_rule(BASE_RULES),
            "failed_rules": concat_ws(
                ",", *[when(expr(rule), name) for name, rule in RULES.items()]
            ),
        }
    )
    passes_host_check = expr(
        "host_verdict = 'trusted' OR host_verdict = 'suspect' AND failed_rules = ''"
    )
    return evaluated.withColumn("kept", ~col("base_failed") & passes_host_check)


def _beta_prior(n_failed: Column, n_docs: Column) -> Column:
    """Estimate the prior `mean` and `strength` of host failure rates by the beta-binomial method of moments."""
    n_hosts, total_docs = count("*"), F.sum(n_docs)
    mean = try_divide(F.sum(n_failed), total_docs)
    chi_squared = try_divide(
        F.sum(F.pow(n_failed, 2) / n_docs) - total_docs * mean * mean, mean * (1 - mean)
    )
    denominator = (
        total_docs - try_divide(F.sum(F.pow(n_docs, 2)), total_docs) - (n_hosts - 1)
    )
    correlation = coalesce(
        try_divide(chi_squared - (n_hosts - 1), denominator), lit(0.0)
    )
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    strength = greatest(
        1 / greatest(correlation, lit(1 / (max_strength + 1))) - 1, lit(min_strength)
    )
    return struct(coalesce(mean, lit(0.0)).alias("mean"), strength.alias("strength"))


def _word_ngrams(tokens: Column) -> Column:
    starts = sequence(lit(0), size(tokens) - REPEAT_WINDOW)
    return transform(
        starts,
        lambda i: concat_ws(" ", *[get(tokens, i + j) for j in range(REPEAT_WINDOW)]),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent. Most texts have none, so a cheaper hash-based check runs first.
    """

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (get(sorted_windows, i - 1).window == entry.window) | (
                get(sorted_windows, i + 1).window == entry.window
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    indexed_windows = transform(
        windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats,
        bind_once(
            bind_once(sort_array(indexed_windows), find_repeated_starts),
            count_covered_words,
        ),
    ).otherwise(0)
