"""Secret detection and redaction, using only built-in Spark functions and without shuffling document text.

Three known secret formats are matched by regex. Any other long token is treated as a secret if it looks
random for its encoding, as determined by `lensmood.llm.randomness`.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lensmood.llm.columns import bind_once, null_to_empty, prefix_scan
from lensmood.llm.frames import PassthroughColumns
from lensmood.llm.randomness import fit_cutoffs, looks_random


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. Capture `group` holds the secret, must end the match and needs at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


ASSIGNMENT_REGEX = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_SECRET_PATTERNS = [
    SecretPattern("assign", ASSIGNMENT_REGEX, group=2, min_length=6),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
]
RANDOM_TOKEN_PATTERN = SecretPattern(
    "random", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
)


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, whole_matches: bool = False
) -> DataFrame:
    """Add a `secrets` column: an array of (`start`, `end`, `kind`) spans of `text`, in code points, end exclusive.

    Matches of the same kind are leftmost and non-overlapping; matches of different kinds may overlap. An
    assignment's span covers its value, or its keyword through its value if `whole_matches` is set. Spans are
    sorted by start, with ties in `KNOWN_SECRET_PATTERNS` order and `random` last. A token that contains a known
    key or digest format, or is an assigned value, is not also reported as `random`.

    Null or empty text has no secrets, and long text is scanned in full. Duplicate rows get identical results,
    and their tokens count once when fitting cutoffs. Only `text` is read, so nulls elsewhere have no effect.
    Empty input gives empty output. An existing `secrets` column is replaced.
    """
    cutoffs = _fit_randomness_cutoffs(docs, false_discovery_rate)
    return docs.withColumn(
        "secrets",
        _find_secret_spans(null_to_empty("text"), cutoffs, F.length, whole_matches),
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Replace each contiguous region of `text` covered by `find_secrets` spans with a single `placeholder`.

    For redacted rows, `length_column` is set to the new text length. All other values, including nulls, are unchanged.
    """
    passthrough = PassthroughColumns(docs.columns, replaced=[])
    spans = _find_secret_spans(
        null_to_empty("text"),
        _fit_randomness_cutoffs(docs, false_discovery_rate),
        octet_length,
    )
    scanned = docs.select(
        *passthrough.hidden,
        col("text").cast("binary").alias("data"),
        spans.alias("spans")
    )
    redacted_text = when(
        size("spans") > 0, _replace(col("data"), col("spans"), placeholder)
    )
    updates = {"text": col("new"), length_column: F.length("new")}
    columns = [
        coalesce(updates[name], original).alias(name) if name in updates else original
        for name, original in zip(docs.columns, passthrough.restored)
    ]
    return scanned.withColumn("new", redacted_text).select(columns)


def _fit_randomness_cutoffs(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, float]:
    tokens = docs.select(
        explode(regexp_extract_all("text", lit(RANDOM_TOKEN_PATTERN.pattern), 0)).alias(
            "token"
        )
    )
    return fit_cutoffs(tokens, false_discovery_rate)


def _find_secret_spans(
    text: Column,
    cutoffs: dict[str, float],
    length_fn: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return all secret spans in sorted order, with offsets in the unit of `length_fn`."""
    rules = [*KNOWN_SECRET_PATTERNS, RANDOM_TOKEN_PATTERN]
    known_token_regex = "|".join(
        rule.pattern for rule in KNOWN_SECRET_PATTERNS if not rule.group
    )

    def is_secret(rule: SecretPattern, value: Column) -> Column:
        if rule is RANDOM_TOKEN_PATTERN:
            return ~value.rlike(known_token_regex) & looks_random(value, cutoffs)
        if whole_matches and rule.group:
            value = regexp_extract(value, rule.pattern, rule.group)
        return F.length(value) >= rule.min_length

    def find_rule_spans(rule: SecretPattern) -> Column:
        def build_spans(values: Column, secret_flags: Column) -> Column:
            def build_span(end: Column, i: Column) -> Column:
                start = end - F.length(values[i])
                rank = lit(rules.index(rule))
                return when(
                    secret_flags[i],
                    struct(start.alias("start"), rank.alias("rank"), end.alias("end")),
                )

            spans = F.filter(
                transform(
                    _match_end_offsets(text, rule.pattern, length_fn), build_span
                ),
                lambda span: span.isNotNull(),
            )
            return when(array_contains(secret_flags, True), spans).otherwise(array())

        def matches_to_spans(values: Column) -> Column:
            return bind_once(
                transform(values, lambda value: is_secret(rule, value)),
                lambda flags: build_spans(values, flags),
            )

        return bind_once(
            regexp_extract_all(
                text, lit(rule.pattern), 0 if whole_matches else rule.group
            ),
            matches_to_spans,
        )

    def drop_redundant_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                (span.rank < len(KNOWN_SECRET_PATTERNS))
                | (i == 0)
                | (get(spans, i - 1).end < span.end)
            )

        return F.filter(spans, should_keep)

    kinds = lit([rule.kind for rule in rules])
    return transform(
        bind_once(
            sort_array(concat(*map(find_rule_spans, rules))), drop_redundant_spans
        ),
        lambda span: struct(
            span.start.alias("start"),
            span.end.alias("end"),
            kinds[span.rank].alias("kind"),
        ),
    )


def _match_end_offsets(
    text: Column, pattern: str, length_fn: Callable[[Column], Column]
) -> Column:
    """Return each match's end offset. Spark does not expose these, so take a cumulative sum of gap and match lengths."""
    matches = regexp_extract_all(text, lit(pattern), 0)
    gaps = split(text, pattern)
    lengths = zip_with(
        gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
    )
    return prefix_scan(F.filter(lengths, lambda length: length.isNotNull()), add)


def _replace(data: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with `placeholder`. Uses byte offsets because indexing by code point scans from the start of the text."""

    def rebuild_text(running_max_ends: Column) -> Column:
        def gap_with_placeholder(span: Column, i: Column) -> Column:
            gap_start = coalesce(get(running_max_ends, i - 1), lit(0))
            gap = substring(data, gap_start + 1, span.start - gap_start).cast("string")
            return when(
                (i == 0) | (span.start > gap_start), concat(gap, lit(placeholder))
            )

        tail = substring(
            data, element_at(running_max_ends, -1) + 1, F.length(data)
        ).cast("string")
        return concat_ws("", transform(spans, gap_with_placeholder), tail)

    return bind_once(prefix_scan(spans.end, greatest), rebuild_text)
