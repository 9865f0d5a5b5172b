"""URL filtering by explicit allow/block rules, falling back to a per-host tree of path templates.

Numbers and ids in a path are replaced with wildcards. Sibling branches are then merged level by level unless
their labels differ significantly. The leaves are templates such as `/shop/*/{n}.html`, and a template is
blocked if nearly all of its labelled pages are bad. Hosts are only used as aggregation and join keys, so the
data can be arbitrarily skewed towards one host.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    get,
    isnotnull,
    least,
    lit,
    log,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from lensmood.llm.columns import null_to_empty
from lensmood.llm.frames import aggregate_for_skew_join
from lensmood.llm.quality import BASE_RULES, violates_any_rule, text_metrics
from lensmood.operators.partitioning import broadcast_if_small
from lensmood.workspace import materialize

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
WILDCARD_PATTERNS = {
    "(?i)(?<![0-9a-z])[0-9a-f][0-9a-f-]{15,127}+(?![0-9a-z])": "{id}",
    "[0-9]+": "{n}",
}
# Unclosed elements match to the end of the input, so no part of a page is scanned twice.
NON_CONTENT_PATTERN = r"(?is)<(script|style|title|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[a-z/!][^>]*+(?:>|\z)"

# Likelihood-ratio threshold for a significant branch, before the multiple-testing correction for its siblings.
MIN_EVIDENCE = 9.0
PURITY_BANDS = 4
MIN_UNLABELLED_PAGES = 10
COUNT_COLUMNS = ["n_pages", "n_labelled", "n_bad"]


class Rule(NamedTuple):
    """A `verdict` (`allow` or `block`) for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def label_by_content(pages: DataFrame) -> DataFrame:
    """Return (`page_id`, `url`, `bad`), where a page is bad if its visible text violates a base quality rule.

    This is a proxy for human-reviewed labels. Pages with null `html` get a null label.
    """
    metrics = text_metrics(regexp_replace("html", NON_CONTENT_PATTERN, " "))
    with_metrics = pages.select(
        "page_id", "url", isnotnull("html").alias("fetched"), metrics
    )
    return with_metrics.select(
        "page_id",
        "url",
        when(col("fetched"), violates_any_rule(BASE_RULES)).alias("bad"),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    block_threshold: float = 0.7,
    prior_pages: float = 4.0,
    max_depth: int = 6,
) -> DataFrame:
    """Classify each row of `pages` (`page_id`, `url`, `bad`) as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    The longest matching rule applies, with ties broken by rule order. Its verdict also overrides the page's
    label. Any other page is blocked if its template's `purity` is at least `block_threshold`. Purity is the
    fraction of bad labels, smoothed towards the global rate with a pseudo-count of `prior_pages`. The path
    from segment `max_depth` onwards is treated as a single segment.

    A URL that is null or lacks `://` has an empty host and path, and long URLs are not truncated. A null `bad`
    means unlabelled, and templates without labels are allowed. Duplicate rows are each counted and get the same
    verdict. Null ids are preserved. Empty input returns an empty DataFrame, and other columns are ignored.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is allow or block.")
    host = translate(
        regexp_extract(null_to_empty("url"), HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    path = regexp_extract(null_to_empty("url"), HOST_AND_PATH_PATTERN, 2)
    parsed = pages.select(
        "page_id", host.alias("host"), path.alias("path"), col("bad").cast("boolean")
    )
    parsed = materialize(
        parsed.withColumns(
            {"ruling": _match_rule(rules), "shape": _normalize_path_segments(max_depth)}
        )
    )

    is_bad = coalesce(col("ruling.verdict") == "block", "bad")
    count_exprs = [
        expr.alias(name)
        for name, expr in zip(
            COUNT_COLUMNS, [count("*"), count(is_bad), count_if(is_bad)]
        )
    ]
    path_counts = materialize(
        parsed.groupBy("host", "shape")
        .agg(*count_exprs)
        .withColumn("template", lit(""))
    )
    depth, global_bad_rate = path_counts.agg(
        F.max(size("shape")), try_divide(F.sum("n_bad"), F.sum("n_labelled"))
    ).first()
    purity = try_divide(
        col("n_bad") + prior_pages * (global_bad_rate or 0.0),
        col("n_labelled") + prior_pages,
    )
    for level in range(depth or 0):
        path_counts = materialize(_extend_templates(path_counts, level, purity))

    leaves = _sum_counts(path_counts, "host", "template").withColumn(
        "purity", when(col("n_labelled") > 0, purity)
    )
    templates = path_counts.join(
        leaves.drop(*COUNT_COLUMNS), ["host", "template"]
    ).drop(*COUNT_COLUMNS)
    template_verdict = when(col("purity") >= block_threshold, "block").otherwise(
        "allow"
    )
    return parsed.join(broadcast_if_small(templates), ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        col("ruling.rule").alias("rule"),
        coalesce("ruling.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    def build_match_expr(rule: Rule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return coalesce(
        *map(build_match_expr, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _normalize_path_segments(max_depth: int) -> Column:
    """Split `path` into segments, replacing ids and numbers with wildcards."""
    path = btrim(regexp_replace("path", "//+", "/"), lit("/"))
    for pattern, wildcard in WILDCARD_PATTERNS.items():
        path = regexp_replace(path, pattern, wildcard)
    return split(path, "/", max_depth)


def _extend_templates(path_counts: DataFrame, level: int, purity: Column) -> DataFrame:
    """Extend each normalized path's `template` by one segment, named after the merged branch it belongs to.

    Branches whose bad-label rate does not differ significantly from their parent's merge into `*`. The rest merge
    with siblings in the same purity band. Unlabelled branches with many pages cannot be compared and stay separate.
    """
    parent_key = ["host", "template"]
    path_counts = path_counts.withColumn("segment", get("shape", level))
    branches = materialize(
        _sum_counts(path_counts.filter("segment IS NOT NULL"), *parent_key, "segment")
    )
    parent_rates = aggregate_for_skew_join(
        branches,
        *parent_key,
        rate=try_divide(F.sum("n_bad"), F.sum("n_labelled")),
        n_branches=count("*"),
    )
    n = col("n_labelled")
    n_bad = col("n_bad")
    rate = col("rate")
    g_statistic = _deviance(n_bad, n * rate) + _deviance(n - n_bad, n * (1 - rate))
    is_significant = g_statistic > MIN_EVIDENCE + 2 * log("n_branches")
    merge_group = (
        when(
            (n == 0) & (col("n_pages") >= MIN_UNLABELLED_PAGES),
            concat(lit("/"), "segment"),
        )
        .when(
            is_significant,
            least(floor(purity * PURITY_BANDS), lit(PURITY_BANDS - 1)).cast("string"),
        )
        .otherwise("*")
    )
    branch_groups = materialize(
        branches.join(parent_rates, parent_key).select(
            *parent_key, "segment", merge_group.alias("kind")
        )
    )
    first, last = F.min("segment"), F.max("segment")
    merged_name = when(F.max("kind") == "*", "*").otherwise(
        format_string("{%s..%s}", first, last)
    )
    group_names = aggregate_for_skew_join(
        branch_groups,
        *parent_key,
        "kind",
        name=when(first == last, first).otherwise(merged_name),
    )
    extended = path_counts.join(
        branch_groups.join(group_names, [*parent_key, "kind"]),
        [*parent_key, "segment"],
        "left",
    )
    return extended.select(
        "host",
        "shape",
        *COUNT_COLUMNS,
        concat_ws("/", "template", "name").alias("template"),
    )


def _deviance(observed: Column, expected: Column) -> Column:
    return when(
        observed > 0, 2 * observed * log(try_divide(observed, expected))
    ).otherwise(0.0)


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return aggregate_for_skew_join(
        df, *keys, **{name: F.sum(name) for name in COUNT_COLUMNS}
    )
