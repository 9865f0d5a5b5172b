"""Test quality metrics against a pure Python reference, and host-level filtering on synthetic hosts."""

import random
from collections import Counter

import pytest

from lensmood.llm.quality import (
    METRIC_COLUMNS,
    VERDICT_COLUMNS,
    filter_documents,
    evaluate_documents,
)
from tests.builders import to_sorted_tuples
from tests.llm.corpora import (
    assert_no_python_udfs,
    assert_input_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    split,
    with_colliding_columns,
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "é😀 ", "#\n", "\n", "a\r\n", "<b>\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    # Boundary cases: the repeated-word ratio is exactly 20% in the first text and just above it in the second.
    texts += [f"p q r s t {generate_text(n, n)} p q r s t" for n in (40, 39)]
    rows = [(i, text, "s") for i, text in enumerate(texts)] + make_edge_case_documents()
    result = evaluate_documents(documents(spark, rows))
    assert_no_python_udfs(result)
    assert Counter(
        to_sorted_tuples(result, "doc_id", *METRIC_COLUMNS, "base_failed")
    ) == Counter((i, *compute_expected_metrics(t)) for i, t, _ in rows)


def test_hosts_are_filtered_by_smoothed_failure_rate(spark):
    hosts = {f"usual{n}": (100, 5 + n % 10) for n in range(60)}
    hosts |= {
        "farm": (60, 54),
        "doubtful": (100, 45),
        "unlucky": (4, 2),
        None: (40, 38),
    }
    texts = {
        "short": "too short",
        "symbols": "# " * 3 + generate_text(0, 12),
        "fine": generate_text(1, 12),
    }
    rows = [
        (0, texts[kind], host)
        for host, (n_docs, n_short) in hosts.items()
        for kind in ["short"] * n_short
        + ["symbols"]
        + ["fine"] * (n_docs - n_short - 1)
    ]
    result = (
        evaluate_documents(documents(spark, rows), carry=["source", "text"])
        .distinct()
        .collect()
    )
    retained_pairs = {row[:2] for row in result if row.kept}
    retained_by_host = {
        host: {kind for kind in texts if (host, texts[kind]) in retained_pairs}
        for host in hosts
    }
    assert retained_by_host["usual9"] == retained_by_host[None] == {"symbols", "fine"}
    assert (
        retained_by_host["doubtful"] == {"fine"}
        and retained_by_host["farm"] == set()
        and "fine" in retained_by_host["unlucky"]
    )
    failure_rates = {row.source: row.host_failure_rate for row in result}
    assert (
        failure_rates["farm"] == pytest.approx(0.8, abs=0.08)
        and failure_rates["unlucky"] < 0.4
    )


def test_handles_edge_cases_and_column_collisions(spark):
    docs = with_colliding_columns(documents(spark, make_edge_case_documents()))
    filtered_df = filter_documents(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row[:3] for row in filtered_df.collect()) == Counter(
        row
        for row in make_edge_case_documents()
        if not compute_expected_metrics(row[1])[-1]
    )
    assert_input_columns_preserved(filtered_df.collect())
    assert_input_columns_preserved(
        evaluate_documents(docs, carry=docs.columns).collect(), replaced=VERDICT_COLUMNS
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(documents(spark, [])).isEmpty()
