"""Test secret detection against a Python regex reference. All keys and passwords here are fake test data."""

import random
import re
from collections import Counter
from string import ascii_letters, digits

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from lensmood.llm.randomness import (
    ENCODINGS,
    MIN_CUTOFF,
    run_randomness_tests,
    find_lowest_cutoff,
)
from lensmood.llm.secrets import find_secrets, redact_secrets
from tests.builders import make_df, to_sorted_tuples
from tests.llm.corpora import (
    assert_no_python_udfs,
    assert_input_columns_preserved,
    documents,
    make_edge_case_documents,
    with_colliding_columns,
)

SECRET_FORMATS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FAKE_SECRET_KEY = "".join(random.Random(3).choices(ascii_letters + digits, k=40))


def find_expected_spans(text: str, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (*match.span(0 if whole_matches else group), kind)
        for kind, (pattern, group, min_length) in SECRET_FORMATS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def test_known_format_spans_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_KEY",
        "passwd",
        "ſecret",
        "=",
        " : ",
        "'",
        " ",
        "😀",
        "é\n",
        "x",
    ]
    fragments += ["AKIA", "AAAA0000", "0a0a0a0a0a0a"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    texts += [
        "token=token: abcdefg",
        "token=12345",
        "0" * 23,
        "0" * 24,
        "😀 password=aaaaaa " * 3000,
    ]
    result = find_secrets(
        documents(spark, [(i, text, "s") for i, text in enumerate(texts)])
    )
    assert_no_python_udfs(result)
    for row in result.collect():
        assert [
            tuple(span) for span in row.secrets if span.kind != "random"
        ] == find_expected_spans(row.text)


def test_detects_random_tokens_but_not_identifiers(spark):
    non_secrets = [
        "donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean2",
        "usr/local/lib/python3/site-packages",
        "2025-03-04T05-06-07_report_final",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "aB3" * 12,
        "314159265358979323846",
    ]
    rows = [
        (1, " ".join(non_secrets), "s"),
        (2, f"é {FAKE_SECRET_KEY}, secret={FAKE_SECRET_KEY}", "s"),
    ]
    secrets_by_doc = dict(
        find_secrets(documents(spark, rows)).select("doc_id", "secrets").collect()
    )
    assert secrets_by_doc == {1: [], 2: [(2, 42, "random"), (51, 91, "assign")]}


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    rng = random.Random(0)
    rows = [
        (name, n, "".join(rng.choices("".join(char_classes), k=n)))
        for name, char_classes in ENCODINGS.items()
        for n in (22, 80)
        for _ in range(300)
    ]
    p_values_df = make_df(spark, "name string, n int, token string", rows).withColumn(
        "p", run_randomness_tests(col("token")).p_value
    )
    pass_rate_expr = count_if(col("p") >= MIN_CUTOFF) / count("*")
    for name, n, median, pass_rate in (
        p_values_df.groupBy("name", "n").agg(F.median("p"), pass_rate_expr).collect()
    ):
        assert 0.4 < median < 0.65 and pass_rate > 0.96, (name, n)


def test_cutoff_increases_only_with_significant_excess_of_low_p_values():
    assert (
        find_lowest_cutoff([10] * 100, 0.05)
        == find_lowest_cutoff([1] + [0] * 99, 0.05)
        == 0
    )
    skewed_histogram = [10 + (4000 >> bin_index) for bin_index in range(100)]
    cutoff_bin = round(100 * find_lowest_cutoff(skewed_histogram, 0.05))
    assert 0 < cutoff_bin < 12 and sum(skewed_histogram[cutoff_bin:]) < 1.1 * 10 * (
        100 - cutoff_bin
    )


def test_redaction_merges_overlapping_spans(spark):
    cases = {
        f"😀 token: '{'ab12' * 8}.tail' é {FAKE_SECRET_KEY}\n": "😀 token: '[REDACTED]' é [REDACTED]\n",
        f"AKIA{'Q' * 16}": "[REDACTED]",
        "nothing here": "nothing here",
    }
    docs = documents(
        spark, [(i, text, "s") for i, text in enumerate(cases)]
    ).withColumn("n_chars", lit(-1))
    redacted = redact_secrets(docs, length_column="n_chars")
    assert to_sorted_tuples(redacted, "doc_id", "text", "n_chars") == list(
        zip(range(3), cases.values(), [35, 10, -1])
    )
    assert find_secrets(redacted).filter("size(secrets) > 0").isEmpty()


def test_handles_edge_cases_and_column_collisions(spark):
    docs = with_colliding_columns(documents(spark, make_edge_case_documents()))
    assert to_sorted_tuples(
        find_secrets(docs.withColumn("secrets", lit(1))), "secrets"
    ) == [([],)] * len(make_edge_case_documents())
    redacted = redact_secrets(docs).collect()
    assert Counter(row[:3] for row in redacted) == Counter(make_edge_case_documents())
    assert_input_columns_preserved(redacted)


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
