"""Test source mixing against a reference that iteratively caps and redistributes target sizes."""

from collections import Counter

import pytest

from lensmood.llm.mixing import PLAN_COLUMNS, mix, plan_mix
from tests.builders import to_sorted_tuples
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    split,
    with_colliding_columns,
)

SOURCES = ["hot"] * 12 + ["Zebra", "Zebra", "apple", "apple", "apple", "😀", "￮", None]
ROWS = [
    (i, generate_text(i, 5 + i * 7 % 90), SOURCES[i % len(SOURCES)])
    for i in range(1500)
] + [(-1, "", "wordless")]


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(3 * sizes[name] for name in capped)
        uncapped_weight = sum(weights[name] for name in sizes if name not in capped)
        targets = {
            name: (
                3 * sizes[name]
                if name in capped
                else remaining_budget * weights[name] / uncapped_weight
            )
            for name in sizes
        }
        if not (
            over_cap := {name for name in sizes if targets[name] > 3 * sizes[name]}
        ):
            return targets
        capped |= over_cap


def test_source_sizes_are_within_one_document_of_redistributed_targets(spark):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split(text))
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = compute_expected_targets(
        sizes, {name: 1 + index % 3 for index, name in enumerate(sorted_sources)}
    )
    plan = plan_mix(documents(spark, ROWS), (1, 2, 3)).collect()
    assert len(plan) == len(ROWS)
    for row in plan:
        assert (row.size, row.source_size) == (len(split(row.text)), sizes[row.source])
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(row.copies - row.target / (row.source_size or 1)) < 1
            and row.copies <= 3
        )
    for source, target in targets.items():
        assert (
            abs(
                sum(row.size * row.copies for row in plan if row.source == source)
                - target
            )
            < 100
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, ROWS)
    sampled_ids = to_sorted_tuples(mix(docs, (1, 2, 3)), "doc_id")
    assert sampled_ids == to_sorted_tuples(
        mix(docs.repartition(7, "text"), (1, 2, 3)), "doc_id"
    )
    assert sampled_ids != to_sorted_tuples(mix(docs, (1, 2, 3), seed=1), "doc_id")


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (i, "one two", source)
        for i, source in enumerate(["a"] * 10 + [None] * 10 + ["c"] * 20)
    ]
    mixed = mix(documents(spark, rows), {"a": 3, None: 1}, share=0.5)
    assert Counter(row.source for row in mixed.collect()) == {"a": 15, None: 5}


def test_handles_edge_cases_and_column_collisions(spark):
    docs = with_colliding_columns(documents(spark, make_edge_case_documents()))
    plan = plan_mix(docs, (1, 2, 3)).collect()
    mixed = mix(docs, (1, 2, 3))
    assert Counter(row[:3] for row in plan) == Counter(make_edge_case_documents())
    assert all(row.size == len(split(row.text)) for row in plan)
    assert_input_columns_preserved(plan, replaced=PLAN_COLUMNS)
    assert mixed.columns == docs.columns
    assert Counter(row[:3] for row in mixed.collect()) == Counter(
        row[:3] for row in plan for _ in range(row.copies)
    )


def test_handles_empty_input_and_zero_word_count(spark):
    assert plan_mix(documents(spark, []), (1,)).isEmpty()
    assert to_sorted_tuples(
        plan_mix(documents(spark, [(1, None, "a")]), (1,)), *PLAN_COLUMNS
    ) == [(0, 0, 0.0, 0)]
