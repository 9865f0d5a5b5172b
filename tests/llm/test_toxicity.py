"""Test maximal segment search against brute force, and toxicity scores against held-out labels."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lensmood.llm.queries import toxic_passages
from lensmood.llm.segments import find_maximal_segments
from lensmood.llm.toxicity import score_toxicity, train_toxicity
from tests.builders import make_df
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    with_colliding_columns,
)

LABELS = "doc_id long, toxic int"
# Made-up words that stand in for toxic terms.
INSULTS = ["grobnik", "Skarnish!", "vultish"]


def find_max_scoring_spans(scores: list[int], start: int, stop: int) -> list[tuple]:
    spans = [
        (sum(scores[i:j]), i - j, i, j)
        for i in range(start, stop)
        for j in range(i + 1, stop + 1)
    ]
    total, _, i, j = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *find_max_scoring_spans(scores, start, i),
            (i, j, total),
            *find_max_scoring_spans(scores, j, stop),
        ]
        if total > 0
        else []
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(-6, 5), max_size=30))
def test_maximal_segments_match_recursive_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_max_scoring_spans(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 40, 900)} {INSULTS[i % 3] * (i % 5 == 0)} {generate_text(-i, 40, 900)}",
            "s",
        )
        for i in range(600)
    ]
    near_duplicates = [
        (
            1000 + i,
            apply_random_edits(f"{generate_text('viral', 99, 900)} harmless", i, 1)
            + " grobnik",
            "s",
        )
        for i in range(200)
    ]
    labels = [(i, int(i % 5 == 0 or i >= 1000)) for i, _, _ in rows + near_duplicates]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
        (77777, 1),
        (9001, 1),
        (9002, 0),
        (9006, 0),
        (9007, 0),
    ]
    docs = with_colliding_columns(
        documents(spark, rows + near_duplicates + make_edge_case_documents())
    )
    return train_toxicity(
        docs, with_colliding_columns(make_df(spark, LABELS, labels + edge_case_labels))
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    text = f"{generate_text(1, 3000, 900)} GROBNIK, you skarnish {generate_text(2, 3000, 900)} vultishly"
    (row,) = score_toxicity(documents(spark, [(1, text, "s")]), model).collect()
    assert row.score > 0.3
    assert [passage[:2] for passage in row.passages] == [(3000, 3003), (6003, 6004)]


def test_toxic_near_duplicates_do_not_bias_benign_words(spark, model):
    benign_df = documents(
        spark, [(1, f"{generate_text('viral', 99, 900)} harmless", "s")]
    )
    assert score_toxicity(benign_df, model).first().score < 0.3


def test_handles_edge_cases_and_column_collisions(spark, model):
    result = score_toxicity(
        with_colliding_columns(documents(spark, make_edge_case_documents())), model
    ).collect()
    assert len(result) == len(make_edge_case_documents()) and all(
        0 < row.score < 0.3 for row in result
    )
    assert len({row.score for row in result if row.doc_id == 9006}) == 1


def test_handles_empty_input_and_single_class_labels(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(i, generate_text(i, 20), "s") for i in range(30)])
    untrained_model = train_toxicity(empty_df, make_df(spark, LABELS, []))
    assert (
        score_toxicity(empty_df, untrained_model).isEmpty()
        and score_toxicity(docs, untrained_model).first().score == 0.5
    )
    single_class_model = train_toxicity(
        docs, make_df(spark, LABELS, [(i, 0) for i in range(30)]), max_examples=20
    )
    assert (
        not single_class_model.log_odds
        and score_toxicity(docs, single_class_model).first().score < 0.1
    )


def test_held_out_precision_and_recall(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    result = toxic_passages(spark, large_dir).filter("held_out").join(labels, "doc_id")
    true_positives, predicted_positives, actual_positives = result.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    # Recall is limited because 5% of toxic labels are on junk documents with no remaining toxic words.
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives >= 0.95
    )
