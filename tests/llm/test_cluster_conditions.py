"""Test that results are unchanged when broadcast joins are disabled and every task is retried once."""

import pytest

from lensmood.llm.jaccard import keep_one_per_group
from lensmood.llm.mixing import mix
from lensmood.llm.quality import filter_documents
from lensmood.llm.substrings import remove_repeats
from lensmood.workspace import materialize
from tests.builders import to_sorted_tuples
from tests.llm.corpora import documents, generate_text
from tests.test_retries import fail_first_task_attempt
from tests.test_scaling import LARGE_CLUSTER_CONF, get_query_plan

# Skewed input: duplicates of a single row make up a third of the corpus.
ROWS = [(i, generate_text(i, 40), f"source {i % 50}") for i in range(1, 801)] + [
    (0, generate_text("viral", 40), "hot")
] * 400


@pytest.fixture(scope="module")
def large_cluster(spark):
    session = spark.newSession()
    for name, value in LARGE_CLUSTER_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.mark.parametrize(
    "operator",
    [
        filter_documents,
        keep_one_per_group,
        remove_repeats,
        lambda docs: mix(docs, (1, 2, 3)),
    ],
)
def test_results_are_joined_to_input_with_skew_join(
    spark, large_cluster, monkeypatch, operator
):
    expected = to_sorted_tuples(operator(documents(spark, ROWS)), "doc_id", "text")
    monkeypatch.setattr("lensmood.operators.partitioning.MAX_BROADCAST_BYTES", 0)
    # Duplicate rows compress too well to register as skew, so add random data to inflate their partition.
    padded_df = documents(large_cluster, ROWS).selectExpr(
        "*", "transform(sequence(1, 20), n -> uuid()) AS noise"
    )
    result = operator(fail_first_task_attempt(materialize(padded_df)))
    assert (
        sorted(((row.doc_id, row.text) for row in result.collect()), key=repr)
        == expected
    )
    final_plan = get_query_plan(result).partition("Initial Plan")[0]
    assert final_plan.count("skew=true") >= 1 + (operator is keep_one_per_group)
