"""Test each pipeline stage on synthetic cases, and the pipeline end to end."""

from collections import Counter

from pyspark.sql.functions import length, lit

import corpus_pipeline
from lensmood.workspace import materialize
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    with_colliding_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    rows = [(i, generate_text(i, 100), "ab"[i % 2]) for i in range(60)]
    rows += [(60, "spam " * 50, "a"), (61, apply_random_edits(rows[1][1], 0, 1), "a")]
    # This password is fake test data.
    rows += [(62, f"{generate_text(62, 99)} password=aaaa1111", "b")]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == [
            ("doc_id", "bigint"),
            ("text", "string"),
            ("source", "string"),
            ("n_chars", "bigint"),
        ]
        docs = materialize(stage(spark, docs, ""))
        results.append(docs.collect())
    filtered, deduplicated, redacted, mixed, pieces = results
    assert sorted(row.doc_id for row in filtered) == [*range(60), 61, 62]
    assert sorted(row.doc_id for row in deduplicated) == [*range(60), 62]
    (changed,) = set(redacted) - set(deduplicated)
    assert changed.text.endswith(" password=[REDACTED]") and changed.n_chars == len(
        changed.text
    )
    assert Counter(row.source for row in mixed) in [
        {"a": a, "b": b} for a in (20, 21) for b in (40, 41)
    ]
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_every_stage_handles_edge_cases_and_column_collisions(spark):
    docs = with_colliding_columns(
        documents(spark, make_edge_case_documents())
    ).withColumn("n_chars", lit(None).cast("long"))
    *stage_outputs, pieces = [
        stage(spark, docs, "").collect() for _, stage in corpus_pipeline.STAGES
    ]
    for rows in stage_outputs:
        assert {row[:3] for row in rows} <= set(make_edge_case_documents()) and list(
            rows[0].asDict()
        ) == docs.columns
        assert_input_columns_preserved(rows)
    assert [len(rows) for rows in stage_outputs[:3]] == [8, 12, 14]
    assert len({piece.row_id for piece in pieces}) == 14


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
