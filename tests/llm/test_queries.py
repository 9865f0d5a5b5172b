"""Test queries on the sample corpus against their reference SQL where available, otherwise by checksum."""

import hashlib
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from lensmood.llm import queries
from lensmood.plans.specs import get_query_sql
from tests.builders import to_sorted_tuples
from tests.llm.corpora import documents
from tests.llm.test_secrets import find_expected_spans


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passages, queries.nearest_vectors, queries.near_copy_groups],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    assert to_sorted_tuples(query(spark, sample_dir)) == sorted(
        connection.sql(get_query_sql(query)).fetchall(), key=repr
    )


def test_sharding_preserves_all_texts(spark, sample_dir, texts):
    result = queries.balanced_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in result) == sorted(expected)
    assert {row.shard for row in result} == set(range(40))


def test_secret_spans_and_digests_match_regex_reference(spark, sample_dir, texts):
    result = queries.secret_spans(spark, sample_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = find_expected_spans(texts[row.doc_id], whole_matches=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        assert (row.spans, row.base_sha256) == (
            serialized_spans,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(serialized_spans.count, ["assign", "access", "hex"])
        )


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    # These credentials are fake test data.
    rows = [
        (1, f'😀 Token = "{"0a" * 12}"', "s"),
        (2, "password = 12345", "s"),
        (3, None, "s"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = to_sorted_tuples(
        queries.secret_spans(spark, str(tmp_path)), "doc_id", "n_assign", "spans"
    )
    assert actual == [(1, 1, "assign:2:35,hex:11:35"), (2, 0, ""), (3, 0, "")]
