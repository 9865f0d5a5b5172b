"""Test that shards are balanced, have contiguous slot numbers and preserve every input row."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, octet_length

from lensmood.llm.sharding import shard_records, write_shards
from tests.builders import to_sorted_tuples
from tests.llm.corpora import (
    assert_no_python_udfs,
    assert_input_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    with_colliding_columns,
)

ROWS = [(i, generate_text(i // 2, 1 + i // 2 % 20), "s") for i in range(6000)]


def shard_test_documents(docs, n_shards=8):
    return shard_records(
        docs, n_shards, octet_length("text"), group=col("text"), identity=col("doc_id")
    )


def group_by_shard(result: list, input_rows: list[tuple]) -> dict[int, list]:
    assert Counter(row[:3] for row in result) == Counter(input_rows)
    shards = defaultdict(list)
    for row in result:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


@pytest.mark.parametrize(
    "copy_id", [lambda i: -i, lambda i: None], ids=["copies", "repeated rows"]
)
def test_shards_are_balanced_and_only_skewed_group_is_split(spark, copy_id):
    hot_text = generate_text("viral", 12)
    rows = ROWS + [(copy_id(i), hot_text, "s") for i in range(3000)]
    result = shard_test_documents(documents(spark, rows))
    assert_no_python_udfs(result)
    shards = group_by_shard(result.collect(), rows)
    mean_size = sum(len(text) for _, text, _ in rows) / 8
    assert [sum(len(row.text) for row in shards[n]) for n in range(8)] == pytest.approx(
        [mean_size] * 8, rel=0.02
    )
    shard_counts = Counter(
        text
        for shard_rows in shards.values()
        for text in {row.text for row in shard_rows}
    )
    assert [text for text, n_shards in shard_counts.items() if n_shards > 1] == [
        hot_text
    ]


def test_written_shards_are_independent_of_input_partitioning(spark, tmp_path):
    docs = documents(spark, ROWS)
    write_shards(shard_test_documents(docs), str(tmp_path / "shards"))
    columns = ["doc_id", "text", "shard", "slot"]
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_tuples(written, *columns) == to_sorted_tuples(
        shard_test_documents(docs.repartition(7, "doc_id")), *columns
    )


@pytest.mark.parametrize("n_shards", [1, 40])
def test_handles_edge_cases_and_column_collisions(spark, n_shards):
    result = shard_test_documents(
        with_colliding_columns(documents(spark, make_edge_case_documents())), n_shards
    ).collect()
    assert set(group_by_shard(result, make_edge_case_documents())) <= set(
        range(n_shards)
    )
    assert_input_columns_preserved(result, replaced=["shard", "slot"])


def test_empty_input_returns_no_rows(spark):
    assert shard_test_documents(documents(spark, [])).isEmpty()
