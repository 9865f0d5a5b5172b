"""Tests for query plans when a hot key holds a third of the rows and neither join side can be broadcast."""

import io
import re
from contextlib import redirect_stdout
from datetime import timedelta
from pathlib import Path

import pytest
from pyarrow import parquet

from lensmood.jobs import copies
from lensmood.models.naive_bayes import NaiveBayesScorer, count_words
from lensmood.operators.attachments import sentiment_by_label
from lensmood.operators.candidates import top_labels
from lensmood.operators.images import resize_images
from lensmood.operators.label_responses import extract_call_labels, find_pending_images
from lensmood.operators.partitioning import (
    broadcast_if_small,
    spread,
    get_task_count_for_objects,
)
from lensmood.operators.service_health import count_daily_failures
from lensmood.operators.taxonomy import compute_category_totals
from lensmood.sources import object_tables
from lensmood.sources.object_tables import ParquetObjects
from lensmood.sources.tables import SCHEMAS, Tables
from lensmood.streaming.overdue import timely_calls
from lensmood.workspace import materialize
from tests.builders import make_arrow_table, make_df, stored, to_sorted_tuples
from tests.picture_files import make_solid_png

# Lower the size thresholds so that Spark treats the test data as large.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
SKEWED_JOINS = {
    "calls of one image": lambda uniform_df, skewed_df: find_pending_images(
        uniform_df, skewed_df
    ),
    "failures of one image": lambda uniform_df, skewed_df: count_daily_failures(
        uniform_df, skewed_df
    ),
    "tweets with one picture": lambda uniform_df, skewed_df: sentiment_by_label(
        skewed_df, uniform_df, uniform_df
    ),
    "images with one label": lambda uniform_df, skewed_df: compute_category_totals(
        skewed_df.withColumn("object_key", skewed_df["own"]), uniform_df
    ),
    "tweets with one word": lambda uniform_df, skewed_df: NaiveBayesScorer(
        materialize(count_words(uniform_df))
    ).scores(skewed_df),
    "calls of one tweet": lambda uniform_df, skewed_df: timely_calls(
        uniform_df.selectExpr("tweet_id", "at AS posted_at"),
        skewed_df.withColumn("tweet_id", skewed_df["n"]),
        timedelta(days=1),
    ),
}


@pytest.fixture
def large_cluster(spark):
    original_conf = {name: spark.conf.get(name) for name in LARGE_CLUSTER_CONF}
    for name, value in LARGE_CLUSTER_CONF.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def make_keyed_rows(spark, key_expr):
    """Build a DataFrame with the columns of all input tables, deriving the image, label and word from `key_expr`."""
    base_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "string(id) AS own", f"{key_expr} AS n"
    )
    timestamp_cols = ("analyzed_at", "modified_at", "scored_at", "at")
    return base_df.selectExpr(
        "*",
        *(f"id AS {name}" for name in ("response_id", "tweet_id", "logged_in")),
        *(
            f"concat(n, '.png') AS {name}"
            for name in ("object_key", "label_name", "category")
        ),
        *(
            f"TIMESTAMP_NTZ '2025-03-01' + make_dt_interval(0, 0, 0, id) AS {name}"
            for name in timestamp_cols
        ),
        *(f"'x' AS {name}" for name in ("bucket_name", "error_code", "error")),
        "translate(string(n), '0123456789', 'abcdefghij') AS tweet",
        "transform(array(n, id), k -> struct('x' AS bucket_name, concat(k, '.png') AS object_key)) AS media",
        """'{"Sentiment": "MIXED"}' AS response""",
        "'MIXED' AS sentiment",
        "90D AS confidence",
        "false AS succeeded",
    )


@pytest.fixture(scope="module")
def cold_and_hot(spark):
    return [
        materialize(make_keyed_rows(spark, key_expr))
        for key_expr in ("id", "if(id % 3 = 0, 0, id)")
    ]


@pytest.mark.parametrize("case", SKEWED_JOINS)
def test_aqe_splits_skewed_join_partitions(large_cluster, cold_and_hot, case):
    result_df = SKEWED_JOINS[case](*cold_and_hot)
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df)


def test_broadcasts_only_within_row_limit(spark):
    within_limit_df, over_limit_df = (
        spark.range(9).join(broadcast_if_small(spark.range(3), limit), "id")
        for limit in (3, 2)
    )
    assert "BroadcastHashJoin" in get_query_plan(
        within_limit_df
    ) and "SortMergeJoin" in get_query_plan(over_limit_df)


def test_top_labels_pushes_down_filter_and_limits_before_shuffle(spark, sample_dir):
    plan = get_query_plan(top_labels(Tables(spark, sample_dir)["label_candidates"]))
    assert "GreaterThanOrEqual(confidence,70.0)" in plan and "scored_at" not in plan
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_expensive_functions_run_once_per_row_without_shuffle(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    resize_plan = get_query_plan(
        resize_images(tables["stored_objects"]).filter("error IS NULL")
    )
    parse_plan = get_query_plan(extract_call_labels(tables["label_responses"]))
    assert resize_plan.count("lensmood_Resize") == parse_plan.count("from_json") == 1
    assert not re.search("Exchange|Python", resize_plan + parse_plan)


@pytest.fixture
def object_files(spark, tmp_path):
    """Write two Parquet files of images, each with several row groups. Only the key `0` is in both."""
    path = f"{tmp_path}/50% of objects"
    Path(path).mkdir()
    for bucket in "ab":
        rows = [
            stored(str(n and f"{bucket}{n}"), make_solid_png((n,)), bucket)
            for n in range(40)
        ]
        parquet.write_table(
            make_arrow_table(SCHEMAS["stored_objects"], rows),
            f"{path}/{bucket}",
            row_group_size=7,
        )
    return ParquetObjects(spark.read.parquet(path), path)


def test_fetch_reads_content_only_from_files_with_requested_keys(
    spark, object_files, monkeypatch
):
    monkeypatch.setattr(object_tables, "BATCH_BYTES", 300)
    requested_ids = [1, 1, 6, 7, 30, 39, 99]
    keys_df = make_df(
        spark,
        "bucket_name string, object_key string",
        [("a", f"a{n}") for n in requested_ids],
    )
    fetched_df = object_files.fetch(keys_df)
    Path(object_files.location, "b").write_bytes(b"no longer readable")
    expected = [
        (f"a{n}", make_solid_png((n,)) if n < 40 else None) for n in requested_ids
    ]
    assert to_sorted_tuples(fetched_df, "object_key", "content_bytes") == sorted(
        expected, key=repr
    )


def test_shuffles_only_thumbnails_with_conflicting_keys(
    large_cluster, object_files, tmp_path, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        copies,
        "materialize",
        lambda df: captured_dfs.extend([df, materialize(df)]) or captured_dfs[-1],
    )
    requests_df = object_files.objects.selectExpr(
        "bucket_name", "object_key", "0 AS turn"
    )
    outcomes_df = copies.write_copies(
        requests_df, object_files, str(tmp_path / "copies"), (2, 2), ["turn"]
    )
    assert to_sorted_tuples(outcomes_df.groupBy("outcome").count()) == [
        ("resized", 79),
        ("superseded", 1),
    ]
    first_pass_df, materialized_df = captured_dfs
    exchanges = re.findall(r"\) Exchange\nInput .*", get_query_plan(first_pass_df))
    assert exchanges and not any("content_bytes" in exchange for exchange in exchanges)
    assert (
        to_sorted_tuples(
            materialized_df.filter("content_bytes IS NOT NULL"), "object_key"
        )
        == [("0",)] * 2
    )


def test_task_count_scales_with_object_count(spark):
    assert [get_task_count_for_objects(spark, n) for n in (0, 1000, 10**9)] == [
        1,
        4,
        200_000,
    ]


def test_skips_repartition_when_table_has_enough_splits(spark, tmp_path):
    for n_files, is_shuffled in ((1, True), (8, False)):
        spark.range(0, 99, numPartitions=n_files).write.parquet(
            f"{tmp_path}/{n_files} files"
        )
        assert (
            "Exchange"
            in get_query_plan(spread(spark.read.parquet(f"{tmp_path}/{n_files} files")))
        ) == is_shuffled
