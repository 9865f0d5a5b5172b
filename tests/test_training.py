"""Tests for trained models and sketches, evaluated on held-out data or against exact results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import size, unwrap_udt

from lensmood.jobs import training
from lensmood.models.features import build_term_hasher
from lensmood.models.naive_bayes import NaiveBayesScorer
from lensmood.models.topics import discover_topics
from lensmood.plans.sentiment.insights import approx_sentiment_reach, complaint_topics
from lensmood.plans.sentiment.scoring import sentiment_model_from_responses
from lensmood.sources.tables import Tables
from tests.builders import at, make_df, to_sorted_tuples, tweet
from tests.comparison import fetch_sql_rows


def test_trained_model_agrees_with_service_on_holdout_tweets(spark, large_dir):
    predictions = {
        row["tweet_id"]: row
        for row in sentiment_model_from_responses(spark, large_dir).collect()
    }
    holdout = fetch_sql_rows(
        large_dir,
        """SELECT tweet_id, tweet, sentiment FROM posts LEFT JOIN tweet_classes USING (tweet_id)
        WHERE tweet <> '' AND posted_at >= TIMESTAMP '2025-03-24'""",
    )
    assert predictions.keys() == {row[0] for row in holdout}
    assert (
        np.mean(
            [
                predictions[tweet_id]["sentiment"] == label
                for tweet_id, _, label in holdout
                if label
            ]
        )
        >= 0.73
    )
    assert len(
        {(text, predictions[tweet_id][1:]) for tweet_id, text, _ in holdout}
    ) == len({row[1] for row in holdout})
    assert all(sum(row[2:]) == pytest.approx(1) for row in predictions.values())


def test_holdout_tweets_do_not_leak_into_training(spark, table, tmp_path):
    train_tweets = [tweet(1, "fine", -1), tweet(2, "grim", -1)]
    tweets = [
        *train_tweets,
        tweet(3, "fine novel " * 5000),
        tweet(4, "grim"),
        tweet(5, "…"),
    ]
    classes = [(1, "POSITIVE"), (2, "NEGATIVE"), (3, "POSITIVE"), (4, "MIXED")]
    store = training.train_sentiment_model(
        table("tweets", tweets),
        make_df(spark, "tweet_id bigint, sentiment string", classes),
        tmp_path,
        at(0),
    )
    assert to_sorted_tuples(store.read("model"), "word") == [
        ("fine",),
        ("grim",),
        (None,),
    ]
    assert to_sorted_tuples(store.read("scores"), "tweet_id", "sentiment") == [
        (3, "POSITIVE"),
        (4, "NEGATIVE"),
        (5, "NEGATIVE"),
    ]
    assert to_sorted_tuples(store.read("agreement")) == [(2, 0.5)]
    rescored_df = NaiveBayesScorer(store.read("model"))(table("tweets", tweets[2:3]))
    assert to_sorted_tuples(rescored_df, "scores.*") == [(1.0, 0.0, 0.0, 0.0)]


def test_album_clusters_are_compact_named_by_top_label_and_reproducible(
    spark, large_dir, tmp_path
):
    candidates_df = Tables(spark, large_dir)["label_candidates"]
    store = training.build_albums(candidates_df, tmp_path)
    rows = fetch_sql_rows(
        large_dir,
        "SELECT bucket_name, object_key, list(label_name) FROM image_labels GROUP BY ALL",
    )
    labels_by_image = {row[:2]: row[2] for row in rows}
    albums = defaultdict(list)
    for row in store.read("members").collect():
        assert (
            row["n_labels"] == len(labels_by_image[row[:2]])
            and 0 <= row["cluster_id"] < 16
        )
        albums[row["cluster_id"], row["album_name"]].append(labels_by_image[row[:2]])

    def count_labels(label_sets):
        return Counter(name for names in label_sets for name in names)

    def compute_inertia(label_sets):
        return sum(
            count - count**2 / len(label_sets)
            for count in count_labels(label_sets).values()
        )

    assert sum(map(len, albums.values())) == len(labels_by_image)
    assert sum(map(compute_inertia, albums.values())) <= 0.88 * compute_inertia(
        labels_by_image.values()
    )
    for (_, name), label_sets in albums.items():
        assert (
            name
            == min(
                (-count, label) for label, count in count_labels(label_sets).items()
            )[1]
        )
    assert to_sorted_tuples(
        training.assign_albums(candidates_df, store)
    ) == to_sorted_tuples(store.read("members"))


def test_topic_model_recovers_two_synthetic_topics(table):
    rng = random.Random(0)
    vocabularies = [
        ["ferry", "harbour", "delay", "deck"],
        ["invoice", "refund", "charge", "bank"],
    ]
    tweets = [
        tweet(n, "the " + " ".join(rng.choices(vocabularies[n % 2], k=8)))
        for n in range(200)
    ]
    topics_df, distributions_df = discover_topics(
        table("tweets", [*tweets, tweet(-1, "the …")]), topics=2, words_per_topic=4
    )
    words_by_topic = {topic: set(top_words) for topic, top_words in topics_df.collect()}
    for tweet_id, topic, distribution in distributions_df.collect():
        assert sum(distribution) == pytest.approx(1)
        assert words_by_topic.get(topic) == (
            None if tweet_id < 0 else set(vocabularies[tweet_id % 2])
        )


def test_topic_model_and_hasher_handle_300_000_distinct_terms(spark):
    word_expr = "'qq' || translate(string(100 * id + n), '0123456789', 'abcdefghij')"
    df = spark.range(3000).selectExpr(
        "id AS tweet_id", f"transform(sequence(0, 99), n -> {word_expr}) AS labels"
    )
    _, distributions_df = discover_topics(
        df.selectExpr("tweet_id", "array_join(labels, ' ') AS tweet"),
        topics=2,
        updates=1,
    )
    assert to_sorted_tuples(distributions_df, "count(topic_id)") == [(3000,)]
    hasher = build_term_hasher(df, "labels", binary=True)
    single_label_df = hasher.transform(
        df.selectExpr("explode(labels) AS label").selectExpr("array(label) AS labels")
    )
    assert (
        single_label_df.filter(size(unwrap_udt("features")["indices"]) == 1).count()
        == 300_000
    )


def test_single_topic_model_update_trains_on_all_60_000_tweets(spark):
    rare_text_expr = (
        "repeat('qq' || translate(string(id), '0123456789', 'abcdefghij') || ' ', 50)"
    )
    tweets_df = spark.range(60_000).selectExpr(
        "id AS tweet_id", f"if(id < 20, {rare_text_expr}, 'ferry') AS tweet"
    )
    topics_df, _ = discover_topics(tweets_df, topics=2, words_per_topic=21, updates=1)
    assert (
        len({word for _, top_words in topics_df.collect() for word in top_words}) == 21
    )


def test_every_complaint_gets_a_topic_distribution(spark, awkward_dir):
    complaints_sql = "posts NATURAL JOIN tweet_classes WHERE sentiment = 'NEGATIVE' AND tweet IS NOT NULL"
    expected = fetch_sql_rows(awkward_dir, f"SELECT tweet_id FROM {complaints_sql}")
    assert to_sorted_tuples(complaint_topics(spark, awkward_dir), "tweet_id") == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_reach_is_within_tolerance_of_exact_distinct_count(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_rows = fetch_sql_rows(
        data_dir,
        """SELECT sentiment, grain, coalesce(period, min(posted_at))::DATE, count(*), count(DISTINCT author_id)
        FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS grain,
                unnest([date_trunc('day', posted_at), date_trunc('week', posted_at), NULL]) AS period
            FROM posts JOIN tweet_classes USING (tweet_id) WHERE author_id IS NOT NULL
        ) GROUP BY sentiment, grain, period""",
    )
    approx_counts = {
        row[:4]: row[4] for row in approx_sentiment_reach(spark, data_dir).collect()
    }
    assert approx_counts == pytest.approx(
        {row[:4]: row[4] for row in exact_rows}, rel=0.05, abs=2
    )
