"""Tests for scoring tweets and publishing the results."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from lensmood.jobs.ingest import texts_from_list
from lensmood.jobs.sentiment import (
    publish_enriched_tweets,
    read_sentiment_json,
    score_from_responses,
    score_tweets,
)
from lensmood.models.lexicon import LexiconScorer
from lensmood.operators.errors import FailedRowsError
from lensmood.operators.sentiment_responses import deduplicate_tweets
from lensmood.sources.tables import Tables
from tests.builders import (
    at,
    list_part_files,
    make_sentiment_response,
    to_sorted_tuples,
    tweet,
)

LEXICON = [
    ("Good", "en", "positive"),
    ("bad", "en", "negative"),
    ("gut", "de", "positive"),
]


def test_json_output_nests_rounded_scores_and_preserves_duplicate_texts(
    spark, table, tmp_path
):
    texts_df = texts_from_list(spark, ["GOOD!", "GOOD!", "good, bad", "bad", "gut"])
    store = score_tweets(
        texts_df, LexiconScorer(table("sentiment_lexicon", LEXICON)), tmp_path
    )
    lines = sorted(
        line
        for part_file in list_part_files(store.folder("json"))
        for line in part_file.read_text().splitlines()
    )
    scores = {"positive": 0.6667, "negative": 0.0, "neutral": 0.3333, "mixed": 0.0}
    assert json.loads(lines[0]) == {
        "tweet_id": 1,
        "tweet": "GOOD!",
        "sentiment": "POSITIVE",
        "scores": scores,
    }
    assert [json.loads(line)["sentiment"] for line in lines] == [
        "POSITIVE",
        "POSITIVE",
        "MIXED",
        "NEGATIVE",
        "NEUTRAL",
    ]


def test_invalid_texts_are_quarantined_or_fail_strict_run_before_writing(
    table, tmp_path
):
    tweets_df = table("tweets", [tweet(1, "gut"), tweet(2, None), tweet(3, "")])
    scorer = LexiconScorer(table("sentiment_lexicon", LEXICON), "de")
    with pytest.raises(FailedRowsError, match="2 rows"):
        score_tweets(tweets_df, scorer, tmp_path / "out", strict=True)
    assert not (tmp_path / "out").exists()
    store = score_tweets(tweets_df, scorer, tmp_path / "out")
    assert to_sorted_tuples(read_sentiment_json(store), "tweet_id", "sentiment") == [
        (1, "POSITIVE")
    ]
    assert to_sorted_tuples(store.read("quarantine"), "tweet_id", "error") == [
        (2, "null_text"),
        (3, "empty_text"),
    ]


@pytest.mark.parametrize("by_row", [False, True])
def test_inlined_and_joined_lexicons_give_same_scores(spark, awkward_dir, by_row):
    tables = Tables(spark, awkward_dir)
    texts_df = deduplicate_tweets(tables["tweets"])
    language = col("lang") if by_row else "en"
    inlined_df, joined_df = (
        LexiconScorer(tables["sentiment_lexicon"], language, limit)(texts_df)
        for limit in (100, 1)
    )
    assert to_sorted_tuples(inlined_df, "tweet_id", "scores") == to_sorted_tuples(
        joined_df, "tweet_id", "scores"
    )


@pytest.mark.parametrize("max_inline_entries", [100, 1])
def test_rows_with_duplicate_ids_are_scored_independently(table, max_inline_entries):
    scorer = LexiconScorer(
        table("sentiment_lexicon", LEXICON), "en", max_inline_entries
    )
    scored_df = scorer(
        table("tweets", [tweet(1, "good"), tweet(1, "good"), tweet(1, "bad")])
    )
    assert to_sorted_tuples(scored_df, "tweet", "scores.positive") == [
        ("bad", 0),
        ("good", 2 / 3),
        ("good", 2 / 3),
    ]


def test_invalid_responses_and_unscored_tweets_are_reported(table, tmp_path):
    tweets_df = table("tweets", [tweet(1), tweet(2)])
    out_of_range_response = make_sentiment_response("MIXED", (50, 0, 0, 50))
    responses = [
        make_sentiment_response("MIXED"),
        make_sentiment_response("mixed"),
        out_of_range_response,
        None,
    ]
    calls_df = table(
        "sentiment_responses",
        [(n, 1, at(n), response, None) for n, response in enumerate(responses)] * 2,
    )
    with pytest.raises(FailedRowsError, match="1 rows"):
        score_from_responses(tweets_df, calls_df, tmp_path / "out", strict=True)
    assert not (tmp_path / "out").exists()
    store = score_from_responses(tweets_df, calls_df, tmp_path / "out")
    assert to_sorted_tuples(read_sentiment_json(store), "tweet_id", "sentiment") == [
        (1, "MIXED")
    ]
    quarantined = to_sorted_tuples(
        store.read("quarantine"), "response_id", "response", "error"
    )
    assert quarantined == [
        (1, responses[1], "bad_class"),
        (2, responses[2], "out_of_range"),
        (3, None, "no_response"),
    ]
    assert to_sorted_tuples(store.read("unscored"), "tweet_id") == [(2,)]


def test_rerunning_one_date_overwrites_only_that_partition(table, tmp_path):
    tweets_df = table("tweets", [tweet(1), tweet(2, minutes=24 * 60)])
    empty_labels_df = table("label_responses", [])
    publish_enriched_tweets(
        tweets_df, table("sentiment_responses", []), empty_labels_df, tmp_path
    )
    calls_df = table(
        "sentiment_responses",
        [(n, n, at(0), make_sentiment_response("MIXED"), None) for n in (1, 2)],
    )
    store = publish_enriched_tweets(
        tweets_df, calls_df, empty_labels_df, tmp_path, dates=[date(2025, 3, 11)]
    )
    assert to_sorted_tuples(store.read("enriched_tweets"), "tweet_id", "sentiment") == [
        (1, None),
        (2, "MIXED"),
    ]
