"""Tests that time-sliced operators give the same results as a single ordered pass over each key."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count, floor

from lensmood.operators.ranking import latest_per_key, with_descending_running_totals
from lensmood.operators.sentiment_stats import build_author_profiles
from lensmood.operators.timeline import (
    as_of_join,
    aggregate_slice_spans,
    find_value_runs,
    with_sessions,
    with_time_slices,
)
from tests.builders import at, make_df, to_sorted_tuples

EVENT_SCHEMA = "key int, at timestamp_ntz, id int, value string"
SLICE_WIDTHS = [timedelta(minutes=1), timedelta(minutes=17), timedelta(days=9)]


def generate_events(seed, values="aab"):
    rng = random.Random(seed)
    return sorted(
        (rng.choice([0, 0, 0, 1, 2]), at(rng.randrange(150)), n, rng.choice(values))
        for n in range(300)
    )


@pytest.mark.parametrize("width", SLICE_WIDTHS)
@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_event(spark, width, forward):
    events = generate_events(1)[::3]
    probes = [(key, at(minute)) for key in range(4) for minute in range(-5, 160)]

    def find_nearest_event(key, timestamp):
        candidates = [
            e
            for e in events
            if e[0] == key and (e[1] >= timestamp if forward else e[1] <= timestamp)
        ]
        return candidates[0 if forward else -1][2:] if candidates else (None, None)

    probes_df = make_df(spark, "key int, asked timestamp_ntz", probes)
    events_df = make_df(spark, EVENT_SCHEMA, events)
    joined_df = as_of_join(
        probes_df, events_df, ["key"], "asked", ["at", "id"], forward, width
    )
    expected = [(*probe, *find_nearest_event(*probe)) for probe in probes]
    assert to_sorted_tuples(
        joined_df, "key", "asked", "match.id", "match.value"
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_value_runs_span_slice_boundaries(spark, width):
    events, expected = generate_events(2), []
    for key, key_events in groupby(events, lambda event: event[0]):
        runs = [list(run) for _, run in groupby(key_events, lambda event: event[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, n + 1, run[0][3], run[0][1], end_times[n], len(run))
            for n, run in enumerate(runs)
        ]
    runs_df = find_value_runs(
        make_df(spark, EVENT_SCHEMA, events), ["key"], ["at", "id"], "value", width
    )
    assert to_sorted_tuples(runs_df) == sorted(expected, key=repr)


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_negative_runs_and_sentiment_transitions_span_slice_boundaries(spark, width):
    tweets = generate_events(3, ["NEGATIVE"] * 6 + ["POSITIVE", "MIXED"])
    expected = []
    for author_id, author_tweets in groupby(tweets, lambda tweet: tweet[0]):
        sentiment_codes = "".join(tweet[3][0] for tweet in author_tweets)
        longest_negative_run = max(
            len(list(run)) for code, run in groupby(sentiment_codes) if code == "N"
        )
        expected.append(
            (
                author_id,
                sentiment_codes.count("PN"),
                longest_negative_run,
                sentiment_codes[-1],
            )
        )
    tweets_df = make_df(
        spark,
        "author_id int, posted_at timestamp_ntz, tweet_id int, sentiment string",
        tweets,
    )
    profiles_df = build_author_profiles(tweets_df, width)
    assert (
        to_sorted_tuples(
            profiles_df,
            "author_id",
            "n_turns",
            "longest_negative_run",
            "left(last_class, 1)",
        )
        == expected
    )


def test_event_burst_is_split_into_small_ordered_slices(spark, monkeypatch):
    monkeypatch.setattr("lensmood.operators.timeline.ROWS_PER_SLICE", 40)
    minutes = [*(3 + n / 1000 for n in range(300)), *range(30), *[25.5] * 50]
    events_df = make_df(
        spark,
        EVENT_SCHEMA,
        [(0, at(minute), n, "ab"[n % 7 == 0]) for n, minute in enumerate(minutes)],
    )
    sliced_rows = sorted(
        to_sorted_tuples(
            with_time_slices(events_df, ["key"], col("at"), timedelta(minutes=10)),
            "at",
            "_slice",
        )
    )
    slice_ids = [slice_id for _, slice_id in sliced_rows]
    assert slice_ids == sorted(slice_ids)
    assert [n for n in map(slice_ids.count, set(slice_ids)) if n > 40] == [50]


def test_inactivity_equal_to_gap_does_not_end_session(spark):
    gap = timedelta(minutes=30)
    events_df = make_df(
        spark,
        EVENT_SCHEMA,
        [(0, at(minute)) for minute in (0, 30, 59, 89.001, 119.001, 500)],
    )
    sessions_df = with_sessions(
        aggregate_slice_spans(events_df, ["key"], "at", gap), ["key"], gap
    )
    expected = {(at(0), at(59)), (at(89.001), at(119.001)), (at(500), at(500))}
    assert (
        set(to_sorted_tuples(sessions_df, "session_start", "session_end")) == expected
    )


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    events_df = make_df(
        spark,
        EVENT_SCHEMA,
        [(0, at(1), 1, "old"), (0, at(2), 2, "tied"), (0, at(2), 3, None)],
    )
    assert to_sorted_tuples(
        latest_per_key(events_df, ["key"], ["at", "id"], n=count("*"))
    ) == [(0, at(2), 3, None, 3)]


def test_descending_running_totals_include_ties(spark):
    rng = random.Random(4)
    rows = [
        (rng.randrange(2), rng.randrange(40) / 4, rng.randrange(5)) for _ in range(120)
    ]
    scored_df = make_df(spark, "key int, score double, n int", rows)
    totals_df = with_descending_running_totals(
        scored_df, ["key"], "score", floor("score"), ["n"]
    )
    expected = [
        (*row, sum(n for key, score, n in rows if key == row[0] and score >= row[1]))
        for row in rows
    ]
    assert to_sorted_tuples(totals_df, "key", "score", "n", "n_so_far") == sorted(
        expected, key=repr
    )
