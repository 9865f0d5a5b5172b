"""Tests for column expressions on object keys, JSON, labels, scores and timestamps."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lensmood.functions import keys, labels, sentiment, times
from lensmood.functions.documents import parse_json_object
from tests.builders import make_df


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that evaluates an expression over a `value` column built from the given values."""

    def evaluate_expression(expression, values, value_type="string"):
        df = make_df(spark, f"value {value_type}", [(value,) for value in values])
        return df.select(expression(col("value"))).toArrow()[0].to_pylist()

    return evaluate_expression


def test_is_image_key_matches_on_file_extension(evaluate):
    cases = {
        "a.jpg": True,
        ".a.PNG": True,
        "b.JpEg": True,
        "a.jpg.bak": False,
        "a_png": False,
        "a.png\n": False,
    }
    assert evaluate(keys.is_image_key, cases) == list(cases.values())


def test_is_safe_key_rejects_path_traversal(evaluate):
    unsafe = ["", "/a", "a/", "a//b", ".", "..", "a/../b", "./a", "a/.."]
    safe = ["a", "...", "a/.b", "..a/b..", "a/ /b", "..\n"]
    assert evaluate(keys.is_safe_key, unsafe + safe) == [False] * len(unsafe) + [
        True
    ] * len(safe)


def test_url_decoding_leaves_keys_with_malformed_escapes_unchanged(evaluate):
    malformed = ["a+100%", "a+%zz", "a%+1", "a+%FF"]
    assert evaluate(
        keys.url_decoded, ["a+b%2Bc", "caf%c3%A9", "%2520", *malformed]
    ) == ["a b+c", "café", "%20", *malformed]


def test_parent_folders_are_literal_key_prefixes(evaluate):
    assert evaluate(keys.folders_above, ["x", "a//../", "/b"]) == [
        [""],
        ["", "a/", "a//", "a//../"],
        ["", "/"],
    ]


def test_parse_json_object_accepts_only_a_single_well_formed_object(evaluate):
    # Synthetic malformed JSON.
    rejected = [
        None,
        "",
        "null",
        "1",
        '[{"n": 1}]',
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}}',
        "{'n': 1}",
        '{"n": NaN}',
    ]
    rejected += ['{"n": 1}{"n": 2}', '{"n": 1,}', '{"n": 1, "m": tru}']
    rejected += [
        '{"n": 1},"x":1',
        '{"n": 1},"closed":true} garbage',
        '{"n": 1},{"n": 2}',
        '{"n": 1}],"x":[1',
    ]
    accepted = {
        ' {\n"n" : 1 } ': {"n": 1},
        "{}": {"n": None},
        '{"n": "one"}': {"n": None},
    }
    parsed = evaluate(
        lambda _: parse_json_object("value", "n: double"), [*rejected, *accepted]
    )
    assert parsed == [None] * len(rejected) + list(accepted.values())


LABEL_ENTRY_LISTS = st.lists(
    st.tuples(
        st.sampled_from([None, *"ABCDEFGHIJKLab", "é", "😀", "Ａ"]),
        st.sampled_from([None, float("nan"), -1.0, 69.996, 70.0, 85.5, 100.0, 100.5]),
    ),
    max_size=60,
)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(LABEL_ENTRY_LISTS, min_size=10, max_size=20),
    st.sampled_from([0, 70, 90]),
    st.integers(0, 12),
)
def test_select_top_labels_matches_reference_implementation(
    evaluate, responses, threshold, max_labels
):
    def reference_top_labels(entries):
        eligible = [
            (name, score)
            for name, score in entries
            if None not in (name, score) and threshold <= score <= 100
        ]
        ranked = sorted(
            dict(sorted(eligible)).items(), key=lambda entry: (-entry[1], entry[0])
        )
        return [
            {"name": name, "confidence": score} for name, score in ranked[:max_labels]
        ]

    actual = evaluate(
        lambda _: labels.select_top_labels("value", threshold, max_labels),
        responses,
        labels.LABEL_LIST_SCHEMA,
    )
    assert actual == [reference_top_labels(entries) for entries in responses]


def test_ties_round_to_even(evaluate):
    assert evaluate(labels.round_confidence, [70.125, 88.375], "double") == [
        70.12,
        88.38,
    ]
    assert evaluate(sentiment.round_score, [0.03125, 0.46875], "double") == [
        0.0312,
        0.4688,
    ]


def test_top_class_breaks_ties_alphabetically(evaluate):
    scores = [
        (0.25, 0.25, 0.25, 0.25),
        (0.4, 0.4, 0.1, 0.1),
        (0.4, 0.1, 0.4, 0.1),
        (0.7, 0.1, 0.1, 0.1),
        None,
    ]
    classes = evaluate(sentiment.top_class, scores, sentiment.SCORE_SCHEMA)
    assert classes == ["MIXED", "NEGATIVE", "NEUTRAL", "POSITIVE", None]


def test_time_arithmetic_ignores_session_timezone_dst_transition(evaluate):
    start = times.timestamp_literal(
        datetime(2025, 3, 9, 2, 30, tzinfo=timezone(timedelta(hours=1)))
    )
    timestamps = [datetime(2025, 3, 9, hour, 30, 0, 1) for hour in (1, 2, 3)]
    seconds = evaluate(
        lambda value: times.seconds_between(start, value).cast("double"),
        timestamps,
        "timestamp_ntz",
    )
    buckets = evaluate(
        lambda value: times.time_bucket(value, timedelta(hours=1)),
        timestamps,
        "timestamp_ntz",
    )
    assert seconds == [0.000001, 3600.000001, 7200.000001]
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 2]
