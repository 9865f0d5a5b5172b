"""Tests that run named queries on a small synthetic dataset and compare them with hand-computed results."""

import json
from datetime import date

import pytest

from lensmood.plans.catalog import discover_queries
from tests.awkward_tables import write_tables
from tests.builders import (
    START,
    at,
    make_label_call,
    make_notification,
    record,
    make_sentiment_response,
    stored,
    to_sorted_tuples,
    tweet,
)

MINUTES_PER_DAY = 24 * 60
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (10, 11, 12))
DETAILED_LABEL = {
    "Name": "Tram",
    "Confidence": 80,
    "Parents": [{"Name": "Rail"}, {}],
    "Aliases": [{"Name": "Streetcar"}],
    "Instances": [
        {},
        {
            "BoundingBox": {"Left": 0.5, "Top": -0.25, "Width": 1, "Height": 0.5},
            "Confidence": 12,
        },
    ],
}
SCORES = {
    ("x", "v1"): [
        ("Tram", 70.125),
        ("Rail", 99),
        ("Gull", 99),
        ("Rail", 75),
        ("Fog", 69.996),
        (None, 90),
    ],
    ("x", "v2"): [("Tram", 60), ("Rail", 91)],
    ("y", "v1"): [("Tram", 90), ("Rail", 81)],
    ("z", "v1"): [("Tram", 79.875), ("Rail", 90)],
    ("blank", "v1"): [("Fog", float("nan"))],
}
TABLES = {
    "stored_objects": [
        stored("x.jpg", b"\x89PNG\r\n\x1a\n"),
        stored("gif.png", b"GIF89a"),
        stored("photo", b"\xff\xd8\xff"),
        stored("redone.JPEG", b"\xff\xd8\xff", minutes=9),
        stored("new.png"),
    ],
    "upload_events": [
        make_notification(
            1,
            record("x.jpg", minutes=2, size=7),
            record("a+b", minutes=1),
            record(None),
        ),
        *[make_notification(2, record("x.jpg", minutes=0.5))] * 2,
        make_notification(3),
        (4, at(4), '{"Records": []},"x":1'),
    ],
    "bucket_listings": [
        ("a", at(-MINUTES_PER_DAY), "notes", 1, None),
        *[("a", START, "p/q/old.PNG", 10, at(-8 * MINUTES_PER_DAY))] * 2,
        ("a", START, "p/new.gif", 5, at(-7 * MINUTES_PER_DAY)),
        ("a", START, "bare.jpg", None, None),
        ("b", START, None, None, None),
        ("thumbnails", START, "p/new.gif", 0, at(-8 * MINUTES_PER_DAY)),
        ("thumbnails", START, "bare.jpg", 2, START),
        ("thumbnails", START, "gone", 0, START),
    ],
    "label_responses": [
        make_label_call(1, "x.jpg", [("Gull", 70), ("Fog", 69)]),
        (2, "a", "x.jpg", at(2), None, "throttled"),
        *[make_label_call(3, "x.jpg", [("Gull", 99)])] * 2,
        (4, "a", "x.jpg", at(4), json.dumps({"Labels": [{}, DETAILED_LABEL]}), None),
        (5, "a", "gif.png", at(5), "{", None),
        (6, "a", "redone.JPEG", at(6), None, "throttled"),
    ],
    "label_candidates": [
        ("a", *image, START, *score)
        for image, scores in SCORES.items()
        for score in scores
    ],
    "label_taxonomy": [
        ("Tram", "Vehicles", None, ["GULL", None]),
        ("Rail", "Vehicles", None, None),
    ],
    "tweets": [
        *[tweet(1, "Bad #Tram #tram", author_id=7, media=[("a", "y"), ("a", "z")])] * 2,
        tweet(2, "bad #tram", 1, author_id=7, lang="ja", reply_to_id=1),
        tweet(3, "#tram", 2, reply_to_id=2, media=[("a", "y")]),
        tweet(4, "BAD", 2 * MINUTES_PER_DAY, reply_to_id=99),
        tweet(5, "", 2 * MINUTES_PER_DAY, reply_to_id=1),
    ],
    "sentiment_responses": [
        (
            1,
            1,
            at(1),
            make_sentiment_response("MIXED", (0.5, 0.25, 0.125, 0.125)),
            None,
        ),
        (2, 1, at(2), make_sentiment_response("NEGATIVE", (0, 1, 0, 0)), None),
        (3, 2, at(2), make_sentiment_response("NEGATIVE", (0, 100, 0, 0)), None),
        (
            4,
            3,
            at(3),
            make_sentiment_response("POSITIVE", (0.5, 0.03125, 0.46875, 0)),
            None,
        ),
        (5, 4, at(4), '{"Sentiment": "NEGATIVE"}', None),
        (
            6,
            5,
            at(5),
            make_sentiment_response("MIXED") + ',"closed":true} garbage',
            None,
        ),
    ],
    "sentiment_lexicon": [("Bad", "en", "negative")],
    "tweet_reviews": [(1, "NEUTRAL"), (2, "UNSURE")],
}

# Expected rows by query name. For a (name, condition) key, the query result is filtered by the condition first.
EXPECTED = {
    "listing_summary": [
        ("a", START, 3, 2, 10, "has_images"),
        ("a", at(-MINUTES_PER_DAY), 1, 0, 0, "no_images"),
        ("b", START, 0, 0, 0, "empty"),
        ("thumbnails", START, 3, 1, 2, "has_images"),
    ],
    "thumbnail_reconcile": [
        ("bare.jpg", "a", None, START, "current"),
        ("gone", None, None, START, "orphan"),
        ("p/new.gif", "a", at(-7 * MINUTES_PER_DAY), at(-8 * MINUTES_PER_DAY), "stale"),
        ("p/q/old.PNG", "a", at(-8 * MINUTES_PER_DAY), None, "missing"),
    ],
    "storage_by_folder": [
        ("a", "", 3, 2, 15, 10),
        ("a", "p/", 2, 1, 15, 10),
        ("a", "p/q/", 1, 1, 10, 10),
        ("thumbnails", "", 3, 1, 2, 0),
        ("thumbnails", "p/", 1, 0, 0, 0),
    ],
    "latest_upload_per_key": [
        ("a", "a+b", 1, at(1), 1, 1, at(1)),
        ("a", "x.jpg", 1, at(2), 7, 2, at(0.5)),
    ],
    "upload_event_records": [
        (1, 1, "ok", "a", "x.jpg", "x.jpg", 7, at(2), "ann"),
        (1, 2, "ok", "a", "a+b", "a b", 1, at(1), "ann"),
        (1, 3, "incomplete", "a", None, None, 1, START, "ann"),
        (2, 1, "ok", "a", "x.jpg", "x.jpg", 1, at(0.5), "ann"),
        (3, 0, "no_records", *[None] * 6),
        (4, 0, "malformed", *[None] * 6),
    ],
    "image_format_check": [
        ("a", "gif.png", "GIF", "PNG", False, "rejected"),
        ("a", "new.png", "UNKNOWN", "PNG", False, "rejected"),
        ("a", "photo", "JPEG", None, True, "overlooked"),
        ("a", "redone.JPEG", "JPEG", "JPEG", True, "ok"),
        ("a", "x.jpg", "PNG", "JPEG", True, "swapped"),
    ],
    ("label_top_k", "object_key IN ('x', 'blank')"): [
        ("a", "x", "v1", 1, "Gull", 99.0),
        ("a", "x", "v1", 2, "Rail", 99.0),
        ("a", "x", "v1", 3, "Tram", 70.12),
        ("a", "x", "v2", 1, "Rail", 91.0),
    ],
    "label_nest": [
        ("a", "blank", START, []),
        ("a", "x", START, [("Gull", 99), ("Rail", 99), ("Tram", 70.12)]),
        ("a", "y", START, [("Tram", 90), ("Rail", 81)]),
        ("a", "z", START, [("Rail", 90), ("Tram", 79.88)]),
    ],
    "label_response_parse": [
        (1, 1, "a", "x.jpg", "Gull", 70),
        (1, 2, "a", "x.jpg", "Fog", 69),
        (3, 1, "a", "x.jpg", "Gull", 99),
        (4, 1, "a", "x.jpg", None, None),
        (4, 2, "a", "x.jpg", "Tram", 80),
    ],
    "label_details": [
        (4, 2, "alias", 1, "a", "x.jpg", "Tram", "Streetcar"),
        (4, 2, "parent", 1, "a", "x.jpg", "Tram", "Rail"),
        (4, 2, "parent", 2, "a", "x.jpg", "Tram", None),
    ],
    "label_boxes": [("a", "x.jpg", 2, 2, "Tram", 12, 150, 300, 0, 75)],
    "label_history": [
        ("a", "x.jpg", 1, ["Gull"], at(1), at(4), 2),
        ("a", "x.jpg", 2, ["Tram"], at(4), None, 1),
    ],
    "label_backlog": [
        ("a", "gif.png", "retry", 1, at(5)),
        ("a", "new.png", "new", 0, None),
        ("a", "redone.JPEG", "overwritten", 0, at(6)),
    ],
    "service_error_report": [
        (MONDAY, "bad_response", 1, 1, 0, 1 / 6),
        (MONDAY, "throttled", 2, 2, 1, 2 / 6),
    ],
    "upload_to_label_delay": [
        ("a", "a b", at(1), None, None),
        ("a", "x.jpg", at(0.5), 1, 30),
        ("a", "x.jpg", at(2), 3, 60),
    ],
    "label_frequency": [
        ("Gull", 1, 0.25, 99, 1, 3),
        ("Rail", 3, 0.75, 90, 1, 1),
        ("Tram", 3, 0.75, 80, 1, 1),
    ],
    ("label_threshold_sweep", "min_confidence IN (65, 95) AND max_labels = 5"): [
        ("v1", 65, 5, 4, 8, 1, 0),
        ("v1", 95, 5, 4, 2, 3, 0),
        ("v2", 65, 5, 1, 1, 0, 0),
        ("v2", 95, 5, 1, 0, 1, 0),
    ],
    "label_category_rollup": [
        (bucket, *counts)
        for bucket in ("a", None)
        for counts in [("(none)", 1, 1, 1), ("Vehicles", 3, 2, 6), (None, 3, 3, 7)]
    ],
    ("label_search_index", "term NOT IN ('tram', 'rail')"): [
        ("gull", 1, "a", "x", 99, 3),
        ("gull", 2, "a", "y", 90, 3),
        ("gull", 3, "a", "z", 79.875, 3),
    ],
    "label_version_drift": [
        ("Gull", 0, 1, 0, 0, None, None),
        ("Rail", 1, 0, 0, 1, 99, 91),
        ("Tram", 0, 1, 0, 0, 70.125, 60),
    ],
    "frequent_label_sets": [(["Rail", "Tram"], 2, 3, 1)],
    "label_theme_groups": [
        ("Gull", "Gull", 1, 0),
        ("Rail", "Rail", 2, 1),
        ("Tram", "Rail", 2, 1),
    ],
    ("sentiment_report_lines", "tweet_id > 1"): [
        (3, 1, "Tweet: #tram"),
        (3, 2, "  Sentiment: POSITIVE"),
        (
            3,
            3,
            "  Scores -> Positive: 0.5000, Negative: 0.0312, Neutral: 0.4688, Mixed: 0.0000",
        ),
    ],
    "sentiment_daily_trend": [
        (MONDAY, 1, 2, 0, 0, 0, -1 / 3, -1 / 3),
        (TUESDAY, 0, 0, 0, 0, 0, None, -1 / 3),
        (WEDNESDAY, 0, 1, 0, 0, 1, -1, -0.5),
    ],
    "sentiment_by_hashtag": [("tram", 3, 1, 1, 2, 0, 0, -1 / 3)],
    "reply_thread_sentiment": [(1, 4, 2, 1, 2, "NEGATIVE", "POSITIVE")],
    "sentiment_class_words": [("NEGATIVE", 1, "bad", 3, 0, 4, True)],
    "approx_complaint_phrases": [
        (MONDAY, "bad tram", 2, 3),
        (MONDAY, "tram tram", 1, 3),
    ],
    "sentiment_by_image_label": [
        ("Rail", 2, 2, 1, 1, 0, 0, 0),
        ("Tram", 2, 2, 1, 1, 0, 0, 0),
    ],
    "sentiment_response_audit": [
        (1, 1, "MIXED", "POSITIVE", 1, "class_not_top"),
        (2, 1, "NEGATIVE", "NEGATIVE", 1, "ok"),
        (3, 2, "NEGATIVE", "NEGATIVE", 100, "out_of_range"),
        (4, 3, "POSITIVE", "POSITIVE", 1, "ok"),
        (5, 4, "NEGATIVE", None, None, "missing_score"),
        (6, 5, None, None, None, "malformed"),
    ],
    (
        "sentiment_confusion",
        "service_class IN ('NEGATIVE', 'MIXED') AND human_class IN ('NEUTRAL', 'MIXED')",
    ): [
        ("und", "MIXED", "MIXED", 0, None, None),
        ("und", "MIXED", "NEGATIVE", 0, None, 0),
        ("und", "NEUTRAL", "MIXED", 0, 0, None),
        ("und", "NEUTRAL", "NEGATIVE", 1, 1, 1),
    ],
    "sentiment_score_reliability": [
        ("MIXED", 0, 1, 0, 0, 0),
        ("NEGATIVE", 9, 1, 1, 0, 1),
        ("NEUTRAL", 0, 1, 0, 1, 1),
        ("POSITIVE", 0, 1, 0, 0, 0),
    ],
    "sentiment_review_queue": [(MONDAY, 1, 3, "POSITIVE", 0.03125)],
    "sentiment_per_language": [
        (1, "en", "scored", "NEGATIVE", 0.6667),
        (2, "ja", "unsupported_language", None, None),
        (3, "en", "scored", "NEUTRAL", 1),
        (4, "en", "scored", "NEGATIVE", 0.6667),
        (5, "en", "invalid_text", None, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(TABLES, tmp_path_factory.mktemp("worked"))


@pytest.mark.parametrize(
    "case", EXPECTED, ids=lambda case: case if isinstance(case, str) else case[0]
)
def test_query_returns_expected_rows(spark, data_dir, case):
    query_name, condition = (case, "true") if isinstance(case, str) else case
    assert (
        to_sorted_tuples(
            discover_queries()[query_name](spark, data_dir).filter(condition)
        )
        == EXPECTED[case]
    )
