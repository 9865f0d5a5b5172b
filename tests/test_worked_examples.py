"""Small test cases with hand-computed results, used to validate both the operators and their SQL equivalents."""

import pytest

from lensmood.models.calibration import fit_calibration
from lensmood.operators.label_quality import compute_precision_recall
from lensmood.operators.listings import diff_consecutive_listings
from lensmood.operators.notifications import audit_notification_coverage
from lensmood.operators.sentiment_quality import agreement
from lensmood.operators.service_health import detect_outages
from lensmood.operators.taxonomy import with_ancestors
from tests.builders import (
    START,
    at,
    make_df,
    make_notification,
    record,
    stored,
    to_sorted_tuples,
)


def make_candidates_and_reviews(table, cases):
    """Build candidate and review DataFrames for a single label, with one image per (confidence, verdict) pair."""
    candidates = [
        ("a", str(n), "v1", START, "Tram", confidence)
        for n, (confidence, _) in enumerate(cases)
    ]
    reviews = [("a", str(n), "Tram", verdict) for n, (_, verdict) in enumerate(cases)]
    return table("label_candidates", candidates), table("image_reviews", reviews)


def test_average_precision_includes_ties_and_unscored_labels(table):
    cases = [(90, True), (70, True), (70, False), (10, False), (None, True), (99, None)]
    row = compute_precision_recall(*make_candidates_and_reviews(table, cases)).first()
    assert row[2:] == pytest.approx((2, 1, 1, 1, 2 / 3, 2 / 3, (1 + 2 / 3 + 3 / 5) / 3))


def test_calibration_pools_non_monotonic_score_levels(table):
    cases = [(10.9, False), (50, True), (60, False), (60.5, False), (100, True)]
    calibration_df = fit_calibration(*make_candidates_and_reviews(table, cases))
    assert dict(to_sorted_tuples(calibration_df, "score_level", "probability")) == {
        10: 0,
        50: 1 / 3,
        60: 1 / 3,
        100: 1,
    }


def test_kappa_corrects_for_chance_and_is_null_when_expected_agreement_is_one(spark):
    pairs = [
        ("en", "MIXED", "MIXED"),
        ("en", "MIXED", "NEUTRAL"),
        *[("en", "NEUTRAL", "NEUTRAL")] * 2,
    ]
    df = make_df(
        spark,
        "lang string, one string, other string",
        [*pairs, (None, "MIXED", "MIXED")],
    )
    assert to_sorted_tuples(agreement(df, "one", "other")) == [
        ("en", 4, 0.75, 0.5),
        ("und", 1, 1.0, None),
    ]


def test_successful_calls_are_counted_in_an_outage_but_do_not_end_it(spark):
    calls = [
        (0, "unreachable"),
        (10, None),
        (30, "unreachable"),
        (31, None),
        (61, "unreachable"),
    ]
    rows = [(n, at(minutes), error) for n, (minutes, error) in enumerate(calls)] * 2
    outages_df = detect_outages(
        {
            "labels": make_df(
                spark,
                "response_id int, called_at timestamp_ntz, error_code string",
                rows,
            )
        }
    )
    assert to_sorted_tuples(outages_df) == [
        ("labels", at(0), at(30), 2, 3),
        ("labels", at(61), at(61), 1, 1),
    ]


def test_ancestor_min_depth_and_max_confidence_are_aggregated_independently(table):
    taxonomy_df = table(
        "label_taxonomy", [("Tram", None, ["Rail"]), ("Rail", None, ["Vehicle", None])]
    )
    candidates_df = table(
        "label_candidates",
        [("a", "x", "v1", START, "Tram", 95), ("a", "x", "v1", START, "Rail", 75)],
    )
    result_df = with_ancestors(candidates_df, taxonomy_df).drop(
        "bucket_name", "object_key"
    )
    assert to_sorted_tuples(result_df) == [
        ("Rail", 0, 95),
        ("Tram", 0, 95),
        ("Vehicle", 1, 95),
    ]


def test_empty_listing_marks_all_objects_as_removed(table):
    entries = [("x", 1), ("x", None), (None, None), ("x", 3)]
    listings_df = table(
        "bucket_listings", [("a", at(n), *entry) for n, entry in enumerate(entries)]
    )
    changes = to_sorted_tuples(
        diff_consecutive_listings(listings_df), "change_kind", "old_size", "new_size"
    )
    assert changes == [
        ("added", None, 3),
        ("changed", 1, None),
        ("removed", None, None),
    ]


def test_notification_audit_classifies_missed_uploads_by_cause(table):
    findings = {
        "first": "reached",
        "two words": "encoded_key",
        "second": "later_record",
        "quiet": "never_announced",
    }
    events = [
        make_notification(1, record("first"), record("second")),
        make_notification(2, record("two+words")),
    ]
    audit_df = audit_notification_coverage(
        table("stored_objects", map(stored, findings)), table("upload_events", events)
    )
    assert dict(to_sorted_tuples(audit_df, "object_key", "finding")) == findings
