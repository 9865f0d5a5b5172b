"""Tests that check label analyses with no exact SQL equivalent against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lensmood.operators.candidates import image_labels
from lensmood.operators.cooccurrence import count_label_pairs
from lensmood.operators.label_stats import (
    compute_confidence_quantiles,
    stratified_sample,
)
from lensmood.operators.similarity import find_similar_images
from lensmood.operators.suggestions import suggest_labels
from lensmood.plans.labels.collection import (
    missing_label_suggestions,
    similar_images_by_labels,
)
from lensmood.plans.labels.selection import (
    approx_confidence_quantiles,
    label_review_sample,
)
from lensmood.sources.tables import Tables
from lensmood.sources.tables import Tables
from tests.builders import make_label_candidates, to_sorted_tuples
from tests.comparison import fetch_sql_rows


def load_label_sets(data_dir, from_clause):
    rows = fetch_sql_rows(
        data_dir,
        f"SELECT bucket_name, object_key, list(label_name) FROM {from_clause} GROUP BY ALL",
    )
    return {(bucket, key): set(names) for bucket, key, names in rows}


@pytest.mark.parametrize(("min_images", "tile"), [(1, 32), (3, 4)])
def test_pair_counts_are_exact_for_images_with_many_labels(table, min_images, tile):
    rng = random.Random(0)
    names = [f"L{n:02}" for n in range(70)]
    label_sets = {str(n): rng.sample(names, rng.choice([1, 3, 8])) for n in range(80)}
    label_sets |= {
        "everything": [*names, "once"],
        "most": names[5:],
        "many": names[:45],
        "twin": label_sets["0"],
    }
    label_counts = Counter(name for labels in label_sets.values() for name in labels)
    pair_counts = Counter(
        pair
        for labels in label_sets.values()
        for pair in combinations(sorted(labels), 2)
    )
    expected = [
        (a, b, n, label_counts[a], label_counts[b], len(label_sets))
        for (a, b), n in pair_counts.items()
        if n >= min_images
    ]
    pairs_df = count_label_pairs(
        image_labels(table("label_candidates", make_label_candidates(label_sets))),
        min_images,
        tile,
    )
    assert to_sorted_tuples(pairs_df) == sorted(expected, key=repr)


def assert_matches_exhaustive_search(matches_df, label_sets):
    def jaccard(a, b):
        return len(label_sets[a] & label_sets[b]) / len(label_sets[a] | label_sets[b])

    matches = defaultdict(list)
    for row in sorted(matches_df.collect()):
        assert row["match_rank"] == len(matches[row[:2]]) + 1 and row[
            "similarity"
        ] == jaccard(row[:2], row[3:5])
        matches[row[:2]].append(row[3:5])
    for image in label_sets:
        top_scores = sorted(
            (jaccard(image, other) for other in label_sets if other != image),
            reverse=True,
        )[:5]
        assert [jaccard(image, other) for other in matches[image]] == [
            score for score in top_scores if score >= 0.4
        ]
        assert len({image, *matches[image]}) == len(matches[image]) + 1


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_exact_similarity_search_matches_exhaustive_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    label_sets = load_label_sets(data_dir, "image_labels WHERE label_rank <= 10")
    assert_matches_exhaustive_search(
        find_similar_images(Tables(spark, data_dir)["label_candidates"], exact=True),
        label_sets,
    )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approximate_similarity_search_has_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    label_sets = load_label_sets(data_dir, "image_labels WHERE label_rank <= 10")
    exact = find_similar_images(
        Tables(spark, data_dir)["label_candidates"], exact=True
    ).collect()
    min_similarity = {row[:2]: row["similarity"] for row in sorted(exact)}
    approx = {
        (row[:2], row[3:5]): row["similarity"]
        for row in similar_images_by_labels(spark, data_dir).collect()
    }
    assert approx == {
        (a, b): len(label_sets[a] & label_sets[b]) / len(label_sets[a] | label_sets[b])
        for a, b in approx
        if a != b
    }
    assert sum(
        similarity >= min_similarity[image] for (image, _), similarity in approx.items()
    ) >= 0.97 * len(exact)


def test_exact_similarity_search_handles_many_duplicate_label_sets(table):
    rng = random.Random(1)
    label_sets = {
        str(n): set(rng.sample("ABCDEFGHIJKLMNOPQRST", rng.randint(1, 10)))
        for n in range(200)
    }
    label_sets |= {f"copy {n}": set("ABCDE") for n in range(100)}
    matches_df = find_similar_images(
        table("label_candidates", make_label_candidates(label_sets)), exact=True
    )
    assert_matches_exhaustive_search(
        matches_df, {("a", key): labels for key, labels in label_sets.items()}
    )


def test_suggestions_beat_popularity_baseline_at_predicting_v2_labels(spark, large_dir):
    from_template = "version_scores WHERE confidence >= 70 AND model_version = '{}'"
    v1_labels, v2_labels = (
        load_label_sets(large_dir, from_template.format(version))
        for version in ("v1", "v2")
    )
    counts = Counter(name for labels in v1_labels.values() for name in labels)
    most_common = sorted(counts, key=lambda name: (-counts[name], name))[:200]
    suggested = defaultdict(set)
    for row in missing_label_suggestions(spark, large_dir).collect():
        suggested[row[:2]].add(row["label_name"])
    assert all(
        len((suggested[image] & counts.keys()) - labels) == 3
        for image, labels in v1_labels.items()
    )
    baseline = {
        image: {*[name for name in most_common if name not in labels][:3]}
        for image, labels in v1_labels.items()
    }

    def count_hits(predictions):
        return sum(
            len(predictions[image] & v2_labels.get(image, set())) for image in v1_labels
        )

    assert count_hits(suggested) >= 1.5 * count_hits(baseline)


def test_returns_fewer_suggestions_only_when_labels_are_exhausted(table):
    suggestions_df = suggest_labels(
        table(
            "label_candidates",
            make_label_candidates({"all": "ABCDE", "most": "ABC", "one": "E"}),
        )
    )
    expected = [
        ("most", 1, "E"),
        ("most", 2, "D"),
        ("one", 1, "A"),
        ("one", 2, "B"),
        ("one", 3, "C"),
    ]
    assert to_sorted_tuples(suggestions_df.drop("bucket_name")) == expected


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    from_clause = "label_candidates WHERE label_name IS NOT NULL AND confidence BETWEEN 0 AND 100 AND NOT isnan(confidence)"
    groups = fetch_sql_rows(
        data_dir,
        f"SELECT model_version, label_name, list(confidence) FROM {from_clause} GROUP BY ALL",
    )
    actual = {
        row[:2]: row for row in approx_confidence_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for version, label, scores in groups:
        assert actual[version, label][2:5] == (len(scores), min(scores), max(scores))
        for quantile, estimate in zip(
            (0.1, 0.5, 0.9, 0.99), actual[version, label][5:]
        ):
            assert estimate in scores
            assert sum(score <= estimate for score in scores) >= (
                quantile - 0.005
            ) * len(scores)
            assert sum(score < estimate for score in scores) <= (
                quantile + 0.005
            ) * len(scores)


def test_quantiles_of_large_group_merge_across_partitions(spark):
    range_df = spark.range(0, 1_000_000, numPartitions=40)
    scores_df = range_df.selectExpr(
        "'v1' AS model_version", "'A' AS label_name", "id / 1e4 AS confidence"
    )
    assert compute_confidence_quantiles(scores_df).first()[5:] == pytest.approx(
        (10, 50, 90, 99), abs=0.5
    )


def test_review_sample_covers_every_stratum_regardless_of_row_order(spark, awkward_dir):
    band = "CASE WHEN confidence < 80 THEN 70 WHEN confidence < 90 THEN 80 ELSE 90 END"
    images_expr = "list([bucket_name, object_key])"
    strata = fetch_sql_rows(
        awkward_dir,
        f"SELECT label_name, {band}, {images_expr} FROM image_labels GROUP BY ALL",
    )
    sample = to_sorted_tuples(label_review_sample(spark, awkward_dir))
    for label, band, members in strata:
        sampled_rows = [row for row in sample if row[:2] == (label, band)]
        assert [row[2] for row in sampled_rows] == [1, 2, 3][: len(members)]
        assert len(
            {row[3:5] for row in sampled_rows} & set(map(tuple, members))
        ) == len(sampled_rows)
        assert {row[5:] for row in sampled_rows} == {
            (len(members), len(members) / len(sampled_rows))
        }
    candidates_df = Tables(spark, awkward_dir)["label_candidates"]
    assert (
        to_sorted_tuples(
            stratified_sample(candidates_df.union(candidates_df).repartition(7))
        )
        == sample
    )


def test_stratified_sample_is_not_biased_by_duplicate_rows(table):
    names = [f"L{n}" for n in range(600)]
    rows = (
        make_label_candidates({str(n): names for n in range(6)})
        + make_label_candidates({"0": names}) * 5
    )
    sample_counts = Counter(
        row["object_key"]
        for row in stratified_sample(table("label_candidates", rows)).collect()
    )
    assert len(sample_counts) == 6 and all(
        250 < count < 350 for count in sample_counts.values()
    )
