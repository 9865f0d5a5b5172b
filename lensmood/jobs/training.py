"""Model training jobs. Each model is saved first, and subsequent scoring uses the saved copy."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, inline, lit

from lensmood.functions.sentiment import top_class
from lensmood.functions.text import is_scorable
from lensmood.functions.times import timestamp_literal
from lensmood.models.albums import derive_album_names, fit_albums
from lensmood.models.calibration import fit_calibration
from lensmood.models.colours import ColourLabeller, fit_colour_model, with_colours
from lensmood.models.naive_bayes import NaiveBayesScorer, count_words
from lensmood.operators import IMAGE_KEY
from lensmood.operators.candidates import image_labels, collect_label_sets
from lensmood.operators.label_quality import compute_auc
from lensmood.operators.sentiment_responses import deduplicate_tweets
from lensmood.sources.store import ResultStore, Snapshot
from lensmood.workspace import materialize, materialize_and_count


def train_sentiment_model(
    tweets: DataFrame,
    labels: DataFrame,
    output: str,
    split_at: datetime,
    tokenizer: str = "words",
) -> ResultStore:
    """Train a Naive Bayes model on tweets posted before `split_at`, and score the later tweets as a test set.

    `labels` provides the target `sentiment`. Saves the `model`, the test `scores`, and their `agreement` with `labels`.
    """
    texts = materialize(
        deduplicate_tweets(tweets.filter(is_scorable("tweet")))
        .join(labels, "tweet_id", "left")
        .select(
            "tweet_id",
            "tweet",
            "sentiment",
            (col("posted_at") >= timestamp_literal(split_at)).alias("is_later"),
        )
    )
    test_set = texts.filter("is_later")
    store = ResultStore(tweets.sparkSession, output)
    with store.commit() as commit:
        model = commit.save(
            "model",
            count_words(
                texts.filter("NOT is_later AND sentiment IS NOT NULL"), tokenizer
            ),
        )
        scores = (
            NaiveBayesScorer(model)
            .scores(test_set)
            .withColumn("sentiment", top_class(col("scores")))
        )
        labelled_scores = commit.save("scores", scores).join(
            test_set.selectExpr("tweet_id", "sentiment AS known"), "tweet_id"
        )
        agreement = labelled_scores.selectExpr(
            "count(known) AS n_tweets", "avg(int(sentiment = known)) AS agreement"
        )
        commit.save("agreement", agreement)
    return store


def train_image_labeller(
    objects: DataFrame,
    reviews: DataFrame,
    output: str,
    split_at: datetime,
    cells: int = 4,
) -> ResultStore:
    """Train a colour-based labeller on images modified before `split_at`, and score the later images as a test set.

    Saves the `model` for `ColourLabeller`, the test `scores`, and their `quality` (AUC) against the
    review verdicts. Each image is decoded only once.
    """
    features = with_colours(objects, cells).filter("colours IS NOT NULL")
    features = materialize(features.select(*IMAGE_KEY, "colours", "modified_at"))
    is_test = col("modified_at") >= timestamp_literal(split_at)
    store = ResultStore(objects.sparkSession, output)
    with store.commit() as commit:
        labeller = ColourLabeller(
            commit.save("model", fit_colour_model(features.filter(~is_test), reviews))
        )
        scores = inline(labeller.scores(col("colours"))).alias(
            "label_name", "confidence"
        )
        scored = commit.save(
            "scores", features.filter(is_test).select(*IMAGE_KEY, scores)
        )
        commit.save("quality", compute_auc(scored, reviews))
    return store


def calibrate_confidence(
    candidates: DataFrame, reviews: DataFrame, output: str
) -> ResultStore:
    """Save the `mapping` from confidence levels to calibrated probabilities for each model version."""
    store = ResultStore(candidates.sparkSession, output)
    with store.commit() as commit:
        commit.save("mapping", fit_calibration(candidates, reviews))
    return store


def build_albums(candidates: DataFrame, output: str, n_albums: int = 16) -> ResultStore:
    """Cluster labelled images. Saves the `members`, and the `model` and `names` that `assign_albums` needs."""
    label_sets, n_images = materialize_and_count(
        collect_label_sets(image_labels(candidates))
    )
    store = ResultStore(candidates.sparkSession, output)
    with store.commit() as commit:
        clustered = label_sets.withColumn("cluster_id", lit(0))
        if n_images:
            model = fit_albums(label_sets, n_albums)
            model.save(commit.new_folder("model"))
            clustered = model.transform(label_sets)
        commit.save(
            "members",
            _join_album_names(
                clustered, commit.save("names", derive_album_names(clustered))
            ),
        )
    return store


def assign_albums(candidates: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Assign new images to the albums saved by `build_albums`."""
    model = PipelineModel.load(snapshot.folder("model"))
    return _join_album_names(
        model.transform(collect_label_sets(image_labels(candidates))),
        snapshot.read("names"),
    )


def _join_album_names(clustered: DataFrame, album_names: DataFrame) -> DataFrame:
    """Join album names onto clustered images. With one row per album, the names are small enough to broadcast."""
    joined = clustered.join(broadcast(album_names), "cluster_id")
    return joined.selectExpr(
        *IMAGE_KEY, "size(labels) AS n_labels", "cluster_id", "album_name"
    )
