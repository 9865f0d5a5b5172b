"""Toxic passage detection using maximal scoring segments, with a calibrated score per document.

Each word is scored by its log-odds of appearing in a toxic versus a clean document, minus a small drift.
Ordinary text therefore scores negatively, and a toxic passage is detectable at any document length. Segment
scores in clean text follow an extreme-value distribution (Karlin and Altschul, 1990), which gives each segment
an E-value: the expected number of chance segments scoring at least as high. Logistic regression converts
that evidence into a probability.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    exp,
    greatest,
    lit,
    log,
    log1p,
    make_valid_utf8,
    min_by,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lensmood.llm.batches import TokenizedTexts, iter_chunks, map_text_batches
from lensmood.llm.columns import prefix_scan, array_sum
from lensmood.llm.frames import broadcast_with_worker_cache
from lensmood.llm.segments import find_maximal_segments
from lensmood.workspace import materialize

STEM_LENGTHS = (4, 6)
MAX_TERM_BYTES = 64
PRIOR_DOCUMENTS = 1.0
# Minimum likelihood-ratio statistic for a term to be included in the model.
MIN_TERM_EVIDENCE = 20.0
DRIFT = 2.0
MAX_E_VALUE = 0.05
N_FOLDS = 4
DEDUP_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class NullDistribution:
    """Segment scores in clean text: n words yield an expected `rate` * n * exp(-`decay` * s) segments scoring >= s."""

    rate: float
    decay: float

    def surprise(self, score: Column) -> Column:
        """Return the negative log E-value of `score`. Requires an `n_words` column."""
        return self.decay * score - log(self.rate * col("n_words"))


@dataclass(frozen=True)
class ToxicityModel:
    """Per-term log-odds, the null distribution of segment scores, and logistic regression weights."""

    log_odds: dict[str, float]
    law: NullDistribution
    weights: list[float]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and significant `passages` for each row of `docs` (`doc_id`, `text`).

    A passage has word offsets `start` and `end` (exclusive), a `score` and an `e_value`. Only the text is scored.

    Null or empty text gets the no-evidence baseline score, and long text is not truncated. Identical texts and
    duplicate rows get identical scores. Null ids are preserved. Empty input returns an empty DataFrame, and
    other columns are ignored.
    """
    texts = docs.select(
        "doc_id", make_valid_utf8("text").alias("text"), lit(0).alias("fold")
    )
    scanned = _scan_segments(texts, [model.log_odds])
    logit = sum(
        weight * feature
        for weight, feature in zip(model.weights, _segment_features(model.law))
    )
    with_e_values = transform(
        "segments",
        lambda segment: segment.withField(
            "e_value", exp(-model.law.surprise(segment.score))
        ),
    )
    passages = F.filter(with_e_values, lambda segment: segment.e_value <= MAX_E_VALUE)
    return scanned.select(
        "doc_id", (1 / (1 + exp(-logit))).alias("score"), passages.alias("passages")
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Fit a model to at most `max_examples` of `labels` (`doc_id`, `toxic` 0 or 1), keeping at most `max_terms` terms.

    The null distribution and logistic regression are fitted to segments scored with out-of-fold log-odds,
    to match the behavior on unseen text.

    Labels with a null id, a null value or no matching document are ignored. Duplicate ids are merged: the id is
    toxic if any of its labels is, and uses its lexicographically greatest text. Unless both classes are present,
    no terms are used and every document gets the smoothed toxic label rate (0.5 if there are no labels).
    """
    examples = _build_training_examples(docs, labels, max_examples)
    terms, term_counts, doc_counts = _count_terms(examples, max_terms)
    total_term_counts = term_counts.sum(axis=1)
    total_doc_counts = doc_counts.sum(axis=0)
    out_of_fold_log_odds = [
        _compute_log_odds(
            terms,
            total_term_counts - term_counts[:, fold],
            total_doc_counts - doc_counts[fold],
        )
        for fold in range(N_FOLDS)
    ]
    scanned = materialize(_scan_segments(examples, out_of_fold_log_odds))

    clean = scanned.filter("toxic = 0")
    sums = clean.agg(
        F.sum(size("segments")),
        F.sum("n_words"),
        F.sum(array_sum(col("segments.score"))),
    ).first()
    n_segments, n_words, total_score = (1 + (value or 0) for value in sums)
    null_dist = NullDistribution(
        rate=n_segments / n_words, decay=n_segments / total_score
    )

    training_data = scanned.select(
        array(_segment_features(null_dist)).alias("features"), "toxic"
    ).toArrow()
    features = (
        pc.list_flatten(training_data["features"])
        .to_numpy()
        .reshape(len(training_data), len(_segment_features(null_dist)))
    )
    weights = _fit_logistic_regression(features, training_data["toxic"].to_numpy())
    return ToxicityModel(
        _compute_log_odds(terms, total_term_counts, total_doc_counts),
        null_dist,
        weights,
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return (`text`, `toxic`, `fold`) without near-duplicates, which would bias the log-odds of neutral words."""
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(
        F.max(col("toxic").cast("boolean").cast("int")).alias("toxic")
    )
    sample = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "toxic")
    )
    texts = texts.agg(make_valid_utf8(F.max("text")).alias("text"))
    labelled = materialize(texts.withColumn("draw", xxhash64("text")))

    def compute_sketches(chunk: pa.RecordBatch) -> list:
        return [
            [
                np.append(hashes[:1], hashes[-1:])
                for hashes in TokenizedTexts(chunk["text"]).shingle_sets(
                    DEDUP_SHINGLE_WORDS
                )
            ]
        ]

    sketches = map_text_batches(labelled, compute_sketches, "extremes array<long>")
    # Near-duplicates almost always share their minimum or maximum shingle hash.
    buckets = sketches.select(
        "*", posexplode("extremes").alias("side", "extreme")
    ).groupBy("toxic", "side", "extreme")
    representatives = buckets.agg(
        min_by("doc_id", struct("draw", "doc_id")).alias("doc_id")
    )
    deduplicated_ids = materialize(
        representatives.groupBy("doc_id").count().filter("count = 2").select("doc_id")
    )
    fold = pmod("draw", lit(N_FOLDS)).alias("fold")
    return labelled.join(broadcast(deduplicated_ids), "doc_id").select(
        "text", "toxic", fold
    )


def _count_terms(
    examples: DataFrame, max_terms: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the most discriminative terms, their counts by [term, fold, label], and document counts by [fold, label].

    Each surface form of a term counts once per document, so distinct variants add evidence but repeats do not.
    """
    count_cols = [f"n_{fold}_{label}" for fold in range(N_FOLDS) for label in (0, 1)]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = TokenizedTexts(chunk["text"])
            row_idx = np.repeat(np.arange(len(chunk)), words.counts)
            word_doc_keys = np.sort(words.index.astype(np.int64) * len(chunk) + row_idx)
            word_idx, doc_idx = np.divmod(
                word_doc_keys[np.diff(word_doc_keys, prepend=-1) > 0], len(chunk)
            )
            col_idx = (2 * chunk["fold"].to_numpy() + chunk["toxic"].to_numpy())[
                doc_idx
            ]
            for terms in map(pc.dictionary_encode, _extract_terms(words.vocabulary)):
                n_terms = len(terms.dictionary)
                table = np.bincount(
                    col_idx * n_terms + terms.indices.to_numpy()[word_idx],
                    minlength=len(count_cols) * n_terms,
                )
                yield pa.record_batch(
                    [terms.dictionary, *np.split(table, len(count_cols))],
                    ["term", *count_cols],
                )

    doc_counts = np.zeros((N_FOLDS, 2))
    for fold, label, n_docs in examples.groupBy("fold", "toxic").count().collect():
        doc_counts[fold, label] = n_docs
    partial_counts = examples.mapInArrow(
        count_partition,
        ", ".join(["term string", *[f"{name} long" for name in count_cols]]),
    )
    valid_terms = partial_counts.filter(octet_length("term").between(2, MAX_TERM_BYTES))
    term_counts = valid_terms.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    n_toxic = sum(map(col, count_cols[1::2]))
    n_total = sum(map(col, count_cols))
    deviation = F.pow(
        n_toxic - n_total * float(doc_counts[:, 1].sum() / max(doc_counts.sum(), 1)), 2
    ) / (n_total + 1)
    top_terms = term_counts.orderBy(deviation.desc(), "term").limit(max_terms).toArrow()
    table = np.stack([top_terms[name].to_numpy() for name in count_cols], axis=1)
    return (
        top_terms["term"].to_pylist(),
        table.reshape(len(top_terms), N_FOLDS, 2),
        doc_counts,
    )


def _compute_log_odds(
    terms: list[str], term_counts: np.ndarray, doc_counts: np.ndarray
) -> dict[str, float]:
    """Return smoothed log-odds for the significant terms.

    The Dirichlet prior splits `PRIOR_DOCUMENTS` in proportion to class size, so no evidence gives log-odds of 0.
    """
    if not doc_counts.all():
        return {}
    class_priors = doc_counts / doc_counts.sum()
    expected = term_counts.sum(axis=1, keepdims=True).clip(min=1) * class_priors
    g_statistic = 2 * (term_counts * np.log(term_counts.clip(min=1) / expected)).sum(
        axis=1
    )
    rates = (term_counts + PRIOR_DOCUMENTS * class_priors) / doc_counts
    log_odds = np.log(rates[:, 1] / rates[:, 0])
    return {
        terms[i]: float(log_odds[i])
        for i in np.flatnonzero(g_statistic >= MIN_TERM_EVIDENCE)
    }


def _extract_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return lowercased words without surrounding punctuation, then their prefix stems to cover unseen inflections."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"^[^\pL\pN]+|[^\pL\pN]+$", ""
    )
    stems = [pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS]
    return [
        normalized,
        *[
            pc.utf8_rpad(stem, length + 1, "*")
            for stem, length in zip(stems, STEM_LENGTHS)
        ],
    ]


def _scan_segments(
    df: DataFrame, log_odds_by_fold: list[dict[str, float]]
) -> DataFrame:
    """Replace `text` with `n_words` and its maximal `segments`. Each word uses the highest log-odds of its terms."""

    def to_lookup_arrays(tables: list[dict[str, float]]) -> tuple[pa.Array, np.ndarray]:
        terms = sorted(set().union(*tables))
        # The last column is for out-of-vocabulary terms.
        values = [[table.get(term, 0.0) for term in [*terms, None]] for table in tables]
        return pa.array(terms, pa.string()), np.array(values)

    get_lookup = broadcast_with_worker_cache(
        df.sparkSession, log_odds_by_fold, to_lookup_arrays
    )

    def scan_chunk(chunk: pa.RecordBatch) -> list:
        known_terms, log_odds = get_lookup()
        words = TokenizedTexts(chunk["text"])
        term_indices = [
            pc.index_in(terms, known_terms).fill_null(len(known_terms)).to_numpy()
            for terms in _extract_terms(words.vocabulary)
        ]
        word_scores = (
            np.max([log_odds[:, indices] for indices in term_indices], axis=0) - DRIFT
        )
        scores = word_scores[
            np.repeat(chunk["fold"].to_numpy(), words.counts), words.index
        ]
        segments = [
            find_maximal_segments(scores[start:stop])
            for start, stop in pairwise(words.bounds.tolist())
        ]
        return [words.counts, segments]

    return map_text_batches(
        df,
        scan_chunk,
        "n_words long, segments array<struct<start: long, end: long, score: double>>",
    )


def _segment_features(null_dist: NullDistribution) -> list[Column]:
    """Return the features: intercept, has-segment indicator, maximum surprise, sum statistic and log word count.

    All but the intercept are 0 if there are no segments. The sum statistic is the joint surprise (negative
    log E-value) of the top r segments, allowing for their r! orderings, maximized over r.
    """
    surprises = sort_array(
        transform("segments.score", lambda score: null_dist.surprise(score)), asc=False
    )
    joint_surprises = prefix_scan(
        transform(surprises, lambda surprise, i: surprise + log(i + 1)), add
    )
    features = [
        lit(1.0),
        surprises[0],
        log1p(greatest(array_max(joint_surprises), lit(0.0))),
        log("n_words"),
    ]
    return [
        lit(1.0),
        *[when(size("segments") > 0, value).otherwise(0.0) for value in features],
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.5, n_iter: int = 40
) -> list[float]:
    """Fit weights with Newton's method. Rows are sorted first so the result is independent of task completion order."""
    order = np.lexsort([labels, *features.T])
    features, labels = features[order], labels[order]
    weights = np.zeros(features.shape[1])
    for _ in range(n_iter):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * (probs * (1 - probs))) @ features + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - l2_penalty * weights
        )
        weights += step / max(np.abs(step).max(), 1.0)
    return weights.tolist()
