"""Exact substring deduplication using super-k-mer partitioning (Li et al., 2013).

Identical word windows have the same minimiser, and adjacent windows usually share one. Each run of such
windows is shuffled to its minimiser's bucket as one packed string, about a tenth the size of the
individual windows. Packing is lossless and each bucket sorts full windows, so the counts are exact.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lensmood.llm.batches import (
    TokenizedTexts,
    to_bytes_array,
    iter_chunks,
    flatten_strings,
    map_text_batches,
)
from lensmood.llm.frames import (
    PassthroughColumns,
    broadcast_with_worker_cache,
    prompt_shuffle_cleanup,
)
from lensmood.llm.superkmers import (
    RUN_SCHEMA,
    find_repeats_in_buckets,
    split_into_runs,
    find_minimiser_runs,
    word_codes,
)
from lensmood.operators.partitioning import broadcast_if_small
from lensmood.workspace import materialize

MINIMISER_WORDS = 4
DOCUMENT_KEY = ["owner", "text_hash"]
RESULT_COLUMNS = ["text", "n_words", "n_removed", "removed"]
REMOVAL_SCHEMA = "kept binary, n_words long, n_removed long, removed array<struct<start: long, end: long>>"

# Limits on broadcast size. They affect how windows are shuffled, never which repeats are found.
MAX_CODED_WORDS = 250_000
MAX_CODED_WORD_BYTES = 32
MAX_HOT_MINIMISERS = 250_000


def remove_repeats(
    docs: DataFrame, window: int = 35, hot_count: int = 2000
) -> DataFrame:
    """Remove from `docs` (`doc_id`, `text`) every sequence of `window` words that occurs more than once.

    All occurrences are removed, including repeats within one document. The result has the other columns of
    `docs`, the remaining `text` with its original whitespace, `n_words`, `n_removed`, and the `removed` spans
    as word offsets. To limit skew, a bucket that would receive `hot_count` or more runs is split by window.

    Null text stays null and, like empty text, has 0 words. Text shorter than the window is unchanged, and long
    text is searched in full. Duplicate rows count as repeats of each other, so both are emptied. Ids may be null
    or non-unique. Empty input gives empty output. Input columns with the same name as a result column are replaced.
    """
    if window < 1:
        raise ValueError("window must be positive.")
    passthrough = PassthroughColumns(docs.columns, replaced=RESULT_COLUMNS)
    owner = coalesce(col("doc_id").cast("long"), lit(0)).alias("owner")
    keyed = docs.select(
        *passthrough.hidden,
        col("text").cast("string"),
        owner,
        xxhash64("text").alias("text_hash"),
    )
    with prompt_shuffle_cleanup(docs.sparkSession):
        repeats = broadcast_if_small(
            _find_repeated_spans(keyed.select(*DOCUMENT_KEY, "text"), window, hot_count)
        )
    deduplicated = map_text_batches(
        keyed.join(repeats, DOCUMENT_KEY, "left"),
        lambda chunk: _remove_repeated_spans(chunk, window),
        REMOVAL_SCHEMA,
    )
    return deduplicated.withColumn("text", col("kept").cast("string")).select(
        *passthrough.restored, *RESULT_COLUMNS
    )


def _find_repeated_spans(texts: DataFrame, window: int, hot_count: int) -> DataFrame:
    """For each document with repeats, return the `starts` and `stops` of the intervals in which repeated windows begin."""
    minimiser_words = min(MINIMISER_WORDS, window)
    common_words, hot_minimisers = _find_frequent_words_and_minimisers(
        texts, window, minimiser_words, hot_count
    )
    get_codes = broadcast_with_worker_cache(
        texts.sparkSession, common_words, word_codes
    )
    get_hot_minimisers = broadcast_with_worker_cache(
        texts.sparkSession, hot_minimisers, lambda values: np.array(values, np.int64)
    )
    schema = from_arrow_schema(RUN_SCHEMA)
    # Sorting makes duplicates adjacent for map-side deduplication and keeps task output deterministic on retry.
    sorted_texts = texts.sortWithinPartitions("text_hash", "owner")
    runs = sorted_texts.mapInArrow(
        lambda batches: split_into_runs(
            batches, window, minimiser_words, get_codes(), get_hot_minimisers()
        ),
        schema,
    )
    bucketed_runs = runs.repartition("bucket").sortWithinPartitions("bucket")
    repeated = bucketed_runs.mapInArrow(
        lambda batches: find_repeats_in_buckets(batches, window), schema
    )
    # Merge adjacent intervals by dropping positions that are both a stop and a start.
    starts = collect_set("start")
    stops = collect_set("stop")
    return repeated.groupBy(DOCUMENT_KEY).agg(
        sort_array(array_except(starts, stops)).alias("starts"),
        sort_array(array_except(stops, starts)).alias("stops"),
    )


def _find_frequent_words_and_minimisers(
    texts: DataFrame, window: int, minimiser_words: int, hot_count: int
) -> tuple[list[bytes], list[int]]:
    """Return the words to dictionary-encode and the hot minimisers whose buckets need splitting, most frequent first."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = TokenizedTexts(chunk["text"])
            frequencies = np.bincount(words.index, minlength=len(words.vocabulary))
            is_candidate = (frequencies > 1) & (
                pc.binary_length(words.vocabulary).to_numpy() <= MAX_CODED_WORD_BYTES
            )
            candidate_words = words.vocabulary.filter(is_candidate).cast(pa.binary())
            yield pa.record_batch(
                {
                    "word": candidate_words,
                    "minimiser": pa.nulls(len(candidate_words), pa.int64()),
                    "n": frequencies[is_candidate],
                }
            )
            minimisers, frequencies = np.unique(
                find_minimiser_runs(words, window, minimiser_words)[0],
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "word": pa.nulls(len(frequencies), pa.binary()),
                    "minimiser": minimisers,
                    "n": frequencies,
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word binary, minimiser long, n long"
    )
    counts = partial_counts.groupBy("word", "minimiser").agg(F.sum("n").alias("n"))
    frequent = materialize(
        counts.where(col("word").isNotNull() | (col("n") >= hot_count))
    )

    def collect_most_frequent(column: str, limit: int) -> list:
        ranked = frequent.where(col(column).isNotNull()).orderBy(desc("n"), column)
        return ranked.limit(limit).select(column).toArrow()[column].to_pylist()

    return collect_most_frequent("word", MAX_CODED_WORDS), collect_most_frequent(
        "minimiser", MAX_HOT_MINIMISERS
    )


def _remove_repeated_spans(chunk: pa.RecordBatch, window: int) -> list:
    """Remove repeated words along with their trailing whitespace and return the columns of `REMOVAL_SCHEMA`."""
    data, offsets = flatten_strings(chunk["text"].fill_null(""))
    is_space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    can_start_word = np.append(True, is_space)
    can_start_word[offsets] = True
    word_starts = np.flatnonzero(can_start_word[:-1] & ~is_space)
    doc_bounds = np.searchsorted(word_starts, offsets)

    texts = to_bytes_array(chunk["text"])
    intervals = zip(chunk["starts"].to_pylist(), chunk["stops"].to_pylist())
    spans = [
        _merge_word_spans(starts or [], stops or [], window)
        for starts, stops in intervals
    ]
    for row, doc_spans in enumerate(spans):
        if doc_spans:
            word_offsets = (
                np.append(
                    word_starts[doc_bounds[row] : doc_bounds[row + 1]], offsets[row + 1]
                )
                - offsets[row]
            )
            slice_bounds = [0, *word_offsets[np.ravel(doc_spans)], None]
            texts[row] = b"".join(
                texts[row][start:stop]
                for start, stop in zip(slice_bounds[::2], slice_bounds[1::2])
            )
    n_removed = [sum(end - start for start, end in doc_spans) for doc_spans in spans]
    return [texts, np.diff(doc_bounds), n_removed, spans]


def _merge_word_spans(
    starts: list[int], stops: list[int], window: int
) -> list[tuple[int, int]]:
    spans = []
    for start, stop in zip(starts, stops):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, stop + window - 1))
    return spans
