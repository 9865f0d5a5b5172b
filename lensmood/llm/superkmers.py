"""Executor-side operations on super-k-mers: runs of consecutive word windows that share a minimiser.

A `RUN_SCHEMA` row represents the windows that begin at word offsets [`start`, `stop`) in the document
(`owner`, `text_hash`). `packed` stores the words of those windows once. A row with null `packed` is a
confirmed repeat. A row with null `owner` is a sentinel: other windows can match it, but it is never reported.
"""

from base64 import b64encode
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lensmood.llm.batches import (
    TokenizedTexts,
    to_bytes_array,
    byte_slices,
    iter_chunks,
    expand_group_indices,
    flatten_strings,
    rolling_hashes,
)

RUN_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("bucket", "owner", "text_hash", "start", "stop")]
    + [("packed", pa.binary())]
)
RUN_EXPANSION_BATCH_SIZE = 5000

# Only the last byte of a packed word is >= END_MARKER. END_MARKER itself terminates a base64-encoded word that has no code.
END_MARKER = 0x80


def word_codes(common_words: list[bytes]) -> dict[bytes, bytes]:
    """Assign each word a variable-length code of one to three bytes, giving the shortest codes to the first words."""
    codes = {}
    for rank, word in enumerate(common_words):
        quotient, last_digit = divmod(rank, 0xFF - END_MARKER)
        code = [END_MARKER + 1 + last_digit]
        while quotient:
            quotient, digit = divmod(quotient - 1, END_MARKER)
            code.insert(0, digit)
        codes[word] = bytes(code)
    return codes


def find_minimiser_runs(
    words: TokenizedTexts, window: int, minimiser_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's minimiser, the offset of its first window among all the words, and its window count.

    A window's minimiser is its leftmost n-gram of `minimiser_words` words with the lowest hash. The windows
    in a run contain the same occurrence of that n-gram at different offsets, so they are all distinct.
    """
    ngram_hashes = rolling_hashes(words.hashes(), minimiser_words)
    rolling_min = ngram_hashes >> 32 << 32 | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    n_covered = 1
    n_ngrams = window - minimiser_words + 1
    while n_covered < n_ngrams:
        step = min(n_covered, n_ngrams - n_covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_covered += step
    doc_indices, window_offsets = expand_group_indices(
        np.maximum(words.counts - window + 1, 0)
    )
    window_starts = words.bounds[doc_indices] + window_offsets
    minimiser_positions = (rolling_min[window_starts] & 0xFFFFFFFF).view(np.int64)
    first_windows = np.flatnonzero(np.diff(minimiser_positions, prepend=-1))
    return (
        ngram_hashes[minimiser_positions[first_windows]].view(np.int64),
        window_starts[first_windows],
        np.diff(first_windows, append=len(minimiser_positions)),
    )


def split_into_runs(
    batches: Iterable[pa.RecordBatch],
    window: int,
    minimiser_words: int,
    codes: dict[bytes, bytes],
    hot_minimisers: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Split documents into runs. Runs with a hot minimiser are exploded into windows and bucketed by window hash to limit skew."""
    for chunk in iter_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        minimisers, first_words, n_windows = find_minimiser_runs(
            words, window, minimiser_words
        )
        encoded_vocabulary = [
            codes.get(word) or b64encode(word) + bytes([END_MARKER])
            for word in to_bytes_array(words.vocabulary)
        ]
        data, offsets = flatten_strings(
            pa.array(encoded_vocabulary, pa.large_binary()).take(words.index)
        )
        doc_indices = np.searchsorted(words.bounds, first_words, "right") - 1
        starts = first_words - words.bounds[doc_indices]
        packed = byte_slices(
            data, offsets[first_words], offsets[first_words + n_windows + window - 1]
        )
        doc_keys = chunk["owner"].take(doc_indices), chunk["text_hash"].take(
            doc_indices
        )
        runs = pa.record_batch(
            [minimisers, *doc_keys, starts, starts + n_windows, packed],
            schema=RUN_SCHEMA,
        )
        repeated, distinct = _deduplicate_runs(runs)
        # Confirmed repeats need no further comparison, so salt their bucket key to spread them across partitions.
        yield _replace_columns(
            repeated, bucket=repeated["bucket"].to_numpy() + np.arange(len(repeated))
        )
        is_hot = np.isin(distinct["bucket"].to_numpy(), hot_minimisers)
        yield distinct.filter(~is_hot)
        hot_runs = distinct.filter(is_hot)
        for start in range(0, len(hot_runs), RUN_EXPANSION_BATCH_SIZE):
            windows = _explode_windows(
                hot_runs.slice(start, RUN_EXPANSION_BATCH_SIZE), window
            )
            buckets = np.fromiter(
                map(xxhash.xxh3_64_intdigest, to_bytes_array(windows["packed"])),
                np.uint64,
            )
            yield _replace_columns(windows, bucket=buckets.view(np.int64))


def find_repeats_in_buckets(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated intervals in runs sorted by bucket. Only one bucket's distinct runs are buffered between chunks."""
    pending = pa.RecordBatch.from_pylist([], RUN_SCHEMA)
    for chunk in iter_chunks(batches, "packed"):
        chunk = chunk.cast(RUN_SCHEMA)
        yield chunk.filter(chunk["packed"].is_null())
        repeated, distinct = _deduplicate_runs(
            pa.concat_batches([pending, chunk.filter(chunk["packed"].is_valid())])
        )
        yield repeated
        last_bucket_start = np.searchsorted(
            distinct["bucket"].to_numpy(), chunk["bucket"][-1].as_py()
        )
        yield _find_repeated_windows(distinct.slice(0, last_bucket_start), window)
        pending = distinct.slice(last_bucket_start)
    yield _find_repeated_windows(pending, window)


def _deduplicate_runs(runs: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the duplicate runs as confirmed repeats, and the distinct runs with one sentinel for each set of duplicates."""
    packed_ids = runs["packed"].dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        packed_ids, return_index=True, return_counts=True
    )
    repeated = runs.filter(counts[packed_ids] > 1)
    distinct = runs.take(first_indices)
    return _mark_resolved(repeated), _replace_columns(
        distinct, owner=pc.if_else(counts > 1, None, distinct["owner"])
    )


def _find_repeated_windows(runs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find duplicate windows in complete buckets by sorting their bytes. Single-run buckets have no repeats and are skipped."""
    buckets = runs["bucket"].to_numpy()
    runs = runs.filter(_equals_neighbour(buckets[1:] == buckets[:-1])[: len(runs)])
    if not len(runs):
        return runs
    windows = _explode_windows(runs, window)
    sort_order = pc.sort_indices(windows["packed"])
    sorted_packed = windows["packed"].take(sort_order)
    is_duplicate = _equals_neighbour(
        pc.equal(sorted_packed[1:], sorted_packed[:-1]).to_numpy(zero_copy_only=False)
    )
    return _mark_resolved(windows.take(sort_order.filter(is_duplicate)))


def _explode_windows(runs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = flatten_strings(runs["packed"])
    word_offsets = np.append(0, np.flatnonzero(data >= END_MARKER) + 1)
    run_bounds = np.searchsorted(word_offsets, offsets)
    run_indices, window_offsets = expand_group_indices(np.diff(run_bounds) - window + 1)
    first_words = run_bounds[run_indices] + window_offsets
    starts = runs["start"].to_numpy()[run_indices] + window_offsets
    packed = byte_slices(
        data, word_offsets[first_words], word_offsets[first_words + window]
    )
    key_columns = [
        runs[name].take(run_indices) for name in ("bucket", "owner", "text_hash")
    ]
    return pa.record_batch(
        [*key_columns, starts, starts + 1, packed], schema=RUN_SCHEMA
    )


def _mark_resolved(repeated: pa.RecordBatch) -> pa.RecordBatch:
    non_sentinels = repeated.filter(repeated["owner"].is_valid())
    return _replace_columns(
        non_sentinels, packed=pa.nulls(len(non_sentinels), pa.binary())
    )


def _equals_neighbour(equals_next: np.ndarray) -> np.ndarray:
    return np.append(equals_next, False) | np.append(False, equals_next)


def _replace_columns(
    runs: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [columns.get(name, runs[name]) for name in RUN_SCHEMA.names], schema=RUN_SCHEMA
    )
