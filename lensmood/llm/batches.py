"""Texts as flat NumPy arrays, a few megabytes at a time, for work inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that hold at most `CHUNK_BYTES` of `column` besides their first row."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(ends // CHUNK_BYTES, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_text_batches(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], list], columns: str
) -> DataFrame:
    """Replace `text` by new `columns`, given in DDL, whose values `compute` returns for each chunk of rows."""
    added = StructType.fromDDL(columns)
    types = to_arrow_schema(added)

    def convert(chunk: pa.RecordBatch) -> pa.RecordBatch:
        kept = chunk.drop_columns("text")
        computed = pa.record_batch(compute(chunk), schema=types)
        return pa.record_batch(
            kept.columns + computed.columns, kept.schema.names + types.names
        )

    schema = StructType([*rows.drop("text").schema, *added])
    texts = rows.withColumn("text", col("text").cast("string"))
    return texts.mapInArrow(lambda batches: map(convert, iter_chunks(batches)), schema)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets that part them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Stretches of `data` that may overlap, as a binary array."""
    whole = data.tobytes()
    return pa.array(
        [whole[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )


def to_bytes_array(strings: pa.Array) -> np.ndarray:
    """The strings as Python `bytes` objects."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes laid end to end, each item's group and its place in that group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - (np.cumsum(counts) - counts)[group]


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the `width` values from each position on, as far as they reach."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, width):
        combined *= HASH_MULTIPLIER
        combined += hashes[shift : shift + count]
    return combined


class TokenizedTexts:
    """The words of some texts: text `i` is `vocabulary[index[bounds[i]:bounds[i + 1]]]` and has `counts[i]` words."""

    def __init__(self, texts: pa.Array):
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        flat = parts.flatten()
        encoded = flat.dictionary_encode()
        # White space at either end of a text leaves an empty part.
        empty = np.flatnonzero(pc.binary_length(flat).to_numpy() == 0)
        offsets = parts.offsets.to_numpy()
        self.vocabulary = encoded.dictionary
        self.index = np.delete(encoded.indices.to_numpy(), empty)
        self.bounds = offsets - np.searchsorted(empty, offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every task."""
        distinct = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_bytes_array(self.vocabulary)), np.uint64
        )
        return distinct[self.index]

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Each text's distinct hashes of `width` consecutive words, ascending. A shorter text is one shingle."""
        hashes = self.hashes()
        shingles = rolling_hashes(hashes, width).view(np.int64)
        sets = []
        for start, stop in pairwise(self.bounds.tolist()):
            if stop - start < width:
                sets.append(
                    rolling_hashes(hashes[start:stop], max(stop - start, 1)).view(
                        np.int64
                    )
                )
            else:
                ordered = np.sort(shingles[start : stop - width + 1])
                sets.append(
                    ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]
                )
        return sets
