"""Pack documents into training sequences with sum-of-squares online bin packing (Csirik et al., 2006).

Each task packs its own partition in a streaming pass, so there is no shuffle. It counts partially filled
context windows by fill level and places each document so as to minimize the sum of squared counts. This
keeps gaps of all sizes available, so most documents find an exact fit.
"""

import os
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from lensmood.llm.batches import iter_chunks
from lensmood.llm.columns import null_to_empty
from lensmood.llm.frames import broadcast_with_worker_cache
from lensmood.llm.tokens import ID_BYTES, TextEncoder, serialize_ids

ROW_BITS = 33
OPEN_WINDOWS_PER_LEVEL = 4
MAX_OPEN_TOKENS = 16 << 20
TOKENS_PER_BATCH = 1 << 20
PIECE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "row_id", "doc_tokens", "start")]
    + [("ids", pa.binary())]
    + [(name, pa.int64()) for name in ("length", "sequence_id", "offset")]
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at `start`."""

    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        return self._replace(
            start=self.start + start, ids=self.ids[start * ID_BYTES : stop * ID_BYTES]
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    capacity: int = 1024,
    end_id: int = 0,
    fill_gaps: bool = True,
) -> DataFrame:
    """Tokenize `docs` (`doc_id`, `text`), append `end_id` to each, and pack them into sequences of `capacity` tokens.

    Each output row is one piece of a document. `ids` holds `length` token ids as little-endian 32-bit integers.
    `start` is the piece's position within the document's `doc_tokens` tokens, and `offset` is its position in
    sequence `sequence_id`. Sequence ids are not consecutive.

    Documents longer than `capacity` are split, never truncated. With `fill_gaps`, windows that are still open
    at the end are also split to fill one another, which leaves one short sequence per task.

    A null or empty text is encoded as just `end_id`. Null document ids are preserved. Duplicate rows are packed
    separately and distinguished by `row_id`. Ties between fill levels go to the fullest window. Empty input
    returns an empty result, and other columns are ignored. Rows are sorted within each partition first, so task
    retries produce the same sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, Path(tokenizer_file).read_text(encoding="utf-8"), TextEncoder
    )
    eos_bytes = serialize_ids([end_id])

    def tokenize_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for chunk in iter_chunks(batches):
            row_keys = zip(chunk["doc_id"].to_pylist(), chunk["row_id"].to_pylist())
            for row_key, ids in zip(row_keys, get_encoder().encode(chunk["text"])):
                yield Piece(*row_key, len(ids) // ID_BYTES + 1, 0, ids + eos_bytes)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = enumerate(
            pack_sequences(tokenize_documents(batches), capacity, fill_gaps)
        )
        while sequence_batch := list(
            islice(sequences, TOKENS_PER_BATCH // capacity + 1)
        ):
            yield pa.record_batch(
                list(zip(*_iter_piece_rows(sequence_batch))), schema=PIECE_SCHEMA
            )

    rows = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(null_to_empty("text")).alias("text")
    )
    indexed_rows = rows.sortWithinPartitions("doc_id", "text").withColumn(
        "row_id", monotonically_increasing_id()
    )
    return indexed_rows.mapInArrow(pack_partition, from_arrow_schema(PIECE_SCHEMA))


def pack_sequences(
    documents: Iterable[Piece], capacity: int, fill_gaps: bool = True
) -> Iterator[list[Piece]]:
    """Yield packed sequences from a stream of documents, flushing early if too many windows are open."""
    max_open = min(OPEN_WINDOWS_PER_LEVEL * capacity, MAX_OPEN_TOKENS // capacity)
    windows = OpenWindows(capacity)
    for document in documents:
        remainder_start = document.length - document.length % capacity
        for start in range(0, remainder_start, capacity):
            yield [document.part(start, start + capacity)]
        if remainder_start < document.length and (
            full_window := windows.add(document.part(remainder_start, document.length))
        ):
            yield full_window
        if windows.n_open > max_open:
            yield from windows.finish(fill_gaps)
            windows = OpenWindows(capacity)
    yield from windows.finish(fill_gaps)


class OpenWindows:
    """Partially filled windows, indexed by fill level. Empty and full windows are not tracked."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.n_open = 0
        self._at_level: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def best_level(self, length: int) -> int:
        """Return the fill level of the best window for `length` tokens, or 0 to open a new window."""
        levels = np.append(
            np.flatnonzero(self.counts[: self.capacity - length + 1])[::-1], 0
        )
        removal_delta = (levels > 0) * (1 - 2 * self.counts[levels])
        insertion_delta = (levels + length < self.capacity) * (
            1 + 2 * self.counts[levels + length]
        )
        return int(levels[np.argmin(removal_delta + insertion_delta)])

    def add(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to the best window, and return that window if it is now full."""
        level = self.best_level(piece.length)
        window = [piece]
        if level:
            window = self._at_level[level].pop() + window
            self.counts[level] -= 1
            self.n_open -= 1
        level += piece.length
        if level == self.capacity:
            return window
        self._at_level[level].append(window)
        self.counts[level] += 1
        self.n_open += 1
        return None

    def finish(self, fill_gaps: bool) -> Iterator[list[Piece]]:
        """Yield all open windows, fullest first. With `fill_gaps`, split the emptiest to fill gaps in the others."""
        pending = deque(window for windows in self._at_level for window in windows)
        while pending:
            window = pending.pop()
            gap = self.capacity - sum(piece.length for piece in window)
            while fill_gaps and gap and pending:
                piece = pending[0].pop()
                if piece.length > gap:
                    pending[0].append(piece.part(gap, piece.length))
                elif not pending[0]:
                    pending.popleft()
                window.append(piece.part(0, gap))
                gap -= window[-1].length
            yield window


def _iter_piece_rows(sequences: Iterable[tuple[int, list[Piece]]]) -> Iterator[tuple]:
    """Yield one output row per piece. Like `row_id`, `sequence_id` stores the partition id in its upper bits."""
    for sequence_index, pieces in sequences:
        sequence_id = pieces[0].row_id >> ROW_BITS << ROW_BITS | sequence_index
        offset = 0
        for piece in pieces:
            yield (*piece, piece.length, sequence_id, offset)
            offset += piece.length
