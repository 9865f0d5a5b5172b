"""Read, write and delete one file per row on the executors.

Each operation takes a `path` relative to a qualified `root` and does no I/O for null or unsafe paths.
Side effects run whenever the rows are evaluated, so materialize the result once. Task retries are idempotent.
"""

import errno
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit, when
from pyspark.sql.types import StructType

from lensmood.functions.keys import is_safe_key
from lensmood.sources import files

BATCH_BYTES = 32 << 20
MAX_CONCURRENT_CALLS = 8

# These errors mean the path is invalid on this filesystem. Any other error fails the task so that Spark retries it.
_PATH_ERRORS = {
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
    errno.ENOTEMPTY,
    errno.EILSEQ,
}


def _location(root: str, path: Column) -> Column:
    return when(is_safe_key(path), concat(lit(f"{root}/"), path))


def map_concurrently(
    func: Callable, locations: Iterable[str | None], root: str
) -> Iterator:
    """Apply `func` to each location, preserving order. Remote calls are I/O-bound, so they run in a thread pool."""
    if root.startswith("/"):
        yield from map(func, locations)
        return
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        futures = deque()
        for location in locations:
            futures.append(pool.submit(func, location))
            if len(futures) == MAX_CONCURRENT_CALLS:
                yield futures.popleft().result()
        yield from (future.result() for future in futures)


def read_files(df: DataFrame, root: str, path: Column) -> DataFrame:
    """Add `content_bytes` (null for missing files) and `stored_type` (the stored content type, if any).

    A small batch of keys can reference gigabytes of data, so output is flushed once it reaches `BATCH_BYTES`.
    """

    def read_file(location: str | None) -> tuple[bytes | None, str | None]:
        return files.read_object(location) if location else (None, None)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for end, (content, content_type) in enumerate(
                map_concurrently(read_file, batch["_location"].to_pylist(), root), 1
            ):
                buffer.append((content, content_type))
                buffered_bytes += len(content or b"")
                if buffered_bytes >= BATCH_BYTES or end == len(batch):
                    contents, content_types = zip(*buffer)
                    output_batch = batch.slice(
                        end - len(buffer), len(buffer)
                    ).drop_columns("_location")
                    output_batch = output_batch.append_column(
                        "content_bytes", pa.array(contents, pa.binary())
                    )
                    yield output_batch.append_column(
                        "stored_type", pa.array(content_types, pa.string())
                    )
                    buffer, buffered_bytes = [], 0

    schema = StructType(
        [*df.schema, *StructType.fromDDL("content_bytes binary, stored_type string")]
    )
    return df.withColumn("_location", _location(root, path)).mapInArrow(
        read_batches, schema
    )


def write_file(
    root: str,
    path: Column,
    content: Column | str,
    content_type: Column | str,
    read_back: int | None = None,
) -> Column:
    """Write or overwrite each file and return its first `read_back` bytes (default: all), or null for an invalid path.

    Temporary files are staged in `<root>.partial`, so `root` never contains a partially written file.
    A retried task reuses its temporary files.
    """

    def write_and_read_back(
        location: str | None, data: bytes | None, declared_type: str | None
    ) -> bytes | None:
        if location is None or data is None or "\0" in location:
            return None
        try:
            files.write(
                location,
                data,
                f"{root}.partial/{TaskContext.get().partitionId()}",
                declared_type,
            )
        except OSError as error:
            if error.errno in _PATH_ERRORS:
                return None
            raise
        return files.read(location, read_back)

    @arrow_udf("binary")
    def write_batch(
        locations: pa.Array, contents: pa.Array, content_types: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                write_and_read_back,
                locations.to_pylist(),
                contents.to_pylist(),
                content_types.to_pylist(),
            ),
            pa.binary(),
        )

    return write_batch.asNondeterministic()(
        _location(root, path), content, content_type
    )


def delete_with_callback(
    root: str, path: Column, delete: Callable[[str], None]
) -> Column:
    """Call `delete` on each file's location. Return null if the file no longer exists, otherwise the failure reason."""

    def try_delete(location: str | None) -> str | None:
        if location is None:
            return "unsafe_key"
        try:
            delete(location)
        except FileNotFoundError:
            return None
        except OSError as error:
            return f"{type(error).__name__}: {error}"
        return "still_present" if files.is_file(location) else None

    @arrow_udf("string")
    def delete_batch(locations: pa.Array) -> pa.Array:
        return pa.array(
            map_concurrently(try_delete, locations.to_pylist(), root), pa.string()
        )

    return delete_batch.asNondeterministic()(_location(root, path))
