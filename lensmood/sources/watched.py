"""Streaming source for directories that receive large numbers of small files.

Spark's file source lists, tracks and plans every file in the driver JVM. This source lists and reads
files on the executors, and tracks processed paths in the stream's partitioned state store.
"""

from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from lensmood.sources import files
from lensmood.sources.object_files import read_files

PATHS_PER_BATCH = 10_000


def watch_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream each file under `input_dir` once, with its location as `file` and its `content_bytes`.

    Empty and hidden files are skipped, as in Spark's built-in sources. Every micro-batch lists the directory
    again, so a batch replayed after a restart may contain more files than before. See `Run.start`.
    """
    root = files.qualify_location(spark, input_dir)
    if not files.is_folder(f"{root}/"):
        raise FileNotFoundError(f"No folder {root}")
    trigger_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    top_level_df = trigger_df.select(lit("").alias("path")).mapInArrow(
        partial(_expand_folders, root=root, deep=False), "path string"
    )
    paths_df = top_level_df.repartition("path").mapInArrow(
        partial(_expand_folders, root=root, deep=True), "path string"
    )
    new_files_df = read_files(
        paths_df.dropDuplicates(["path"]), root, col("path")
    ).filter("length(content_bytes) > 0")
    return new_files_df.select(
        concat(lit(f"{root}/"), "path").alias("file"), "content_bytes"
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root: str, deep: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each directory path (empty or ending in a slash) into its entries, or recursively into files if `deep`."""

    def list_paths(directory: str) -> Iterator[str]:
        with suppress(FileNotFoundError):
            for entry in files.entries(f"{root}/{directory}", n_measured=0):
                if _is_hidden(entry.name):
                    continue
                if entry.is_folder and deep:
                    yield from list_paths(f"{directory}{entry.name}/")
                else:
                    yield directory + entry.name + "/" * entry.is_folder

    input_paths = (path for batch in batches for path in batch["path"].to_pylist())
    output_paths = (
        expanded_path
        for path in input_paths
        for expanded_path in (list_paths(path) if path[-1:] in ("", "/") else [path])
    )
    while chunk := list(islice(output_paths, PATHS_PER_BATCH)):
        yield pa.record_batch([pa.array(chunk, pa.string())], names=["path"])


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or name.startswith("_")
        and "=" not in name
        or name.endswith("._COPYING_")
    )
