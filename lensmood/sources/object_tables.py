"""Table-backed object sources for jobs that fetch objects by key."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import parquet
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import BinaryType, StructField, StructType

from lensmood.operators import IMAGE_KEY
from lensmood.operators.partitioning import get_task_count_for_objects
from lensmood.sources import files
from lensmood.sources.object_files import BATCH_BYTES
from lensmood.workspace import materialize, materialize_and_count

ROW_LOCATION_COLUMNS = ["_file", "_row"]


class ObjectSource(Protocol):
    """Interface for fetching objects by bucket and key. Jobs never write inside the source's `location`."""

    location: str | None

    def fetch(self, keys: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Add `content_bytes` and `content_type` for each object key, or nulls if the object does not exist.

        Existing objects are returned in `num_partitions` partitions. The default depends on the object count.
        """


@dataclass(frozen=True)
class ObjectTable:
    """Object source backed by any DataFrame.

    Object content is shuffled unless the keys are small enough to broadcast, so prefer `ParquetObjects`.
    """

    objects: DataFrame
    location: str | None = None

    def fetch(self, keys: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Left join `keys` to the table, using an inner join plus an anti join so a small key set can be broadcast."""
        keys = materialize(keys)
        matched_df = keys.join(self.objects, IMAGE_KEY)
        fetched_df = matched_df.unionByName(
            keys.join(matched_df.select(*IMAGE_KEY), IMAGE_KEY, "left_anti"),
            allowMissingColumns=True,
        )
        return (
            fetched_df.repartition(num_partitions, *IMAGE_KEY)
            if num_partitions
            else fetched_df
        )


@dataclass(frozen=True)
class ParquetObjects:
    """Object source that never shuffles object content. `objects` must be a plain scan of Parquet files."""

    objects: DataFrame
    location: str

    def fetch(self, keys: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Add the table's non-key columns to `keys`.

        The keys are joined to a scan that excludes `content_bytes` to find each object's file and row index.
        Matches are range-partitioned by that position, and each task reads only the row groups it needs.
        """
        index_df = self.objects.selectExpr(
            "* EXCEPT (content_bytes)",
            "_metadata.file_path AS _file",
            "_metadata.row_index AS _row",
        )
        joined_df, n_matched = materialize_and_count(
            keys.join(index_df, IMAGE_KEY, "left"), isnotnull("_file")
        )
        matched_df = joined_df.filter("_file IS NOT NULL")
        unmatched_df = joined_df.filter("_file IS NULL").drop(*ROW_LOCATION_COLUMNS)
        partitioned_df = matched_df.repartitionByRange(
            num_partitions or get_task_count_for_objects(keys.sparkSession, n_matched),
            *ROW_LOCATION_COLUMNS
        )
        schema = StructType(
            [*unmatched_df.schema, StructField("content_bytes", BinaryType())]
        )
        fetched_df = partitioned_df.sortWithinPartitions(
            *ROW_LOCATION_COLUMNS
        ).mapInArrow(_attach_content_bytes, schema)
        return fetched_df.unionByName(unmatched_df, allowMissingColumns=True)


def _attach_content_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_runs = pc.run_end_encode(batch["_file"])
        for uri, (start, stop) in zip(
            file_runs.values.to_pylist(), pairwise([0, *file_runs.run_ends.to_pylist()])
        ):
            for contents in _read_content_bytes(
                uri, batch["_row"][start:stop].to_numpy()
            ):
                yield batch.slice(start, len(contents)).drop_columns(
                    ROW_LOCATION_COLUMNS
                ).append_column("content_bytes", contents)
                start += len(contents)


def _read_content_bytes(uri: str, row_indices: np.ndarray) -> Iterator[pa.Array]:
    """Yield `content_bytes` for the ascending `row_indices` of a file, reading about `BATCH_BYTES` at a time."""
    filesystem, path = files.locate(files.plain(unquote(uri)))
    with parquet.ParquetFile(
        path, filesystem=filesystem, buffer_size=1 << 20
    ) as parquet_file:
        group_end = 0
        for group_index in range(parquet_file.num_row_groups):
            row_group = parquet_file.metadata.row_group(group_index)
            group_start, group_end = group_end, group_end + row_group.num_rows
            offsets = (
                row_indices[(row_indices >= group_start) & (row_indices < group_end)]
                - group_start
            )
            if not len(offsets):
                continue
            batch_size = (
                BATCH_BYTES * row_group.num_rows // row_group.total_byte_size + 1
            )
            for batch in parquet_file.iter_batches(
                batch_size, [group_index], ["content_bytes"]
            ):
                yield batch[0].take(offsets[offsets < len(batch)]).cast(pa.binary())
                offsets = offsets[offsets >= len(batch)] - len(batch)
                if not len(offsets):
                    break
