"""File-backed object storage with one directory per bucket."""

from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from lensmood.functions.formats import infer_content_type
from lensmood.functions.keys import object_path
from lensmood.operators import IMAGE_KEY
from lensmood.operators.partitioning import (
    repartition_materialized,
    get_task_count_for_paths,
    get_task_count_for_objects,
)
from lensmood.sources import files
from lensmood.sources.object_files import read_files
from lensmood.workspace import materialize_and_count

FIRST_PASS_MAX_ENTRIES = 20_000

_WALK_SCHEMA = "bucket_name string, object_key string, size_bytes bigint, modified_at timestamp_ntz, unvisited boolean"
_WALK_ARROW_TYPES = (
    pa.string(),
    pa.string(),
    pa.int64(),
    pa.timestamp("us"),
    pa.bool_(),
)


class BucketFolders:
    """Object source backed by files at `<location>/<bucket_name>/<object_key>`.

    Plain files have no content type, and copying them changes their modification time. An optional `catalog`,
    such as an upload manifest, can supply `content_type` or `modified_at` for each object.
    """

    def __init__(
        self, spark: SparkSession, location: str, catalog: DataFrame | None = None
    ):
        self.spark = spark
        self.location = files.qualify_location(spark, location)
        self.catalog = catalog

    @classmethod
    def around(
        cls, spark: SparkSession, bucket_dir: str
    ) -> tuple["BucketFolders", str]:
        """Return a source rooted at the parent of `bucket_dir`, and that directory's bucket name."""
        source = cls(spark, bucket_dir)
        source.location, _, bucket_name = source.location.rpartition("/")
        return source, bucket_name

    def names(self, candidates: Sequence[str] | None = None) -> set[str]:
        """Return the names of existing buckets, optionally restricted to `candidates`."""
        if candidates is None:
            return {
                entry.name
                for entry in files.entries(self.location, n_measured=0)
                if entry.is_folder
            }
        valid_names = (
            name
            for name in candidates
            if name not in ("", ".", "..") and "/" not in name
        )
        return {
            name for name in valid_names if files.is_folder(f"{self.location}/{name}")
        }

    def buckets(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return one `bucket_name` row per requested bucket (default: all). Raise if a bucket is missing."""
        existing = self.names(names)
        requested = existing if names is None else set(names)
        if requested - existing:
            raise FileNotFoundError(
                f"No bucket {sorted(requested - existing)} in {self.location}"
            )
        return self.spark.createDataFrame(
            pa.table({"bucket_name": pa.array(sorted(requested), pa.string())})
        )

    def list(
        self,
        names: Sequence[str] | None = None,
        entries_per_task: int = FIRST_PASS_MAX_ENTRIES,
    ) -> DataFrame:
        """List objects in the given buckets (default: all) with `size_bytes` and `modified_at`, without opening them.

        Executors traverse the directories in multiple passes. Once a task reaches its entry limit, it defers
        unvisited directories and remaining file stat calls to the next pass. This distributes a large bucket
        across the cluster. For a flat bucket, only the listing of file names runs in a single task.
        """
        pending_df = self.buckets(names).withColumn("object_key", lit(""))
        pass_dfs = []
        n_pending = len(self.names(names)) or 1
        while n_pending:
            walk = partial(
                _walk_folders,
                root=self.location,
                budget=entries_per_task << len(pass_dfs),
            )
            entries_df = repartition_materialized(
                pending_df, get_task_count_for_paths(self.spark, n_pending), *IMAGE_KEY
            ).mapInArrow(walk, _WALK_SCHEMA)
            entries_df, n_pending = materialize_and_count(entries_df, col("unvisited"))
            pass_dfs.append(entries_df.filter("NOT unvisited").drop("unvisited"))
            pending_df = entries_df.filter("unvisited").select(*IMAGE_KEY)
        return self._from_catalog(
            reduce(DataFrame.unionByName, pass_dfs), "modified_at"
        )

    def fetch(self, keys: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Add `content_bytes` and `content_type` for each object key, or nulls if the file does not exist.

        Only the keys are shuffled; each file is read in the task that consumes it. The content type comes
        from the catalog if it has that column, otherwise from storage metadata, or else is inferred from the bytes.
        """
        keys_df = self._from_catalog(
            keys.withColumn("content_type", lit(None).cast("string")), "content_type"
        )
        keys_df, n_keys = materialize_and_count(keys_df)
        keys_df = repartition_materialized(
            keys_df,
            num_partitions or get_task_count_for_objects(self.spark, n_keys),
            *IMAGE_KEY,
        )
        fetched_df = read_files(keys_df, self.location, object_path(*IMAGE_KEY))
        content_type = coalesce("stored_type", infer_content_type("content_bytes"))
        if self._catalog_has("content_type"):
            content_type = expr("if(content_bytes IS NULL, NULL, content_type)")
        return fetched_df.withColumn("content_type", content_type).drop("stored_type")

    def _catalog_has(self, column: str) -> bool:
        return self.catalog is not None and column in self.catalog.columns

    def _from_catalog(self, objects_df: DataFrame, column: str) -> DataFrame:
        """Override `column` with the catalog's value wherever the catalog has one."""
        if not self._catalog_has(column):
            return objects_df
        joined_df = objects_df.join(
            self.catalog.select(*IMAGE_KEY, col(column).alias("_recorded")),
            IMAGE_KEY,
            "left",
        )
        return joined_df.withColumn(column, coalesce("_recorded", column)).drop(
            "_recorded"
        )


def _walk_folders(
    batches: Iterator[pa.RecordBatch], root: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """List directories breadth-first up to `budget` entries, and emit the remaining paths as `unvisited`."""

    def iter_rows() -> Iterator[tuple]:
        n_listed = 0
        for batch in batches:
            queue = deque(zip(*batch.to_pydict().values()))
            while queue:
                bucket, prefix = queue.popleft()
                if prefix and not prefix.endswith("/"):
                    if entry := files.stat_file(f"{root}/{bucket}/{prefix}"):
                        yield bucket, prefix, entry.size_bytes, entry.modified_micros, False
                    continue
                if n_listed >= budget:
                    yield bucket, prefix, None, None, True
                    continue
                for entry in files.entries(
                    f"{root}/{bucket}/{prefix}", n_measured=budget - n_listed
                ):
                    n_listed += 1
                    if not entry.is_folder:
                        size = entry.size_bytes
                        yield bucket, prefix + entry.name, size, entry.modified_micros, size is None
                    elif n_listed < budget:
                        queue.append((bucket, f"{prefix}{entry.name}/"))
                    else:
                        yield bucket, f"{prefix}{entry.name}/", None, None, True

    rows = iter_rows()
    while chunk := list(islice(rows, 10_000)):
        columns = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*chunk), _WALK_ARROW_TYPES)
        ]
        yield pa.record_batch(
            columns, names=[*IMAGE_KEY, "size_bytes", "modified_at", "unvisited"]
        )
