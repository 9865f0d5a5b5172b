"""Size-aware helpers for choosing partition counts and join strategies."""

import math
from urllib.parse import unquote

from pyarrow import parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from lensmood.session import is_local
from lensmood.sources import files
from lensmood.workspace import materialize_and_count

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 << 20
OBJECTS_PER_TASK = 5_000
MIN_OBJECTS_PER_TASK = 16
PATHS_PER_TASK = 20_000

# By default Spark reads files in splits of 4 to 128 MB.
MIN_SPLIT_BYTES = 4 << 20
MAX_SPLIT_BYTES = 128 << 20


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for work with a high per-row cost, which Spark would otherwise partition by bytes alone.

    Local mode uses one task per core. A cluster may scale up, so it uses at least `spark.sql.shuffle.partitions`.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def get_task_count_for_objects(spark: SparkSession, n_objects: int) -> int:
    """Return a task count for `n_objects` objects that is high enough to use all cores and keep each task short."""
    parallelism = min(get_task_count(spark), 1 + n_objects // MIN_OBJECTS_PER_TASK)
    return max(parallelism, math.ceil(n_objects / OBJECTS_PER_TASK))


def get_task_count_for_paths(spark: SparkSession, n_names: int, fewest: int = 1) -> int:
    """Return the task count for listing or deleting `n_names` paths, with at least `fewest` paths per task.

    Launching a task costs as much as hundreds of these calls, so only the currently available cores are counted.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, n_names // fewest)
    return max(parallelism, n_names // PATHS_PER_TASK, 1)


def repartition_materialized(df: DataFrame, n_partitions: int, *keys: str) -> DataFrame:
    """Repartition a materialized DataFrame. For a single partition, coalesce instead to avoid a shuffle."""
    return df.coalesce(1) if n_partitions == 1 else df.repartition(n_partitions, *keys)


def get_table_size_bytes(table: DataFrame) -> int:
    """Return the size in bytes of the files backing a freshly read table."""
    return table._jdf.queryExecution().analyzed().stats().sizeInBytes()


def spread(table: DataFrame) -> DataFrame:
    """Repartition a Parquet table if it is too small, or has too few row groups, to use half of the cores.

    A cluster-scale table already has enough input splits and is never shuffled.
    """
    spark = table.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if get_table_size_bytes(table) >= cores * MAX_SPLIT_BYTES:
        return table
    n_splits = 0
    for uri in table.inputFiles():
        filesystem, path = files.locate(files.qualify_location(spark, unquote(uri)))
        with filesystem.open_input_file(path) as file:
            n_splits += min(
                parquet.read_metadata(file).num_row_groups,
                1 + file.size() // MIN_SPLIT_BYTES,
            )
        if 2 * n_splits >= cores:
            return table
    return table.repartition(cores)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a join input and hint a broadcast join if it is within the row and byte limits, else a sort-merge join.

    AQE splits skewed partitions in a sort-merge join only if no other operator reuses its partitioning; see `packed`.
    """
    df, n_rows = materialize_and_count(df)
    return df.hint(
        "broadcast"
        if n_rows <= max_rows and get_table_size_bytes(df) <= MAX_BROADCAST_BYTES
        else "merge"
    )


def packed(*keys: Column | str) -> Column:
    """Pack grouping keys into a struct named `key`, for an aggregation directly before or after a join on some of them.

    With plain keys, Spark would reuse one partitioning for both to save a shuffle, which prevents
    AQE from splitting skewed partitions.
    """
    return struct(*keys).alias("key")
