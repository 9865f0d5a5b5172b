"""DataFrame helpers for the operators: input tables, passthrough columns, broadcasts and shuffle cleanup."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lensmood.operators.partitioning import (
    MIN_SPLIT_BYTES,
    packed,
    get_table_size_bytes,
)

Data, Built = TypeVar("Data"), TypeVar("Built")

MIN_BYTES_PER_TASK = 1 << 20
SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet`. Tables of a few megabytes, which Spark would barely split, are repartitioned across cores."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    size_bytes = get_table_size_bytes(df)
    n_cores = spark.sparkContext.defaultParallelism
    if MIN_BYTES_PER_TASK < size_bytes < n_cores * MIN_SPLIT_BYTES:
        return df.repartition(min(size_bytes // MIN_BYTES_PER_TASK + 1, n_cores), df[0])
    return df


class PassthroughColumns:
    """Temporary aliases for a caller's columns that prevent name collisions with an operator's internal columns.

    Select `hidden` on the input and `restored` on the output. Columns listed in `replaced` are dropped.
    """

    def __init__(self, names: Iterable[str], replaced: Iterable[str]):
        excluded_names = {name.lower() for name in replaced}
        passthrough_names = [
            name for name in names if name.lower() not in excluded_names
        ]
        self.names = [
            f"carried_{position}" for position in range(len(passthrough_names))
        ]
        self.hidden = [
            col(f"`{name.replace('`', '``')}`").alias(alias)
            for name, alias in zip(passthrough_names, self.names)
        ]
        self.restored = [
            col(alias).alias(name) for name, alias in zip(passthrough_names, self.names)
        ]


def aggregate_for_skew_join(
    df: DataFrame, *keys: str, **aggregates: Column
) -> DataFrame:
    """Aggregate by join keys in a way that still lets Spark split skewed partitions in the subsequent join."""
    aggregated = df.groupBy(packed(*keys)).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return aggregated.select("key.*", *aggregates)


def broadcast_with_worker_cache(
    spark: SparkSession, data: Data, build_fn: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Broadcast plain `data` of bounded size and return a getter for `build_fn(data)`, cached per worker across tasks."""
    broadcast_var = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = build_fn(cache["data"])
        return cache["built"]

    return get_or_build


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this context, make Spark delete shuffle files when each query ends, not at a later garbage collection.

    Use this for queries that write a table and whose shuffle output is never reused.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
