"""Scratch storage shared by all executors, and lineage truncation that survives executor loss.

Each run creates its own folder inside the shared folder, never deletes anything outside it,
and removes it on process exit. The shared folder can be on any storage that Spark can access.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from lensmood.session import is_local
from lensmood.sources import files

_RUN_ID = f"lensmood-{uuid.uuid4().hex}"
# Maps each folder created by this run to a function that recursively deletes a path under it.
_run_folders: dict[str, Callable[[str], object]] = {}
_scoped_temp_folders: ContextVar[list[str]] = ContextVar("short_lived")


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. Only a local session may go without that setting."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder and return its path."""
    run_folder = f"{files.qualify_location(spark, shared_folder(spark))}/{_RUN_ID}"
    folder = f"{run_folder}/{purpose}-{uuid.uuid4().hex[:12]}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    filesystem = hadoop_path(folder).getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()
    )
    filesystem.mkdirs(hadoop_path(folder))
    if run_folder not in _run_folders:
        _run_folders[run_folder] = lambda path: filesystem.delete(
            hadoop_path(path), True
        )
        atexit.register(_remove_run_folder, run_folder)
    return folder


def materialize(df: DataFrame, *divided_by: str) -> DataFrame:
    """Write `df` to a temporary Parquet table, partitioned by the `divided_by` columns, and read it back.

    This gives Spark accurate size statistics, so joins broadcast the result only if it is under the threshold.
    """
    table_path = new_folder(df.sparkSession, "rows")
    _scoped_temp_folders.get([]).append(table_path)
    df.write.parquet(table_path, mode="append", partitionBy=list(divided_by) or None)
    materialized = df.sparkSession.read.schema(df.schema).parquet(table_path)
    return materialized.select(*df.columns) if divided_by else materialized


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and, in the same pass, count all rows or only those matching `condition`."""
    observation = Observation()
    count = F.count("*") if condition is None else count_if(condition)
    return materialize(df.observe(observation, count.alias("n"))), observation.get["n"]


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, delete the tables that `materialize` created in the block, to limit storage use in long-running jobs."""
    table_paths: list[str] = []
    token = _scoped_temp_folders.set(table_paths)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for table_path in table_paths:
            _remove_run_folder(table_path)


def make_scratch_deleter(folder: str) -> Callable[[str], None]:
    """Return a function that deletes files inside `folder`, which must be a scratch folder of this run."""
    _require_run_folder(folder)

    def delete(location: str) -> None:
        if not files.is_inside(location.rpartition("/")[0], folder):
            raise PermissionError(f"{location} lies outside the scratch folder")
        filesystem, path = files.locate(location)
        filesystem.delete_file(path)

    return delete


def _require_run_folder(folder: str) -> str:
    """Return the run folder that contains `folder`, or raise `ValueError` if there is none."""
    for run_folder in _run_folders:
        if files.is_inside(folder, run_folder):
            return run_folder
    raise ValueError(f"{folder} was not made by this run, so nothing in it is deleted.")


def _remove_run_folder(folder: str) -> None:
    remove = _run_folders[_require_run_folder(folder)]
    with suppress(ConnectionError, Py4JError):
        remove(folder)
