"""Versioned storage for job results, with atomic commits.

A job writes each result to a new directory, `<output>/<result>/commit-<id>`, and then replaces the
pointer file `<output>/CURRENT.json`, which lists the active directories. All results of a run are
therefore published atomically, an interrupted run leaves earlier results readable, and no directory is
ever deleted or overwritten. Each output supports one writer at a time. Commit directories do not use
partition-style names, so reading `<output>/<result>` directly cannot mix rows from different runs.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StructType

from lensmood.sources import files

POINTER_FILE = "CURRENT.json"
PARTS_PER_MERGE = 16

CombineFn = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _read_pointer(location: str) -> dict:
    pointer_path = f"{location}/{POINTER_FILE}"
    return (
        json.loads(files.read(pointer_path))
        if files.is_file(pointer_path)
        else {"version": 0, "step": None, "results": {}}
    )


@dataclass
class Snapshot:
    """The named results in an output directory at a specific version."""

    spark: SparkSession
    location: str
    version: int
    results: dict[str, dict]

    def __contains__(self, name: str) -> bool:
        return name in self.results

    def describe(self, name: str) -> dict:
        """Return a result's metadata from the pointer file."""
        if name not in self:
            raise KeyError(
                f"{self.location} holds no result {name!r} yet, only {sorted(self.results)}"
            )
        return self.results[name]

    def folders(self, name: str) -> list[str]:
        """Return the directories that make up a result."""
        return [f"{self.location}/{part}" for part in self.describe(name)["parts"]]

    def folder(self, name: str) -> str:
        """Return the directory of a single-part result, such as a JSON or CSV export."""
        (path,) = self.folders(name)
        return path

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a result table, optionally restricted to the given `parts`."""
        metadata = self.describe(name)
        schema = StructType.fromJson(json.loads(metadata["schema"]))
        reader = self.spark.read.schema(schema)
        paths = [f"{self.location}/{part}" for part in parts or metadata["parts"]]
        if "divided_by" in metadata:
            reader = reader.options(
                basePath=f"{self.location}/{name}", ignoreInvalidPartitionPaths=True
            )
            return reader.parquet(*paths).select(*schema.names)
        return reader.parquet(*paths)


class ResultStore(Snapshot):
    """An output directory as of its latest commit. Reopen it to see later commits from other writers."""

    def __init__(self, spark: SparkSession, location: str):
        location = files.qualify_location(spark, location)
        state = _read_pointer(location)
        super().__init__(spark, location, state["version"], state["results"])
        self.step: str | None = state["step"]

    def superseded(self) -> list[str]:
        """List directories from replaced results and interrupted runs. They can be deleted once no reader uses them."""
        active_parts = {
            tuple(part.split("/")[:2])
            for metadata in self.results.values()
            for part in metadata["parts"]
        }
        return [
            f"{self.location}/{result_dir.name}/{part_dir.name}"
            for result_dir in files.entries(self.location)
            if result_dir.name in self
            for part_dir in files.entries(f"{self.location}/{result_dir.name}")
            if "commit-" < part_dir.name < f"commit-{self.version + 1:08d}"
            and (result_dir.name, part_dir.name) not in active_parts
        ]

    @contextmanager
    def commit(self, step: str | None = None) -> Iterator["Commit"]:
        """Atomically publish the block's writes, unless it raises. `step` records the job's progress."""
        commit = Commit(self.spark, self.location, self.version + 1, dict(self.results))
        yield commit
        if _read_pointer(self.location)["version"] != self.version:
            raise RuntimeError(
                f"Another run has committed to {self.location} in the meantime."
            )
        state = {
            "version": commit.version,
            "step": step or self.step,
            "results": commit.results,
        }
        files.write(
            f"{self.location}/{POINTER_FILE}",
            json.dumps(state, indent=1).encode(),
            staging=self.location,
        )
        self.version, self.step, self.results = state.values()


class Commit(Snapshot):
    """The next version, not yet published. A result's `parts` maps each part to its compaction level."""

    def new_folder(self, name: str, **metadata: object) -> str:
        """Return a new directory that replaces result `name`, with `metadata` for readers. It can hold any format."""
        self.results[name] = {**metadata, "parts": {self._new_part(name): 0}}
        return self.folder(name)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return the saved rows."""
        self.results.pop(name, None)
        return self.append(name, rows)

    def append(
        self, name: str, rows: DataFrame, combine: CombineFn = _identity
    ) -> DataFrame:
        """Append rows to a table and return the saved rows."""
        part = self._new_part(name)
        rows.write.parquet(f"{self.location}/{part}")
        return self._add(name, part, rows.schema, combine)

    def save_split(
        self, good: str, failed: str, rows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Overwrite two tables in one pass: `failed` gets rows with a non-null `error`, and `good` gets the rest."""
        self.results.pop(good, None)
        self.results.pop(failed, None)
        part = self._new_part(good)
        rows.withColumn("failed", isnotnull("error")).write.partitionBy(
            "failed"
        ).parquet(f"{self.location}/{part}")
        good_part = f"{part}/failed=false"
        failed_part = f"{part}/failed=true"
        for partition_dir in (good_part, failed_part):
            files.make_folder(f"{self.location}/{partition_dir}")
        return self._add(good, good_part, rows.drop("error").schema), self._add(
            failed, failed_part, rows.schema
        )

    def save_partitions(
        self, name: str, rows: DataFrame, column: str, only: Iterable | None = None
    ) -> None:
        """Overwrite a table partitioned by `column`, or just the partitions whose values are listed in `only`."""
        part = self._new_part(name)
        rows.write.partitionBy(column).parquet(f"{self.location}/{part}")
        new_parts = [
            f"{part}/{entry.name}"
            for entry in files.entries(f"{self.location}/{part}")
            if entry.is_folder
        ]
        replaced_suffixes = tuple(f"/{column}={value}" for value in only or ())
        retained_parts = (
            []
            if only is None
            else [
                old_part
                for old_part in self._parts(name)
                if not old_part.endswith(replaced_suffixes)
            ]
        )
        parts = dict.fromkeys(retained_parts + sorted(new_parts), 0)
        self.results[name] = {
            "schema": rows.schema.json(),
            "divided_by": column,
            "parts": parts,
        }

    def _add(
        self, name: str, part: str, schema: StructType, combine: CombineFn = _identity
    ) -> DataFrame:
        """Register a written part and return its rows.

        Once `PARTS_PER_MERGE` parts accumulate at the same level, they are compacted into one using
        `combine`. This keeps the number of parts logarithmic in the number of appends.
        """
        parts = {**self._parts(name), part: 0}
        self.results[name] = {"schema": schema.json(), "parts": parts}
        level = 0
        while (
            len(
                parts_at_level := [
                    old_part for old_part in parts if parts[old_part] == level
                ]
            )
            >= PARTS_PER_MERGE
        ):
            level += 1
            compacted_part = self._new_part(name)
            combine(self.read(name, parts_at_level)).write.parquet(
                f"{self.location}/{compacted_part}"
            )
            parts[compacted_part] = level
            for old_part in parts_at_level:
                del parts[old_part]
        return self.read(name, [part])

    def _parts(self, name: str) -> dict[str, int]:
        return self.results[name]["parts"] if name in self else {}

    def _new_part(self, name: str) -> str:
        return f"{name}/commit-{self.version:08d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A merge-on-read table whose upsert cost depends only on the new rows.

    New rows are appended, and `combine` reduces them to one row per key at read time.
    It must preserve the schema and be idempotent.
    """

    name: str
    combine: CombineFn

    def upsert(self, commit: Commit, rows: DataFrame) -> DataFrame:
        """Upsert `rows` into the table and return the saved rows."""
        return commit.append(self.name, rows, self.combine)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current row for each key."""
        return self.combine(snapshot.read(self.name))

    def lookup(
        self, snapshot: Snapshot, keys: DataFrame, recency_filter: Column | str = "true"
    ) -> DataFrame:
        """Return the current rows for `keys`, filtering out other rows before `combine` runs.

        `recency_filter` lets the scan skip old files. If it matches a row, it must match any row that replaces it.
        """
        return self.combine(
            snapshot.read(self.name)
            .filter(recency_filter)
            .join(keys.distinct(), keys.columns, "left_semi")
        )
