"""Streaming query execution with exactly-once micro-batch commits."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from lensmood.operators.ranking import latest_per_key
from lensmood.sources.store import Commit, MergeOnReadTable, ResultStore, Snapshot
from lensmood.workspace import materialize_and_count, short_lived_tables

# Processes one micro-batch, given the previous snapshot and the commit to write to.
BatchHandler = Callable[[DataFrame, Snapshot, Commit], object]

LAST_BATCH = "last_batch"


@dataclass(frozen=True)
class Run:
    """Output location, checkpoint location (`progress`) and trigger interval (`every`) of a stream.

    `every` is an interval such as "30 seconds". If it is unset, the stream processes all available data
    and stops, and the next run with the same `progress` resumes from that checkpoint.
    """

    output: str
    progress: str
    every: str | None = None

    def start(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        key: str | None = None,
    ) -> StreamingQuery:
        """Start the stream. Everything `handler` writes for a micro-batch is committed atomically.

        If a micro-batch replayed after a restart may contain additional rows, pass the `key` column that identifies them.
        """
        spark = stream.sparkSession

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            store = ResultStore(spark, self.output)
            step_id = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
            if key is not None:
                _process_uncommitted_rows(batch, key, store, step_id, handler)
                return
            if store.step == step_id:
                # This batch was committed before the restart. Replay it only to update Spark's state store.
                batch.write.format("noop").mode("append").save()
                return
            with short_lived_tables(), store.commit(step_id) as commit:
                handler(batch, store, commit)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.progress
        )
        return writer.trigger(**trigger).foreachBatch(commit_batch).start()


def _process_uncommitted_rows(
    batch: DataFrame, key: str, store: ResultStore, step_id: str, handler: BatchHandler
) -> None:
    """Process any rows not committed by an earlier attempt at this micro-batch, and record their keys."""
    is_replay = store.step == step_id
    with short_lived_tables():
        pending, n_rows = materialize_and_count(batch)
        if is_replay and n_rows:
            pending, n_rows = materialize_and_count(
                pending.join(store.read(LAST_BATCH), key, "left_anti")
            )
        if n_rows:
            with store.commit(step_id) as commit:
                (commit.append if is_replay else commit.save)(
                    LAST_BATCH, pending.select(key)
                )
                handler(pending, store, commit)


class ChangelogTable:
    """A keyed table in which a row from a later micro-batch replaces the earlier row with the same key.

    A row with `withdrawn` set is a tombstone that deletes its key.
    """

    def __init__(self, name: str, keys: Sequence[str]):
        self.name = name
        self._table = MergeOnReadTable(
            name, partial(latest_per_key, keys=keys, order=["revision"])
        )

    def upsert(self, commit: Commit, df: DataFrame) -> None:
        """Insert or replace rows by key."""
        if "withdrawn" not in df.columns:
            df = df.withColumn("withdrawn", lit(False))
        self._table.upsert(commit, df.withColumn("revision", lit(commit.version)))

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current rows."""
        return _drop_tombstones(self._table.read(snapshot))

    def lookup(
        self, snapshot: Snapshot, keys: DataFrame, recency_filter: Column
    ) -> DataFrame:
        """Return the current rows for the given keys. See `MergeOnReadTable.lookup`."""
        return _drop_tombstones(self._table.lookup(snapshot, keys, recency_filter))


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("NOT withdrawn").drop("withdrawn", "revision")
