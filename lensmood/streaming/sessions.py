"""Incremental sessionization of uploads per uploader, where a late upload can merge two sessions.

Time is bucketed into slices one gap wide, so each slice overlaps at most one session. Distinct objects are
counted with weighted links: an object contributes +1 for each slice it appears in and -1 for the link from
that slice to its next one. Summing the links contained in a session gives its distinct object count.
"""

from collections import Counter
from collections.abc import Iterator
from datetime import timedelta
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lensmood.functions.times import interval_literal, time_bucket
from lensmood.operators import IMAGE_KEY
from lensmood.operators.notifications import use_raw_keys, parse_timestamped_uploads
from lensmood.operators.timeline import aggregate_slice_spans, with_sessions
from lensmood.sources.store import Commit, Snapshot
from lensmood.streaming.run import ChangelogTable, Run
from lensmood.workspace import materialize, materialize_and_count

SESSION_KEYS = ["uploader", "session_start"]
LINK_KEYS = ["uploader", "from_slice", "to_slice"]
COUNT_COLUMNS = ["n_uploads", "n_objects"]
UPLOAD_SESSIONS = ChangelogTable("upload_sessions", SESSION_KEYS)


def track_upload_sessions(
    events: DataFrame, run: Run, gap: timedelta = timedelta(minutes=30)
) -> StreamingQuery:
    """Maintain `UPLOAD_SESSIONS`: per-uploader sessions whose consecutive uploads are at most `gap` apart.

    Spark's session windows would send all of a high-volume uploader's events to one task and drop late data.
    Instead, each micro-batch is aggregated into time spans, which are merged with its uploaders' stored sessions,
    summing their counts. Historical `links` are read only when stored sessions merge.
    """

    def process_batch(batch: DataFrame, before: Snapshot, commit: Commit) -> None:
        batch = materialize(batch)
        links = (
            batch.where("event_time IS NULL")
            .groupBy(LINK_KEYS)
            .agg(F.sum("n_objects").alias("n_objects"))
        )
        links = commit.append("links", links).withColumn("is_new", lit(True))
        spans = _find_affected_spans(batch.where("event_time IS NOT NULL"), before, gap)
        spans, n_merged_spans = materialize_and_count(spans, col("n_stored") > 1)
        if n_merged_spans:
            min_slice = (
                spans.where("n_stored > 1")
                .select(time_bucket(F.min("started_at"), gap))
                .scalar()
            )
            stored_links = before.read("links").where(col("from_slice") >= min_slice)
            links = links.unionByName(stored_links.withColumn("is_new", lit(False)))
        partial_counts = spans.unionByName(
            _find_uncounted_links(links, spans, gap), allowMissingColumns=True
        )
        sessions = partial_counts.groupBy(*SESSION_KEYS, "session_end").agg(
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
        )
        tombstones = spans.where(
            "NOT is_new AND started_at <> session_start"
        ).selectExpr(
            "uploader",
            "started_at AS session_start",
            "ended_at AS session_end",
            "true AS withdrawn",
        )
        current_sessions = sessions.withColumn("withdrawn", lit(False))
        UPLOAD_SESSIONS.upsert(
            commit, current_sessions.unionByName(tombstones, allowMissingColumns=True)
        )

    uploads = use_raw_keys(parse_timestamped_uploads(events)).where(
        "uploader IS NOT NULL"
    )
    distinct_uploads = (
        uploads.select("uploader", *IMAGE_KEY, "event_time")
        .dropDuplicates()
        .drop(*IMAGE_KEY)
    )
    object_slices = uploads.select(
        "uploader", *IMAGE_KEY, time_bucket(col("event_time"), gap).alias("slice")
    ).dropDuplicates()
    link_deltas = object_slices.groupBy("uploader", *IMAGE_KEY).applyInPandasWithState(
        _emit_link_deltas,
        outputStructType="uploader string, from_slice bigint, to_slice bigint, n_objects bigint",
        stateStructType="slices array<bigint>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return run.start(
        distinct_uploads.unionByName(link_deltas, allowMissingColumns=True),
        process_batch,
    )


def _emit_link_deltas(
    key: tuple, batches: Iterator[pd.DataFrame], visited: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit the link deltas for an object's new slices. State grows with the number of slices, not of uploads."""
    old_slices = list(visited.get[0]) if visited.exists else []
    new_slices = [slice_id for batch in batches for slice_id in batch["slice"].tolist()]
    visited.update((sorted(old_slices + new_slices),))
    deltas = Counter([*zip(new_slices, new_slices), *pairwise(old_slices)])
    deltas.subtract(pairwise(sorted(old_slices + new_slices)))
    yield pd.DataFrame(
        [(key[0], *link, n) for link, n in deltas.items() if n],
        columns=[*LINK_KEYS, "n_objects"],
    )


def _find_affected_spans(
    uploads: DataFrame, before: Snapshot, gap: timedelta
) -> DataFrame:
    """Return the new spans and the stored sessions they merge with, each with its session and that session's `n_stored`."""
    spans = aggregate_slice_spans(uploads, ["uploader"], "event_time", gap).selectExpr(
        "uploader",
        "started_at",
        "ended_at",
        "n_events AS n_uploads",
        "0L AS n_objects",
        "true AS is_new",
    )
    if UPLOAD_SESSIONS.name in before:
        could_merge = (
            col("session_end")
            >= uploads.select(F.min("event_time") - interval_literal(gap)).scalar()
        )
        stored_sessions = UPLOAD_SESSIONS.lookup(
            before, uploads.select("uploader"), could_merge
        )
        spans = spans.union(
            stored_sessions.select(
                *SESSION_KEYS, "session_end", *COUNT_COLUMNS, lit(False)
            )
        )
    window = Window.partitionBy(*SESSION_KEYS)
    session_stats = {
        "touched": F.max("is_new").over(window),
        "n_stored": count_if(~col("is_new")).over(window),
    }
    return (
        with_sessions(spans, ["uploader"], gap)
        .withColumns(session_stats)
        .where("touched")
    )


def _find_uncounted_links(
    links: DataFrame, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the links contained in a session, excluding historical links already counted in a stored session."""
    slice_range = sequence(
        time_bucket(col("started_at"), gap), time_bucket(col("ended_at"), gap)
    )
    slices = spans.withColumn("slice", explode(slice_range)).groupBy(
        *SESSION_KEYS, "session_end", "slice"
    )
    slices = slices.agg(F.max(when(~col("is_new"), col("started_at"))).alias("stored"))
    from_slices, to_slices = (
        slices.withColumnsRenamed(
            {"slice": f"{prefix}_slice", "stored": f"{prefix}_stored"}
        )
        for prefix in ("from", "to")
    )
    session_links = links.join(from_slices, ["uploader", "from_slice"]).join(
        to_slices, [*SESSION_KEYS, "session_end", "to_slice"]
    )
    return session_links.where("is_new OR from_stored <> to_stored").select(
        *SESSION_KEYS, "session_end", "n_objects"
    )
