"""Streaming aggregations over upload notifications and service responses."""

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    from_json,
    inline,
    to_json,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lensmood.functions.labels import LABEL_LIST_SCHEMA
from lensmood.functions.times import interval_literal
from lensmood.operators import IMAGE_KEY
from lensmood.operators.label_responses import LABEL_CALL_ORDER, extract_call_labels
from lensmood.operators.notifications import parse_timestamped_uploads
from lensmood.operators.sentiment_responses import with_sentiment_class
from lensmood.sources.store import Commit, Snapshot
from lensmood.streaming.run import ChangelogTable, Run

HOURLY_UPLOADS = ChangelogTable("hourly_uploads", ["bucket_name", "hour_start"])
NEGATIVE_WINDOWS = ChangelogTable("negative_windows", ["window_start"])


def monitor_upload_rate(
    events: DataFrame, run: Run, late_after: timedelta = timedelta(minutes=10)
) -> StreamingQuery:
    """Maintain `HOURLY_UPLOADS`: record count, total bytes and late notifications per bucket and upload hour."""
    hourly_stats = (
        parse_timestamped_uploads(events.dropDuplicates(["event_id"]))
        .groupBy(
            "bucket_name", F.window("event_time", "1 hour")["start"].alias("hour_start")
        )
        .agg(
            count("*").alias("n_records"),
            F.sum(zeroifnull("size_bytes")).alias("total_bytes"),
            count_if(
                col("received_at") > col("event_time") + interval_literal(late_after)
            ).alias("n_late"),
        )
    )
    return run.start(
        hourly_stats,
        lambda updates, _, commit: HOURLY_UPLOADS.upsert(commit, updates),
        mode="update",
    )


def monitor_negative_spikes(
    calls: DataFrame,
    run: Run,
    window: str = "1 hour",
    slide: str = "15 minutes",
    min_results: int = 5,
    max_negative_share: float = 0.5,
) -> StreamingQuery:
    """Maintain `NEGATIVE_WINDOWS`: the negative share per sliding window, with an `alert` above the threshold."""
    classified = (
        with_sentiment_class(calls)
        .where("sentiment IS NOT NULL")
        .select("response_id", "scored_at", "sentiment")
    )
    window_stats = (
        classified.dropDuplicates(["response_id"])
        .groupBy(F.window("scored_at", window, slide)["start"].alias("window_start"))
        .agg(
            count("*").alias("n_results"),
            expr("count_if(sentiment = 'NEGATIVE') AS n_negative"),
        )
        .withColumn("negative_share", expr("n_negative / n_results"))
        .withColumn(
            "alert",
            (col("n_results") >= min_results)
            & (col("negative_share") > max_negative_share),
        )
    )
    return run.start(
        window_stats,
        lambda updates, _, commit: NEGATIVE_WINDOWS.upsert(commit, updates),
        mode="update",
    )


def monitor_label_counts(calls: DataFrame, run: Run) -> StreamingQuery:
    """Maintain `label_counts`: image count and mean confidence per label, using each image's latest valid response.

    Spark's state store holds the response currently counted for each image. A newer response retracts those labels
    and adds its own. Confidences are summed as decimals so that retractions introduce no rounding error.
    """

    def process_batch(batch: DataFrame, before: Snapshot, commit: Commit) -> None:
        deltas = batch.select(
            "n_images", inline(from_json("labels", LABEL_LIST_SCHEMA))
        ).selectExpr(
            "name AS label_name",
            "n_images",
            "cast(n_images * confidence AS decimal(38, 15)) AS confidence_sum",
        )
        if "label_counts" in before:
            deltas = deltas.unionByName(
                before.read("label_counts").drop("mean_confidence")
            )
        counts = (
            deltas.groupBy("label_name")
            .agg(
                F.sum("n_images").alias("n_images"),
                F.sum("confidence_sum").alias("confidence_sum"),
            )
            .where("n_images > 0")
        )
        commit.save(
            "label_counts",
            counts.withColumn(
                "mean_confidence", expr("double(confidence_sum) / n_images")
            ),
        )

    serialized_columns = {
        "analyzed_at": col("analyzed_at").cast("string"),
        "labels": to_json("labels"),
    }
    responses = extract_call_labels(calls).withColumns(serialized_columns)
    label_deltas = (
        responses.mapInPandas(_latest_per_image_in_batch, responses.schema)
        .groupBy(*IMAGE_KEY)
        .applyInPandasWithState(
            _emit_label_deltas,
            outputStructType="n_images bigint, labels string",
            stateStructType="analyzed_at string, response_id bigint, labels string",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    return run.start(label_deltas, process_batch)


def _latest_per_image_in_batch(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Keep the latest response per image in each batch, reducing skew from hot keys before the shuffle."""
    return (
        batch.sort_values(LABEL_CALL_ORDER).drop_duplicates(IMAGE_KEY, keep="last")
        for batch in batches
    )


def _emit_label_deltas(
    _: tuple, batches: Iterator[pd.DataFrame], counted: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit +1 for the labels of an image's latest response and -1 for the labels it supersedes."""
    latest = max(
        row
        for batch in batches
        for row in zip(
            *(batch[name].tolist() for name in (*LABEL_CALL_ORDER, "labels"))
        )
    )
    if not counted.exists or latest > tuple(counted.get):
        retractions = [(-1, counted.get[-1])] if counted.exists else []
        counted.update(latest)
        yield pd.DataFrame(
            [*retractions, (1, latest[-1])], columns=["n_images", "labels"]
        )
