"""Health metrics for the hosted services: failures, outages and latency."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    to_date,
    when,
)

from lensmood.functions.times import seconds_between, time_bucket
from lensmood.operators import IMAGE_KEY
from lensmood.operators.label_responses import (
    LABEL_CALL_ORDER,
    filter_valid_calls,
    with_label_entries,
)
from lensmood.operators.notifications import parse_timestamped_uploads
from lensmood.operators.partitioning import broadcast_if_small, packed
from lensmood.operators.timeline import as_of_join, aggregate_slice_spans, with_sessions


def with_call_errors(calls: DataFrame) -> DataFrame:
    """Deduplicate labelling calls and add `error`: the failure reason, or null if the response is valid."""
    reason = expr(
        "coalesce(error_code, if(response IS NULL, 'no_response', 'bad_response'))"
    )
    return (
        with_label_entries(calls, "Name: string")
        .select(*calls.columns, when(col("entries").isNull(), reason).alias("error"))
        .dropDuplicates(["response_id"])
    )


def count_daily_failures(
    successful_calls: DataFrame, failed_calls: DataFrame
) -> DataFrame:
    """Count failed labelling calls per day and reason, and how many were recovered by a later successful call."""
    call_date = to_date("analyzed_at").alias("call_date")
    daily_totals = (
        successful_calls.select(call_date)
        .unionByName(failed_calls.select(call_date))
        .groupBy("call_date")
        .count()
    )
    last_success = successful_calls.groupBy(packed(*IMAGE_KEY)).agg(
        F.max("analyzed_at").alias("last_good_at")
    )
    return (
        failed_calls.join(
            last_success.select("key.*", "last_good_at"), IMAGE_KEY, "left"
        )
        .groupBy(call_date, col("error").alias("reason"))
        .agg(
            count("*").alias("n_failed"),
            count_distinct(packed(*IMAGE_KEY)).alias("n_images"),
            expr("count_if(last_good_at > analyzed_at) AS n_recovered"),
        )
        .join(daily_totals, "call_date")
        .withColumn("failure_share", col("n_failed") / col("count"))
        .drop("count")
    )


def detect_outages(
    calls_by_service: Mapping[str, DataFrame], gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return the periods in which a service's calls failed as `unreachable`, based on `called_at`.

    Unreachable calls are sessionized: an outage ends when more than `gap` passes without one. All calls are
    then joined to outages on time slice, which avoids a range join.
    """
    calls = reduce(
        DataFrame.unionByName,
        (
            df.select(
                lit(service).alias("service"), "response_id", "called_at", "error_code"
            )
            for service, df in calls_by_service.items()
        ),
    )
    is_unreachable = col("error_code") == "unreachable"
    outages = with_sessions(
        aggregate_slice_spans(
            calls.filter(is_unreachable), ["service"], "called_at", gap
        ),
        ["service"],
        gap,
    )
    return (
        calls.withColumn("slice", time_bucket(col("called_at"), gap))
        .join(broadcast_if_small(outages), ["service", "slice"])
        .filter("called_at BETWEEN session_start AND session_end")
        .selectExpr(
            "service",
            "session_start AS started_at",
            "session_end AS ended_at",
            "response_id",
            "error_code",
        )
        .distinct()
        .groupBy("service", "started_at", "ended_at")
        .agg(
            count_if(is_unreachable).alias("n_unreachable"), count("*").alias("n_calls")
        )
    )


def compute_label_latency(events: DataFrame, calls: DataFrame) -> DataFrame:
    """Match each upload to the first valid response at or after it, and compute the latency in seconds."""
    uploads = (
        parse_timestamped_uploads(events).select(*IMAGE_KEY, "event_time").distinct()
    )
    valid_calls = filter_valid_calls(calls, "Name: string").drop("entries")
    delay = seconds_between(col("event_time"), col("match.analyzed_at")).cast("double")
    return as_of_join(
        uploads, valid_calls, IMAGE_KEY, "event_time", LABEL_CALL_ORDER, forward=True
    ).select(
        *IMAGE_KEY, "event_time", "match.response_id", delay.alias("delay_seconds")
    )
