"""Skew-resistant operators on time-ordered rows per key.

A single camera or author can account for a third of all rows, so these operators never sort all of
a key's rows in one task. Rows are sorted within short time slices, and state that crosses slice
boundaries is computed from one summary row per slice. Slices oversized by a burst are split further.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from lensmood.functions.times import (
    interval_literal,
    seconds_between,
    timestamp_literal,
    time_bucket,
)
from lensmood.workspace import materialize, materialize_and_count

DEFAULT_SLICE_WIDTH = timedelta(minutes=10)
ROWS_PER_SLICE = 1_000_000


def with_time_slices(
    df: DataFrame, keys: Sequence[str], timestamp: Column, width: timedelta
) -> DataFrame:
    """Materialize `df` with a `_slice` column: the start of the row's per-key time slice, in microseconds.

    Slices span `width` and are split until each holds at most `ROWS_PER_SLICE` rows or a single timestamp.
    """
    micros = (
        seconds_between(timestamp_literal(datetime.min), timestamp) * 1_000_000
    ).cast("bigint")
    slice_start = expr(f"_micros - _micros % {width // timedelta(microseconds=1)}")
    df, n_rows = materialize_and_count(
        df.withColumn("_micros", micros).withColumn("_slice", slice_start)
    )
    while n_rows > ROWS_PER_SLICE:
        slice_stats = df.groupBy(*keys, "_slice").agg(
            F.min("_micros").alias("_from"),
            F.max("_micros").alias("_to"),
            count("*").alias("_n"),
        )
        oversized, n_oversized = materialize_and_count(
            slice_stats.filter(f"_n > {ROWS_PER_SLICE} AND _from < _to")
        )
        if not n_oversized:
            break
        subslice_width = f"ceil((_to - _from + 1) / ceil(2 * _n / {ROWS_PER_SLICE}))"
        subslice_start = expr(
            f"coalesce(_micros - (_micros - _from) % {subslice_width}, _slice)"
        )
        resliced = df.join(oversized, [*keys, "_slice"], "left").withColumn(
            "_slice", subslice_start
        )
        df = materialize(resliced.select(df.columns))
    return df.drop("_micros")


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    event_order: Sequence[str],
    forward: bool = False,
    slice_width: timedelta = DEFAULT_SLICE_WIDTH,
) -> DataFrame:
    """Add a `match` struct to each probe row: the key's latest event at or before the probe time, or null.

    With `forward`, match the earliest event at or after the probe time instead. `event_order` lists
    the event timestamp column followed by its tie-breaker columns.
    """
    agg_fn, sort_fn = (F.min, desc) if forward else (F.max, asc)
    payload_cols = [
        name for name in events.columns if name not in (*keys, *event_order)
    ]
    timestamp = coalesce(probe_time_col, f"match.{event_order[0]}")
    # Deduplicate events by key and timestamp, since only one of them can ever match.
    deduplicated = events.groupBy(*keys, event_order[0]).agg(
        agg_fn(struct(*event_order, *payload_cols)).alias("match")
    )
    combined = deduplicated.select(*keys, "match", lit(False).alias("_is_probe"))
    combined = combined.unionByName(
        probes.withColumn("_is_probe", lit(True)), allowMissingColumns=True
    )
    combined = with_time_slices(combined, keys, timestamp, slice_width)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_fn("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_matches = (
        combined.groupBy(*keys, "_slice")
        .agg(
            agg_fn(agg_fn("match")).over(preceding_window).alias("match"),
            F.max("_is_probe").alias("_is_probed"),
        )
        .filter("_is_probed AND match IS NOT NULL")
        .select(*keys, "_slice", "match", lit(False).alias("_is_probe"))
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        sort_fn(timestamp), "_is_probe"
    )
    return (
        combined.unionByName(carryover_matches, allowMissingColumns=True)
        .withColumn(
            "_found",
            agg_fn("match").over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("_is_probe")
        .select(*probes.columns, col("_found").alias("match"))
    )


def find_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    slice_width: timedelta = DEFAULT_SLICE_WIDTH,
) -> DataFrame:
    """Return one row per run of consecutive equal, non-null values in `value_col` (gaps and islands).

    `order` lists the timestamp column followed by its tie-breaker columns. The result has the keys,
    `run_no` (1-based), the value, `started_at`, `next_started_at` and `n_rows`.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    partial_runs = materialize(
        with_time_slices(df, keys, col(order[0]), slice_width)
        .withColumn("_changed", col(value_col) != lag(value_col).over(slice_window))
        .withColumn("_piece", count_if("_changed").over(slice_window))
        .groupBy(*keys, "_slice", "_piece", value_col)
        .agg(F.min(order[0]).alias("started_at"), count("*").alias("n_rows"))
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    run_offsets = (
        partial_runs.groupBy(*keys, "_slice")
        .agg(
            min_by(value_col, "_piece").alias("first"),
            max_by(value_col, "_piece").alias("last"),
            F.max("_piece").alias("changes"),
        )
        .withColumn(
            "opens",
            (~col("first").eqNullSafe(lag("last").over(key_window))).cast("bigint"),
        )
        .select(
            *keys,
            "_slice",
            (F.sum(expr("opens + changes")).over(key_window) - col("changes")).alias(
                "_first_run"
            ),
        )
    )
    # Also assign each partial run to the previous run, to supply that run's `next_started_at`.
    is_current_run = col("_back") == 0
    return (
        partial_runs.join(run_offsets, [*keys, "_slice"])
        .withColumn("_back", expr("explode(array(0, 1))"))
        .groupBy(*keys, expr("_first_run + _piece - _back").alias("run_no"))
        .agg(
            first(when(is_current_run, col(value_col)), ignorenulls=True).alias(
                value_col
            ),
            F.min(when(is_current_run, col("started_at"))).alias("started_at"),
            F.min(when(~is_current_run, col("started_at"))).alias("next_started_at"),
            F.sum(when(is_current_run, col("n_rows"))).alias("n_rows"),
        )
        .filter("run_no > 0")
    )


def aggregate_slice_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into `started_at`, `ended_at` and `n_events` per key and `slice` of width `gap`.

    A session boundary cannot fall between events in one slice, so sessionization can use these spans instead.
    """
    return events.groupBy(*keys, time_bucket(col(time_col), gap).alias("slice")).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        count("*").alias("n_events"),
    )


def with_sessions(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Add `session_start` and `session_end` to possibly overlapping spans. Inactivity over `gap` ends a session."""
    key_window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (
        col("started_at") > prev_max_end + interval_literal(gap)
    )
    return (
        spans.withColumn("session_start", when(is_new_session, col("started_at")))
        .withColumn("session_start", F.max("session_start").over(key_window))
        .withColumn(
            "session_end",
            F.max("ended_at").over(Window.partitionBy(*keys, "session_start")),
        )
    )


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per date from the minimum to the maximum of `date_col`, inclusive."""
    return df.select(
        explode(sequence(F.min(date_col), F.max(date_col))).alias(date_col)
    )
