"""Daily job that resizes each day's uploads into the destination folder and empties it at the end of the day."""

from datetime import date, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    to_date,
    when,
    zeroifnull,
)

from lensmood.functions.times import utc_now
from lensmood.jobs.cleanup import Deleter, empty_and_verify, ending
from lensmood.jobs.copies import (
    SUCCESS_OUTCOMES,
    validate_destination,
    write_resized_copies,
    fetch_and_resize,
)
from lensmood.operators import IMAGE_KEY
from lensmood.operators.images import THUMBNAIL_SIZE
from lensmood.operators.notifications import (
    NOTIFICATION_ORDER,
    use_raw_keys,
    parse_notifications,
)
from lensmood.operators.ranking import latest_per_key
from lensmood.session import run_concurrently
from lensmood.sources import files
from lensmood.sources.buckets import BucketFolders
from lensmood.sources.object_tables import ObjectSource
from lensmood.sources.store import Commit, ResultStore
from lensmood.workspace import materialize, short_lived_tables

ONE_DAY = timedelta(days=1)
NOTIFICATION_KEY = ["sweep_date", "event_id"]
DAILY_COUNTS_SCHEMA = "sweep_date date, resized bigint, received bigint, n_deleted bigint, n_left bigint, status_code int"


def run_daily_cycle(
    events: DataFrame,
    source: ObjectSource,
    destination: str,
    output: str,
    delete_fn: Deleter,
    through: date | None = None,
    size: tuple[int, int] = THUMBNAIL_SIZE,
    days_at_once: int = 31,
) -> ResultStore:
    """For each day up to `through`, write resized copies to `destination` by object key, then empty the folder.

    Only the first record of each notification is used, and its key is not decoded. `through` defaults to the
    last day with notifications, capped at yesterday. `delete_fn` is the caller-supplied function that deletes
    a file, as in the cleanup jobs.

    Each day's cleanup finishes before the next day's first copy is written, and its row in `days` is committed
    together with the `notifications` it covers. Each notification is therefore counted exactly once across runs:
    late arrivals for a completed day cause that day to be rerun for them. When catching up, images are resized
    in batches of `days_at_once` days.
    """
    store = ResultStore(events.sparkSession, output)
    destination = validate_destination(store.spark, destination, source, store.location)
    pending = events.withColumn("sweep_date", to_date("received_at"))
    if "notifications" in store:
        pending = pending.join(
            store.read("notifications"), NOTIFICATION_KEY, "left_anti"
        )
    records = use_raw_keys(parse_notifications(pending, first_only=True))
    records = records.select(
        "sweep_date", "outcome", *IMAGE_KEY, *NOTIFICATION_ORDER
    ).distinct()
    records = materialize(records, "sweep_date")
    valid_records = records.filter("outcome = 'ok'").drop("outcome")
    requests = latest_per_key(
        valid_records,
        ["sweep_date", *IMAGE_KEY],
        NOTIFICATION_ORDER,
        n_notifications=count("*"),
    )

    active_days = [day for (day,) in records.select("sweep_date").distinct().collect()]
    date_ranges = _plan_date_ranges(
        active_days, store.step and date.fromisoformat(store.step), through
    )
    for start in range(0, len(date_ranges), days_at_once):
        batch_ranges = date_ranges[start : start + days_at_once]
        batch_requests = requests.filter(
            col("sweep_date").between(batch_ranges[0][0], batch_ranges[-1][0])
        )
        with short_lived_tables():
            resized = materialize(
                fetch_and_resize(batch_requests, source, size, "sweep_date"),
                "sweep_date",
            )
            for day, end_date in batch_ranges:
                day_filter = col("sweep_date") == day
                with short_lived_tables(), store.commit(
                    max(end_date.isoformat(), store.step or "")
                ) as commit:
                    copies = write_resized_copies(
                        resized.filter(day_filter), destination, requests.columns
                    )
                    _run_day(
                        commit,
                        day,
                        end_date,
                        records.filter(day_filter),
                        copies,
                        destination,
                        delete_fn,
                    )
    if "days" not in store:
        with store.commit() as commit:
            _save_daily_counts(commit, [])
    return store


def _plan_date_ranges(
    active_days: list[date], last_completed: date | None, through: date | None
) -> list[tuple[date, date]]:
    """Return an inclusive (start, end) range for each day to run, extended over the idle days that follow it."""
    reruns = [
        (day, day)
        for day in sorted(active_days)
        if last_completed and day <= min(last_completed, through or last_completed)
    ]
    start_date = (
        last_completed + ONE_DAY
        if last_completed
        else min(active_days, default=date.max)
    )
    end_date = through or min(
        max(active_days, default=date.min), utc_now().date() - ONE_DAY
    )
    range_starts = sorted(
        day for day in {start_date, *active_days} if start_date <= day <= end_date
    )
    return reruns + [
        (day, next_start - ONE_DAY)
        for day, next_start in pairwise([*range_starts, end_date + ONE_DAY])
    ]


def _run_day(
    commit: Commit,
    day: date,
    end_date: date,
    records: DataFrame,
    copies: DataFrame,
    destination: str,
    delete_fn: Deleter,
) -> None:
    """Write one day's copies and empty the destination. Idle days up to `end_date` report the same remaining files."""

    def write_and_clean_up() -> None:
        files.make_folder(destination)
        succeeded = commit.append("copies", copies).filter(
            col("outcome").isin(*SUCCESS_OUTCOMES)
        )
        buckets, bucket_name = BucketFolders.around(commit.spark, destination)
        cleanup_counts = (
            empty_and_verify(commit, buckets, [bucket_name], delete_fn)
            .withColumn("sweep_date", explode(sequence(lit(day), lit(end_date))))
            .select(
                "sweep_date",
                when(col("sweep_date") == day, col("n_deleted")).alias("n_deleted"),
                "n_left",
            )
        )
        resized_counts = succeeded.selectExpr(
            "sweep_date", "n_notifications AS resized"
        )
        _save_daily_counts(
            commit,
            [
                cleanup_counts,
                resized_counts,
                records.selectExpr("sweep_date", "1L AS received"),
            ],
        )

    run_concurrently(
        commit.spark,
        write_and_clean_up,
        partial(commit.append, "notifications", records.select(NOTIFICATION_KEY)),
    )


def _save_daily_counts(commit: Commit, partial_counts: list[DataFrame]) -> None:
    """Merge partial counts into the `days` table. Each input has a subset of the `DAILY_COUNTS_SCHEMA` columns."""
    if "days" in commit:
        partial_counts = [
            *partial_counts,
            commit.read("days").selectExpr(
                "*", "n_resized resized", "n_resized + n_failed AS received"
            ),
        ]
    all_counts = commit.spark.createDataFrame([], DAILY_COUNTS_SCHEMA).limit(0)
    for df in partial_counts:
        all_counts = all_counts.unionByName(df, allowMissingColumns=True)
    n_resized, n_received, n_deleted = (
        zeroifnull(F.sum(name)) for name in ("resized", "received", "n_deleted")
    )
    has_failed = coalesce(F.max("n_left") > 0, F.max("status_code") != 200)
    daily_counts = all_counts.groupBy("sweep_date").agg(
        n_resized.alias("n_resized"),
        (n_received - n_resized).alias("n_failed"),
        n_deleted.alias("n_deleted"),
        ending(n_deleted, has_failed).alias("ending"),
    )
    commit.save("days", daily_counts.selectExpr("* EXCEPT (ending)", "ending.*"))
