"""Skew-tolerant operators for latest-row selection, top-k ranking and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order` for each key. Per-key `aggregates` add or replace columns.

    Uses an aggregation instead of a window, so each task shuffles only one row per key.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *aggregates)]
    latest = expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order)})) AS _latest"
    )
    grouped = rows.groupBy(*keys).agg(
        latest, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    output_cols = dict.fromkeys([*rows.columns, *aggregates])
    return grouped.selectExpr(
        *(f"_latest.{name}" if name in value_cols else name for name in output_cols)
    )


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `rank_col`.

    Spark also applies the limit before the shuffle when `k` is at most `windowGroupLimitThreshold`.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= k)


def with_descending_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    score_col: str,
    band: Column,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add `<name>_so_far` for each of `sum_cols`: its sum over rows with the same key and an equal or higher score.

    `band` must be non-decreasing in the score. Rows are sorted only within a band; the total of all
    higher bands is added as an offset, computed from one aggregated row per band.
    """
    banded = rows.withColumn("_band", band)
    higher_bands_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_offsets = banded.groupBy(*keys, "_band").agg(
        *(
            coalesce(F.sum(F.sum(name)).over(higher_bands_window), lit(0)).alias(
                f"{name}_so_far"
            )
            for name in sum_cols
        )
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(desc(score_col))
    totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(band_window)
        for name in sum_cols
    }
    return banded.join(band_offsets, [*keys, "_band"]).withColumns(totals).drop("_band")
