"""Mix sources to target weights using systematic sampling.

Within a source, each document gets an interval in the cumulative sum of expected copy counts. The intervals
are shifted by a single random offset, and a document is sampled once per integer in its interval. Documents
are ordered by size, so the sampled word count is within about one document of the target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    row_number,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lensmood.llm.columns import uniform, words
from lensmood.llm.frames import PassthroughColumns
from lensmood.operators.partitioning import broadcast_if_small
from lensmood.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

PLAN_COLUMNS = ["size", "source_size", "target", "copies"]
SIZE_CLASSES_PER_DOUBLING = 8
# Interval positions are decimals so that their sums do not depend on the order of addition.
POSITION_TYPE = "decimal(18, 12)"
POSITION_SUM_TYPE = "decimal(30, 12)"


def mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row of `docs` unchanged and repeated `copies` times (see `plan_mix`)."""
    passthrough = PassthroughColumns(docs.columns, replaced=[])
    plan = _build_plan(docs, passthrough, weights, share, max_copies, seed)
    return plan.withColumn("copy", explode(array_repeat(lit(0), "copies"))).select(
        passthrough.restored
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `size` (word count), `source_size`, `target` and `copies` to `docs` (`doc_id`, `text`, `source`).

    The word budget is `share` times the total word count, allocated to sources by weight. `weights` is either
    a mapping from source to weight (default 0) or a list that is cycled over the sources in code point order,
    nulls last. Each target is capped at `max_copies` times the source size, and the excess is redistributed to
    the other sources by weight.

    A null source is treated as its own source. Null and empty texts have size 0, and a source with no words
    gets no copies. Long texts are not truncated. Ties in size are broken by a hash of id and text, so results
    are deterministic under any partitioning. Null ids and duplicate rows are sampled like any other row. Empty
    input returns an empty result. Input columns with the same name as an output column are overwritten.
    """
    passthrough = PassthroughColumns(docs.columns, replaced=PLAN_COLUMNS)
    return _build_plan(docs, passthrough, weights, share, max_copies, seed).select(
        *passthrough.restored, *PLAN_COLUMNS
    )


def compute_source_targets(
    sources: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Add a `target` word count to `sources`, which has one row per `source` with its `source_size`.

    Uses water-filling: each target is the minimum of the source's cap and its weight times a common level.
    Sources reach their caps in order of cap / weight. Capping each prefix of that order gives a candidate
    level for the remaining budget, and the common level is the maximum of these.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    asc_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = coalesce(
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0.0)
    )
    desc_window = Window.orderBy(
        try_divide(cap, weight).desc_nulls_first(), desc("source")
    )
    level = try_divide(
        share * F.sum("source_size").over(full_window) - allocated,
        F.sum(weight).over(desc_window),
    )
    levels = sources.withColumn("weight", _source_weight(weights)).withColumn(
        "level", level
    )
    common_level = coalesce(F.max("level").over(full_window), lit(0.0))
    return levels.select(
        *sources.columns, least(cap, weight * common_level).alias("target")
    )


def _source_weight(weights: Weights) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0.")
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), value)
            for name, value in zip(weights, values)
        ]
        return coalesce(*weight_cases, lit(0.0))
    return lit(values)[
        (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % len(values)
    ]


def _build_plan(
    docs: DataFrame,
    passthrough: PassthroughColumns,
    weights: Weights,
    share: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Compute `copies` with a two-level prefix sum, across and within cells, so no task processes a whole source."""
    rows = docs.select(
        *passthrough.hidden,
        "source",
        size(words("text")).cast("long").alias("size"),
        xxhash64("doc_id", "text", lit(seed)).alias("draw"),
    )
    doc_sizes = materialize(rows.select("source", "size", "draw"))
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    source_targets = broadcast_if_small(
        compute_source_targets(source_totals, weights, share, max_copies)
    )

    cell_lengths = (
        _assign_cells(doc_sizes, source_targets)
        .groupBy("cell")
        .agg(F.sum("expected").alias("length"))
    )
    cell_end = (
        F.sum("length")
        .over(Window.partitionBy("cell.source").orderBy("cell"))
        .cast(POSITION_SUM_TYPE)
    )
    cell_starts = broadcast_if_small(
        cell_lengths.select("cell", (cell_end - col("length")).alias("cell_start"))
    )

    cumulative_window = (
        Window.partitionBy("cell")
        .orderBy("size", "draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = uniform("source", lit(seed)).cast(POSITION_TYPE)
    intervals = _assign_cells(rows, source_targets).join(cell_starts, "cell")
    intervals = intervals.withColumn(
        "end", offset + col("cell_start") + F.sum("expected").over(cumulative_window)
    )
    return intervals.withColumn(
        "copies", (floor("end") - floor(col("end") - col("expected"))).cast("int")
    )


def _assign_cells(rows: DataFrame, source_targets: DataFrame) -> DataFrame:
    """Add `expected` copies and a salted partition key, `cell`. A source's cell count and size scale as sqrt(n_docs)."""
    joined = rows.join(
        source_targets.withColumnRenamed("source", "known"),
        col("source").eqNullSafe(col("known")),
    )
    size_class = floor(SIZE_CLASSES_PER_DOUBLING * log2(col("size") + 1))
    salt = pmod("draw", ceil(sqrt("n_docs") / SIZE_CLASSES_PER_DOUBLING))
    return joined.withColumns(
        {
            "expected": coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
                POSITION_TYPE
            ),
            "cell": struct(
                "source", size_class.alias("size_class"), salt.alias("salt")
            ),
        }
    )
