"""Size-balanced sharding by sample-based range partitioning, using only built-in Spark functions.

Records are ordered by group hash, then identity hash. Quantiles of a size-weighted sample split the key
space into ranges, whose exact sizes are then computed. Oversized ranges are resampled and split again,
and each shard is a sequence of consecutive ranges. Tasks sort individual ranges, never a whole shard.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    get,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    row_number,
    split,
    when,
    xxhash64,
)

from lensmood.llm.columns import uniform
from lensmood.llm.frames import PassthroughColumns
from lensmood.workspace import materialize

HASH_DIGITS = 16
SAMPLES_PER_RANGE = 8
RANGES_PER_SHARD = 16
MAX_TASK_BYTES = 128 << 20
# Past this limit the target range size grows instead of the range count, which bounds the sample and splitter list.
MAX_PLANNED_RANGES = 50_000


class KeyRange(NamedTuple):
    """The total size and row count of the records with keys from `first` to `last`, inclusive."""

    first: str
    last: str
    size: int
    n_rows: int


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `shard_records` to a new directory as Parquet, partitioned by `shard` with each file sorted by `slot`."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_records(
    records: DataFrame,
    n_shards: int,
    size: Column,
    group: Column,
    identity: Column,
    tolerance: float = 0.02,
) -> DataFrame:
    """Assign each record a `shard` in [0, `n_shards`) and a consecutive, zero-based `slot` within that shard.

    Each shard's total `size` differs from the mean by at most the fraction `tolerance` or one record, whichever
    is larger. Records in the same `group` are contiguous and share a shard, unless the group exceeds that tolerance.

    Null groups and identities are treated as ordinary values. A size that is null or below 1 counts as 1.
    Records are never split, so a very large one may leave shards empty. Rows with the same group and identity
    get adjacent slots; if they make a range oversized, a unique id is added so that they can be split as well.
    Empty input gives empty output. Existing `shard` and `slot` columns are replaced.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError("n_shards and tolerance must be positive.")
    passthrough = PassthroughColumns(records.columns, replaced=["shard", "slot"])
    key = concat(_to_padded_hex(xxhash64(group)), _to_padded_hex(xxhash64(identity)))
    keyed = records.select(
        *passthrough.hidden,
        key.alias("key"),
        greatest(size.cast("long"), lit(1)).alias("size"),
    )
    ranges = compute_key_ranges(
        materialize(keyed.select("key", "size")), n_shards, tolerance
    )
    if any(
        ranges[i].n_rows > 1 for i in _plan_range_splits(ranges, n_shards, tolerance)
    ):
        # Materialize so that the ids that distinguish duplicate keys stay stable across task retries.
        keyed = materialize(
            keyed.withColumn(
                "key", concat("key", _to_padded_hex(monotonically_increasing_id()))
            )
        )
        ranges = compute_key_ranges(keyed.select("key", "size"), n_shards, tolerance)

    shard_ids, first_slots = _assign_ranges_to_shards(ranges, n_shards)
    with_range = keyed.withColumn(
        "range", _range_index([key_range.first for key_range in ranges[1:]])
    )
    offset_in_range = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    return with_range.select(
        *passthrough.restored,
        _array_literal(shard_ids, "int")[col("range")].alias("shard"),
        (_array_literal(first_slots, "long")[col("range")] + offset_in_range).alias(
            "slot"
        ),
    )


def compute_key_ranges(
    keys: DataFrame, n_shards: int, tolerance: float
) -> list[KeyRange]:
    """Split (`key`, `size`) rows into sorted key ranges until every oversized range contains a single key."""
    ranges = _compute_range_stats(keys, [])
    while True:
        split_plan = {
            i: n
            for i, n in _plan_range_splits(ranges, n_shards, tolerance).items()
            if ranges[i].first < ranges[i].last
        }
        if not split_plan:
            return ranges
        splitters = {key_range.first for key_range in ranges[1:]}
        samples = _sample_keys(keys, ranges, split_plan)
        for i, n_parts in split_plan.items():
            splitters |= _choose_splitters(ranges[i], samples[i], n_parts)
        ranges = _compute_range_stats(keys, sorted(splitters))


def _plan_range_splits(
    ranges: list[KeyRange], n_shards: int, tolerance: float
) -> dict[int, int]:
    """Map range index to number of parts, for ranges too large for one task or for the shard boundary they cross."""
    total_size = sum(key_range.size for key_range in ranges)
    target_size = max(
        min(total_size / (n_shards * RANGES_PER_SHARD), MAX_TASK_BYTES),
        total_size / MAX_PLANNED_RANGES,
    )
    split_plan = {}
    for i, (key_range, end) in enumerate(
        zip(ranges, accumulate(key_range.size for key_range in ranges))
    ):
        crosses_boundary = (end - key_range.size) * n_shards // total_size != (
            end * n_shards - 1
        ) // total_size
        if (
            key_range.size > 2 * target_size
            or crosses_boundary
            and key_range.size > tolerance * total_size / n_shards
        ):
            split_plan[i] = max(
                math.ceil(key_range.size / target_size),
                RANGES_PER_SHARD if crosses_boundary else 2,
            )
    return split_plan


def _sample_keys(
    keys: DataFrame, ranges: list[KeyRange], split_plan: dict[int, int]
) -> dict[int, list[str]]:
    """Sample about `SAMPLES_PER_RANGE` keys per planned part, weighted by size, and return the sorted keys for each range."""
    splitters = [key_range.first for key_range in ranges[1:]]
    sampling_rates = _array_literal(
        [
            SAMPLES_PER_RANGE * split_plan.get(i, 0) / key_range.size
            for i, key_range in enumerate(ranges)
        ],
        "double",
    )
    sampled = keys.filter(
        uniform("key", lit(len(ranges)))
        < col("size") * sampling_rates[_range_index(splitters)]
    )
    samples = defaultdict(list)
    for key in sorted(row.key for row in sampled.select("key").distinct().collect()):
        samples[bisect_right(splitters, key)].append(key)
    return samples


def _choose_splitters(key_range: KeyRange, sample: list[str], n_parts: int) -> set[str]:
    """Choose sample quantiles as splitters. The range's last key is included so that every pass makes progress."""
    quantiles = {key_range.last, *sample[:: max(len(sample) // n_parts, 1)]}
    if key_range.first[:HASH_DIGITS] == key_range.last[:HASH_DIGITS]:
        return quantiles
    # Split on group boundaries first. A group sampled more than once may be large, so isolate it in its own range.
    group_counts = Counter(key[:HASH_DIGITS] for key in sample)
    groups = {key[:HASH_DIGITS] for key in quantiles}
    return groups | {f"{group}~" for group in groups if group_counts[group] > 1}


def _compute_range_stats(keys: DataFrame, splitters: list[str]) -> list[KeyRange]:
    stats = keys.groupBy(_range_index(splitters)).agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    )
    return sorted(KeyRange(*row[1:]) for row in stats.collect())


def _assign_ranges_to_shards(
    ranges: list[KeyRange], n_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard id and first slot. A range is assigned to the shard that contains its midpoint."""
    total_size = sum(key_range.size for key_range in ranges)
    shard_ids = []
    first_slots = []
    rows_per_shard = Counter()
    for key_range, end in zip(
        ranges, accumulate(key_range.size for key_range in ranges)
    ):
        shard_id = (2 * end - key_range.size) * n_shards // (2 * total_size)
        shard_ids.append(shard_id)
        first_slots.append(rows_per_shard[shard_id])
        rows_per_shard[shard_id] += key_range.n_rows
    return shard_ids, first_slots


def _range_index(splitters: list[str]) -> Column:
    """Count the sorted splitters that are less than or equal to `key`, using binary search."""
    splitter_array = _array_literal(splitters, "string")
    strides = _array_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "int"
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(splitter_array, index + stride - 1) <= col("key"), index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from one delimited string, so that it is a single query plan node regardless of length."""
    strings = split(lit(",".join(map(str, values))), ",") if values else array()
    return strings.cast(f"array<{element_type}>")


def _to_padded_hex(number: Column) -> Column:
    return lpad(F.hex(number), HASH_DIGITS, "0")
