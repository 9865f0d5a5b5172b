"""Column expressions for texts and arrays, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    substring,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split a text into an array of words, preserving their order."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(
        regexp_replace(null_to_empty(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


def fingerprint(text: Column | str) -> Column:
    """Return a 128-bit fingerprint of a text (truncated SHA-256)."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a pseudorandom number in the open interval (0, 1), deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` once. In a higher-order function, Spark would reevaluate it per element."""
    return transform(F.array(value), lambda x: fn(x))[0]


def array_sum(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array. The stride doubles at each step, so the cost is O(n log n)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(size(array) + 1)).cast("int"))
        return aggregate(exponents, array, scan_step)

    return bind_once(values, scan)
