"""Column expressions for object keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_prepend,
    call_function,
    concat,
    instr,
    lit,
    regexp_extract_all,
    regexp_like,
    transform,
    try_url_decode,
    when,
)

# File extensions supported by labelling and by resizing.
LABELLED_EXTENSIONS = (".jpg", ".jpeg", ".png")
RESIZED_EXTENSIONS = (*LABELLED_EXTENSIONS, ".gif", ".bmp")


def is_image_key(
    key: Column | str, extensions: Sequence[str] = LABELLED_EXTENSIONS
) -> Column:
    """Check whether the key ends with one of the extensions (case-insensitive)."""
    return regexp_like(key, lit(rf"(?i)(?:{'|'.join(map(re.escape, extensions))})\z"))


def is_safe_key(key: Column | str) -> Column:
    """Check that the key is safe to use as a relative path: no segment is empty, `.` or `..`."""
    return ~regexp_like(key, lit(r"(?:\A|/)\.{0,2}(?:/|\z)"))


def object_path(bucket: Column | str, key: Column | str) -> Column:
    """Return an object's path relative to the buckets root, or null if the bucket name contains a slash."""
    return when(instr(bucket, "/") == 0, concat(bucket, lit("/"), key))


def url_decoded(key: Column) -> Column:
    """URL-decode a notification key to match the stored key. Keys with an invalid escape are returned unchanged."""
    decoded = try_url_decode(key)
    has_invalid_escape = key.rlike("%(?![0-9A-Fa-f]{2})")
    has_invalid_utf8 = decoded.contains("�") & ~key.rlike("(?i)�|%EF%BF%BD")
    return when(has_invalid_escape | has_invalid_utf8, key).otherwise(decoded)


def folders_above(key: Column | str) -> Column:
    """Return the empty root prefix and every prefix of the key that ends in a slash, without path normalization."""
    segments = regexp_extract_all(key, lit("[^/]*/"), 0)
    prefixes = transform(
        segments,
        lambda _, depth: concat(
            call_function("substring_index", key, lit("/"), depth + 1), lit("/")
        ),
    )
    return array_prepend(prefixes, "")
