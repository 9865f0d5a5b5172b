"""Parallel CSV reader that can split a single large file with multiline fields.

Spark's built-in reader processes each multiline file in one task. This reader splits files at any line
boundary. A line starts inside a quoted field if an odd number of quotes precede it, which can be
derived from one count per split.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    first,
    get,
    length,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from lensmood.functions.documents import once
from lensmood.operators.partitioning import broadcast_if_small
from lensmood.workspace import materialize

FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"\n][^,\n]*+|'
SPLIT_KEYS = ["file", "split"]


def read_csv_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files that have a header and escape quotes by doubling them.

    An empty field is null, and `""` is the empty string. Each file's line ending (LF or CRLF) is detected
    from its header. A header that does not match `schema` raises `ValueError`. The raw text of a malformed
    record, such as one with an unclosed quote, is kept in the extra `bad_record` column. Blank lines
    between records are skipped.
    """
    struct_type = StructType.fromDDL(schema)
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
            "value AS line",
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS toggles""",
        )
    )
    splits_df = broadcast_if_small(_summarise_splits(lines_df))
    header_names = transform(
        _split_fields(regexp_replace("header", r"\r\z", "")),
        lambda field: _parse_field(field),
    )
    if mismatch := splits_df.filter(
        lower(array_join(header_names, ",", "")) != ",".join(struct_type.names).lower()
    ).first():
        raise ValueError(
            f"The header of {mismatch.file} is {mismatch.header!r}, not {','.join(struct_type.names)!r}."
        )

    records_df = _assemble_records(lines_df.join(splits_df, SPLIT_KEYS)).withColumn(
        "fields", once(_split_fields(col("record")))
    )
    raw_values = [
        _parse_field(get("fields", index)) for index in range(len(struct_type))
    ]
    cast_values = [
        raw_value.try_cast(field.dataType)
        for raw_value, field in zip(raw_values, struct_type)
    ]
    is_valid = (size("fields") == len(struct_type)) & (
        array_join("fields", ",") == col("record")
    )
    for raw_value, cast_value in zip(raw_values, cast_values):
        is_valid &= cast_value.isNotNull() | coalesce(raw_value == "", lit(True))
    output_columns = [
        cast_value.alias(field.name)
        for cast_value, field in zip(cast_values, struct_type)
    ]
    return records_df.select(
        *output_columns, when(~is_valid, col("record")).alias("bad_record")
    )


def _summarise_splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's file `header` and the counts of lines that open or close a quote, before it and in the file."""
    cumulative_window = Window.partitionBy("file").orderBy("split")
    return lines_df.groupBy(SPLIT_KEYS).agg(
        first(min_by(when(col("split") == 0, col("line")), "place"))
        .over(cumulative_window)
        .alias("header"),
        F.min("place").alias("first_place"),
        (F.sum(F.sum("toggles")).over(cumulative_window) - F.sum("toggles")).alias(
            "toggles_before"
        ),
        F.sum(F.sum("toggles"))
        .over(Window.partitionBy("file"))
        .alias("toggles_in_file"),
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines between each opening and closing quote into a record. An unclosed quote merges no lines."""
    split_window = (
        Window.partitionBy(SPLIT_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged_df = (
        lines_df.filter("split > 0 OR place > first_place")
        .withColumn("is_crlf", col("header").endswith("\r"))
        .withColumn(
            "before",
            col("toggles_before")
            + F.sum("toggles").over(split_window)
            - col("toggles"),
        )
        .withColumn(
            "is_spanned",
            expr(
                "(toggles = 1 OR before % 2 = 1) AND before div 2 < toggles_in_file div 2"
            ),
        )
    )
    multiline_df = (
        flagged_df.filter("is_spanned")
        .groupBy("file", "is_crlf", expr("before div 2"))
        .agg(
            array_join(
                sort_array(collect_list(struct("split", "place", "line")))["line"], "\n"
            ).alias("line")
        )
    )
    records_df = (
        flagged_df.filter("NOT is_spanned")
        .select("is_crlf", "line")
        .union(multiline_df.select("is_crlf", "line"))
    )
    return records_df.selectExpr(
        r"if(is_crlf, regexp_replace(line, r'\r\z', ''), line) AS record"
    ).filter("record <> ''")


def _split_fields(record: Column) -> Column:
    """Split a record into raw fields, stopping at the first malformed field."""
    return regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({FIELD_PATTERN}),"), 1
    )


def _parse_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)
