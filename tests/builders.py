"""Test data builders. All names, texts and responses are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2025, 3, 10)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.selectExpr(*columns or ["*"]).collect()), key=repr)


def read_files_under(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def list_part_files(folder: str) -> list[Path]:
    return sorted(Path(folder).rglob("part-*"))


def stored(
    key: str,
    content: bytes = b"",
    bucket: str = "a",
    minutes: float = 0,
    content_type: str | None = None,
):
    return (bucket, key, at(minutes), content_type, content)


def record(
    key: str | None,
    bucket: str | None = "a",
    minutes: float = 0,
    uploader: str = "ann",
    size: int = 1,
) -> dict:
    return {
        "eventTime": at(minutes).isoformat(timespec="milliseconds") + "Z",
        "userIdentity": {"principalId": uploader},
        "s3": {"bucket": {"name": bucket}, "object": {"key": key, "size": size}},
    }


def make_notification(
    event_id: int, *records: dict, minutes: float | None = None
) -> tuple:
    return (
        event_id,
        at(event_id if minutes is None else minutes),
        json.dumps({"Records": records}),
    )


def make_label_call(
    response_id: int,
    key: str,
    labels: Iterable[tuple],
    minutes: float | None = None,
    bucket: str = "a",
):
    response = json.dumps(
        {
            "Labels": [
                {"Name": name, "Confidence": confidence} for name, confidence in labels
            ]
        }
    )
    return (
        response_id,
        bucket,
        key,
        at(response_id if minutes is None else minutes),
        response,
        None,
    )


def make_sentiment_response(
    sentiment: str, scores: Iterable[float] = (0.25, 0.25, 0.25, 0.25)
) -> str:
    score_names = ("Positive", "Negative", "Neutral", "Mixed")
    return json.dumps(
        {"Sentiment": sentiment, "SentimentScore": dict(zip(score_names, scores))}
    )


def tweet(
    tweet_id: int, text: str | None = "hello", minutes: float = 0, **columns
) -> dict:
    return {"tweet_id": tweet_id, "tweet": text, "posted_at": at(minutes), **columns}


def make_label_candidates(labels_by_key: dict[str, Iterable[str]]) -> list[tuple]:
    return [
        ("a", key, "v1", START, name, 90.0)
        for key, names in labels_by_key.items()
        for name in names
    ]
