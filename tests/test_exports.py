"""Tests that exports round-trip without data loss."""

import csv
import json
from itertools import product

import pytest

from lensmood.jobs.ingest import TWEET_EXPORT_SCHEMA, ingest_csv
from lensmood.sources.csv_records import read_csv_records
from tests.builders import at, to_sorted_tuples

SHORT_TEXTS = [
    "".join(chars)
    for length in range(5)
    for chars in product('a ,"\\\n\r\0', repeat=length)
]


def test_ingest_accepts_custom_schema_and_quarantines_bad_records(spark, tmp_path):
    # Synthetic export with malformed records.
    csv_path = tmp_path / "in.csv"
    csv_path.write_bytes(
        b'body,no\r\n"two\nlines",1\r\n"two\nlines",1\r\nx,seven\r\ny,\r\n"",2\r\nz,3,4\r\n'
    )
    store = ingest_csv(
        spark, str(csv_path), tmp_path / "out", "body string, no bigint", "no", "body"
    )
    assert to_sorted_tuples(store.read("texts")) == [
        (1, "two\nlines", 2, True),
        (2, "", 1, False),
    ]
    quarantined = to_sorted_tuples(store.read("quarantine"), "tweet", "error")
    assert quarantined == [("x", "malformed"), ("y", "no_id"), ("z", "malformed")]


def test_unclosed_quote_and_conflicting_id_quarantine_only_affected_records(
    spark, tmp_path
):
    # Synthetic export with malformed records.
    (tmp_path / "in.csv").write_text(
        'no,body\n1,"never closed\n2,plain\n3,one\n3,other\n4,"a"b\n'
    )
    store = ingest_csv(
        spark,
        str(tmp_path / "in.csv"),
        tmp_path / "out",
        "no bigint, body string",
        "no",
        "body",
    )
    assert to_sorted_tuples(store.read("texts")) == [(2, "plain", 1, True)]
    assert to_sorted_tuples(
        store.read("quarantine"), "coalesce(bad_record, tweet)", "error"
    ) == [
        ('1,"never closed', "malformed"),
        ('4,"a"b', "malformed"),
        ("one", "conflicting_id"),
        ("other", "conflicting_id"),
    ]


def test_reads_multiline_records_across_input_splits(spark, tmp_path):
    texts = {
        n: f'{n},"looks like a record"\r\n\n' * (n % 40) + "end" for n in range(200)
    }
    with open(tmp_path / "in.csv", "w", newline="") as csv_file:
        csv.writer(csv_file).writerows([("no", "body"), *texts.items()])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    assert session.read.text(str(tmp_path / "in.csv")).rdd.getNumPartitions() > 20
    records_df = read_csv_records(
        session, str(tmp_path / "in.csv"), "no int, body string"
    )
    assert sorted(to_sorted_tuples(records_df)) == [
        (*item, None) for item in texts.items()
    ]


def test_ingest_rejects_reordered_header(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "tweet_id,posted_at,tweet,lang\n1,2025-03-01T00:00:00,hello,en\n"
    )
    with pytest.raises(ValueError, match="header"):
        ingest_csv(spark, str(tmp_path / "in.csv"), tmp_path / "out")
    assert not (tmp_path / "out").exists()
