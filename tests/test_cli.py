"""End-to-end tests for the CLI, from argument parsing to saved results."""

import json
import shutil

import pytest

from lensmood import cli
from lensmood.jobs.sentiment import read_sentiment_json
from lensmood.sources.store import ResultStore
from lensmood.streaming.arrivals import NOTIFIED_COPIES
from tests.awkward_tables import write_tables
from tests.builders import (
    read_files_under,
    list_part_files,
    record,
    stored,
    to_sorted_tuples,
)
from tests.picture_files import make_solid_png


@pytest.fixture
def run(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a CLI runner that expands `@name` to an input table path and `./name` to a path under `tmp_path`."""
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    for streaming_table in ("upload_events", "tweets"):
        (tmp_path / streaming_table).mkdir()
        shutil.copy(
            f"{awkward_dir}/{streaming_table}.parquet", tmp_path / streaming_table
        )

    def expand_arg(arg):
        if arg.startswith("@"):
            return f"{awkward_dir}/{arg[1:]}.parquet"
        return str(tmp_path / arg) if arg.startswith("./") else arg

    def run_command(command_line, output):
        cli.main(
            [*map(expand_arg, command_line.split()), "--output", str(tmp_path / output)]
        )
        return ResultStore(spark, tmp_path / output)

    return run_command


def test_streaming_resize_matches_batch_resize(run, tmp_path):
    common_args = "--notifications ./upload_events --objects @stored_objects --size 20 10 --decode-keys"
    run(f"resize --destination ./batch {common_args}", "one")
    run(
        f"resize-stream --destination ./stream --progress ./done --all-records {common_args}",
        "two",
    )
    assert (
        read_files_under(tmp_path / "batch")
        == read_files_under(tmp_path / "stream")
        != {}
    )


def test_resize_from_json_notifications_preserves_declared_content_type(run, tmp_path):
    write_tables(
        {
            "stored_objects": [
                stored("x.png", make_solid_png((1,)), content_type="declared/type")
            ]
        },
        tmp_path,
    )
    run("upload --objects ./stored_objects.parquet --buckets ./buckets", "upload")
    (tmp_path / "inbox").mkdir()
    source_args = "--buckets ./buckets --catalog ./upload"
    for name, key in (("first", "x.png"), ("second", "x.png"), ("third", "gone.png")):
        (tmp_path / "inbox" / f"{name}.json").write_text(
            json.dumps({"Records": [record(key)]}, indent=2)
        )
        store = run(
            f"resize-watch --watch ./inbox {source_args} --destination ./copies --progress ./done",
            "watched",
        )
    copies_df = NOTIFIED_COPIES.read(store)
    assert to_sorted_tuples(copies_df, "n_notifications", "content_type", "width") == [
        (2, "declared/type", 300)
    ]
    assert to_sorted_tuples(store.read("quarantine"), "right(file, 10)", "reason") == [
        ("third.json", "missing")
    ]
    manifest_df = run(
        f"backfill {source_args} --destination ./filled", "backfill"
    ).read("manifest")
    assert to_sorted_tuples(manifest_df, "action", "content_type") == [
        ("created", "declared/type")
    ]


def test_score_writes_text_report(spark, run, tmp_path):
    run("score --text good --lexicon @sentiment_lexicon --report ./report", "scores")
    assert "".join(
        part.read_text()
        for part in list_part_files(
            ResultStore(spark, tmp_path / "report").folder("text")
        )
    ) == (
        "Tweet: good\n  Sentiment: POSITIVE\n"
        "  Scores -> Positive: 0.6667, Negative: 0.0000, Neutral: 0.3333, Mixed: 0.0000\n\n"
    )


def test_score_accepts_text_arguments(run):
    store = run(
        "score --text bueno --text good --lexicon @sentiment_lexicon --language es --json-arrays",
        "scores",
    )
    assert to_sorted_tuples(read_sentiment_json(store), "tweet", "sentiment") == [
        ("bueno", "POSITIVE"),
        ("good", "NEUTRAL"),
    ]


@pytest.mark.parametrize(
    ("line", "result"),
    [
        (
            "label-responses --objects @stored_objects --responses @label_responses",
            "results",
        ),
        (
            "score-responses --tweets @tweets --responses @sentiment_responses",
            "unscored",
        ),
        (
            "score-stream --tweets ./tweets --lexicon @sentiment_lexicon --progress ./done",
            "results",
        ),
        (
            "label-stream --notifications ./upload_events --objects @stored_objects --model @label_model "
            "--progress ./done",
            "image_labels",
        ),
    ],
)
def test_command_saves_result(run, line, result):
    assert not run(line, "out").read(result).isEmpty()


def test_query_runs_named_query_and_rejects_unknown_name(run, awkward_dir):
    assert (
        run(f"query --name listing_summary --data {awkward_dir}", "out")
        .read("listing_summary")
        .count()
        == 15
    )
    with pytest.raises(SystemExit, match="label_top_k"):
        run(f"query --name unknown --data {awkward_dir}", "out")
