"""Command-line interface with one subcommand per job. Each prints the current paths of its results."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lensmood.functions.labels import MAX_LABELS, MIN_CONFIDENCE
from lensmood.jobs import (
    cleanup,
    ingest,
    label_exports,
    labelling,
    resizing,
    sentiment,
    transfer,
)
from lensmood.models import Labeller, Scorer
from lensmood.models.colours import ColourLabeller
from lensmood.models.lexicon import DEFAULT_LANGUAGE, LexiconScorer
from lensmood.models.networks import LanguageScorer, VisionLabeller, onnx_loader
from lensmood.operators.images import THUMBNAIL_SIZE
from lensmood.operators.listings import filter_image_keys
from lensmood.operators.partitioning import spread
from lensmood.plans.catalog import discover_queries
from lensmood.session import build_session
from lensmood.sources import files
from lensmood.sources.buckets import BucketFolders
from lensmood.sources.object_tables import ObjectSource, ParquetObjects
from lensmood.sources.store import ResultStore
from lensmood.sources.tables import read_arrivals, read_notification_files, read_table
from lensmood.streaming import arrivals
from lensmood.streaming.run import Run
from lensmood.workspace import short_lived_tables

Arguments = argparse.Namespace

OPTIONS = {
    "output": {"required": True, "help": "folder that keeps the job's results"},
    "buckets": {"required": True, "help": "folder with one subfolder per bucket"},
    "bucket": {"action": "append", "help": "work on this bucket only; may be repeated"},
    "catalog": {
        "help": "the output of the uploads into the buckets, which keeps declared content types and times"
    },
    "objects": {"required": True, "help": "Parquet table of stored objects"},
    "notifications": {
        "required": True,
        "help": "Parquet table, or folder of arriving files, of upload events",
    },
    "watch": {
        "required": True,
        "help": "folder in which JSON notification files arrive",
    },
    "report": {"help": "folder that receives the same results as readable text"},
    "responses": {
        "required": True,
        "help": "Parquet table of saved calls to the service",
    },
    "tweets": {
        "required": True,
        "help": "Parquet table, or folder of arriving files, of tweets",
    },
    "text": {"action": "append", "help": "a text to score; may be repeated"},
    "input": {"required": True, "help": "file or folder to read"},
    "destination": {
        "required": True,
        "help": "folder that receives the resized copies",
    },
    "size": {
        "nargs": 2,
        "type": int,
        "default": THUMBNAIL_SIZE,
        "metavar": ("WIDTH", "HEIGHT"),
    },
    "decode-keys": {
        "action": "store_true",
        "help": "URL-decode the keys in notifications",
    },
    "all-records": {
        "action": "store_true",
        "help": "handle every record of a notification, not just the first",
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "select only objects modified before this UTC time",
    },
    "model": {"required": True, "help": "Parquet table of a colour model"},
    "vision-network": {
        "nargs": 2,
        "metavar": ("ONNX", "LABELS"),
        "help": "a network and its labels, one per line",
    },
    "max-labels": {"type": int, "default": MAX_LABELS},
    "min-confidence": {"type": float, "default": MIN_CONFIDENCE},
    "json-arrays": {
        "action": "store_true",
        "help": "write each JSON file as one array, not one record per line",
    },
    "lexicon": {"required": True, "help": "Parquet table of words and their polarity"},
    "language": {"default": DEFAULT_LANGUAGE, "help": "the lexicon's language to use"},
    "language-network": {
        "nargs": 2,
        "metavar": ("ONNX", "TOKENIZER"),
        "help": "a network and its tokenizer.json",
    },
    "strict": {
        "action": "store_true",
        "help": "fail before writing if any tweet gets no result",
    },
    "schema": {
        "default": ingest.TWEET_EXPORT_SCHEMA,
        "help": "the CSV's columns and their types",
    },
    "id-column": {"default": "tweet_id"},
    "text-column": {"default": "tweet"},
    "progress": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "every": {
        "help": "look for new files at this interval, such as '30 seconds'; by default, catch up and stop"
    },
    "name": {"required": True, "help": "a query in lensmood.plans"},
    "data": {"required": True, "help": "folder of input tables"},
}
SOURCE = "buckets|objects"
LABELLER = "model|vision-network"
SCORER = "lexicon|language-network"

_command_options: dict[Callable, Sequence[str]] = {}


def command(*options: str) -> Callable:
    """Register a function as a subcommand with the given `OPTIONS`. `a|b` requires exactly one of the two."""

    def decorator(handler: Callable) -> Callable:
        _command_options[handler] = (*options, "output")
        return handler

    return decorator


@command("objects", "buckets")
def upload(spark: SparkSession, args: Arguments) -> None:
    """Write a table of objects into bucket folders."""
    transfer.upload_objects(_read_objects(spark, args), args.buckets, args.output)


@command("buckets", "bucket")
def list_objects(spark: SparkSession, args: Arguments) -> None:
    """List every object in bucket folders and flag keys with an image extension."""
    with ResultStore(spark, args.output).commit() as commit:
        commit.save(
            "objects",
            transfer.list_inventory(BucketFolders(spark, args.buckets), args.bucket),
        )


@command("buckets", "bucket", "cutoff")
def plan_cleanup(spark: SparkSession, args: Arguments) -> None:
    """Dry run: list the objects a cleanup would delete, optionally limited by a cutoff. Nothing is deleted."""
    cleanup.delete_expired_objects(
        BucketFolders(spark, args.buckets), args.output, args.cutoff, args.bucket
    )


@command("notifications", SOURCE, "catalog", "destination", "size", "decode-keys")
def resize(spark: SparkSession, args: Arguments) -> None:
    """Resize every object referenced in a backlog of notifications."""
    events = read_table(spark, args.notifications, "upload_events")
    resizing.resize_backlog(
        events,
        _build_object_source(spark, args),
        args.destination,
        args.output,
        args.size,
        args.decode_keys,
    )


@command(
    "notifications",
    SOURCE,
    "catalog",
    "destination",
    "size",
    "all-records",
    "decode-keys",
    "progress",
    "every",
)
def resize_stream(spark: SparkSession, args: Arguments) -> None:
    """Resize each upload as its notification arrives."""
    events = read_arrivals(spark, args.notifications, "upload_events")
    source = _build_object_source(spark, args)
    stream = arrivals.start_resize_stream(
        events,
        source,
        args.destination,
        _build_run(args),
        args.size,
        args.all_records,
        args.decode_keys,
    )
    stream.awaitTermination()


@command("watch", SOURCE, "catalog", "destination", "size", "progress", "every")
def resize_watch(spark: SparkSession, args: Arguments) -> None:
    """Resize each upload as its JSON notification file arrives in a folder."""
    notifications = read_notification_files(spark, args.watch)
    source = _build_object_source(spark, args)
    arrivals.start_notification_file_resize_stream(
        notifications, source, args.destination, _build_run(args), args.size
    ).awaitTermination()


@command("buckets", "bucket", "catalog", "destination", "size")
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Resize the images in buckets whose resized copy is missing or outdated."""
    resizing.backfill_copies(
        _build_object_source(spark, args),
        args.destination,
        args.output,
        args.size,
        args.bucket,
    )


@command("objects")
def repair_formats(spark: SparkSession, args: Arguments) -> None:
    """Create compatible copies of images that labelling would reject or skip."""
    resizing.repair_formats(_read_objects(spark, args), args.output)


@command(
    SOURCE, "bucket", LABELLER, "max-labels", "min-confidence", "json-arrays", "report"
)
def label(spark: SparkSession, args: Arguments) -> None:
    """Label the images in buckets with a model and write the results as JSON and CSV."""
    if args.buckets:
        bucket_folders = BucketFolders(spark, args.buckets)
        objects = bucket_folders.fetch(
            filter_image_keys(bucket_folders.list(args.bucket))
        )
    else:
        objects = _read_objects(spark, args)
        objects = (
            objects.filter(objects.bucket_name.isin(args.bucket))
            if args.bucket
            else objects
        )
    settings = args.max_labels, args.min_confidence, args.json_arrays
    labelling.label_images(
        objects,
        _build_labeller(spark, args),
        args.output,
        *settings,
        report=args.report,
    )


@command(
    "notifications",
    SOURCE,
    "catalog",
    LABELLER,
    "max-labels",
    "min-confidence",
    "progress",
    "every",
)
def label_stream(spark: SparkSession, args: Arguments) -> None:
    """Label each image as its notification arrives."""
    events = read_arrivals(spark, args.notifications, "upload_events")
    source = _build_object_source(spark, args)
    labeller = _build_labeller(spark, args)
    stream = arrivals.start_labelling_stream(
        events, source, labeller, _build_run(args), args.max_labels, args.min_confidence
    )
    stream.awaitTermination()


@command("objects", "responses", "max-labels", "min-confidence", "json-arrays")
def label_responses(spark: SparkSession, args: Arguments) -> None:
    """Convert a labelling service's saved responses into JSON and CSV."""
    objects = read_table(spark, args.objects, "stored_objects")
    responses = spread(read_table(spark, args.responses, "label_responses"))
    labelling.label_from_responses(
        objects,
        responses,
        args.output,
        args.max_labels,
        args.min_confidence,
        args.json_arrays,
    )


@command("input")
def json_to_csv(spark: SparkSession, args: Arguments) -> None:
    """Convert JSON array documents of label results into CSV."""
    label_exports.convert_json_arrays(spark, args.input, args.output)


@command("input", "schema", "id-column", "text-column")
def ingest_csv(spark: SparkSession, args: Arguments) -> None:
    """Load a CSV export of tweets into a text table."""
    ingest.ingest_csv(
        spark, args.input, args.output, args.schema, args.id_column, args.text_column
    )


@command("tweets|text", SCORER, "language", "strict", "json-arrays", "report")
def score(spark: SparkSession, args: Arguments) -> None:
    """Compute a sentiment class and four scores for each text and write the results as JSON."""
    tweets = (
        ingest.texts_from_list(spark, args.text)
        if args.text
        else read_table(spark, args.tweets, "tweets")
    )
    sentiment.score_tweets(
        tweets,
        _build_scorer(spark, args),
        args.output,
        args.strict,
        args.json_arrays,
        args.report,
    )


@command("tweets", SCORER, "language", "progress", "every")
def score_stream(spark: SparkSession, args: Arguments) -> None:
    """Score each tweet as it arrives."""
    tweets = read_arrivals(spark, args.tweets, "tweets")
    arrivals.start_sentiment_stream(
        tweets, _build_scorer(spark, args), _build_run(args)
    ).awaitTermination()


@command("tweets", "responses", "strict", "json-arrays")
def score_responses(spark: SparkSession, args: Arguments) -> None:
    """Convert a sentiment service's saved responses into JSON."""
    responses = spread(read_table(spark, args.responses, "sentiment_responses"))
    tweets = read_table(spark, args.tweets, "tweets")
    sentiment.score_from_responses(
        tweets, responses, args.output, args.strict, args.json_arrays
    )


@command("name", "data")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of tables and save the result under the query's name."""
    queries = discover_queries()
    if args.name not in queries:
        raise SystemExit(
            f"No query {args.name}. There are: {', '.join(sorted(queries))}"
        )
    with ResultStore(spark, args.output).commit() as commit:
        commit.save(args.name, queries[args.name](spark, args.data))


def _read_objects(spark: SparkSession, args: Arguments) -> DataFrame:
    return spread(read_table(spark, args.objects, "stored_objects"))


def _build_object_source(spark: SparkSession, args: Arguments) -> ObjectSource:
    if not args.buckets:
        return ParquetObjects(
            read_table(spark, args.objects, "stored_objects"), args.objects
        )
    catalog = (
        transfer.CATALOG.read(ResultStore(spark, args.catalog))
        if args.catalog
        else None
    )
    return BucketFolders(spark, args.buckets, catalog)


def _build_labeller(spark: SparkSession, args: Arguments) -> Labeller:
    if args.model:
        return ColourLabeller.on_mean_colour(
            read_table(spark, args.model, "label_model")
        )
    model_path, labels_path = (
        files.qualify_location(spark, location) for location in args.vision_network
    )
    return VisionLabeller(
        onnx_loader(model_path), files.read(labels_path).decode().splitlines()
    )


def _build_scorer(spark: SparkSession, args: Arguments) -> Scorer:
    if args.lexicon:
        return LexiconScorer(
            read_table(spark, args.lexicon, "sentiment_lexicon"), args.language
        )
    model_path, tokenizer_path = (
        files.qualify_location(spark, location) for location in args.language_network
    )
    return LanguageScorer(onnx_loader(model_path), tokenizer_path)


def _build_run(args: Arguments) -> Run:
    return Run(args.output, args.progress, args.every)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lensmood", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine and not on a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _command_options.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            if "|" in option:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for name in option.split("|"):
                    exclusive_group.add_argument(
                        f"--{name}", **{**OPTIONS[name], "required": False}
                    )
            else:
                subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected subcommand and print its result paths."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.local)
    with short_lived_tables():
        args.run(spark, args)
    store = ResultStore(spark, args.output)
    for name in store.results:
        print(f"{name}: {' '.join(store.folders(name))}")
