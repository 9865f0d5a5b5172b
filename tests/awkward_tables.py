"""Small input tables full of edge cases. All data, including the corrupted text, is synthetic.

Values are drawn from small pools, so ties, duplicates, nulls and boundary values are common.
Sampling is skewed so that the first value of a pool accounts for at least a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import quote_plus

from pyarrow import parquet
from pyspark.sql import SparkSession

from lensmood.sources.tables import SCHEMAS
from tests.builders import make_arrow_table, make_sentiment_response
from tests.picture_files import converted, make_solid_png

BUCKETS = ["main", "007", "two words", "é=%41"]
KEYS = [
    "cam/latest.jpg",
    "Cam/latest.JPG",
    " padded .png",
    'comma, "quote".jpeg',
    "line\nbreak.png",
    "a+b 100%.png",
    "_hidden/.x.png",
    "写真/[1]:2.gif",
    "back\\slash.png",
    "a.jpg.bak",
    "trailing.png\n",
    "notes.gz",
    "../escape.png",
    "gap//x.jpg",
    "folder/",
    "/rooted.png",
    "",
]
LABELS = [
    "Figure",
    "figure",
    " Figure",
    "Émile",
    'A, "B"',
    "😀",
    "Ａ",
    "",
    "NULL",
    *(f"L{n}" for n in range(9)),
    None,
]
CONFIDENCES = [
    90.0,
    70.0,
    69.996,
    70.125,
    80.0,
    99.5,
    100.0,
    100.01,
    55.0,
    0.0,
    -1.0,
    None,
]
TEXTS = [
    "good good BAD day #Tram #tram",
    "not good, not bad\r\nat all #é_1",
    ' "quoted", back\\slash\\" ',
    "both both good",
    "bad day bad day\rbad day",
    "Groß ÑANDÚ bueno #tram#ferry",
    "NULL",
    "😀",
    " \t",
    "#",
    "",
    None,
    "good day bad " * 900,
]
CLASSES = ["NEGATIVE", "POSITIVE", "NEUTRAL", "MIXED", "negative", "UNSURE", None]
SCORES = [
    (0.03125, 0.46875, 0.46875, 0.03125),
    (1, 0, 0, 0),
    (1e-05, 0.7, 0.2, 0.09999),
    (0.25, 0.25, 0.25, 0.25),
    (0.5, 0.5, 0.5, 0.1),
    (80, 10, 5, 5),
    (-0.1, 0.5, 0.5, 0.1),
    (0.5, 0.5, None, 0),
]
ERRORS = [None, "unreachable", "unreachable", "throttled", "invalid_image_format"]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    "{}",
    "{'a': 1}",
    '{"Labels": {}, "Records": 3}',
]
# Covers midnight, the training and batch cutoffs, and an hour skipped by a DST transition.
BASE_TIMESTAMPS = [
    datetime(2025, 3, day, hour) for day, hour in ((24, 0), (17, 0), (9, 2), (28, 12))
]
OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, -1, 1, 600, 601, 1800, 1801, 3600, 3602, -1800)
]


class RandomDataGenerator(random.Random):
    def skewed(self, pool):
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def moment(self):
        return self.skewed(BASE_TIMESTAMPS) + self.choice(OFFSETS)

    def image(self):
        return self.skewed([(bucket, key) for bucket in BUCKETS for key in KEYS])

    def partly(self, fields):
        return {name: value for name, value in fields.items() if self.random() < 0.95}

    def spoiled(self, text):
        return (
            text
            if self.random() < 0.8
            else self.choice([text[:-1], text[:9], f"{text} x", *MALFORMED_PAYLOADS])
        )

    def with_copies(self, rows):
        return self.sample(rows + rows[::4], len(rows) + len(rows[::4]))

    def payload(self):
        def make_record():
            bucket, key = self.image()
            raw_key = self.choice([quote_plus(key, "/"), key, f"{key}%zz"])
            event_time = self.moment().isoformat(timespec="milliseconds") + "Z"
            s3 = {
                "bucket": {"name": bucket},
                "object": self.partly({"key": raw_key, "size": self.randint(0, 3)}),
            }
            uploader = {"principalId": self.skewed(["cam", "ann", "Ann"])}
            event_time = (
                event_time
                if self.random() < 0.9
                else self.choice(["soon", "2025-02-30T00:00:00.000Z", event_time[:10]])
            )
            return self.partly(
                {
                    "eventTime": event_time,
                    "userIdentity": uploader,
                    "s3": self.partly(s3),
                }
            )

        return self.spoiled(
            json.dumps(
                {"Records": self.some(make_record, 3)}, indent=self.choice([None, 1])
            )
        )

    def label_response(self):
        def make_name():
            return self.partly({"Name": self.choice(LABELS)})

        def make_instance():
            box = {
                field: self.choice([0.25, 0.5, 0, -0.25, 1.5])
                for field in ("Left", "Top", "Width", "Height")
            }
            return self.partly({"BoundingBox": self.partly(box), "Confidence": 50})

        def make_label():
            taxonomy_fields = {
                field: self.some(make_name, 2)
                for field in ("Parents", "Aliases", "Categories")
            }
            fields = {
                "Confidence": self.skewed(CONFIDENCES),
                "Instances": self.some(make_instance, 2),
            }
            return self.partly({**make_name(), **fields, **taxonomy_fields})

        return self.spoiled(
            json.dumps({"Labels": self.some(make_label, self.choice([1, 1, 40]))})
        )


def generate_edge_case_rows(spark: SparkSession, seed: int) -> dict[str, list[tuple]]:
    rng = RandomDataGenerator(seed)
    png = make_solid_png((200, 30, 90))
    valid_images = [
        png,
        *(
            converted(spark, png, image_format)
            for image_format in ("JPEG", "GIF", "BMP")
        ),
    ]
    contents = [
        *valid_images,
        valid_images[0][:-5],
        valid_images[1][:-2],
        b"",
        b"RIFF\n\0\0\0WEBP",
        b"plain text",
    ]
    images = [(bucket, key) for bucket in BUCKETS for key in KEYS]

    def make_attachment():
        return rng.choice([rng.image(), rng.image(), (None, "x"), ("main", None), None])

    def make_tweet(tweet_id):
        author_id = rng.skewed([1, 2, 3, None])
        lang = rng.skewed(["en", "es", "ja", "und", "EN", None])
        parent_id = rng.choice([tweet_id - 1, rng.skewed(range(200)), None])
        media = rng.choice([rng.some(make_attachment, 4), None])
        return (
            tweet_id,
            author_id,
            rng.moment(),
            lang,
            rng.choice(TEXTS),
            parent_id,
            media,
        )

    def make_sentiment_call(response_id):
        response = rng.spoiled(
            make_sentiment_response(rng.skewed(CLASSES), rng.skewed(SCORES))
        )
        return (
            response_id,
            rng.skewed(range(170)),
            rng.moment(),
            response,
            rng.choice(ERRORS),
        )

    def generate_listings(bucket):
        for listed_at in rng.sample(BASE_TIMESTAMPS, 3):
            keys = rng.sample(KEYS, rng.choice([0, 12, 15]))
            rows = [
                (
                    key,
                    rng.choice([5, 5, 7, None]),
                    rng.choice([*BASE_TIMESTAMPS[:3], None]),
                )
                for key in keys
            ]
            yield from (
                (bucket, listed_at, *row) for row in rows or [(None, None, None)]
            )

    def make_label_candidate():
        confidence = rng.skewed([*CONFIDENCES, float("nan")])
        return (
            *rng.image(),
            rng.skewed(["v1", "v2", "v2", "v3"]),
            rng.moment(),
            rng.skewed(LABELS),
            confidence,
        )

    def make_label_names():
        return rng.choice(
            [None, rng.some(lambda: rng.choice([*LABELS, "Unlisted"]), 3)]
        )

    return {
        "stored_objects": [
            (
                *image,
                rng.moment(),
                rng.choice(["image/png", None]),
                rng.skewed(contents),
            )
            for image in images[:-9]
        ],
        "upload_events": rng.with_copies(
            [(n, rng.moment(), rng.payload()) for n in range(250)]
        ),
        "bucket_listings": rng.with_copies(
            [
                row
                for bucket in [*BUCKETS, "thumbnails"]
                for row in generate_listings(bucket)
            ]
        ),
        "label_responses": rng.with_copies(
            [
                (
                    n,
                    *rng.image(),
                    rng.moment(),
                    rng.label_response(),
                    rng.choice(ERRORS),
                )
                for n in range(150)
            ]
        ),
        "label_candidates": rng.with_copies(
            [make_label_candidate() for _ in range(1200)]
        ),
        "label_taxonomy": [
            (
                name,
                rng.choice(["One", "Two", None]),
                make_label_names(),
                make_label_names(),
            )
            for name in LABELS[:-3]
        ],
        "label_model": [
            ("Red", -1.0, 5.0, 0.0, 0.0),
            ("Also red", -1.0, 5.0, 0.0, 0.0),
            ("Green", 0.0, 0.0, 1.0, 0.0),
        ],
        "image_reviews": [
            (*image, name, rng.choice([True, False, None]))
            for image in images
            for name in rng.sample(LABELS[:-1], 6)
        ],
        "tweets": rng.with_copies([make_tweet(n) for n in range(160)]),
        "sentiment_responses": rng.with_copies(
            [make_sentiment_call(n) for n in range(900)]
        ),
        "sentiment_lexicon": [
            *(
                (word, "en", "positive")
                for word in ("good", "GOOD", "both", "not good", "😀", "it's")
            ),
            *((word, "en", "negative") for word in ("bad", "both", "groß")),
            *(
                ("day", "en", "neutral"),
                ("bueno", "es", "positive"),
                ("ñandú", "es", "negative"),
                ("x", "ja", None),
            ),
        ],
        "tweet_reviews": [(n, rng.choice(CLASSES)) for n in range(0, 180, 2)],
    }


def write_tables(rows_by_table: dict[str, list[tuple]], folder: Path) -> str:
    """Write all input tables as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in SCHEMAS.items():
        parquet.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_tables(spark: SparkSession, folder: Path, seed: int = 0) -> str:
    return write_tables(generate_edge_case_rows(spark, seed), folder)
