"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use for intermediate and output columns.
COLLIDING_COLUMNS = """size key node fingerprint host range cell end copies target shard slot owner starts n_words kept keeper
    spans data new score fold start count carried_0 carried_1 template vector""".split() + [
    "odd.name"
]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: object, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Nulls in every column, empty, blank and very long texts, repeated rows, and an id with two texts."""
    return [
        (None, None, None),
        (None, generate_text("no id", 60), "a"),
        (None, generate_text("no id either", 60), None),
        (9001, None, "a"),
        (9002, "", "b"),
        (9003, " \t\r\n\x0b\x0c", "b"),
        (9004, generate_text("long", 60_000), "c"),
        (9005, " naïve café 😀\n\nÅ  x y\x1f ", "é"),
        *[(9006, generate_text("repeated", 50), "a")] * 3,
        (9007, generate_text("one", 40), "b"),
        (9007, generate_text("other", 40), "b"),
        (-(2**63), "word " * 300, "c"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit(f"own {name}").alias(name) for name in COLLIDING_COLUMNS]
    )


def assert_input_columns_preserved(
    rows: Iterable, replaced: Iterable[str] = ()
) -> None:
    assert all(
        row[name] == f"own {name}"
        for row in rows
        for name in set(COLLIDING_COLUMNS) - set(replaced)
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().optimizedPlan().toString()
    )
