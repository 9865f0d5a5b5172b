"""Five-stage pipeline that turns raw documents into packed training sequences using `lensmood.llm` operators.

Each stage takes (`spark`, `docs`, `sf_dir`), where `docs` is the previous stage's output. All stages but the
last preserve their input columns, so extra columns pass through regardless of name. Empty input produces
empty output, and texts are never truncated.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lensmood.llm import jaccard, mixing, packing, quality, secrets
from lensmood.llm.frames import read_table
from lensmood.llm.queries import SOURCE_WEIGHTS, TOKENIZER_FILE, with_checksums
from lensmood.llm.tokens import tokenizer_path
from lensmood.session import build_session
from lensmood.workspace import new_folder, short_lived_tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, using `source` as the host.

    Null and empty texts are dropped. A null source is treated as a trusted host, and ids are ignored. A text
    exactly at a rule's threshold passes. Duplicate rows are either all kept or all dropped.
    """
    return quality.filter_documents(docs, host="source")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Each group keeps the row with the smallest id (nulls last), with ties broken by a hash of the text. Exact
    duplicates are reduced to one row. Null and empty texts never match, so they are all kept.
    """
    return jaccard.keep_one_per_group(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` for modified texts.

    Identical or overlapping spans share one placeholder. All rows are kept, including duplicates, and null
    and empty texts are unchanged.
    """
    return secrets.redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times, weighting the sources 1, 2, 3, 1, ... in order (nulls last).

    Upsampled rows keep their id. Duplicate rows, null ids and null or empty texts are sampled like any others.
    Ties in size are broken by a hash, so the result is deterministic.
    """
    return mixing.mix(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the token ids, in chunks, into sequences of 1,024 tokens.

    A null or empty text yields only the end-of-text token. Rows with duplicate or null ids are packed separately,
    each under its own `row_id`. When several windows fit a chunk equally well, the fullest is chosen.
    """
    return with_checksums(packing.pack_documents(docs, tokenizer_path(TOKENIZER_FILE)))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is checkpointed to the shared folder as Parquet, and its temporary tables are then released.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = new_folder(spark, name)
        with short_lived_tables():
            stage(spark, docs, sf_dir).write.mode("append").parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    run(build_session(args.local), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
