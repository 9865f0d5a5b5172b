"""Queries that run each operator on a full corpus table with production settings. Each takes (`spark`, `corpus_dir`)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from lensmood.llm import (
    jaccard,
    mixing,
    packing,
    quality,
    search,
    secrets,
    sharding,
    substrings,
    toxicity,
    urls,
)
from lensmood.llm.columns import null_to_empty, normalize_whitespace
from lensmood.llm.frames import read_table
from lensmood.llm.tokens import tokenizer_path

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
N_SHARDS = 40
RECORD_HEADER_BYTES = 16
TOXICITY_THRESHOLD = 0.3
URL_RULES = [
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 1, 2, 3 and at most 3 copies."""
    plan = mixing.plan_mix(read_table(spark, corpus_dir, "documents"), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's removed word count and a digest of the remainder."""
    cleaned = substrings.remove_repeats(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text"), window=35
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def toxic_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out a quarter of the labels by id checksum."""
    is_held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2, lit(False)
    )
    docs = read_table(spark, corpus_dir, "documents")
    model = toxicity.train_toxicity(
        docs, read_table(spark, corpus_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def host_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept, using `source` as the host."""
    return quality.evaluate_documents(
        read_table(spark, corpus_dir, "documents"), host="source"
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, based on explicit rules or the junk rate of its path template."""
    return urls.classify_urls(
        urls.label_by_content(read_table(spark, corpus_dir, "pages")), URL_RULES
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 5 neighbors by quantized inner product for each vector whose id is divisible by 50."""
    vectors = search.quantise_embeddings(read_table(spark, corpus_dir, "embeddings"))
    return search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot across 40 byte-balanced shards, with a checksum of the sharded text."""
    record_bytes = (
        octet_length(null_to_empty("text")).cast("long") + RECORD_HEADER_BYTES
    )
    docs = read_table(spark, corpus_dir, "documents")
    sharded = sharding.shard_records(
        docs, N_SHARDS, record_bytes, group=col("text"), identity=col("doc_id")
    )
    return sharded.select(
        "doc_id",
        record_bytes.alias("size"),
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_copy_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, matching on 4-word shingles at Jaccard similarity >= 0.85."""
    return jaccard.find_similar_groups(
        read_table(spark, corpus_dir, "documents"), width=4, threshold=0.85
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts by kind and a digest of the known-pattern spans."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_matches(pattern: secrets.SecretPattern) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == pattern.kind))
            .cast("long")
            .alias(f"n_{pattern.kind}")
        )

    known_spans = F.filter(
        "secrets", lambda span: span.kind != secrets.RANDOM_TOKEN_PATTERN.kind
    )
    return secrets.find_secrets(
        read_table(spark, corpus_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *map(count_matches, secrets.KNOWN_SECRET_PATTERNS),
        sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_matches(secrets.RANDOM_TOKEN_PATTERN),
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document piece's position in 1,024-token packed sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(
        read_table(spark, corpus_dir, "documents"), tokenizer_path(TOKENIZER_FILE)
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to packed pieces so that readers can verify the token ids."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "ids",
    )
