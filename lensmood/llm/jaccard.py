"""Exact Jaccard similarity self-join on word shingles, with near-duplicate clustering of the matching pairs.

1. Deduplicate identical texts into a single node.
2. Prune nodes that have too many unique shingles to match any other node.
3. Compute token-combination prefix signatures for the remaining nodes (see `lensmood.llm.prefixes`).
4. Verify nodes that share a signature on their full shingle sets, first against one pivot per signature.
   Pairs that are already connected are skipped, so the cost of a near-duplicate group is roughly linear in
   its size. All other pairs are verified, so the groups equal the connected components of the full join.

Shingles are compared by 64-bit hashes and texts by 128-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lensmood.llm.batches import TokenizedTexts, map_text_batches
from lensmood.llm.columns import fingerprint
from lensmood.llm.frames import (
    PassthroughColumns,
    aggregate_for_skew_join,
    prompt_shuffle_cleanup,
)
from lensmood.llm.prefixes import compute_signatures
from lensmood.operators.graphs import connected_components
from lensmood.operators.partitioning import broadcast_if_small
from lensmood.workspace import materialize, materialize_and_count

FREQUENCY_CLASS_LIMITS = (32, 1024)
# The prefilter samples this multiple of the fraction of shingles that a match may be missing (1 - threshold).
PREFILTER_MARGIN = Fraction(3, 2)
# Pivot passes repeat while unresolved pairs per entry exceed this limit and each pass resolves enough of them.
MAX_PAIRS_PER_ENTRY = 32
MIN_PROGRESS_RATIO = 0.2
ENTRIES_PER_TILE = 256
ENTRIES_PER_BATCH = 100_000
BITMAP_WORDS = 8
ENTRY_COLUMNS = ["signature", "node", "size", "reach", "centrality"]


def find_similar_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_members` for each row of `docs` (`doc_id`, `text`).

    Each document is represented by its set of `width`-word shingles, with ASCII letters lowercased; a shorter
    text is a single shingle. Two documents match if their Jaccard similarity is greater than or equal to
    `threshold`. `component_id` is the smallest id in the row's connected component, and `n_members` is the
    component's row count, including the row itself.

    Null, empty and blank texts have no shingles and no matches. Long texts are not truncated. Duplicate rows
    match like any identical texts, but sharing an id is not a match. `component_id` is null only if all ids in
    the component are null. Empty input returns an empty result, and other columns are ignored.
    """
    return _join_on_fingerprint(
        docs, _cluster_distinct_texts(docs, width, threshold, class_limits)
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size > 0, keeper.doc_id, doc_id) AS component_id",
        "if(size > 0, n_members, 1) AS n_members",
    )


def keep_one_per_group(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id (nulls last) of each `find_similar_groups` group."""
    clusters = _cluster_distinct_texts(docs, width, threshold, FREQUENCY_CLASS_LIMITS)
    duplicates = clusters.filter("size > 0 AND n_members > 1").select(
        "fingerprint", "keeper"
    )
    passthrough = PassthroughColumns(docs.columns, replaced=[])
    rows = docs.select(
        *passthrough.hidden, "doc_id", fingerprint("text").alias("fingerprint")
    )
    rows = rows.join(broadcast_if_small(duplicates), "fingerprint", "left")
    representatives = rows.filter(
        "fingerprint = keeper.fingerprint AND doc_id <=> keeper.doc_id"
    )
    # Deduplicate on a key other than the join key, or Spark cannot split the join's skewed partitions.
    return (
        rows.filter("keeper IS NULL")
        .unionByName(representatives.dropDuplicates(["keeper"]))
        .select(passthrough.restored)
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and a mapping from each document to its text's representative.

    Pairs are (`id_a`, `id_b`, `similarity`) and members are (`doc_id`, `representative`), where each text is
    represented by its smallest id. Matching is defined as in `find_similar_groups`. The pair count is quadratic
    in the size of a near-duplicate group, so prefer that function if only the groups are needed.
    """
    exact_threshold = _validate_threshold(width, threshold)
    nodes, shingle_sets = _build_nodes_and_sets(docs, width, exact_threshold)
    entries = materialize(
        _explode_signatures(shingle_sets, exact_threshold, FREQUENCY_CLASS_LIMITS)
    )
    singleton_columns = {"component": col("node"), "is_outsider": lit(True)}
    entries = entries.join(
        aggregate_for_skew_join(entries, "signature", n_entries=count("*")), "signature"
    ).withColumns(singleton_columns)
    edges = _verify_pairs(
        _pair_with_outsiders(entries, shingle_sets, exact_threshold),
        shingle_sets,
        exact_threshold,
    )
    for side in ("a", "b"):
        edges = edges.join(
            nodes.selectExpr(f"node AS {side}", f"first_id AS first_{side}"), side
        )
    members = _join_on_fingerprint(docs, nodes).select(
        "doc_id", col("first_id").alias("representative")
    )
    return (
        edges.selectExpr(
            "least(first_a, first_b) id_a",
            "greatest(first_a, first_b) id_b",
            "similarity",
        ),
        members,
    )


def _validate_threshold(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(1_000_000)


def _join_on_fingerprint(docs: DataFrame, texts: DataFrame) -> DataFrame:
    return docs.select("doc_id", fingerprint("text").alias("fingerprint")).join(
        texts, "fingerprint"
    )


def _build_nodes_and_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    rows = docs.select("doc_id", fingerprint("text").alias("fingerprint"), "text")
    with prompt_shuffle_cleanup(docs.sparkSession):
        nodes = _build_nodes(rows, width, threshold)
        candidates = rows.join(
            broadcast_if_small(_prefilter_nodes(nodes, threshold)), "fingerprint"
        ).select("node", "text")
        return nodes, _keep_shared_shingles(
            materialize(_compute_shingles(candidates.dropDuplicates(["node"]), width)),
            threshold,
        )


def _cluster_distinct_texts(
    docs: DataFrame, width: int, threshold: float, class_limits: Sequence[int]
) -> DataFrame:
    """Return each distinct text's `fingerprint` and `size`, with its group's representative (`keeper`) and `n_members`."""
    exact_threshold = _validate_threshold(width, threshold)
    nodes, shingle_sets = _build_nodes_and_sets(docs, width, exact_threshold)
    with prompt_shuffle_cleanup(docs.sparkSession):
        components = _find_components(shingle_sets, exact_threshold, class_limits)
    members = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    sort_key = struct(
        isnull("first_id").alias("unnamed"),
        col("first_id").alias("doc_id"),
        "fingerprint",
    )
    groups = aggregate_for_skew_join(
        members, "component", keeper=F.min(sort_key), n_members=F.sum("n_rows")
    )
    return members.join(groups, "component").select(
        "fingerprint", "size", "keeper", "n_members"
    )


def _build_nodes(rows: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per distinct text, with a unique `node` id and the sample of `shingles` used by the prefilter."""
    by_fingerprint = _compute_shingles(
        rows, width, PREFILTER_MARGIN * (1 - threshold)
    ).groupBy("fingerprint")
    nodes = by_fingerprint.agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("n_rows"),
        any_value("size").alias("size"),
        any_value("shingles").alias("shingles"),
    )
    return materialize(nodes.withColumn("node", monotonically_increasing_id()))


def _prefilter_nodes(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the nodes that could have a match. Sampling can only undercount unique shingles, so no match is lost."""
    by_shingle = nodes.select("node", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    shingle_owners = by_shingle.agg(when(count("*") == 1, F.min("node")).alias("node"))
    unique_counts = shingle_owners.filter("node IS NOT NULL").groupBy("node").count()
    max_overlap = col("size") - coalesce("count", lit(0))
    is_candidate = (col("size") > 0) & _meets_ratio(max_overlap, col("size"), threshold)
    return (
        nodes.join(unique_counts, "node", "left")
        .filter(is_candidate)
        .select("fingerprint", "node")
    )


def _keep_shared_shingles(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Filter each set to the `shingles` that also occur in another set, sorted by ascending `frequencies`."""
    exploded = shingle_sets.select("node", "size", explode("shingles").alias("shingle"))
    shared = exploded.join(
        aggregate_for_skew_join(exploded, "shingle", frequency=count("*")).filter(
            "frequency > 1"
        ),
        "shingle",
    )
    sorted_sets = shared.groupBy("node", "size").agg(
        sort_array(collect_list(struct("frequency", "shingle"))).alias("shared"),
        (F.sum(log("frequency")) / col("size")).alias("centrality"),
        _shingle_bitmap().alias("outline"),
    )
    candidates = sorted_sets.filter(
        _meets_ratio(F.size("shared").cast("long"), col("size"), threshold)
    )
    array_columns = {
        "shingles": col("shared.shingle"),
        "frequencies": col("shared.frequency"),
    }
    return materialize(candidates.withColumns(array_columns).drop("shared"))


def _find_components(
    shingle_sets: DataFrame, threshold: Fraction, class_limits: Sequence[int]
) -> DataFrame:
    entries, n_entries = materialize_and_count(
        _explode_signatures(shingle_sets, threshold, class_limits)
    )
    entries = entries.withColumn("component", col("node"))
    components = entries.select("node", "component").limit(0)

    def merge_components(pairs: DataFrame) -> DataFrame:
        known_edges = components.selectExpr("node AS a", "component AS b")
        return connected_components(
            known_edges.unionByName(
                _verify_pairs(pairs, shingle_sets, threshold).select("a", "b")
            )
        )

    prev_n_unresolved = math.inf
    while True:
        pivot_pairs = materialize(_pair_with_pivots(entries))
        components = merge_components(pivot_pairs)
        entries = _filter_unresolved_entries(
            pivot_pairs.select(ENTRY_COLUMNS), components
        )
        n_unresolved = entries.filter("is_outsider").agg(F.sum("n_entries")).first()[0]
        if not n_unresolved:
            return components
        if (
            not MAX_PAIRS_PER_ENTRY * n_entries
            < n_unresolved
            < (1 - MIN_PROGRESS_RATIO) * prev_n_unresolved
        ):
            return merge_components(
                _pair_with_outsiders(entries, shingle_sets, threshold)
            )
        prev_n_unresolved = n_unresolved


def _pair_with_pivots(entries: DataFrame) -> DataFrame:
    """Pair each entry with its signature's highest-centrality entry (`other`), dropping that pivot's own row."""
    pivot = F.max(struct("centrality", "node", "size", "reach", "component"))
    buckets = aggregate_for_skew_join(
        entries,
        "signature",
        other=pivot,
        least_size=F.min("size"),
        most_reach=F.max("reach"),
    )
    pairs = entries.join(buckets, "signature").filter(
        "reach >= least_size AND size <= most_reach"
    )
    return pairs.filter("node <> other.node").select(
        *ENTRY_COLUMNS, "component", "other"
    )


def _filter_unresolved_entries(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Keep entries whose signature spans multiple components, flagging those outside the largest as `is_outsider`."""
    entries = entries.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    component_counts = entries.groupBy("signature", "component").count()
    buckets = aggregate_for_skew_join(
        component_counts,
        "signature",
        largest=F.max(struct("count", "component")),
        n_entries=F.sum("count"),
    )
    unresolved = entries.join(buckets.filter("largest.count < n_entries"), "signature")
    return materialize(
        unresolved.withColumn(
            "is_outsider", expr("component <> largest.component")
        ).drop("largest")
    )


def _pair_with_outsiders(
    entries: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair entries with their signature's `is_outsider` entries, salting the join by tile to spread skewed signatures.

    The bitmap filter (`outline`) is evaluated inside the join, so the many pairs of templated texts that fall
    just below the threshold are never materialized.
    """
    entries = entries.join(shingle_sets.select("node", "outline"), "node")
    n_tiles = ceil(col("n_entries") / ENTRIES_PER_TILE)
    outsiders = entries.filter("is_outsider").select(
        "signature",
        explode(sequence(lit(0).cast("long"), n_tiles - 1)).alias("tile"),
        struct("node", "size", "reach", "component", "outline").alias("other"),
    )
    salted = entries.withColumn("tile", pmod(xxhash64("node"), n_tiles))
    hamming_sql = " + ".join(
        f"bit_count(outline.bits[{i}] ^ other.outline.bits[{i}])"
        for i in range(BITMAP_WORDS)
    )
    max_overlap = expr(f"(outline.n + other.outline.n - ({hamming_sql})) div 2")
    is_candidate = _meets_ratio(
        max_overlap, col("size") + col("other.size"), threshold / (1 + threshold)
    )
    return salted.join(outsiders, ["signature", "tile"]).filter(
        expr("NOT is_outsider OR node < other.node") & is_candidate
    )


def _shingle_bitmap() -> Column:
    """Aggregate `n` shingles into an XOR bitmap, `bits`. Hamming distance is a lower bound on symmetric difference."""
    mask_template = "if(pmod(shingle div 64, {words}) = {word}, shiftleft(1L, int(pmod(shingle, 64))), 0)"
    bits = [
        bit_xor(expr(mask_template.format(words=BITMAP_WORDS, word=word)))
        for word in range(BITMAP_WORDS)
    ]
    return struct(count("*").alias("n"), array(bits).alias("bits"))


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges (`a`, `b`, `similarity`) for the pairs that meet the threshold and are not already connected."""
    candidates = pairs.filter(
        "component <> other.component AND size <= other.reach AND other.size <= reach"
    )
    distinct_pairs = candidates.selectExpr(
        "least(node, other.node) AS a", "greatest(node, other.node) AS b"
    ).distinct()
    for side in ("a", "b"):
        distinct_pairs = distinct_pairs.join(
            shingle_sets.selectExpr(
                f"node AS {side}", f"struct(size, shingles) AS set_{side}"
            ),
            side,
        )
    overlap = col("overlap")
    total_size = col("set_a.size") + col("set_b.size")
    with_overlap = distinct_pairs.selectExpr(
        "*", "bigint(size(array_intersect(set_a.shingles, set_b.shingles))) AS overlap"
    )
    edges = with_overlap.filter(
        _meets_ratio(overlap, total_size, threshold / (1 + threshold))
    )
    return edges.select(
        "a", "b", (overlap / (total_size - overlap)).alias("similarity")
    )


def _compute_shingles(
    rows: DataFrame, width: int, sample_fraction: Fraction = Fraction(1)
) -> DataFrame:
    """Replace `text` with its shingle set's `size` and the `shingles` in the lowest `sample_fraction` of the hash range."""
    max_hash = min(math.floor(sample_fraction * (1 << 64)), (1 << 64) - 1) - (1 << 63)

    def shingle_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = TokenizedTexts(pc.ascii_lower(batch["text"])).shingle_sets(width)
        return [
            list(map(len, shingle_sets)),
            [
                hashes[: hashes.searchsorted(max_hash, "right")]
                for hashes in shingle_sets
            ],
        ]

    return map_text_batches(rows, shingle_batch, "size long, shingles array<long>")


def _explode_signatures(
    shingle_sets: DataFrame, threshold: Fraction, class_limits: Sequence[int]
) -> DataFrame:
    """Return one inverted index entry per signature of each shingle set."""

    def generate_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = []
            signatures = []
            max_match_sizes = []
            columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("size", "shingles", "frequencies")
            )
            for row_index, (size, tokens, frequencies) in enumerate(zip(*columns)):
                row_signatures = compute_signatures(
                    int(size),
                    tokens.tolist(),
                    frequencies.tolist(),
                    threshold,
                    class_limits,
                )
                row_indices += [row_index] * len(row_signatures)
                signatures += row_signatures
                max_match_sizes += row_signatures.values()
                if len(row_indices) >= ENTRIES_PER_BATCH or row_index == len(batch) - 1:
                    entries = batch.select(["node", "size", "centrality"]).take(
                        np.array(row_indices, np.int64)
                    )
                    entries = entries.append_column(
                        "signature", pa.array(signatures, pa.int64())
                    )
                    yield entries.append_column(
                        "reach", pa.array(max_match_sizes, pa.int64())
                    )
                    row_indices = []
                    signatures = []
                    max_match_sizes = []

    return shingle_sets.mapInArrow(
        generate_entries,
        "node long, size long, centrality double, signature long, reach long",
    )


def _meets_ratio(part: Column, total: Column, min_ratio: Fraction) -> Column:
    return min_ratio.denominator * part >= min_ratio.numerator * total
