"""Root finding, shortest paths and connected components, in O(log depth) iterations.

Each iteration is materialized to shared storage, which truncates the lineage and limits
recomputation after an executor failure to one iteration.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from lensmood.workspace import materialize, materialize_and_count

POINTER_JUMPS_PER_ITERATION = 3
MAX_ITERATIONS = 20
MAX_EDGES_PER_TASK = 200_000


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` in a forest given as (`node`, `parent`) rows.

    Uses pointer jumping: each node repeatedly replaces its ancestor pointer with that ancestor's own.
    Resolved nodes are excluded from later iterations, which avoids join skew on the root of a large tree.
    """
    pointers, n_unresolved = materialize_and_count(
        parents.selectExpr("node", "parent AS root", "1L AS depth", "false AS settled")
    )
    for _ in range(MAX_ITERATIONS):
        if not n_unresolved:
            return pointers.drop("settled")
        ancestor_pointers = pointers.selectExpr(
            "node AS root", "struct(root, depth, settled) AS next"
        )
        active_pointers = pointers.filter("NOT settled")
        for _ in range(POINTER_JUMPS_PER_ITERATION):
            active_pointers = active_pointers.join(
                ancestor_pointers, "root", "left"
            ).selectExpr(
                "node",
                "coalesce(next.root, root) AS root",
                "depth + coalesce(next.depth, 0) AS depth",
                "coalesce(next.settled, true) AS settled",
            )
        pointers, n_unresolved = materialize_and_count(
            pointers.filter("settled").unionByName(active_pointers), ~col("settled")
        )
    raise ValueError("The parent links hold a cycle.")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest path lengths, as `steps`, over directed (`source`, `target`) edges.

    Only reachable pairs of distinct nodes are returned. Each iteration doubles the maximum path length
    covered. Cycles are allowed.
    """
    paths = edges.filter("source <> target").selectExpr(
        "source", "target", "1 AS steps"
    )
    max_length, should_continue = 1, True
    while should_continue:
        next_segments = paths.selectExpr(
            "source AS target", "target AS further", "steps AS more_steps"
        )
        extended_paths = paths.join(next_segments, "target").selectExpr(
            "source", "further AS target", "steps + more_steps AS steps"
        )
        paths_by_endpoints = paths.unionByName(
            extended_paths.filter("source <> target")
        ).groupBy("source", "target")
        max_length *= 2
        paths, should_continue = materialize_and_count(
            paths_by_endpoints.agg(F.min("steps").alias("steps")),
            col("steps") == max_length,
        )
    return paths


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the `component` of each `node` in an undirected graph of (`a`, `b`) edges.

    A component is identified by its smallest node, which has no row of its own. The graph is contracted
    along each node's edge to its smallest neighbour until a single task can finish with union-find.
    """
    edges, n_edges = materialize_and_count(_normalize_edges(edges))
    contractions = []
    while n_edges > max_edges_per_task:
        parents = edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("parent"))
        contraction = find_roots(parents).selectExpr("node", "root AS component")
        contractions.append(contraction)
        contracted_edges = _map_nodes_to_components(
            _map_nodes_to_components(edges, "a", contraction), "b", contraction
        )
        edges, n_edges = materialize_and_count(
            _normalize_edges(contracted_edges).distinct()
        )
    remaining_edges = edges.selectExpr("a AS node", "b AS component").coalesce(1)
    components = materialize(
        remaining_edges.mapInArrow(_union_find, remaining_edges.schema)
    )
    for contraction in reversed(contractions):
        components = materialize(
            _map_nodes_to_components(contraction, "component", components).unionByName(
                components
            )
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a <> b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def _map_nodes_to_components(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its component, leaving unmatched nodes unchanged."""
    component_lookup = components.select(
        col("node").alias(column), col("component").alias("_name")
    )
    return (
        df.join(component_lookup, column, "left")
        .withColumn(column, coalesce("_name", column))
        .drop("_name")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent = {}

    def find_root(node):
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    schema = None
    for batch in batches:
        schema = batch.schema
        for edge in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parent[max_root] = min_root
    if schema is not None:
        yield pa.record_batch(
            [list(parent), [find_root(node) for node in parent]], schema=schema
        )
