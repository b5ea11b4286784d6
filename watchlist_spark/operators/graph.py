"""Connected components and shortest paths, implemented as iterative joins."""

import sys
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from watchlist_spark.operators.frames import checkpoint_with_total
from watchlist_spark.operators.joins import join_lookup, measured, with_join_hint
from watchlist_spark.operators.ranking import top_n_per_group
from watchlist_spark.session import run_concurrently
from watchlist_spark.storage import checkpoint, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 1_000_000
PASSES_PER_CHECKPOINT = 16

# Iterations before path compression starts. It costs more than an iteration, and most searches finish by then.
PLAIN_PASSES = 8

# Maximum in-degree for pointer jumping, which copies a node's outgoing edges once per incoming edge.
# The limit drops to 1 while the edge count is more than double its initial value.
MAX_WAYS_IN = 4


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a ``component`` label for every ``node`` in the edge list (``a``, ``b``).

    In each iteration, every task finds the components of its partition and assigns each a root.
    Roots that share a node are linked to form the smaller graph for the next iteration. Roots are
    chosen by a reseeded hash each time, so even a long chain shrinks by a third or more per iteration
    (randomised contraction; Bögeholz et al., 2020). Round-robin partitioning spreads the edges of
    high-degree nodes across all tasks and balances the load.
    """
    edges, edge_count = checkpoint_with_total(edges.filter("a != b").select("a", "b"))
    contractions = []
    while edge_count:
        seed = len(contractions)
        # Materialize for accurate size statistics. With checkpoints, Spark's estimate would square every iteration.
        roots = materialize(
            edges.repartition(ceil(edge_count / edges_per_task))
            .selectExpr("a", "b", f"xxhash64({seed}, a)", f"xxhash64({seed}, b)")
            .mapInArrow(_find_local_roots, edges.toDF("node", "root").schema)
        )
        mapping = checkpoint(
            roots.groupBy("node").agg(
                expr(f"min_by(root, xxhash64({seed}, root)) AS component")
            )
        )
        contractions.append(mapping)
        root_edges = (
            roots.join(mapping, "node")
            .filter("root != component")
            .selectExpr("root AS a", "component AS b")
        )
        edges, edge_count = checkpoint_with_total(root_edges.distinct())

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        merged = join_lookup(
            contraction, labels.toDF("component", "merged_into"), ["component"], "left"
        )
        labels = checkpoint(
            merged.selectExpr("node", "coalesce(merged_into, component) AS component")
        )
    return labels


def find_nearest_origins(
    origins: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return every ``node`` reachable from an origin, with its distance in ``hops`` and nearest ``origin``.

    A link connects each of its sources to each of its targets in one hop. Both inputs have the string
    columns ``link`` and ``node``. Ties between equidistant origins go to the smallest id.

    Each iteration expands the frontier of nodes whose distance just improved. After ``PLAIN_PASSES``
    iterations, it also prunes edges into settled nodes and compresses the remaining paths. A chain of
    n links then takes about log n iterations, even with up to ``MAX_WAYS_IN`` nodes per level.
    """
    start_nodes = origins.selectExpr(
        "'n' || node AS node", "0 AS hops", "node AS origin"
    ).distinct()
    (frontier, frontier_bytes), (edges, initial_edge_count) = run_concurrently(
        origins.sparkSession,
        lambda: measured(start_nodes),
        lambda: checkpoint_with_total(_build_weighted_edges(sources, targets)),
    )
    visited = frontier
    edge_count = initial_edge_count
    iteration = 0
    nearest_origin_agg = expr("min(struct(hops, origin)) AS best")
    min_hops = 0
    while frontier_bytes:
        iteration += 1
        # Use a sort-merge join: a broadcast would collect the entire visited set again on every iteration.
        hinted_visited = visited.hint("merge")
        if iteration > PLAIN_PASSES:
            settled = hinted_visited.filter(col("hops") < min_hops).selectExpr(
                "node AS target"
            )
            max_in_degree = MAX_WAYS_IN if edge_count <= 2 * initial_edge_count else 1
            compressed = _compress_paths(
                edges.join(settled, "target", "left_anti"),
                hinted_visited,
                max_in_degree,
            )
            # An edge longer than all the original edges combined must contain a cycle.
            edges, edge_count = checkpoint_with_total(
                compressed.filter(f"length <= {initial_edge_count}"), store=materialize
            )
        out_edges = edges.join(with_join_hint(frontier, frontier_bytes), "node")
        candidates = (
            out_edges.selectExpr("target AS node", "hops + length AS hops", "origin")
            .groupBy("node")
            .agg(nearest_origin_agg)
        )
        known_distances = hinted_visited.selectExpr(
            "node AS known", "struct(hops, origin) AS before"
        )
        improved = candidates.join(
            known_distances, expr("node = known AND before <= best"), "left_anti"
        )
        observation = Observation()
        frontier, frontier_bytes = measured(
            improved.select("node", "best.*").observe(
                observation, expr("min(hops) AS hops")
            )
        )
        if frontier_bytes:
            min_hops = observation.get["hops"]
        visited = visited.union(frontier)
        if iteration % PASSES_PER_CHECKPOINT == 0:
            visited = checkpoint(visited.repartition("node"))
    nodes = (
        visited.filter("startswith(node, 'n')").groupBy("node").agg(nearest_origin_agg)
    )
    return nodes.selectExpr("substr(node, 2) AS node", "best.*")


def label_local_components(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of a zero-indexed, in-memory graph with the smallest node index in its component."""
    root = np.arange(node_count)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _build_weighted_edges(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Convert links to edges (``node``, ``target``, ``length``), prefixing node ids with n and link ids with l.

    A single-target link becomes a direct edge from each source. Other links remain as intermediate
    vertices to avoid a Cartesian product of their sources and targets.
    """
    endpoints = targets.groupBy("link").agg(
        expr("IF(min(node) = max(node), 'n' || min(node), 'l' || link) AS target")
    )
    fan_out_edges = join_lookup(
        targets, endpoints.filter("startswith(target, 'l')"), ["link"]
    )
    source_edges = join_lookup(sources, endpoints, ["link"]).selectExpr(
        "'n' || node AS node", "target", "1 AS length"
    )
    return source_edges.union(
        fan_out_edges.selectExpr("target", "'n' || node", "0")
    ).filter("node != target")


def _compress_paths(
    edges: DataFrame, visited: DataFrame, max_in_degree: int
) -> DataFrame:
    """Compress paths by pointer jumping.

    Edges leaving an unvisited node with at most ``max_in_degree`` incoming edges are rewritten to
    start at that node's predecessors.
    """
    in_edges = (
        top_n_per_group(edges, ["target"], ["node"], max_in_degree + 1)
        .groupBy("target")
        .agg(expr("collect_list(struct(node AS start, length AS lead)) AS ways"))
        .filter(f"size(ways) <= {max_in_degree}")
    )
    skippable_nodes = in_edges.withColumnRenamed("target", "node").join(
        visited, "node", "left_anti"
    )
    return (
        join_lookup(edges, skippable_nodes, ["node"], "left")
        .selectExpr("*", "inline_outer(ways)")
        .selectExpr(
            "coalesce(start, node) AS node",
            "target",
            "length + coalesce(lead, 0) AS length",
        )
        .filter("node != target")
        .groupBy("node", "target")
        .agg(F.min("length").alias("length"))
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the node with the smallest hash in its local component."""
    if not (batches := list(batches)):
        return
    a, b, hash_a, hash_b = pa.Table.from_batches(batches).columns
    endpoints = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate([hash_a.to_numpy(), hash_b.to_numpy()])
    hash_order = np.argsort(hashes)
    left, right = np.argsort(hash_order)[codes].reshape(2, -1)
    nodes = endpoints.dictionary.take(hash_order)
    yield pa.record_batch(
        [nodes, nodes.take(label_local_components(len(nodes), left, right))],
        ["node", "root"],
    )
