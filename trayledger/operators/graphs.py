"""Chain resolution and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates the lineage and limits
recomputation after executor loss to one iteration. Joins on high-degree nodes are salted, for
both edges and converging paths.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayledger.operators.joins import join_lookup
from trayledger.operators.skew import estimate_key_counts
from trayledger.storage.scratch import materialize_with_metric


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``node`` to ``successor`` edges, one per node, to each chain's terminal node.

    Returns each ``node`` with its terminal ``target`` and the number of ``hops``. Both are null
    if the path enters a cycle.

    Pointer jumping replaces a node's target with the target's own target, so each iteration
    doubles the distance covered. While any acyclic path is unresolved, the shortest one resolves
    in the next iteration; if an iteration resolves none, only cyclic paths remain.
    """
    paths, unresolved_count = materialize_with_metric(
        edges.select(
            "node",
            F.col("successor").alias("target"),
            F.lit(1).cast("bigint").alias("hops"),
            F.lit(False).alias("ended"),
        ),
        F.count("*"),
    )
    previous_count = None
    while unresolved_count not in (0, previous_count):
        previous_count = unresolved_count
        extended_paths = extend_paths(paths.filter(~F.col("ended")), paths)
        paths, unresolved_count = materialize_with_metric(
            paths.filter("ended").unionByName(extended_paths),
            F.count_if(~F.col("ended")),
        )
    return paths.select(
        "node",
        *(
            F.when(F.col("ended"), F.col(name)).alias(name)
            for name in ("target", "hops")
        )
    )


def extend_paths(unresolved_paths: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path from its target, or mark it ended if none exists."""
    next_paths = paths.toDF("target", "next_target", "next_hops", "next_ended")
    return join_lookup(unresolved_paths, next_paths, ["target"], "left").select(
        "node",
        F.coalesce("next_target", "target").alias("target"),
        (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
        F.coalesce("next_ended", F.lit(True)).alias("ended"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``a``-``b`` to the lowest node in its component.

    Returns ``node`` and ``component``. The lowest node of each component is omitted.

    Each iteration hooks every node to its lowest neighbour and contracts the resulting trees,
    which at least halves the node count every two iterations. Adjacency lists are never collected.
    """
    remaining_edges, edge_count = _materialize_edges(edges)
    contractions = [remaining_edges.toDF("node", "successor").limit(0)]
    while edge_count:
        parents = remaining_edges.groupBy("a").agg(F.min("b")).toDF("node", "successor")
        roots = resolve_chains(parents).select(
            "node", F.col("target").alias("successor")
        )
        contractions.append(roots)
        remaining_edges, edge_count = _materialize_edges(
            _relabel(remaining_edges, roots)
        )
    components = resolve_chains(reduce(DataFrame.unionByName, contractions))
    return components.select("node", F.col("target").alias("component"))


def _relabel(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their roots."""
    relabelled = edges
    for endpoint in ("a", "b"):
        degrees = estimate_key_counts(edges, [endpoint])
        joined = join_lookup(
            relabelled, roots.toDF(endpoint, "root"), [endpoint], "left", degrees
        )
        relabelled = joined.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
            "root"
        )
    return relabelled


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count distinct edges, dropping self-loops and orienting them as ``a > b``."""
    oriented_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return materialize_with_metric(oriented_edges.distinct(), F.count("*"))
