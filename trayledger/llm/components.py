"""Connected components over the graph of confirmed matches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trayledger.operators.graphs import connected_components
from trayledger.storage.scratch import materialize

EDGES_PER_TASK = 1_000_000


def find_components(
    edges_df: DataFrame, num_edges: int, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``id`` in the ``a``-``b`` edge list to its ``component``, the lowest reachable id.

    The lowest id itself has no row. Large graphs are contracted in distributed passes. Graphs with
    at most ``edges_per_task`` edges run in one task, since the overhead of those passes would
    outweigh the work.
    """
    if num_edges > edges_per_task:
        labels_df = connected_components(edges_df)
    else:
        labels_df = edges_df.repartition(1).mapInArrow(
            _contract_edges, "id bigint, component bigint"
        )
    return materialize(labels_df.toDF("id", "component"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if not edges:
        return
    ids, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    root = union_components(np.arange(len(ids)), endpoints)
    is_non_root = ids[root] != ids
    yield pa.record_batch({"id": ids[is_non_root], "component": ids[root][is_non_root]})


def union_components(root: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run union-find over the 2 x N ``edges`` and return the lowest node each node can reach.

    ``root`` is modified in place and must not be reused. Use the returned array instead.
    """
    edges = root[edges]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        edges = root[edges]
    return root
