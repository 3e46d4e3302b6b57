"""Connected components by randomised contraction, based on Bögeholz, Brand and Todor (ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from crashlake.operators.skew import aggregate_for_join
from crashlake.session import materialize

# With Spark's default Arrow batch size, a task holds up to a million edges in memory regardless of partition size.
_BATCHES_AT_ONCE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with string or integer edge columns ``a`` and ``b``.

    Returns ``node``, ``component`` (the minimum node in its component) and ``component_size`` for every node
    with an edge to another node. Each iteration gives the nodes a seeded hash and merges each node into the
    lowest-hash node reachable within any one chunk of edges. This shrinks the graph by a constant factor on
    average, so even a long chain takes a logarithmic number of iterations, each on less data. Neither a
    component nor a node's neighbours ever have to fit in one task.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        candidates = _find_local_representatives(edges, seed=len(mappings))
        merged = materialize(
            candidates.groupBy("node").agg(min_by("target", "lot").alias("target"))
        )
        mappings.append(merged)
        edges = materialize(_normalize_edges(_relabel_edges(edges, merged)))

    labels = mappings.pop()
    for merged in reversed(mappings):
        joined_df = merged.join(labels.toDF("target", "final"), "target", "left")
        labels = materialize(
            joined_df.select("node", coalesce("final", "target").alias("target"))
        )
    components = aggregate_for_join(
        labels,
        ["target"],
        F.min("node").alias("component"),
        count("*").alias("component_size"),
    )
    return labels.join(components, "target").drop("target")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel_edges(edges: DataFrame, merged: DataFrame) -> DataFrame:
    joined_df = edges.join(merged.toDF("a", "new_a"), "a").join(
        merged.toDF("b", "new_b"), "b"
    )
    return joined_df.select(col("new_a").alias("a"), col("new_b").alias("b"))


def _find_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Within each chunk of edges, map each ``node`` to the reachable ``target`` with the lowest hash (``lot``)."""

    # Nested so that it is pickled by value and the executors do not need this package installed.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edge_chunk in map(
            pa.Table.from_batches, batched(batches, _BATCHES_AT_ONCE)
        ):
            endpoints = pa.concat_arrays(
                edge_chunk["a"].chunks + edge_chunk["b"].chunks
            ).dictionary_encode()
            nodes = endpoints.dictionary
            node_indices = endpoints.indices.to_numpy()
            hashes = np.empty(len(nodes), np.int64)
            hashes[node_indices] = np.concatenate(
                [edge_chunk["lot_a"], edge_chunk["lot_b"]]
            )

            # Index nodes in hash order, so linking the larger root to the smaller keeps the lowest hash as the root.
            hash_order = np.argsort(hashes)
            a, b = np.split(np.argsort(hash_order)[node_indices], 2)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            targets = hash_order[root]
            yield pa.record_batch(
                {
                    "node": nodes.take(hash_order),
                    "target": nodes.take(targets),
                    "lot": hashes[targets],
                }
            )

    node_type = dict(edges.dtypes)["a"]
    hashed_edges = edges.withColumns(
        {f"lot_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    )
    return hashed_edges.mapInArrow(
        union_find, f"node {node_type}, target {node_type}, lot bigint"
    )
