"""Distributed connected components for graphs with too many edges to fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.frames import checkpoint_to_storage

_STAR_SCHEMA = "node long, parent long, at_home boolean"


def connected_components(
    links: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest node id in that component.

    The smallest node itself is omitted from the result. Each iteration contracts every partition's edges into stars
    and then points each node at its grandparent (pointer jumping), until convergence. Edges are partitioned by their
    larger endpoint to avoid skew on the root of a large component.
    """
    stars = checkpoint_to_storage(
        links.toDF("node", "parent").mapInArrow(
            lambda batches: map(_contract_edges, batches), _STAR_SCHEMA
        )
    )
    num_partitions = stars.count() // edges_per_task + 1
    while True:
        stars = checkpoint_to_storage(
            stars.select("node", "parent")
            .repartition(num_partitions, "node")
            .mapInArrow(_contract_partition, _STAR_SCHEMA)
        )
        parents = stars.filter("at_home").select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        joined = checkpoint_to_storage(stars.join(parents, "parent", "left"))
        if (
            joined.filter(~F.col("at_home") | F.col("grandparent").isNotNull()).count()
            == 0
        ):
            return stars.select("node", F.col("parent").alias("component"))
        stars = joined.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest of stars, linking each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[root]
    return nodes[is_child], nodes[root[is_child]]


def _contract_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    """Contract edges into stars. ``at_home`` is true in the one partition that received the node's outgoing edges."""
    source_nodes = links["node"].to_numpy()
    nodes, parents = build_star_edges(source_nodes, links["parent"].to_numpy())
    return pa.record_batch(
        {"node": nodes, "parent": parents, "at_home": np.isin(nodes, source_nodes)}
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        yield _contract_edges(pa.concat_batches(edge_batches))
