"""Connected components by union-find: each task merges its own edges, and joins propagate roots across partitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tillhouse.llm.frames import Save
from tillhouse.operators.joins import skew_safe_join

LINKS_PER_UNION = 500_000
_FOREST_SCHEMA = "node long, parent long"


def union_links(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Reduce edges to two rows: the non-root nodes in ascending order, and their roots (the component minimum)."""
    nodes, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = inverse.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return np.stack([nodes[children], nodes[parent[children]]])


def _union_per_partition(edges: DataFrame, buffer_size: int) -> DataFrame:
    def build_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [column.to_numpy() for column in batch.columns]]
            )
            if buffer.shape[1] >= buffer_size:
                # Keep the largest node buffered, since with sorted input the next batch may have more of its edges.
                flushed, buffer = np.split(union_links(*buffer), [-1], axis=1)
                yield flushed
        yield union_links(*buffer)

    def union_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(forest), ["node", "parent"])
            for forest in build_forests(batches)
        )

    return edges.mapInArrow(union_partition, _FOREST_SCHEMA)


def _is_flat(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = forest.selectExpr("stack(2, node, 1, parent, 0) AS (node, up)")
    nodes = endpoints.groupBy("node").agg(
        F.max("up").alias("up"), count("*").alias("links")
    )
    return nodes.filter("up = 1 AND links > 1").count() == 0


def connected_components(
    edges: DataFrame, save: Save, links_per_union: int = LINKS_PER_UNION
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` must be materialized and have two id columns. Edges always point to the smaller node and are shuffled
    by the larger, and each task first reduces a node's edges to one, so a huge component never lands in a single
    task. Every iteration halves all path lengths.
    """
    # Larger partitions let each task merge more edges without another iteration.
    coalesced = edges.coalesce(edges.count() // links_per_union + 1)
    forest = save(_union_per_partition(coalesced, links_per_union))
    while not _is_flat(forest):
        grandparents = (
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        compressed = skew_safe_join(forest, grandparents, ["parent"], "left").select(
            "node", coalesce("grandparent", "parent")
        )
        forest = save(
            _union_per_partition(
                compressed.repartition("node").sortWithinPartitions("node"),
                links_per_union,
            )
        )
    return forest.toDF("node", "root")


def with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Add each row's ``root`` from the output of ``connected_components``, defaulting to the node itself."""
    joined = skew_safe_join(df, roots.toDF(node_col, "root"), [node_col], "left")
    return joined.withColumn("root", coalesce("root", node_col))
