"""Iterative graph algorithms built from joins and aggregations, without collecting adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.scratch import materialize, workspace

CHECKPOINT_INTERVAL = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (src, dst) edge and its reverse in a single scan. Other columns are copied to both."""
    directions = [
        struct(col(a).alias("src"), col(b).alias("dst"))
        for a, b in (("src", "dst"), ("dst", "src"))
    ]
    return edges.select(
        inline(array(*directions)),
        *[name for name in edges.columns if name not in ("src", "dst")],
    )


def pagerank(
    undirected_edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over undirected (src, dst, weight) edges, each listed once.

    Returns every ``node`` with its ``degree``, ``total_weight`` and ``score``. Scores sum to 1.
    """
    with workspace(undirected_edges.sparkSession) as checkpoint:
        edges = checkpoint(symmetrize_edges(undirected_edges))
        degree_aggs = [
            count("*").alias("degree"),
            F.sum("weight").alias("total_weight"),
        ]
        nodes = edges.groupBy(col("dst").alias("node")).agg(*degree_aggs)
        uniform_score = 1 / max(nodes.count(), 1)
        ranks = nodes.withColumn("score", lit(uniform_score))
        for iteration in range(iterations):
            if iteration and iteration % CHECKPOINT_INTERVAL == 0:
                ranks = checkpoint(ranks)
            contribs = ranks.select(
                col("node").alias("src"),
                (col("score") / col("total_weight")).alias("offer"),
            )
            score = (1 - damping) * uniform_score + damping * F.sum(
                col("offer") * col("weight")
            )
            contribs_by_node = skew_safe_join(edges, contribs, ["src"]).groupBy(
                col("dst").alias("node")
            )
            ranks = contribs_by_node.agg(*degree_aggs, score.alias("score"))
        return materialize(ranks)


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("src").alias("via")).agg(
        F.min("dst").alias("smallest")
    )
    joined_df = skew_safe_join(
        edges.withColumnRenamed("dst", "via"), min_neighbours, ["via"], "left"
    )
    return joined_df.select("src", coalesce("smallest", "via").alias("dst")).distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst").alias("smallest"))
    new_src = when(col("dst") == col("smallest"), col("src")).otherwise(col("dst"))
    return (
        skew_safe_join(edges, min_neighbours, ["src"])
        .select(new_src, "smallest")
        .toDF("src", "dst")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = symmetrize_edges(edges).groupBy("src")
    node_stats = edges_by_node.agg(
        count("*").alias("degree"), bool_or(col("dst") < col("src")).alias("points")
    )
    return node_stats.filter(col("points") & (col("degree") > 1)).isEmpty()


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the (src, dst) edges with the smallest node it is connected to, as ``component``.

    The smallest node of each component is omitted from the result. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014): the edge count never grows, and a chain of n nodes converges in about log n iterations.
    """
    oriented_edges = undirected_edges.filter(col("src") != col("dst")).select(
        greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    )
    with workspace(undirected_edges.sparkSession) as checkpoint:
        edges = checkpoint(oriented_edges.distinct())
        while not _is_star_forest(edges):
            edges = checkpoint(_small_star_step(checkpoint(_large_star_step(edges))))
        return materialize(edges.toDF("node", "component"))
