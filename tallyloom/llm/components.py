"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.hot_keys import find_hot_keys, join_skewed
from tallyloom.sources.scratch import checkpoint_to_shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (long columns ``a`` and ``b``) to its component's ``root``.

    Self-loops are ignored. The root is a node of the component, and two nodes share a root if and
    only if a path connects them. Each iteration merges every node into the lowest-ranked of itself
    and its neighbours, then relabels the edges, until no edges remain. Iterations alternate between
    ranking by node id, which contracts a star in one step, and by a reseeded hash, which shortens
    any chain by a constant fraction.
    """
    edges = _canonicalise_edges(edges)
    root_mappings = []
    while not edges.isEmpty():
        merge_roots = checkpoint_to_shared_dir(
            _select_merge_roots(edges, len(root_mappings))
        )
        hot_nodes = find_hot_keys(merge_roots, "node")
        merge_roots = merge_roots.drop("count")
        root_mappings.append(merge_roots)
        for endpoint in ("a", "b"):
            edges = join_skewed(
                edges,
                merge_roots.withColumnRenamed("node", endpoint),
                endpoint,
                hot_keys=hot_nodes,
            )
            edges = edges.withColumn(endpoint, F.col("root")).drop("root")
        edges = _canonicalise_edges(edges)
    roots = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    for merge_roots in reversed(root_mappings):
        joined = join_skewed(
            merge_roots, roots.toDF("root", "later_root"), "root", "left"
        )
        roots = joined.select("node", F.coalesce("later_root", "root").alias("root"))
    return roots


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return checkpoint_to_shared_dir(ordered.filter(F.col("a") != F.col("b")).distinct())


def _select_merge_roots(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each ``node`` with its merge ``root`` for this iteration and its degree (``count``)."""

    def rank(node: Column) -> Column:
        return F.xxhash64(F.lit(iteration), node) if iteration % 2 else node

    a, b = F.col("a"), F.col("b")
    candidate_root = F.when(rank(a) < rank(b), a).otherwise(b).alias("first")
    endpoints = edges.select(F.explode(F.array(a, b)).alias("node"), candidate_root)
    root = F.min_by("first", rank(F.col("first"))).alias("root")
    return endpoints.groupBy("node").agg(root, F.count("*").alias("count"))
