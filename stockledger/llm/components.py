"""Connected components of a graph given as edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workers import written


def least_reachable(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches over the edges between rows ``a`` and ``b`` of one batch.

    Sending one edge to that id instead of all edges keeps the graph small.
    """
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), dtype=np.int64)
    rank[order] = np.arange(len(ids))
    a, b, root = rank[a], rank[b], np.arange(len(ids))
    while True:
        lower = root.copy()
        least = np.minimum(root[a], root[b])
        for end in (a, b):
            np.minimum.at(lower, end, least)
            np.minimum.at(lower, root[end], least)
        lower = lower[lower]
        if (lower == root).all():
            return ids[order][root][rank]
        root = lower


def components(edges: DataFrame) -> DataFrame:
    """Give every vertex of ``edges(a, b)`` the smallest vertex it can reach, as (id, component).

    Labels start at the smallest neighbour; each step takes the smallest label
    among the neighbours and then the label of that label, so chains halve.
    Every step is written to the shared scratch folder.  Loops and repeated
    edges do no harm; vertices without edges do not appear.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).filter("a IS NOT NULL AND b IS NOT NULL")
                   .distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                               F.least("component", "near").alias("component"))
        target = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        step = written(lower.join(target, "component", "left")
                       .select("id", "old", F.least("component", "next").alias("component")), "labels")
        labels = step.select("id", "component")
        if step.filter("component <> old").isEmpty():
            return labels
