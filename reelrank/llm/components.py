"""Connected components of links that Spark holds, and of index pairs inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b); the component is its smallest node.

    Every node takes the smallest label around it and then that label's own
    label, so long chains fold up in few rounds.  Labels are written after each
    round, and a hub with very many links costs one partial minimum per task.
    """
    both = staged(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .where("a <> b").distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                    .select("node", F.least("node", "near").alias("label")), "labels")
    while True:
        around = (both.join(labels, both["b"] == labels["node"])
                  .groupBy("a").agg(F.min("label").alias("near")))
        nearer = staged(labels.join(around, labels["node"] == around["a"])
                        .select("node", "label", F.least("label", "near").alias("next")), "labels")
        jump = nearer.select(F.col("node").alias("of"), F.col("next").alias("further"))
        after = staged(nearer.join(jump, nearer["next"] == jump["of"])
                       .select("node", "label", F.least("next", "further").alias("next")), "labels")
        if after.where("label <> next").isEmpty():
            return after.select("node", F.col("label").alias("component"))
        labels = after.select("node", F.col("next").alias("label"))


def local_components(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` items the smallest item reachable over the links a[i]-b[i]."""
    labels = np.arange(count)
    while len(a):
        least = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], least)
        np.minimum.at(labels, labels[b], least)
        labels = labels[labels]
        open_links = labels[a] != labels[b]
        a, b = a[open_links], b[open_links]
    while (labels != labels[labels]).any():
        labels = labels[labels]
    return labels
