"""Turning many pairwise links into few: every task reports a forest instead of its pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.identity_graph import connected_components


def component_roots(n: int, a: np.ndarray, b: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """Smallest reachable index for each of `n` nodes under the links (a[i], b[i]).

    `roots` continues from an earlier result, so links can be fed in batches.
    """
    roots = np.arange(n) if roots is None else roots
    while len(a):
        ra, rb = roots[a], roots[b]
        open_ = ra != rb
        if not open_.any():
            break
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            jumped = roots[roots]
            if np.array_equal(jumped, roots):
                break
            roots = jumped
    return roots


def smallest_reachable(nodes: DataFrame, links: DataFrame, node: str, out: str) -> DataFrame:
    """Add `out`: the smallest node reachable from `node` over `links` (a, b), itself included."""
    labels = connected_components(links).select(F.col("node").alias("_node"), F.col("label").alias("_label"))
    return (nodes.join(labels, F.col(node) == F.col("_node"), "left")
            .withColumn(out, F.coalesce("_label", node)).drop("_node", "_label"))
