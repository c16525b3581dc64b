"""Connected components, within a task and across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.session import Scratch


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For nodes ``0 .. n_nodes - 1`` and edges ``left[i] - right[i]``, the lowest node of each one's component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        apart = roots[left] != roots[right]
        left = roots[left[apart]]
        right = roots[right[apart]]
    return roots


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """For each ``node`` that a two-column table links to another, the lowest node that it reaches, as ``root``.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star, which takes
    a number of steps that is about logarithmic in its size. A hub meets its neighbours only in aggregates and joins.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        edges = scratch.materialize(edges.distinct())
        ends = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        nodes, figures = scratch.materialize_measured(
            ends.groupBy("node").agg(
                F.expr("least(node, min(other)) AS root"), F.expr("count(*) AS degree")
            ),
            inner="count_if(root < node AND degree > 1)",
        )
        if not figures["inner"]:
            return nodes.select("node", "root")
        lifted = edges.join(nodes, F.expr("low = node")).selectExpr(
            "high", "root AS low"
        )
        lowest = scratch.materialize(
            lifted.groupBy("high").agg(F.min("low").alias("root"))
        )
        edges = lifted.join(lowest, "high").selectExpr(
            "if(low = root, high, low) AS high", "root AS low"
        )
