"""Distributed connected components for graphs too large for a single machine."""

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from spikewatch.llm.staging import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` (left, right) with a ``label``, an arbitrary node of its component.

    In each iteration, every node selects the minimum of itself and its neighbours under a new random ordering,
    and nodes that select the same minimum are contracted (Łącki et al., 2018). The iteration count is
    logarithmic in the size of the largest component. Only min aggregations and joins are needed, so
    adjacency lists are never collected.
    """
    label_mappings = []
    for seed in itertools.count():
        endpoints = [
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        ]
        edges = materialize(
            edges.filter(col("left") != col("right")).select(*endpoints).distinct(),
            "links",
        )
        if edges.isEmpty():
            break
        label_mappings.append(materialize(_select_min_neighbours(edges, seed), "picks"))
        for side in ("left", "right"):
            edges = (
                edges.join(label_mappings[-1].toDF(side, "label"), side)
                .drop(side)
                .withColumnRenamed("label", side)
            )

    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    for mapping in reversed(label_mappings):
        joined = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    return labels


def _select_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    left_hash, right_hash = (xxhash64(lit(seed), side) for side in ("left", "right"))
    min_endpoint = when(left_hash < right_hash, col("left")).otherwise(col("right"))
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", xxhash64(lit(seed), "offer")).alias("label")
    )


def spanning_forest_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges``, a 2 x N array of endpoints, to at most one edge per node with the same connectivity.

    Intended for local use within a task.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]
