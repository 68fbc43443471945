"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from fareloom.operators.joins import join_lookup
from fareloom.runtime import materialize, materialize_result

# Once the graph has contracted to this many edges (8 MB), a single task computes the remaining components.
MAX_LOCAL_EDGES = 500_000


def connected_components(
    edges: DataFrame, finish_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return `node` and `component` (a representative node) for each endpoint of the (`node`, `partner`) edges.

    Self-loops are ignored. Each iteration draws a new random order and merges every node into the first among itself
    and its neighbours. This removes a constant fraction of the nodes regardless of graph topology. Neighbours are only
    aggregated and looked up, so high-degree nodes do not cause task skew.
    """

    def contract_graph() -> DataFrame:
        graph = materialize(_normalize_edges(edges))
        merge_maps = []
        while graph.count() > finish_edges:
            candidates = graph.selectExpr(
                "explode(array(node, partner)) AS end",
                "explode(array(node, partner)) AS choice",
            )
            representative = min_by("choice", xxhash64("choice", lit(len(merge_maps))))
            merge_maps.append(
                materialize(
                    candidates.groupBy(col("end").alias("node")).agg(
                        representative.alias("component")
                    )
                )
            )
            graph = materialize(
                _normalize_edges(
                    relabel(
                        relabel(graph, "node", merge_maps[-1]),
                        "partner",
                        merge_maps[-1],
                    )
                )
            )
        labels = graph.repartition(1).mapInArrow(
            _find_local_components, "node long, component long"
        )
        for merge_map in reversed(merge_maps):
            labels = relabel(merge_map, "component", materialize(labels))
        return labels

    return materialize_result(edges.sparkSession, contract_graph)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace node ids in `column` with their component ids, leaving unlabelled nodes unchanged."""
    lookup_df = labels.select(
        col("node").alias(column), col("component").alias("new_label")
    )
    return (
        join_lookup(df, lookup_df, [column])
        .withColumn(column, coalesce("new_label", column))
        .drop("new_label")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(node, partner) AS node", "greatest(node, partner) AS partner"
    )
    return ordered.where("node < partner").distinct()


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find: link each root to its smallest adjacent root and compress paths until no edge joins two roots."""
    edge_batches = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_batches:
        return
    nodes, endpoints = np.unique(np.hstack(edge_batches), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
