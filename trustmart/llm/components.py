"""Connected components of an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trustmart.llm.tasks import distribute_library, stored
from trustmart.operators.graph import connected_components

EDGES_PER_TASK = 1 << 20


def component_labels(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, given edges between ``left`` and ``right``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = pa.chunked_array(
            [batch[side] for side in (0, 1) for batch in edge_batches]
        )
        nodes = endpoints.unique().sort()
        left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        yield pa.record_batch(
            [nodes, nodes.take(component_labels(len(nodes), left, right))],
            edge_batches[0].schema.names,
        )


def components(edges: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``, omitting that smallest node itself.

    ``edges`` must be a materialized two-column DataFrame. Each task first contracts a bounded partition of the edges
    into star graphs, which eliminates most of the distributed iterations.
    """
    distribute_library(edges.sparkSession)
    partitioned = edges.repartition(max(1, math.ceil(edges.count() / links_per_task)))
    return stored(
        connected_components(
            partitioned.mapInArrow(_contract_edges, edges.schema), *edges.columns
        )
    )
