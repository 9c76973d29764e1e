"""Connected components of a graph given as an edge list of names.

Edges are rewired until each component is a star centred on its minimum node, using the
alternating algorithm of Kiveris et al. ("Connected Components in MapReduce and Beyond", 2014).
The number of iterations is logarithmic in path length. Each task also contracts its edges locally
before the shuffle, which resolves most small components in the first iteration.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.operators.skew import lookup_join
from formguide.runtime import checkpoint

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of edges to contract at once, which bounds memory use per task.
_EDGE_BATCH_SIZE = 500_000


def _take_edge_batches(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
    buffer, edge_count = [], 0
    while edge_count < _EDGE_BATCH_SIZE and (batch := next(batches, None)) is not None:
        buffer.append(batch)
        edge_count += len(batch)
    return buffer


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of edges so that nodes point to their local component's minimum node."""
    while buffer := _take_edge_batches(batches):
        endpoint_cols = pa.concat_batches(buffer).columns
        nodes = pa.concat_arrays(endpoint_cols).unique().sort()
        edges = np.column_stack(
            [pc.index_in(column, nodes) for column in endpoint_cols]
        )
        root = np.arange(len(nodes))
        while len(edges := edges[edges[:, 0] != edges[:, 1]]):
            np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
            while (root != root[root]).any():
                root = root[root]
            edges = root[edges]
        is_child = root != np.arange(len(nodes))
        yield pa.record_batch(
            {"name": nodes.filter(is_child), "parent": nodes.take(root[is_child])}
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    node_type = edges.dtypes[0][1]
    return checkpoint(
        edges.mapInArrow(_contract_partition, f"name {node_type}, parent {node_type}")
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("name").agg(F.min("parent").alias("lowest"))


def _rewire_edges(edges: DataFrame) -> DataFrame:
    """Point every node to its parent's minimum parent, then connect each node's parents."""
    grandparents = _get_min_parents(edges).withColumnRenamed("name", "parent")
    reparented = checkpoint(
        lookup_join(edges, grandparents, ["parent"])
        .selectExpr("name", "coalesce(lowest, parent) AS parent")
        .distinct()
    )
    return (
        lookup_join(reparented, _get_min_parents(reparented), ["name"])
        .selectExpr("if(parent = lowest, name, parent) AS name", "lowest AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, name, true, parent, false) AS (name, is_child)"
    )
    node_flags = endpoints.groupBy("name").agg(
        F.expr("any(is_child) AND count(*) > 1 AS tangled")
    )
    return node_flags.where("tangled").isEmpty()


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Map each ``name`` in a two-column edge list to its component's minimum node as ``parent``.

    The minimum node has no row of its own. Nodes may be strings or integers.
    """
    edges = _contract_edges(edges)
    # Coalesce small partitions, since local contraction resolves more with more edges per task.
    edges = _contract_edges(edges.coalesce(1 + edges.count() // _EDGE_BATCH_SIZE))
    while not _is_star_forest(edges):
        edges = _contract_edges(_rewire_edges(edges))
    return edges


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``name`` in a two-column edge list with its component's minimum as ``root``."""
    nodes = edges.select(F.explode(F.array(*edges.columns)).alias("name")).distinct()
    with_parents = nodes.join(contract_to_stars(edges), "name", "left")
    return with_parents.selectExpr("name", "coalesce(parent, name) AS root")
