"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the size of a component, regardless of its diameter.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least, posexplode

from tillstone.operators.joins import skew_safe_join
from tillstone.workspace import materialize, materialize_table

# Maximum number of Arrow batches of edges that a task buffers for one local contraction.
MAX_BUFFERED_BATCHES = 256


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Contract the edges within each partition into star graphs to shorten paths before any shuffle."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffered := list(itertools.islice(batches, MAX_BUFFERED_BATCHES)):
            endpoints = np.stack(
                [
                    column.to_numpy()
                    for column in pa.Table.from_batches(buffered).columns
                ]
            )
            nodes, endpoints = np.unique(endpoints, return_inverse=True)
            src, dst = endpoints.reshape(2, -1)
            roots = np.arange(len(nodes))
            while (roots[src] != roots[dst]).any():
                np.minimum.at(
                    roots,
                    np.maximum(roots[src], roots[dst]),
                    np.minimum(roots[src], roots[dst]),
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            is_leaf = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[is_leaf], "parent": nodes[roots][is_leaf]}
            )

    endpoint_cols = [col(name).cast("long") for name in edges.columns]
    return edges.select(*endpoint_cols).mapInArrow(
        contract_partition, "node long, parent long"
    )


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("parent"), "node").alias("smallest")
    )
    return skew_safe_join(edges, materialize(min_neighbours), ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    symmetric_edges = edges.union(edges.select("parent", "node"))
    larger_neighbours = _with_smallest_neighbour(symmetric_edges).filter(
        "parent > node"
    )
    return materialize_table(
        larger_neighbours.select("parent", "smallest").toDF("node", "parent").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    reparented = _with_smallest_neighbour(edges).select(
        explode(array("node", "parent")), "smallest"
    )
    return materialize_table(
        reparented.toDF("node", "parent").filter("node > parent").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "id")
    )
    node_flags = endpoints.groupBy("id").agg(
        ((F.min("is_parent") == 0) & (count("*") > 1)).alias("crowded")
    )
    return node_flags.filter("crowded").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest id in its ``component``, given edges as two integer id columns.

    The smallest node of each component is omitted from the result.
    """
    star_edges = materialize_table(_contract_local_components(edges))
    while not _is_star_forest(star_edges):
        star_edges = _small_star(_large_star(star_edges))
    return star_edges.withColumnRenamed("parent", "component")
