"""Approximate nearest neighbour search over customers using space-filling curves.

A Z-order curve mostly preserves locality, and using several randomly rotated and shifted curves
recovers neighbours that a single curve separates. See Zhang, Li and Jestes, "Efficient
Parallel kNN Joins for Large Data in MapReduce" (2012). Each curve is partitioned into blocks by rank
rather than by region, which avoids skew even where many customers have similar features.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tillstone.models.numeric import as_matrix, standardize
from tillstone.operators.ranking import row_numbers
from tillstone.schema import LONG, columns
from tillstone.workspace import materialize

COORDINATES = (
    "recency_days",
    "frequency",
    "monetary",
    "total_items",
    "unique_products",
)
NEIGHBOURS = 5
CURVES = 4
BLOCK_SIZE = 512

# Each axis is quantized into 2 ** 24 cells spanning plus or minus this many standard deviations.
_COORDINATE_BOUND = 32.0
_BITS_PER_KEY = 12


def _interleave_bits(cells: np.ndarray) -> np.ndarray:
    """Interleave the lowest 12 bits of the five coordinates into one Z-order key."""
    n_dims = cells.shape[1]
    return sum(
        ((cells >> bit & 1) << (bit * n_dims + np.arange(n_dims))).sum(axis=1)
        for bit in range(_BITS_PER_KEY)
    )


def _compute_z_order_keys(
    n_curves: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_dims = len(COORDINATES)
    n_cells = 2 ** (2 * _BITS_PER_KEY)
    for batch in batches:
        points = as_matrix(batch, COORDINATES)
        for curve in range(n_curves):
            rng = np.random.default_rng(curve)
            transformed = points @ np.linalg.qr(rng.normal(size=(n_dims, n_dims)))[
                0
            ] + rng.uniform(-4, 4, n_dims)
            cells = np.clip(
                (transformed / _COORDINATE_BOUND + 1) / 2 * n_cells, 0, n_cells - 1
            ).astype(np.int64)
            keys = {
                "curve": np.full(len(points), curve),
                "coarse": _interleave_bits(cells >> _BITS_PER_KEY),
                "fine": _interleave_bits(cells),
            }
            yield pa.record_batch(
                [*batch.columns, *keys.values()], names=[*batch.schema.names, *keys]
            )


def _find_neighbours_in_block(block: pa.Table, n_neighbours: int) -> pa.Table:
    points = as_matrix(block, COORDINATES)
    centred = points - points.mean(axis=0)
    # Omit the query point's squared norm: it is constant within a row and does not affect the ranking.
    distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(distance_scores, np.inf)
    k = min(n_neighbours, len(points) - 1)
    neighbour_idx = np.argpartition(distance_scores, k, axis=1)[:, :k].ravel()
    query_idx = np.repeat(np.arange(len(points)), k)
    distance = np.sqrt(((points[query_idx] - points[neighbour_idx]) ** 2).sum(axis=1))
    ids = block["customer_id"]
    return pa.table(
        {
            "customer_id": ids.take(query_idx),
            "lookalike_id": ids.take(neighbour_idx),
            "distance": distance,
        }
    )


def find_lookalikes(
    features: DataFrame,
    n_neighbours: int = NEIGHBOURS,
    n_curves: int = CURVES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return approximate nearest neighbours, with exact distances, for each customer with non-null features."""
    if block_size <= n_neighbours:
        raise ValueError("A block must be larger than the number of neighbours")

    def find_neighbours(block: pa.Table) -> pa.Table:
        return _find_neighbours_in_block(block, n_neighbours)

    complete_rows = materialize(features.select("customer_id", *COORDINATES).dropna())
    points, _ = standardize(
        complete_rows, {name: log1p(greatest(name, lit(0))) for name in COORDINATES}
    )
    schema = StructType([*points.schema, *columns(curve=LONG, coarse=LONG, fine=LONG)])
    keyed_points = points.mapInArrow(partial(_compute_z_order_keys, n_curves), schema)
    ranked = row_numbers(
        keyed_points, ["curve"], ["coarse", "fine", "customer_id"], few_groups=True
    )
    # Merge the remainder into each curve's last block so that every block has enough neighbours.
    last_block = greatest(floor(col("group_size") / block_size) - 1, lit(0))
    block_number = least(floor((col("row_number") - 1) / block_size), last_block)
    candidates = (
        ranked.select("curve", block_number.alias("block"), *points.columns)
        .groupBy("curve", "block")
        .applyInArrow(
            find_neighbours, "customer_id string, lookalike_id string, distance double"
        )
    )
    top_k = F.slice(
        sort_array(collect_set(struct("distance", "lookalike_id"))), 1, n_neighbours
    )
    return (
        candidates.groupBy("customer_id")
        .agg(top_k.alias("best"))
        .select("customer_id", posexplode("best").alias("place", "match"))
        .select(
            "customer_id",
            (col("place") + 1).alias("position"),
            "match.lookalike_id",
            "match.distance",
        )
    )
