"""Refine the rule-based segments with k-means.

MLlib's k-means does not accept initial centres. Initializing from the segment means makes the
result reproducible and lets each cluster inherit the name of its initial segment.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, log1p

from tillstone.models.numeric import standardize, sum_over_rows, with_computed_columns
from tillstone.sources.store import SnapshotStore
from tillstone.workspace import materialize

CLUSTER_CENTRES = "cluster_centres"
MAX_ITERATIONS = 20

_AXES = ("recency", "log_frequency", "log_monetary")


def _find_nearest_centres(
    centres: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each point's nearest centre. Ties go to the lowest index."""
    squared_distances = ((points[:, None, :] - centres) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), np.sqrt(squared_distances.min(axis=1))


def _cluster_sums(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return one row per cluster with its point count followed by its coordinate sums."""
    labels, _ = _find_nearest_centres(centres, points)
    weights = [np.ones(len(points)), *points.T]
    return np.column_stack(
        [np.bincount(labels, weight, len(centres)) for weight in weights]
    ).astype(np.float64)


def _run_kmeans(
    points: DataFrame, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    for _ in range(max_iterations):
        sizes, sums = np.hsplit(
            sum_over_rows(points, _AXES, partial(_cluster_sums, centres)), [1]
        )
        new_centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def rfm_clusters(
    scored: DataFrame, store: SnapshotStore, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Assign each customer with a segment to the nearest cluster, and save the centres and scaling parameters."""
    feature_exprs = [col("recency_days"), log1p("frequency"), log1p("monetary")]
    scaled, scales = standardize(
        scored.dropna(subset="segment"), dict(zip(_AXES, feature_exprs, strict=True))
    )
    points = materialize(scaled.select("customer_id", "segment", *_AXES))

    segment_means = sorted(points.groupBy("segment").avg(*_AXES).collect())
    segment_names = [row.segment for row in segment_means]
    centres = np.array([row[1:] for row in segment_means])
    if segment_means:
        centres = _run_kmeans(points, centres, max_iterations)

    centre_rows = [
        (name, axis, float(value), *scales[axis])
        for name, centre in zip(segment_names, centres, strict=True)
        for axis, value in zip(_AXES, centre, strict=True)
    ]
    schema = (
        "cluster_name string, axis string, centre double, mean double, deviation double"
    )
    store.write_rows(CLUSTER_CENTRES, centre_rows, schema)

    assigned = with_computed_columns(
        points, _AXES, ["cluster", "distance"], partial(_find_nearest_centres, centres)
    )
    cluster_name = get(
        lit(segment_names).cast("array<string>"), col("cluster").cast("int")
    )
    return assigned.select(
        "customer_id", "segment", cluster_name.alias("cluster_name"), "distance"
    )
