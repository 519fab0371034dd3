"""Detect customer outliers, such as resellers, shared accounts and data entry errors.

The baseline profile is the mean and covariance of the log-transformed features. It is refitted
with outliers trimmed, so that a few extreme customers cannot mask each other.
Each customer is scored on their non-null features. The country count is 1 for nearly everyone
and far from normally distributed, so it has a separate rule.
"""

from __future__ import annotations

import math
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, get, lit, nullif, when

from tillstone.models.numeric import sum_over_rows, with_computed_columns
from tillstone.sources.store import SnapshotStore
from tillstone.workspace import materialize

BASELINE_PROFILE = "ordinary_profile"

PROFILED_FEATURES = (
    "frequency",
    "monetary",
    "max_order_value",
    "total_items",
    "unique_products",
    "avg_unit_price",
    "avg_basket_size",
)

COUNTRY_COUNT_COLUMN = "unique_countries"

REFITS = 3
TRIM_LEVEL = 0.99
FLAG_LEVEL = 0.9999

# Minimum standard deviation on the log scale. Prevents collinear features from making the covariance singular.
NOISE = 0.1


class Profile(NamedTuple):
    """The mean and covariance of the log-transformed features."""

    mean: np.ndarray
    covariance: np.ndarray


def distance_threshold(
    level: float, dof: int | Column = len(PROFILED_FEATURES)
) -> float | Column:
    """Return the ``level`` quantile of the Mahalanobis distance for normal data (Wilson-Hilferty approximation)."""
    variance = 2 / (9 * dof)
    return (
        dof * (1 - variance + NormalDist().inv_cdf(level) * variance**0.5) ** 3
    ) ** 0.5


def _score_outliers(profile: Profile, features: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Mahalanobis distance over non-null features, their count, the top contributor and its residual."""
    residuals = np.log1p(features) - profile.mean
    observed = ~np.isnan(features)
    contributions = np.zeros_like(residuals)
    bitmasks = observed @ 2 ** np.arange(observed.shape[1])
    for bitmask, row_idx in zip(*np.unique(bitmasks, return_index=True), strict=True):
        idx = np.ix_(bitmasks == bitmask, observed[row_idx])
        cov_idx = np.ix_(observed[row_idx], observed[row_idx])
        contributions[idx] = residuals[idx] * (
            residuals[idx] @ np.linalg.inv(profile.covariance[cov_idx])
        )
    top_feature = np.where(observed, contributions, -np.inf).argmax(axis=1)
    distance = np.sqrt(contributions.sum(axis=1).clip(min=0))
    return (
        distance,
        observed.sum(axis=1).clip(min=1),
        top_feature,
        residuals[np.arange(len(top_feature)), top_feature],
    )


def _moments(profile: Profile | None, features: np.ndarray) -> np.ndarray:
    """Return the count, sums and cross-product sums of complete rows, trimming outliers if a profile is given."""
    inliers = features[~np.isnan(features).any(axis=1)]
    if profile:
        inliers = inliers[
            _score_outliers(profile, inliers)[0] <= distance_threshold(TRIM_LEVEL)
        ]
    design_matrix = np.column_stack([np.ones(len(inliers)), np.log1p(inliers)])
    return design_matrix.T @ design_matrix


def fit_profile(features: DataFrame) -> Profile:
    """Fit the baseline profile in a fixed number of passes over materialized features."""
    profile = None
    for _ in range(1 + REFITS):
        sums = sum_over_rows(features, PROFILED_FEATURES, partial(_moments, profile))
        moments = sums / max(sums[0, 0], 1)
        mean = moments[0, 1:]
        profile = Profile(
            mean, moments[1:, 1:] - np.outer(mean, mean) + NOISE**2 * np.eye(len(mean))
        )
    return profile


def country_count_threshold(features: DataFrame, level: float) -> int:
    """Return the largest country count that is not an outlier, assuming a geometric distribution."""
    n_multi_country, n_customers = features.agg(
        count_if(col(COUNTRY_COUNT_COLUMN) > 1), count(COUNTRY_COUNT_COLUMN)
    ).first()
    return math.ceil(
        math.log(1 - level) / math.log((n_multi_country + 1) / (n_customers + 2))
    )


def unusual_customers(
    features: DataFrame, store: SnapshotStore, level: float = FLAG_LEVEL
) -> DataFrame:
    """Fit and save the baseline profile, score every customer against it and report the most anomalous feature.

    Null features never trigger a flag. A frequency of 0 only indicates missing invoice numbers and is treated as null.
    """
    df = features.select("customer_id", *PROFILED_FEATURES, COUNTRY_COUNT_COLUMN)
    df = materialize(df.withColumn("frequency", nullif("frequency", lit(0))))
    profile = fit_profile(df)
    profile_rows = zip(
        PROFILED_FEATURES,
        profile.mean.tolist(),
        profile.covariance.tolist(),
        strict=True,
    )
    store.write_rows(
        BASELINE_PROFILE,
        profile_rows,
        "feature string, mean double, covariance array<double>",
    )

    is_distance_outlier = col("distance") > distance_threshold(level, col("known"))
    is_country_outlier = (
        col(COUNTRY_COUNT_COLUMN) > country_count_threshold(df, level)
    ).eqNullSafe(True)
    main_feature = when(is_country_outlier, COUNTRY_COUNT_COLUMN).otherwise(
        get(lit(list(PROFILED_FEATURES)), col("main").cast("int"))
    )
    output_cols = ["distance", "known", "main", "offset"]
    scored = with_computed_columns(
        df, PROFILED_FEATURES, output_cols, partial(_score_outliers, profile)
    )
    return scored.select(
        "customer_id",
        "distance",
        (is_distance_outlier | is_country_outlier).alias("is_unusual"),
        main_feature.alias("main_feature"),
        when(~is_country_outlier & (col("offset") < 0), "low")
        .otherwise("high")
        .alias("direction"),
    )
