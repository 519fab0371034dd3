"""Tests that approximate results match exact results within their error bounds."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.builders import purchases, collect_tuples
from tillstone.models.lookalikes import COORDINATES, find_lookalikes
from tillstone.operators import views
from tillstone.queries.inputs import clean_lines


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return clean_lines(spark, data_dir).toArrow().to_pandas()


def test_lookalikes_have_high_recall_against_exact_knn(spark, data_dir):
    features = views.unscored_features(clean_lines(spark, data_dir))
    log_features = np.log1p(
        features.toPandas().set_index("customer_id")[list(COORDINATES)].dropna()
    )
    points = (
        (log_features - log_features.mean()) / log_features.std(ddof=0)
    ).to_numpy()
    distances = np.linalg.norm(points[:, None] - points, axis=2)

    actual = (
        find_lookalikes(features, block_size=128)
        .orderBy("customer_id", "position")
        .toPandas()
    )
    customer_idx, lookalike_idx = (
        log_features.index.get_indexer(actual[name])
        for name in ("customer_id", "lookalike_id")
    )
    assert actual.position.tolist() == [1, 2, 3, 4, 5] * len(points)
    assert (customer_idx != lookalike_idx).all() and not actual.duplicated(
        ["customer_id", "lookalike_id"]
    ).any()
    assert np.allclose(
        actual.distance, distances[customer_idx, lookalike_idx], rtol=1e-9, atol=1e-12
    )
    assert actual.groupby("customer_id").distance.is_monotonic_increasing.all()
    assert (
        distances[customer_idx, lookalike_idx]
        <= np.sort(distances, axis=1)[customer_idx, 5]
    ).mean() >= 0.9


@pytest.mark.parametrize(("customers", "each"), [(1, 0), (3, 2), (2000, 5)])
def test_identical_customers_get_up_to_k_lookalikes(cluster_like, customers, each):
    constant_exprs = [f"1 AS {name}" for name in COORDINATES]
    identical_customers = cluster_like.range(customers).selectExpr(
        "string(id) AS customer_id", *constant_exprs
    )
    assert collect_tuples(find_lookalikes(identical_customers), "distance") == [
        (0.0,)
    ] * (customers * each)
