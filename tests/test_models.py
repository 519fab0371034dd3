"""Test models against brute-force implementations, simulated ground truth and holdout data."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from tests.builders import (
    at,
    collect_column,
    make_invoice_line,
    purchases,
    collect_tuples,
)
from tillstone.models import clusters, lifetime, likelihood, outliers, propensity
from tillstone.operators import views
from tillstone.plans.build import build_views
from tillstone.queries import features
from tillstone.queries.inputs import JULY, OCTOBER, clean_lines, read_table
from tillstone.sources.store import SnapshotNotFoundError


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return (
        clean_lines(spark, data_dir).toArrow().to_pandas().dropna(subset="invoice_ts")
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def compute_future_spend(lines: pd.DataFrame, snapshot) -> pd.Series:
    customer_ids = sorted(set(lines.customer_id[lines.invoice_ts <= snapshot]))
    future_lines = lines[
        lines.invoice_ts.between(
            snapshot, snapshot + timedelta(days=90), inclusive="right"
        )
    ]
    return (
        future_lines.groupby("customer_id")
        .revenue.sum()
        .reindex(customer_ids, fill_value=0.0)
    )


def to_pandas_by_customer(df) -> pd.DataFrame:
    return df.toPandas().set_index("customer_id").sort_index()


def test_offer_model_beats_base_rate_and_stores_metrics(spark, data_dir, store):
    offers = read_table(spark, data_dir, "offer_outcomes")
    scored = propensity.predict_offer_response(
        clean_lines(spark, data_dir), offers, store, JULY
    ).toPandas()
    outcomes = features.point_in_time_join(spark, data_dir).toPandas()
    assert sorted(scored.offer_id) == sorted(
        outcomes.offer_id[outcomes.offered_at >= JULY]
    )

    holdout = scored.merge(outcomes.dropna(subset="responded"))
    responded = holdout.responded.astype(bool)
    mse = ((holdout.response_probability - responded) ** 2).mean()
    auc = area_under_roc(holdout.response_probability, responded)
    assert holdout.has_history.equals(holdout.found)
    assert (
        mse
        < (
            (outcomes.responded[outcomes.offered_at < JULY].mean() - responded) ** 2
        ).mean()
    )
    assert (
        auc >= area_under_roc(-holdout.recency_days.fillna(math.inf), responded) - 0.03
    )
    metrics = dict(
        collect_tuples(
            store.read_latest("offer_response_model_quality"), "metric", "value"
        )
    )
    assert metrics["mean_squared_error"] == pytest.approx(mse)
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_training_rejects_snapshots_and_horizons_with_data_leakage(spark, store):
    sales = purchases(spark, [make_invoice_line()])
    build_views(sales, store, JULY, merged_only=True)
    with pytest.raises(
        SnapshotNotFoundError, match="no point-in-time snapshot of 2024-07-01"
    ):
        propensity.predict_churn(sales, store, JULY, OCTOBER)
    with pytest.raises(ValueError, match="not all known"):
        propensity.predict_spend(sales, store, JULY, at("2024-09-01"))


def test_clusters_match_reference_k_means(spark, data_dir, store):
    scored = features.rfm_segments(spark, data_dir)
    actual = to_pandas_by_customer(clusters.rfm_clusters(scored.repartition(3), store))

    customers = to_pandas_by_customer(scored).dropna(subset="segment")
    points = pd.concat(
        [customers.recency_days, np.log1p(customers[["frequency", "monetary"]])], axis=1
    )
    points = (points - points.mean()) / points.std(ddof=0)
    labels = customers.segment
    for _ in range(1 + clusters.MAX_ITERATIONS):
        centroids = points.groupby(labels).mean()
        distances = pd.DataFrame(
            {
                name: ((points - row) ** 2).sum(axis=1) ** 0.5
                for name, row in centroids.iterrows()
            }
        )
        labels = distances.idxmin(axis=1)

    assert actual.cluster_name.equals(labels)
    assert np.allclose(actual.distance, distances.min(axis=1), rtol=1e-9)
    stored = store.read(clusters.CLUSTER_CENTRES).where("axis = 'recency'")
    assert collect_column(stored, "centre", "cluster_name") == pytest.approx(
        centroids.recency_days.tolist()
    )
    assert collect_column(stored, "mean") == pytest.approx(
        [customers.recency_days.mean()] * 4
    )


def simulate_purchase_histories(
    params: lifetime.Parameters, num_customers: int, horizon: int
) -> pd.DataFrame:
    """Sample purchase histories from the model, including each customer's active status and future order count."""
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(num_customers):
        age = rng.uniform(200, 700)
        gaps = rng.exponential(params.alpha / rng.gamma(params.r), 400)
        order_times = np.cumsum([0, *gaps])[
            : rng.geometric(max(rng.beta(params.a, params.b), 1e-6))
        ]
        observed = order_times[order_times <= age]
        mean_value = rng.gamma(
            params.p, params.v / rng.gamma(params.q), len(observed)
        ).mean()
        future_orders = ((order_times > age) & (order_times <= age + horizon)).sum()
        rows.append(
            (
                len(observed) - 1,
                observed[-1],
                age,
                mean_value,
                len(order_times) > len(observed),
                future_orders,
            )
        )
    return pd.DataFrame(
        rows, columns=[*lifetime.HISTORY_COLUMNS, "active", "future_orders"]
    )


def test_lifetime_model_recovers_simulated_behaviour(spark):
    true_params = lifetime.Parameters(
        r=1.5, alpha=60.0, a=0.8, b=6.0, p=5.0, q=3.5, v=40.0
    )
    histories = (
        spark.createDataFrame(
            simulate_purchase_histories(true_params, 8000, horizon=180)
        )
        .coalesce(2)
        .cache()
    )
    fitted_params = lifetime.fit(histories)
    assert fitted_params == pytest.approx(true_params, rel=0.15)
    forecast = lifetime.forecast(histories, fitted_params, 180).toPandas()
    for _, quartile in forecast.groupby(
        pd.qcut(forecast.expected_orders, 4), observed=True
    ):
        assert quartile.p_active.mean() == pytest.approx(
            quartile.active.mean(), abs=0.03
        )
        assert quartile.expected_orders.mean() == pytest.approx(
            quartile.future_orders.mean(), rel=0.1, abs=0.03
        )


def test_lifetime_value_ranks_holdout_spend_better_than_past_spend(
    spark, data_dir, lines, store
):
    training_lines = views.as_of(clean_lines(spark, data_dir), OCTOBER)
    clv = to_pandas_by_customer(
        lifetime.customer_lifetime_value(training_lines, store, horizon_days=90)
    )
    actual_rank = compute_future_spend(lines, OCTOBER).rank()
    baseline = clv.mean_order_value * (clv.repeat_orders + 1)
    assert clv.p_active.between(0, 1).all() and (clv.lifetime_value >= 0).all()
    assert clv.lifetime_value.rank().corr(actual_rank) > baseline.rank().corr(
        actual_rank
    )
    assert collect_column(
        store.read(lifetime.LIFETIME_PARAMETERS), "parameter"
    ) == sorted(lifetime.Parameters._fields)


def test_stored_one_year_backtest_has_low_bias_and_good_ranking(spark, data_dir, store):
    lifetime.customer_lifetime_value(clean_lines(spark, data_dir), store)
    metrics = dict(
        collect_tuples(store.read_latest("lifetime_model_quality"), "metric", "value")
    )
    assert metrics["held_out_days"] == 365
    assert abs(metrics["bias"]) < 0.15
    assert metrics["top_fifth_share"] >= metrics["past_top_fifth_share"] > 0.4


def test_fit_runs_until_convergence_and_raises_if_stalled(spark, monkeypatch):
    monkeypatch.setattr(
        likelihood,
        "sum_over_rows",
        lambda rows, names, contribution: contribution(np.ones((1, 1))),
    )
    df, initial_params = spark.range(1), np.ones(1)
    optimum = likelihood.maximize(
        df, lambda params, _: -1000 * (math.log(params[0]) - 50) ** 2, initial_params
    )
    assert math.log(optimum[0]) == pytest.approx(50, abs=0.01)
    with pytest.raises(likelihood.StalledFitError):
        likelihood.maximize(
            df,
            lambda params, _: params[0] if params[0] < 1.5 else math.nan,
            initial_params,
        )


def test_injected_outliers_are_flagged_and_explained(spark, data_dir, store):
    # Synthetic outliers: a data entry error and a shared account.
    mistyped = [make_invoice_line(customer_id=1.0, price=39_900.0)]
    shared = [
        make_invoice_line(
            customer_id=2.0,
            invoice=str(n),
            stock_code=str(n),
            quantity=9,
            country=str(n),
        )
        for n in range(12)
    ]
    all_lines = clean_lines(spark, data_dir).unionByName(
        purchases(spark, mistyped + shared).drop("loaded_at")
    )
    features_df = views.unscored_features(all_lines, at("2025-01-01"))
    scored = to_pandas_by_customer(outliers.unusual_customers(features_df, store))
    most_frequent_buyer = features_df.orderBy(desc("frequency")).first().customer_id
    assert scored.is_unusual[["1", "2", most_frequent_buyer]].all()
    assert tuple(scored.loc["2", ["main_feature", "direction"]]) == (
        "unique_countries",
        "high",
    )
    assert scored.is_unusual.mean() < 0.01


def test_outlier_false_positive_rate_is_low_with_missing_features(spark, store):
    rng = np.random.default_rng(2)
    n_rows = 50_000
    n_cols = len(outliers.PROFILED_FEATURES)
    log_values = (
        6 + 0.7 * rng.normal(size=(n_rows, 1)) + 0.5 * rng.normal(size=(n_rows, n_cols))
    )
    pdf = pd.DataFrame(np.expm1(log_values), columns=outliers.PROFILED_FEATURES).mask(
        rng.random((n_rows, n_cols)) < 0.1
    )
    pdf.iloc[0], pdf.loc[1, "frequency"] = math.nan, 0
    pdf = pdf.assign(
        customer_id=range(n_rows), unique_countries=rng.geometric(0.93, n_rows)
    )
    scored = outliers.unusual_customers(
        spark.createDataFrame(pa.Table.from_pandas(pdf)), store
    )
    flagged_ids = collect_column(scored.where("is_unusual"), "customer_id")
    assert len(flagged_ids) <= 4 * n_rows * (1 - outliers.FLAG_LEVEL) and not {
        0,
        1,
    } & set(flagged_ids)
