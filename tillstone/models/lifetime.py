"""Estimate customer lifetime value from models of repeat purchases, dropout and order value.

Purchases follow the modified BG/NBD model (Batislam, Denizel and Filiztekin, 2007): each customer has
an individual purchase rate and may drop out after any purchase, including the first. Order value
follows the gamma-gamma model (Fader, Hardie and Lee, 2005). A customer's purchases on the same
calendar day count as one order.
"""

from __future__ import annotations

import math
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count_distinct,
    exp,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
)

from tillstone.functions.dates import epoch_day
from tillstone.models.likelihood import maximize
from tillstone.models.numeric import with_computed_columns
from tillstone.models.quality import report_quality
from tillstone.sources.store import SnapshotStore
from tillstone.workspace import run_concurrently, materialize

LIFETIME_MODEL = "lifetime_model"
LIFETIME_PARAMETERS = "lifetime_parameters"
HORIZON_DAYS = 365

HISTORY_COLUMNS = ("repeat_orders", "active_days", "age_days", "mean_order_value")
_FORECASTS = ("p_active", "expected_orders", "expected_order_value")

# Grid of dropout log odds over which each customer's forecast is numerically integrated.
_GRID_STEP = 0.2
_LOG_ODDS = np.arange(-20, 12, _GRID_STEP)


class Parameters(NamedTuple):
    """Daily purchase rate ~ Gamma(r, alpha), dropout probability ~ Beta(a, b), order value ~ gamma-gamma(p, q, v)."""

    r: float
    alpha: float
    a: float
    b: float
    p: float
    q: float
    v: float


def _log_gamma(values: np.ndarray | float) -> np.ndarray:
    return np.vectorize(math.lgamma, otypes=[float])(values)


def _log_beta(a: np.ndarray | float, b: np.ndarray | float) -> np.ndarray:
    return _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)


def _log_odds_inactive(model: Parameters, history: np.ndarray) -> np.ndarray:
    repeats, active_days, age, _ = history.T
    log_time_ratio = np.log((model.alpha + age) / (model.alpha + active_days))
    return np.log(model.a / (model.b + repeats)) + (model.r + repeats) * log_time_ratio


def _log_likelihood(values: np.ndarray, history: np.ndarray) -> float:
    r, alpha, a, b, p, q, v = model = Parameters(*values)
    repeats, _, age, mean_value = history.T
    spend = (repeats + 1) * mean_value
    timing_ll = (
        r * np.log(alpha)
        - (r + repeats) * np.log(alpha + age)
        + np.logaddexp(0, _log_odds_inactive(model, history))
    )
    value_ll = -p * (repeats + 1) * np.log1p(v / spend) - q * np.log1p(spend / v)
    # The gamma terms depend only on the order count, which has low cardinality.
    x, customer_counts = np.unique(repeats, return_counts=True)
    count_ll = (
        _log_gamma(r + x)
        - _log_gamma(r)
        + _log_beta(a, b + x + 1)
        - _log_beta(a, b)
        - _log_beta(p * (x + 1), q)
    )
    return timing_ll.sum() + value_ll.sum() + customer_counts @ count_ll


def _forecast(
    model: Parameters, horizon_days: int, history: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    repeats, _, age, mean_value = history.T
    p_active = np.exp(-np.logaddexp(0, _log_odds_inactive(model, history)))

    shape = (model.r + repeats)[:, None]
    exposure = (horizon_days / (model.alpha + age))[:, None]
    p_dropout = 1 / (1 + np.exp(-_LOG_ODDS))
    lost_orders = (
        shape * exposure + np.expm1(-shape * np.log1p(p_dropout * exposure)) / p_dropout
    )
    x, inverse_indices = np.unique(repeats, return_inverse=True)
    posterior_b = (model.b + x + 1)[:, None]
    density = np.exp(
        model.a * np.log(p_dropout)
        + posterior_b * np.log1p(-p_dropout)
        - _log_beta(model.a, posterior_b)
    )
    orders_if_active = (shape * exposure)[:, 0] - _GRID_STEP * (
        density[inverse_indices] * lost_orders
    ).sum(axis=1)

    observed_weight = model.p * (repeats + 1)
    order_value = (model.p * model.v + observed_weight * mean_value) / (
        observed_weight + max(model.q - 1, 0)
    )
    return p_active, p_active * orders_if_active.clip(min=0), order_value


def purchase_histories(lines: DataFrame) -> DataFrame:
    """Compute each customer's repeat order count, purchase span, days since first order and mean order value."""
    customers = materialize(
        lines.dropna(subset="invoice_ts")
        .withColumn("day", epoch_day(F.col("invoice_ts")))
        .groupBy("customer_id")
        .agg(
            count_distinct("day").alias("orders"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("revenue").alias("spend"),
        )
    )
    as_of_day = lit(customers.agg(F.max("last_day")).first()[0]).cast("int")
    return customers.select(
        "customer_id",
        (F.col("orders") - 1).alias("repeat_orders"),
        (F.col("last_day") - F.col("first_day")).alias("active_days"),
        (as_of_day - F.col("first_day")).alias("age_days"),
        (F.col("spend") / F.col("orders")).alias("mean_order_value"),
    )


def fit(histories: DataFrame) -> Parameters:
    """Fit both models to all customers by maximum likelihood."""
    days_per_order, order_value = histories.agg(
        (F.sum("age_days") + 1) / (F.sum("repeat_orders") + 1),
        exp(avg(log("mean_order_value"))),
    ).first()
    initial = Parameters(
        r=1.0,
        alpha=days_per_order or 1.0,
        a=0.5,
        b=5.0,
        p=3.0,
        q=4.0,
        v=order_value or 1.0,
    )
    return Parameters(
        *maximize(
            histories.select(*HISTORY_COLUMNS), _log_likelihood, np.array(initial)
        ).tolist()
    )


def forecast(
    histories: DataFrame, model: Parameters, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add P(active) and the expected orders, order value and undiscounted lifetime value over the horizon."""
    forecasts = with_computed_columns(
        histories, HISTORY_COLUMNS, _FORECASTS, partial(_forecast, model, horizon_days)
    )
    return forecasts.withColumn(
        "lifetime_value", F.col("expected_orders") * F.col("expected_order_value")
    )


def backtest(
    lines: DataFrame, cutoff: date, holdout_days: int
) -> dict[str, float | None]:
    """Fit on lines up to and including ``cutoff``, and compare the forecast with those customers' holdout spend.

    ``bias`` is the relative error of the total. ``top_fifth_share`` is the share of actual spend from the top
    quintile of customers by forecast, and ``past_top_fifth_share`` is the same metric ranked by historical spend.
    The model ignores seasonality, so a holdout shorter than a year is biased to the extent that it is atypical.
    """
    invoice_date = F.col("invoice_ts").cast("date")
    histories = purchase_histories(lines.filter(invoice_date <= cutoff))
    holdout = lines.filter(
        (invoice_date > cutoff) & (invoice_date <= cutoff + timedelta(holdout_days))
    )
    holdout_spend = holdout.groupBy("customer_id").agg(F.sum("revenue").alias("spent"))
    past_spend = F.col("mean_order_value") * (F.col("repeat_orders") + 1)
    forecasts = forecast(histories, fit(histories), holdout_days).withColumn(
        "past", past_spend
    )
    comparison = materialize(forecasts.join(holdout_spend, "customer_id", "left"))
    ranking_cols = {"top_fifth_share": "lifetime_value", "past_top_fifth_share": "past"}
    thresholds = comparison.agg(
        *[percentile_approx(col, 0.8).alias(col) for col in ranking_cols.values()]
    ).first()
    shares = [
        try_divide(
            F.sum(when(F.col(col) > thresholds[col], F.col("spent"))), F.sum("spent")
        ).alias(metric)
        for metric, col in ranking_cols.items()
    ]
    bias = try_divide(F.sum("lifetime_value"), F.sum("spent")) - 1
    return comparison.agg(bias.alias("bias"), *shares).first().asDict() | {
        "held_out_days": float(holdout_days)
    }


def customer_lifetime_value(
    lines: DataFrame, store: SnapshotStore, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Fit and save the model, then forecast for every customer with at least one timestamped line.

    Quality metrics come from a :func:`backtest` on the last ``horizon_days``, capped at half of the history.
    """
    histories = purchase_histories(lines)

    def report_backtest() -> None:
        min_date, max_date = lines.agg(
            F.min("invoice_ts").cast("date"), F.max("invoice_ts").cast("date")
        ).first()
        if max_date and (
            holdout_days := min(horizon_days, (max_date - min_date).days // 2)
        ):
            metrics = backtest(lines, max_date - timedelta(holdout_days), holdout_days)
            report_quality(
                store,
                LIFETIME_MODEL,
                max_date,
                store.path(LIFETIME_PARAMETERS, None),
                metrics,
            )

    model, _ = run_concurrently(store.spark, lambda: fit(histories), report_backtest)
    store.write_rows(
        LIFETIME_PARAMETERS, model._asdict().items(), "parameter string, value double"
    )
    return forecast(histories, model, horizon_days)
