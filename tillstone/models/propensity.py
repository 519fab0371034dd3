"""Supervised models on point-in-time features: churn, future spend and offer response.

Each job trains on an earlier period, saves the fitted pipeline, reloads it to score a later
period, and records the evaluation metrics. The feature transformations are the pipeline's first
stage, so they are saved with the model, which prevents training-serving skew.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, greatest, lit, log1p

from tillstone.functions.dates import moment_literal
from tillstone.models.quality import report_quality
from tillstone.operators.point_in_time import POINT_IN_TIME_FEATURES, point_in_time_join
from tillstone.plans.backfill import read_as_of
from tillstone.sources.store import SnapshotStore
from tillstone.workspace import create_literal_table, materialize

CHURN_MODEL = "churn_model"
SPEND_MODEL = "spend_model"
OFFER_RESPONSE_MODEL = "offer_response_model"

HORIZON = timedelta(days=90)
REGULARIZATION = 1e-4

# Inputs shared by all three models. They are null for customers without history and are imputed as 0.
MODEL_INPUTS = {
    "has_history": "sign(recency_days + 1)",
    "years_idle": "recency_days / 365",
    "log_recency": "log1p(recency_days)",
    "log_frequency": "log1p(frequency)",
    "log_monetary": "log1p(monetary)",
    "log_order_value": "log1p(avg_order_value)",
    "log_products": "log1p(unique_products)",
    "log_span": "log1p(purchase_span_days)",
    "log_age": "log1p(purchase_span_days + recency_days)",
    "log_orders_missed": "log1p(recency_days * frequency / (purchase_span_days + 30))",
}


def _input_stages() -> list[Transformer]:
    select_list = ", ".join(
        f"coalesce({sql}, 0) AS input_{name}" for name, sql in MODEL_INPUTS.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"input_{name}" for name in MODEL_INPUTS], outputCol="features"
        ),
    ]


def train(
    examples: DataFrame, family: str, store: SnapshotStore, model_name: str
) -> str:
    """Fit a linear or logistic model to the ``label`` column, save it to a new directory and return the path."""
    # A pseudo-count of 0.5 per outcome is the Jeffreys prior. It keeps the fit well defined when the
    # training set is small, empty or constant.
    prior = create_literal_table(
        store.spark, [(0.0, 0.5), (1.0, 0.5)], "label double, weight double"
    )
    weighted = examples.select(
        *POINT_IN_TIME_FEATURES, "label", lit(1.0).alias("weight")
    )
    stages = _input_stages()
    vectors = PipelineModel(stages).transform(
        weighted.unionByName(prior, allowMissingColumns=True).hint("rebalance")
    )
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=REGULARIZATION, tol=1e-3
    )
    model = regression.fit(materialize(vectors.select("features", "label", "weight")))
    model_path = f"{store.root}/models/{model_name}/{uuid.uuid4().hex}"
    PipelineModel([*stages, model]).save(model_path)
    return model_path


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add a saved model's ``prediction`` column to a DataFrame of point-in-time features."""
    return (
        PipelineModel.load(model_path).transform(df).select(*df.columns, "prediction")
    )


def _evaluate_predictions(
    scored: DataFrame, train_df: DataFrame, family: str
) -> dict[str, float | None]:
    """Compute metrics on the labelled rows, including the error of a baseline that predicts the training mean."""
    labelled = scored.dropna(subset="label")
    label = col("label")
    training_mean = train_df.agg(avg("label")).first()[0]
    errors = labelled.agg(
        count("*").cast("double").alias("examples"),
        avg((col("prediction") - label) ** 2).alias("mean_squared_error"),
        avg((lit(training_mean) - label) ** 2).alias("baseline_mean_squared_error"),
    )
    metrics = errors.first().asDict()
    if family == "binomial" and metrics["examples"]:
        metrics["area_under_roc"] = BinaryClassificationEvaluator(
            rawPredictionCol="prediction"
        ).evaluate(labelled)
    return metrics


def _train_and_score(
    train_df: DataFrame,
    test_df: DataFrame,
    family: str,
    store: SnapshotStore,
    model_name: str,
    scored_on: date,
) -> DataFrame:
    model_path = train(train_df, family, store, model_name)
    scored = materialize(score(test_df, model_path))
    report_quality(
        store,
        model_name,
        scored_on,
        model_path,
        _evaluate_predictions(scored, train_df, family),
    )
    return scored


def _with_next_spend(
    lines: DataFrame, store: SnapshotStore, snapshot: datetime
) -> DataFrame:
    """Read a point-in-time snapshot and add each customer's spend over the following 90 days."""
    invoice_ts = col("invoice_ts")
    horizon_lines = lines.filter(
        (invoice_ts > moment_literal(snapshot))
        & (invoice_ts <= moment_literal(snapshot + HORIZON))
    )
    spend = horizon_lines.groupBy("customer_id").agg(
        F.sum("revenue").alias("actual_spend")
    )
    features = read_as_of(store, snapshot.date()).select(
        "customer_id", *POINT_IN_TIME_FEATURES
    )
    return features.join(spend, "customer_id", "left").fillna({"actual_spend": 0.0})


def _labelled_snapshots(
    lines: DataFrame,
    store: SnapshotStore,
    learn_at: datetime,
    score_at: datetime,
    label: Column,
) -> tuple[DataFrame, DataFrame]:
    if learn_at + HORIZON > score_at:
        raise ValueError(f"The outcomes of {learn_at} are not all known at {score_at}")
    train_df, test_df = (
        _with_next_spend(lines, store, ts).withColumn("label", label)
        for ts in (learn_at, score_at)
    )
    return materialize(train_df), test_df


def predict_churn(
    lines: DataFrame, store: SnapshotStore, learn_at: datetime, score_at: datetime
) -> DataFrame:
    """Predict each customer's probability of no purchase in the next 90 days. Both snapshots must be in the store."""
    churned = col("actual_spend") == 0
    train_df, test_df = _labelled_snapshots(
        lines, store, learn_at, score_at, churned.cast("double")
    )
    scored = _train_and_score(
        train_df, test_df, "binomial", store, CHURN_MODEL, score_at.date()
    )
    return scored.select(
        "customer_id",
        col("prediction").alias("churn_probability"),
        churned.alias("churned"),
    )


def predict_spend(
    lines: DataFrame, store: SnapshotStore, learn_at: datetime, score_at: datetime
) -> DataFrame:
    """Predict each customer's 90-day spend, modelled as ``ln(1 + spend)``. Both snapshots must be in the store."""
    train_df, test_df = _labelled_snapshots(
        lines, store, learn_at, score_at, log1p("actual_spend")
    )
    scored = _train_and_score(
        train_df, test_df, "gaussian", store, SPEND_MODEL, score_at.date()
    )
    predicted_spend = expm1(greatest("prediction", lit(0.0)))
    return scored.select(
        "customer_id", predicted_spend.alias("predicted_spend"), "actual_spend"
    )


def predict_offer_response(
    lines: DataFrame, offers: DataFrame, store: SnapshotStore, split_at: datetime
) -> DataFrame:
    """Train on labelled offers before ``split_at`` and predict the response probability of offers at or after it."""
    examples = point_in_time_join(lines, offers, "offered_at")
    examples = materialize(
        examples.withColumn("label", col("responded").cast("double")).hint("rebalance")
    )
    is_before_split = col("offered_at") < moment_literal(split_at)
    train_df = examples.filter(is_before_split).dropna(subset="label")
    test_df = examples.filter(~is_before_split)
    scored = _train_and_score(
        train_df, test_df, "binomial", store, OFFER_RESPONSE_MODEL, split_at.date()
    )
    return scored.select("offer_id", "found", "prediction").toDF(
        "offer_id", "has_history", "response_probability"
    )
