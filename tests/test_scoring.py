"""Test RFM quintile scoring and segmentation."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import collect_column, collect_tuples
from tillstone.operators import scoring
from tillstone.workspace import create_literal_table

SCHEMA = "customer_id string, recency_days long, frequency long, monetary double"


def customers(spark, values):
    """Create one customer per value, in ID order, using that value for all three RFM measures."""
    return create_literal_table(
        spark,
        [(f"{n:05}", value, value, float(value)) for n, value in enumerate(values)],
        SCHEMA,
    )


@pytest.mark.parametrize(
    "scores", [[1], [1, 5], [1, 1, 2, 3, 4, 5], [1, 1, 2, 3, 4, 5, 5]]
)
def test_quintiles_of_distinct_values(spark, scores):
    rfm = customers(spark, range(len(scores)))
    assert collect_column(scoring.rfm_segments(rfm), "m_score", "customer_id") == scores
    assert (
        collect_column(
            scoring.score_by_value(rfm, scoring.sketched_edge_values(rfm)),
            "m_score",
            "customer_id",
        )
        == scores
    )


@pytest.mark.parametrize(
    ("recencies", "scores"),
    [
        ([0, 10, 20, 20, 30, 40, 50], [5, 5, 4, 4, 2, 1, 1]),
        ([0, 0, 0, 0, 9], [5, 5, 5, 5, 1]),
    ],
)
def test_tied_recencies_get_same_score(spark, recencies, scores):
    assert (
        collect_column(
            scoring.rfm_segments(customers(spark, recencies)), "r_score", "customer_id"
        )
        == scores
    )


def test_frequency_and_monetary_ties_are_broken_by_lexicographic_id(spark):
    scored = scoring.rfm_segments(
        create_literal_table(spark, [("9", 0, 1, 1.0), ("10", 0, 1, 1.0)], SCHEMA)
    )
    assert collect_tuples(scored, "customer_id", "f_score", "m_score") == [
        ("10", 1, 1),
        ("9", 5, 5),
    ]


def test_segment_boundaries(spark):
    scores = create_literal_table(
        spark, [(score,) for score in (None, 5, 6, 8, 9, 11, 12)], "score int"
    )
    labels = collect_column(
        scores.withColumn("segment", scoring.segment_of(col("score"))),
        "segment",
        "score",
    )
    assert labels == [None, "Lost", "At Risk", "At Risk", "Loyal", "Loyal", "Champions"]


def test_scores_match_pandas_qcut(cluster_like):
    rng = random.Random(3)
    values = pd.Series([int(rng.expovariate(0.02)) for _ in range(1234)])
    scored = (
        scoring.rfm_segments(customers(cluster_like, values.tolist()))
        .orderBy("customer_id")
        .toPandas()
    )
    assert scored.r_score.tolist() == (5 - pd.qcut(values, 5, labels=False)).tolist()
    assert (
        scored.f_score.tolist()
        == (1 + pd.qcut(values.rank(method="first"), 5, labels=False)).tolist()
    )


@pytest.mark.parametrize("few_groups", [True, False])
def test_groups_are_scored_independently(cluster_like, few_groups):
    rfm = customers(cluster_like, range(8)).withColumn(
        "group", (col("frequency") == 3).cast("string")
    )
    scored = scoring.rfm_segments_within(rfm, "group", few_groups=few_groups)
    assert collect_column(scored, "m_score", "customer_id") == [1, 1, 2, 1, 3, 4, 5, 5]


def test_approximate_scores_have_rank_error_within_one_percent(spark):
    size = 60_001
    rfm = spark.range(size, numPartitions=6).withColumns(
        dict.fromkeys(scoring.RFM_MEASURES, col("id") * 7919 % size)
    )
    scored = scoring.score_by_value(rfm, scoring.sketched_edge_values(rfm))
    for score, min_value, max_value in (
        scored.groupBy("m_score").agg(F.min("monetary"), F.max("monetary")).collect()
    ):
        assert math.isclose(min_value, (score - 1) * size / 5, abs_tol=size / 100)
        assert math.isclose(max_value, score * size / 5, abs_tol=size / 100)
