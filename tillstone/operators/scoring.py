"""RFM quintile scoring and segmentation.

For ascending rank r among n customers the quintile is ``max(1, ceil(5 * (r - 1) / (n - 1)))``. This
differs from ``ntile(5)``: seven customers get 1, 1, 2, 3, 4, 5, 5. It equals one plus the number of
bin *edges* below the customer, where edge j is the entry at position ``floor(j * (n - 1) / 5)``.
Only narrow (value, id) rows need sorting to find the four edges per measure, and scoring itself is
a projection that needs no shuffle.

These functions scan their input more than once, so pass a stored or materialized view.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillstone.operators.joins import skew_safe_join
from tillstone.operators.ranking import row_numbers, collect_rows_at_positions
from tillstone.workspace import create_literal_table, materialize

QUINTILES = 5
EDGE_NUMBERS = range(1, QUINTILES)

RFM_MEASURES = ("recency_days", "frequency", "monetary")

# Minimum combined score for each segment, in descending order.
SEGMENT_MIN_SCORES = {"Champions": 12, "Loyal": 9, "At Risk": 6, "Lost": 3}
SEGMENTS = tuple(SEGMENT_MIN_SCORES)

# Approximate edges have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


class QuintileEdge(NamedTuple):
    """A quintile's upper boundary: the value and ID of its last customer."""

    value: float
    customer_id: str


_EDGE_TYPE = "struct<value: double, customer_id: string>"


def segment_of(rfm_score: Column) -> Column:
    """Return the segment for a combined score, or null for a null score."""
    return coalesce(
        *[
            when(rfm_score >= min_score, segment)
            for segment, min_score in SEGMENT_MIN_SCORES.items()
        ]
    )


def quintile_of(key: Column, edges: Sequence[Column | float]) -> Column:
    """Return one plus the number of ascending ``edges`` strictly below ``key``, or null for a null key."""
    quintile = when(key.isNull(), None)
    for edges_below in range(len(edges), 0, -1):
        quintile = quintile.when(key > edges[edges_below - 1], edges_below + 1)
    return quintile.otherwise(1)


def _rank_key(value: Column, customer_id: Column) -> Column:
    return struct(value.cast("double").alias("value"), customer_id.alias("customer_id"))


def _rank_quintile(measure: str, edges: Sequence[QuintileEdge]) -> Column:
    """Return the quintile by rank, breaking ties lexicographically by customer ID ("10" before "9")."""
    edge_keys = [_rank_key(lit(edge.value), lit(edge.customer_id)) for edge in edges]
    return quintile_of(_rank_key(col(measure), col("customer_id")), edge_keys)


def _edge_positions(size: int) -> list[int]:
    return [number * (size - 1) // QUINTILES for number in EDGE_NUMBERS]


def _unpivot_measures(
    df: DataFrame, measures: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per non-null value, so one sort covers all measures. ``measure`` indexes ``measures``."""
    values = array(*[col(measure).cast("double") for measure in measures])
    return df.select(
        *id_cols, "customer_id", posexplode(values).alias("measure", "value")
    ).dropna(subset="value")


def _find_edges(
    unpivoted: DataFrame, keys: Sequence[str]
) -> dict[tuple, list[QuintileEdge]]:
    edge_rows = collect_rows_at_positions(
        unpivoted, keys, QuintileEdge._fields, _edge_positions
    )
    return {
        key: [QuintileEdge(row.value, row.customer_id) for row in rows]
        for key, rows in edge_rows.items()
    }


def quintile_edges(
    df: DataFrame, measures: Sequence[str] = RFM_MEASURES
) -> dict[str, list[QuintileEdge]]:
    """Return the four exact edges of each measure, or an empty list if it has no non-null values."""
    edges = _find_edges(_unpivot_measures(df, measures), ["measure"])
    return {measure: edges.get((index,), []) for index, measure in enumerate(measures)}


def edge_values(
    df: DataFrame, measures: Sequence[str] = RFM_MEASURES
) -> dict[str, list[float]]:
    """Return the exact edge values of each measure."""
    return {
        measure: [edge.value for edge in edges]
        for measure, edges in quintile_edges(df, measures).items()
    }


def sketched_edge_values(
    df: DataFrame, measures: Sequence[str] = RFM_MEASURES
) -> dict[str, list[float]]:
    """Approximate the edge values with a mergeable quantile sketch, avoiding a sort."""
    counts = df.agg(*map(F.count, measures)).first()
    sketches = []
    for measure, count in zip(measures, counts, strict=True):
        size = max(count, 1)
        # Use the midpoint of the target rank to keep the edges exact for small tables.
        percentiles = [(position + 0.5) / size for position in _edge_positions(size)]
        sketches.append(percentile_approx(measure, percentiles, SKETCH_ACCURACY))
    return {
        measure: edges or []
        for measure, edges in zip(measures, df.agg(*sketches).first(), strict=True)
    }


def _with_scores(
    df: DataFrame, recency: Column, frequency: Column, monetary: Column
) -> DataFrame:
    """Add the scores and the segment, given the three quintiles. The most recent buyers score 5."""
    return (
        df.withColumns(
            {
                "r_score": QUINTILES + 1 - recency,
                "f_score": frequency,
                "m_score": monetary,
            }
        )
        .withColumn("rfm_score", col("r_score") + col("f_score") + col("m_score"))
        .withColumn("segment", segment_of(col("rfm_score")))
    )


def score_by_rank(
    rfm: DataFrame,
    edges: Mapping[str, Sequence[QuintileEdge]],
    measures: Sequence[str] = RFM_MEASURES,
) -> DataFrame:
    """Score the customers used to compute ``edges``. Recency ties share a score; other ties are broken by ID.

    ``measures`` names the recency, frequency and monetary columns, in that order.
    """
    recency_col, *rank_cols = measures
    recency_quintile = quintile_of(
        col(recency_col), [edge.value for edge in edges[recency_col]]
    )
    return _with_scores(
        rfm,
        recency_quintile,
        *[_rank_quintile(measure, edges[measure]) for measure in rank_cols],
    )


def score_by_value(rfm: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Score any customers against the given edge values, so that equal values get equal scores."""
    return _with_scores(
        rfm, *[quintile_of(col(measure), edges[measure]) for measure in RFM_MEASURES]
    )


def rfm_segments(rfm: DataFrame) -> DataFrame:
    """Add exact quintile scores and the segment. A null recency gives a null combined score and segment."""
    return score_by_rank(rfm, quintile_edges(rfm))


def _with_edges_of_few_groups(rfm: DataFrame, group_col: str) -> DataFrame:
    edges = _find_edges(
        _unpivot_measures(rfm, RFM_MEASURES, group_col), [group_col, "measure"]
    )
    group_edges = [
        (
            group_key,
            [edges.get((group_key, index), []) for index in range(len(RFM_MEASURES))],
        )
        for group_key in {group_key for group_key, _ in edges}
    ]
    schema = f"{group_col} {rfm.schema[group_col].dataType.simpleString()}, _edges array<array<{_EDGE_TYPE}>>"
    return rfm.join(
        broadcast(create_literal_table(rfm.sparkSession, group_edges, schema)),
        group_col,
    )


def _with_edges_of_many_groups(rfm: DataFrame, group_col: str) -> DataFrame:
    ranked = row_numbers(
        _unpivot_measures(rfm, RFM_MEASURES, group_col),
        [group_col, "measure"],
        QuintileEdge._fields,
        few_groups=False,
    )
    positions = array(
        *[
            floor(number * (col("group_size") - 1) / QUINTILES)
            for number in EDGE_NUMBERS
        ]
    )
    edge_rows = ranked.withColumn("position", explode(positions)).filter(
        "position = row_number - 1"
    )
    edge_lists = [
        sort_array(
            collect_list(when(col("measure") == index, struct(*QuintileEdge._fields)))
        )
        for index in range(len(RFM_MEASURES))
    ]
    group_edges = edge_rows.groupBy(group_col).agg(array(*edge_lists).alias("_edges"))
    return skew_safe_join(rfm, materialize(group_edges), [group_col], "inner")


def rfm_segments_within(
    rfm: DataFrame, group_col: str, *, few_groups: bool
) -> DataFrame:
    """Score like :func:`rfm_segments`, but rank customers within each non-null value of ``group_col``.

    Pass ``few_groups=True`` only if the number of groups does not depend on the data.
    """
    with_edges = (
        _with_edges_of_few_groups(rfm, group_col)
        if few_groups
        else _with_edges_of_many_groups(rfm, group_col)
    )

    def get_edges(measure: str) -> list[Column]:
        edge_list = col("_edges")[RFM_MEASURES.index(measure)]
        return [get(edge_list, number - 1) for number in EDGE_NUMBERS]

    recency_quintile = quintile_of(
        col("recency_days"), [edge["value"] for edge in get_edges("recency_days")]
    )
    rank_quintiles = [
        quintile_of(_rank_key(col(name), col("customer_id")), get_edges(name))
        for name in RFM_MEASURES[1:]
    ]
    return _with_scores(with_edges, recency_quintile, *rank_quintiles).drop("_edges")
