"""Per-partition matrix operations. Only fixed-size aggregates are collected to the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, lit, stddev_pop, struct
from pyspark.sql.types import StructField, StructType

from tillstone import models
from tillstone.schema import DOUBLE

# Serialize the model code with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(models)


class Scale(NamedTuple):
    """The mean and population standard deviation of a feature."""

    mean: float
    deviation: float


def standardize(
    df: DataFrame, feature_exprs: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Scale]]:
    """Add each feature as a z-score column (0 if constant), and return the DataFrame and scaling parameters."""
    moments = df.agg(
        *[struct(avg(expr), stddev_pop(expr)) for expr in feature_exprs.values()]
    ).first()
    scales = {
        name: Scale(*stats) for name, stats in zip(feature_exprs, moments, strict=True)
    }
    scaled_cols = {
        name: (feature_exprs[name] - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in scales.items()
    }
    return df.withColumns(scaled_cols), scales


def as_matrix(
    batch: pa.RecordBatch | pa.Table, input_cols: Sequence[str]
) -> np.ndarray:
    """Convert the given columns to a float64 matrix with one row per record. Nulls become NaN."""
    return np.column_stack(
        [np.asarray(batch[name], dtype=np.float64) for name in input_cols]
    )


def sum_over_rows(
    df: DataFrame, input_cols: Sequence[str], func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to every batch and sum the results. Each task returns one partial sum to the driver."""
    zero_value = func(np.empty((0, len(input_cols))))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (func(as_matrix(batch, input_cols)) for batch in batches), zero_value
        )
        yield pa.record_batch({"total": [total.ravel()]})

    partial_sums = (
        df.select(*input_cols)
        .mapInArrow(sum_partition, "total array<double>")
        .collect()
    )
    return sum(
        (np.reshape(row.total, zero_value.shape) for row in partial_sums), zero_value
    )


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    output_cols: Sequence[str],
    func: Callable[[np.ndarray], Sequence[np.ndarray]],
) -> DataFrame:
    """Append ``output_cols`` as double columns, computed by applying ``func`` to the matrix of ``input_cols``."""

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [
                pa.array(np.asarray(values, dtype=np.float64))
                for values in func(as_matrix(batch, input_cols))
            ]
            yield pa.record_batch(
                [*batch.columns, *arrays], names=[*batch.schema.names, *output_cols]
            )

    return df.mapInArrow(
        append_columns,
        StructType([*df.schema, *[StructField(name, DOUBLE) for name in output_cols]]),
    )
