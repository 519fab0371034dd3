"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstone.queries import (
    estimates,
    features,
    ingest,
    monitoring,
    predictions,
    sales,
    segments,
    serving,
    snapshots,
    streams,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        features,
        snapshots,
        serving,
        monitoring,
        segments,
        sales,
        streams,
        estimates,
        predictions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
