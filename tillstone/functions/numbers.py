"""Deterministic arithmetic, independent of row order and partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, rint, signum, when
from pyspark.sql.types import DecimalType

UNITS_PER_CURRENCY = 10_000.0
UNITS_TYPE = DecimalType(38, 0)


def is_finite(value: Column) -> Column:
    """Check whether a double is finite. The upper bound also excludes NaN, which Spark orders above infinity."""
    return (value > -math.inf) & (value < math.inf)


def round_to(value: Column, decimal_places: int) -> Column:
    """Round to ``decimal_places`` by scaling, rounding half to even and unscaling, all in double precision.

    Published features are defined this way: 1.015 rounds to 1.01 and 0.545 to 0.55. Spark's
    ``round`` and ``bround`` use the number's decimal representation and give different results.
    """
    scale = float(10**decimal_places)
    return rint(value * scale) / scale


def to_units(amount: Column) -> Column:
    """Convert a positive monetary amount to fixed-point units (whole ten-thousandths).

    Floating-point sums depend on the order of addition, and one cent can change a rank. Units are stored
    as decimals, which sum exactly. Amounts or totals of 1e34 or more overflow and are never clamped.
    """
    scaled = amount * UNITS_PER_CURRENCY + 0.5
    # Casting via long is much faster than casting the double directly, but saturates for large values.
    return when(scaled < 1e18, floor(scaled).cast(UNITS_TYPE)).otherwise(
        scaled.cast(UNITS_TYPE)
    )


def from_units(units: Column) -> Column:
    """Convert an amount in fixed-point units (ten-thousandths) to the nearest double."""
    return units.cast("double") / UNITS_PER_CURRENCY


def exact_sum(col_name: str) -> Column:
    """Sum a monetary column exactly at four decimal places."""
    return from_units(F.sum(to_units(col(col_name))))


def percent(numerator: Column, denominator: Column) -> Column:
    """Compute ``numerator / denominator * 100`` and round the double's exact value to one decimal place, half to even."""
    percentage = numerator / denominator * 100.0
    tenths = percentage * 10.0
    # Floating-point multiplication by 10 can create a false .5 tie. Multiplying by 8 and by 2 is
    # exact, so those products recover the rounding error, whose sign breaks the tie.
    rounding_error = (percentage * 8.0 - tenths) + percentage * 2.0
    tie_correction = when(tenths % 1.0 == 0.5, signum(rounding_error) / 4).otherwise(
        0.0
    )
    return rint(tenths + tie_correction) / 10.0
