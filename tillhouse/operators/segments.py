"""Segment values using quantile cutoffs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.distribution import Distribution
from tillhouse.sources.scratch import temporary_scratch

# Quantiles that separate the Low, Medium and High bands, and the one at or above which a price is expensive.
BAND_QUANTILES = (0.33, 0.66)
EXPENSIVE_QUANTILE = 0.75


def cutoffs(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    relative_error: float = 0.0,
) -> list:
    """Return one quantile of ``column`` per probability, without interpolation; all ``None`` if it has no values.

    Quantiles are exact when ``relative_error`` is 0. Otherwise each rank may be off by that fraction of the
    value count, which avoids shuffling the distinct values.
    """
    if relative_error > 0:
        estimates = df.agg(
            approx_quantiles(F.col(column), probabilities, relative_error)
        ).first()[0]
        return estimates or [None] * len(probabilities)
    with temporary_scratch(df.sparkSession) as scratch:
        return Distribution.of(df, column, scratch=scratch).cutoffs(probabilities)


def approx_quantiles(
    value: Column, probabilities: Sequence[float], relative_error: float
) -> Column:
    """Aggregate values into an array of approximate quantiles using a bounded-size sketch."""
    # Double the nominal accuracy to allow for the error added by merging many partial sketches.
    return F.percentile_approx(
        value, list(probabilities), math.ceil(2 / relative_error)
    )


def band(
    value: Column, low: object, high: object, null_label: str | None = "High"
) -> Column:
    """Return ``Low`` below the low cutoff, ``Medium`` below the high cutoff, otherwise ``High``."""
    return (
        F.when(value.isNull(), F.lit(null_label))
        .when(value < F.lit(low), "Low")
        .when(value < F.lit(high), "Medium")
        .otherwise("High")
    )


def reaches(value: Column, cutoff: object) -> Column:
    """Return ``Yes`` at or above the cutoff, otherwise ``No`` (including for null)."""
    return F.when(value >= F.lit(cutoff), "Yes").otherwise("No")
