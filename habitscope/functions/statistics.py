"""Aggregate expressions with fixed-size buffers, allowing partial aggregation before a shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, avg, cos, sin, skewness, sqrt, try_divide, when


def count_or_null(condition: Column) -> Column:
    """Count the rows matching the condition, returning null instead of 0 if none match."""
    return F.sum(when(condition, 1))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def has_multiple_values(value: Column) -> Column:
    """Check for multiple distinct values in a group, avoiding a variance test's rounding error."""
    return F.min(value) < F.max(value)


def sample_skewness(value: Column) -> Column:
    """Return the bias-corrected skewness; null for fewer than three values or a constant group."""
    count = F.count(value).cast("double")
    correction = try_divide(sqrt(count * (count - 1)), count - 2)
    return when((count > 2) & has_multiple_values(value), skewness(value) * correction)


def circular_mean(angle: Column, decimals: int = 12) -> dict[str, Column]:
    """Compute the circular mean of angles, in [-pi/2, 3pi/2), and their concentration.

    The mean sine and cosine are rounded first, so that opposite angles cancel exactly and yield
    a null mean angle.
    """
    sine = F.round(avg(sin(angle)), decimals)
    cosine = F.round(avg(cos(angle)), decimals)
    mean_angle = atan2(sine, cosine) + when(
        (sine < 0) & (cosine < 0), math.tau
    ).otherwise(0.0)
    return {
        "sin_mean": sine,
        "cos_mean": cosine,
        "concentration": sine * sine + cosine * cosine,
        "mean_angle": when((sine != 0) | (cosine != 0), mean_angle),
    }
