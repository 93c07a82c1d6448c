"""Numerically stable math helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute binary cross-entropy from log-odds and a 0/1 ``label``, without clipping."""
    negative_margin = F.when(label == 1, -log_odds).otherwise(log_odds)
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def bucketize(
    value: Column,
    bounds: Sequence[float],
    labels: Sequence[str],
    null_label: str | None = None,
) -> Column:
    """Map ``value`` to a bucket label, given ascending, exclusive upper ``bounds``.

    NaN and values at or above the last bound get the last label, as do nulls unless
    ``null_label`` is set.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("bucketize needs exactly one label more than bounds")
    bucket = F.when(value.isNull(), labels[-1] if null_label is None else null_label)
    for bound, label in zip(bounds, labels):
        bucket = bucket.when(value < bound, label)
    return bucket.otherwise(labels[-1])
