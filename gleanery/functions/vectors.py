"""Column expressions for vectors stored as arrays of doubles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def is_finite(value: Column) -> Column:
    """Return whether a number is not null, NaN or infinite; Spark sorts NaN above infinity."""
    return F.coalesce(F.abs(value) < INFINITY, F.lit(False))


def is_complete(values: Column, width: int) -> Column:
    """Return whether an array consists of exactly ``width`` finite numbers."""
    # array_contains returns null instead of false if there is no match and the array has a null.
    has_no_nulls = F.array_contains(values, INFINITY).eqNullSafe(False)
    return (
        F.array_size(values).eqNullSafe(width)
        & has_no_nulls
        & is_finite(F.array_min(values))
        & is_finite(F.array_max(values))
    )


def prepend_intercept(values: Column | str) -> Column:
    """Prepend a constant 1 for the intercept term."""
    return F.concat(F.array(F.lit(1.0)), values)


def constant_vector(values: Sequence[float]) -> Column:
    return F.lit([float(value) for value in values])


def dot(left: Column, right: Column) -> Column:
    """Return the dot product, or null if the vector lengths differ."""
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
