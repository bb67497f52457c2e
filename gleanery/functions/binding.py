"""Optimization barriers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``func`` references it.

    Spark does not eliminate common subexpressions inside higher-order array functions, so an
    inlined value would be recomputed for every element.
    """
    return F.transform(F.array(value), func)[0]


def prevent_inlining(df: DataFrame) -> DataFrame:
    """Force downstream filters and generators to reuse columns instead of recomputing them."""
    return df.select(F.inline(F.array(F.struct(*df.columns))))
