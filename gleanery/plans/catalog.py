"""Catalog of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gleanery.plans import (
    index,
    links,
    matrices,
    pages,
    regression,
    review_files,
    reviews,
    search,
    streams,
)

_QUERY_MODULES = (
    review_files,
    reviews,
    pages,
    index,
    search,
    links,
    matrices,
    regression,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function that a query module defines."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
