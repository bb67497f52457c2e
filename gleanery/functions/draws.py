"""Deterministic random numbers derived from a seed and a key.

``rand(seed)`` depends on partitioning, so its values vary between clusters and can change when a
task is retried. Hashing the row key avoids both problems.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(seed: int, *keys: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Sample uniformly from ``low`` to ``high``, independently per seed and integer key tuple."""
    if not low <= high:
        raise ValueError(f"the lower bound {low} lies above the upper bound {high}")
    key_hash = F.xxhash64(*(col.cast("bigint") for col in (F.lit(seed), *keys)))
    fraction = F.shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(
        1 << _MANTISSA_BITS
    )
    return low + (high - low) * fraction
