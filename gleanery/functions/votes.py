"""Column expressions for parsing vote counts and computing helpfulness metrics."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum number of votes for a review to count as helpful.
HELPFUL_VOTES_THRESHOLD = 3

Rounding = Literal["half_up", "half_even"]

# Validate the format first: Spark's casts also accept control characters and suffixes as in "3d".
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER_PATTERN = (
    r"(?i)\A[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity)\z"
)


def is_integer(text: Column | str) -> Column:
    """Return whether a string consists of digits with an optional sign and space padding."""
    return F.rlike(text, F.lit(_INTEGER_PATTERN))


def parse_integer(text: Column | str, data_type: str = "int") -> Column:
    """Parse an integer, returning null if it is malformed or overflows ``data_type``."""
    return F.when(is_integer(text), F.trim(text).try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse an unpadded decimal or infinity; return null for anything else, including ``nan``."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def is_infinite(number: Column) -> Column:
    return F.abs(number).eqNullSafe(float("inf"))


def coerce_votes(number: Column) -> Column:
    """Truncate a parsed number toward zero, mapping null (unparseable) to 0 and infinity to null."""
    votes = F.coalesce(number, F.lit(0.0))
    return F.when(~is_infinite(number), votes - votes % 1)


def is_helpful(votes: Column, threshold: int = HELPFUL_VOTES_THRESHOLD) -> Column:
    """Return whether the vote count meets the threshold, or false if it is null."""
    return F.coalesce(votes >= threshold, F.lit(False))


def percentage(
    numerator: Column | str, denominator: Column | str, rounding: Rounding
) -> Column:
    """Return ``numerator / denominator * 100`` to two decimal places, or 0 on division by zero."""
    percent = F.coalesce(F.try_divide(numerator, denominator) * 100, F.lit(0.0))
    if rounding == "half_up":
        return F.round(percent, 2)
    if rounding == "half_even":
        # Unlike bround, this detects ties using the double's exact value, not its decimal string.
        return F.replace(F.format_number(percent, 2), F.lit(",")).cast("double")
    raise ValueError(f"unknown rounding: {rounding}")
