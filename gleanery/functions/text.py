"""Text cleaning and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.binding import bind_once

# Characters with the Unicode White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680]
        + [*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)

# Matches runs of digits and lowercase letters (unaccented Latin or basic Cyrillic).
WORD_PATTERN = "[a-z0-9а-я]+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether a string is null, empty or only whitespace."""
    return ~F.rlike(text, F.lit(r"(?U)\S")).eqNullSafe(True)


def clean_field(text: Column) -> Column:
    """Sanitize a TSV field: trimmed, without tabs or newlines, and empty if it was null."""
    # Nearly all values are already clean, and checking is cheaper than cleaning.
    is_clean = text.rlike(r"(?U)\A(?!\s)[^\t-\r]*+(?<!\s)\z")
    cleaned = F.translate(strip(F.coalesce(text, F.lit(""))), "\t\n\r", "  ")
    return F.when(is_clean, text).otherwise(cleaned)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s{2,}+|[^\S ]", " "))


def tokenize(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return lowercase tokens in their original order, without stemming or stop word removal."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def word_counts(words: Column | str) -> Column:
    """Compute per-row term frequencies as an array of ``(word, tf)`` structs.

    Sorts the words and run-length encodes them. This avoids the shuffle of one row per document
    and word that a ``groupBy`` would require.
    """

    def run_length_encode(terms: Column) -> Column:
        def count_runs(bounds: Column) -> Column:
            return F.transform(
                F.slice(bounds, 2, F.array_size(bounds)),
                lambda end, i: F.struct(
                    terms[end - 1].alias("word"),
                    (end - bounds[i]).cast("bigint").alias("tf"),
                ),
            )

        def is_boundary(index: Column) -> Column:
            return ~F.get(terms, index).eqNullSafe(F.get(terms, index - 1))

        return bind_once(
            F.filter(F.sequence(F.lit(0), F.array_size(terms)), is_boundary), count_runs
        )

    return bind_once(F.sort_array(words), run_length_encode)
