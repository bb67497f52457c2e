"""Text spans: arrays of ``kind, start, end`` structs with end-exclusive code point offsets."""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import bind_once


def to_span(match: Column, kind: Column | None = None) -> Column:
    """Project a wider struct to the span fields."""
    kind = match["kind"] if kind is None else kind
    return F.struct(
        kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort distinct spans by start offset, then by the position of their kind in ``kinds``."""

    def with_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), span["kind"])
        return F.struct(span["start"], rank.alias("rank"), span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def count_spans_of_kind(spans: Column | str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
    )
    return F.array_join(formatted, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace sorted spans with ``[KIND]``, merging overlaps under the first span's kind.

    This runs in the JVM. A Python UDF after the one that detects the spans would need a second
    worker per task, which Spark would keep alive through all later jobs.
    """
    marked = F.struct(
        # UTF-32 is fixed-width, so a substring can be located without scanning from the start.
        F.encode(F.make_valid_utf8(text), "UTF-32").alias("codes"),
        spans.alias("spans"),
        F.sort_array(
            F.transform(spans, lambda x, i: _boundary_sort_key(x["end"], i))
        ).alias("ends"),
    )
    return F.when(F.size(spans) > 0, bind_once(marked, _replace_spans)).otherwise(text)


def redact_documents(
    documents: DataFrame, detect_spans: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Redact the ``spans`` that ``detect_spans`` finds in each text, preserving other columns."""
    marked = detect_spans(documents.select(F.struct("*").alias("row"), "text"))
    redacted = marked.select(
        "row", redact_spans(F.col("text"), F.col("spans")).alias("text")
    )
    row = F.col("row").withField("text", F.col("text"))
    return redacted.select(row.alias("row")).select("row.*")


def _replace_spans(marked: Column) -> Column:
    """Rebuild the text with one placeholder per group of overlapping spans.

    A span starts a new group if all earlier spans have ended by its start offset.
    """
    encoded_text = marked["codes"]
    ends = marked["ends"]

    def slice_text(start: Column, end: Column) -> Column:
        encoded_slice = F.substring(encoded_text, 4 * start + 1, 4 * (end - start))
        # Decoding strips one leading BOM, so prepend one to preserve any BOM in the text itself.
        return F.decode(F.concat(F.lit(BOM_UTF32_BE), encoded_slice), "UTF-32")

    def redact_segment(span: Column, index: Column) -> Column:
        previous_end = F.get(ends, index - 1)
        gap = slice_text(F.coalesce(previous_end["place"], F.lit(0)), span["start"])
        segment = F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(
            (index == 0) | (previous_end < _boundary_sort_key(span["start"], index)),
            segment,
        )

    suffix = slice_text(
        F.element_at(ends, -1)["place"], (F.length(encoded_text) / 4).cast("int")
    )
    return F.concat(
        F.array_join(F.transform(marked["spans"], redact_segment), ""), suffix
    )


def _boundary_sort_key(offset: Column, span_index: Column) -> Column:
    """Build a key that sorts span boundaries by offset, breaking ties by span index."""
    return F.struct(offset.alias("place"), span_index.alias("nth"))
