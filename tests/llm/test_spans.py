import random

from pyspark.sql import functions as F

from gleanery.llm.spans import redact_spans
from tests.support import create_df

ANNOTATED_TEXT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)


def redact(spark, rows):
    redacted_df = create_df(spark, ANNOTATED_TEXT_SCHEMA, rows).select(
        redact_spans(F.col("text"), F.col("spans"))
    )
    return [text for (text,) in redacted_df.collect()]


def reference_redact(text, spans):
    parts, offset = [], 0
    for kind, start, end in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join(parts) + text[offset:]


def test_redacts_adjacent_overlapping_nested_and_empty_spans(spark):
    rng, rows = random.Random(3), []
    for _ in range(2000):
        text = "".join(rng.choices("ab \n\0é日😀\ufeff\ufffe", k=rng.randint(0, 12)))
        offsets, kinds = range(len(text) + 1), "vwxyz"[: rng.randint(0, 5)]
        spans = [(kind, *sorted(rng.choices(offsets, k=2))) for kind in kinds]
        rows.append((text, sorted(spans, key=lambda span: span[1])))
    assert redact(spark, rows) == [reference_redact(*row) for row in rows]


def test_redaction_is_noop_for_null_text_or_spans(spark):
    rows = [(None, [("hex", 0, 1)]), (None, []), (None, None), ("kept", None)]
    assert redact(spark, rows) == [None, None, None, "kept"]


def test_redacts_many_spans_in_linear_time(spark):
    spans = [("hex", 10 * i + 2, 10 * i + 9) for i in range(200_000)]
    assert redact(spark, [("é 0123abc " * len(spans), spans)]) == [
        "é [HEX] " * len(spans)
    ]
