"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleanery.llm import pii, queries
from gleanery.llm.pii_candidates import RECOGNIZERS, _extract_batch_candidates
from gleanery.llm.spans import redact_spans
from tests.llm.corpus import (
    create_documents_df,
    has_extra_columns,
    make_edge_case_rows,
    expected_span_report_row,
    read_table_rows,
)

PII_CASES = [
    ("Yesterday John Smith called.", "name", "John Smith"),
    ("Ask Dr. Okonkwo Adeyemi about it.", "name", "Okonkwo Adeyemi"),
    (
        "Mail jo.doe [at] example [dot] com now",
        "spelled_email",
        "jo.doe [at] example [dot] com",
    ),
    ("Try jodoe at example dot org today", "spelled_email", "jodoe at example dot org"),
    ("Call me on (212) 555-0147.", "local_phone", "(212) 555-0147"),
    ("Her SSN is 219-09-9999.", "national_id", "219-09-9999"),
    (
        "Pay to DE89 3704 0044 0532 0130 00 please",
        "iban",
        "DE89 3704 0044 0532 0130 00",
    ),
    ("He was born on 12.03.1984 in town.", "birth_date", "12.03.1984"),
    ("She lives at 12 Maple Street with a cat.", "street", "12 Maple Street"),
]
PII_FREE_TEXTS = [
    "Released under the General Public License in New York.",
    "The meeting moved to 2024-05-06.",
    "Your order 1234567890123456 and part 123-45-6789 have shipped.",
    "Version 10.300.2.1 fixes Blue Widgets.",
]


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_luhn_valid(value):
    weighted_digits = (
        digit * (1 + position % 2)
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(sum(divmod(x, 10)) for x in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda x: 14 <= len(extract_digits(x)) <= 19 and is_luhn_valid(x),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 10 <= len(extract_digits(x)) <= 15),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("number", ["(030) 1234567", "(030)1234567"])
def test_extracts_phone_candidate_with_parenthesized_area_code(number):
    [candidates] = _extract_batch_candidates(
        pa.array([f"Telefon {number}"])
    ).to_pylist()
    assert [(candidate["kind"], candidate["value"]) for candidate in candidates] == [
        ("local_phone", number)
    ]


@pytest.mark.parametrize("kind", RECOGNIZERS)
@given(data=st.data())
@settings(deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
def test_hint_regex_accepts_every_pattern_match(kind, data):
    characters = st.characters(max_codepoint=0x17F)
    text = data.draw(st.from_regex(RECOGNIZERS[kind].pattern, alphabet=characters))
    assert pc.match_substring_regex(text, RECOGNIZERS[kind].hint).as_py()


def test_base_spans_match_reference_rules(spark):
    rng = random.Random(8)
    fragments = [*"0179.. -+@_a(😀\n", "a@b.c", "256", "1.2.3.4"]
    fragments += ["4111111111111111", "+1 (212) 555", "00"]
    rows = [(i, "".join(rng.choices(fragments, k=25))) for i in range(3000)]
    results_by_id = {
        row.doc_id: row
        for row in pii.find_pii(create_documents_df(spark, rows)).collect()
    }
    for doc_id, text in rows:
        assert list(
            map(tuple, results_by_id[doc_id].base_spans)
        ) == find_reference_spans(text), text
        assert set(results_by_id[doc_id].base_spans) <= set(results_by_id[doc_id].spans)


def test_classifier_detects_pii_spans_without_false_positives(spark, data_dir):
    texts = [text for text, _, _ in PII_CASES] + PII_FREE_TEXTS
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    corpus_df = queries.read_corpus_table(spark, data_dir, "documents").select("text")
    model = pii.fit_pii_model(corpus_df.union(docs_df.select("text")))
    annotated_df = pii.mark_pii(docs_df, model)
    redacted_rows = annotated_df.withColumn(
        "safe", redact_spans(F.col("text"), F.col("spans"))
    ).collect()
    spans = [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in redacted_rows
    ]
    assert spans == [[(kind, value)] for _, kind, value in PII_CASES] + [[]] * len(
        PII_FREE_TEXTS
    )
    assert redacted_rows[0].safe == "Yesterday [NAME] called." and has_extra_columns(
        redacted_rows[0]
    )


def test_expectation_maximization_recovers_accuracies_without_labels():
    rng = np.random.default_rng(9)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((40_000, 1)) < pii.CLASS_BALANCE, 1, -1)
    votes = np.where(rng.random((40_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    estimated_accuracies = pii.estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert np.abs(estimated_accuracies - accuracies).max() < 0.02


def test_handles_edge_case_rows_and_long_character_runs(spark):
    long_texts = [
        "a" * 300_000 + "@ a@b.co",
        "7" * 300_000 + " 1.2.3.",
        "0" * 5000 + ".1.1.1",
    ]
    result_rows = pii.find_pii(
        create_documents_df(spark, make_edge_case_rows() + list(enumerate(long_texts)))
    ).collect()
    assert len(result_rows) == len(make_edge_case_rows()) + len(long_texts)
    spans = {
        row.doc_id: list(map(tuple, row.spans)) for row in result_rows if row.spans
    }
    assert spans == {0: [("email", 300_002, 300_008)], 2: [("ip", 0, 5006)]}
    assert pii.find_pii(create_documents_df(spark, [])).collect() == []


def test_personal_data_query_matches_reference(spark, data_dir):
    results_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, data_dir).collect()
    }
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        assert results_by_id[doc_id] == expected_span_report_row(
            doc_id, find_reference_spans(text), REFERENCE_RULES
        )
