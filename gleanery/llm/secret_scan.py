"""Credential detection using regex patterns and assignment analysis.

Regex patterns match the simple cases. In addition, a lexer extracts name/constant pairs from code
and configuration, and propagates constants through references and concatenations. Each literal is
scored by the most sensitive name it flows into and by how closely the value resembles a secret.
For example, both literals are detected in ``a = "x9"; b = "Kq27"; db_pass = a + b``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gleanery.llm.assignments import find_assignments, resolve_constant
from gleanery.llm.batches import to_numpy_mask, map_texts
from gleanery.llm.spans import sort_spans, redact_documents, to_span

THRESHOLD = 0.5

# Values are (pattern, minimum capture group length). Shorter matches are dropped, not retried.
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}
KINDS = (*BASE_PATTERNS, "literal")

# Sensitivity scores for names split into lowercase words. The first matching pattern is used.
_SENSITIVE_NAMES = (
    (
        r" (id|name|file|path|dir|url|uri|type|length|size|count|field|label|prompt|hint|env)$",
        0.0,
    ),
    (r"\b(public|primary|foreign|sort|cache) key\b", 0.0),
    (
        r"(password|passwd|passphrase|passwort|secret|credential)s?\b|\b(pwd|pass|pw)\b",
        1.0,
    ),
    (
        r"\b(api|access|private|signing|encryption|master|auth|account|license) ?key\b",
        1.0,
    ),
    (r"token\b|\b(auth|authorization|bearer)\b", 0.8),
    (r"\b(key|salt|cookie|session)\b", 0.55),
)
_PLACEHOLDER = (
    r"(?i)^(?:null|none|true|false|todo|change_?me|x+|\*+|your[_ -].*|<.*>|\[.*\]|\$[A-Z_]+)$"
    r"|^pass(?:word)?$|\{\w+\}|\{\{"
)
# Features used for scoring, precomputed to avoid copying a value for each of its literals.
_TRAITS = {
    "is_short": r"(?s)\A.{0,3}\Z",
    "is_placeholder": _PLACEHOLDER,
    "is_phrase": r"\A\S++\s++\S++\s",
    "is_one_word": r"\A(?:[^\W\d]|[.!?-])++\Z",
    "is_only_words": r"\A(?:[^\W\d]|[\s.-])++\Z",
}
_MAY_ASSIGN = r"[=:>(]|#define|ENV|ARG|setenv"

_PLACE = {"start": pa.int32(), "end": pa.int32()}
_EVIDENCE = {
    "sensitivity": pa.float64(),
    "quoted": pa.bool_(),
    "has_encoded_run": pa.bool_(),
    "bits": pa.float64(),
    **dict.fromkeys(_TRAITS, pa.bool_()),
}
_FINDINGS = pa.struct(
    {
        "matches": pa.list_(pa.struct({"kind": pa.string(), **_PLACE})),
        "literals": pa.list_(pa.struct(_PLACE | _EVIDENCE)),
    }
)


def mark_secrets(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add or replace ``base_spans`` and ``spans``, sorted by start and then by kind.

    The base spans are the leftmost matches of each of the ``BASE_PATTERNS``. ``spans`` also
    includes literals that score at least ``threshold`` and are not already covered by base spans.

    Each text is scanned in full and independently, without a shuffle, so null ids, duplicate rows
    and empty tables need no special handling. Null or empty text produces no spans.
    """
    findings = map_texts(_findings_of, from_arrow_type(_FINDINGS).simpleString())
    secrets = F.filter(
        "spans.literals", lambda literal: score_literal(literal) >= threshold
    )
    literal_spans = F.transform(
        secrets, lambda literal: to_span(literal, F.lit("literal"))
    )
    return documents.withColumn("spans", findings).withColumns(
        {
            "base_spans": sort_spans(F.col("spans.matches"), KINDS),
            "spans": sort_spans(F.concat("spans.matches", literal_spans), KINDS),
        }
    )


def redact_secrets(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace each ``mark_secrets`` span with its kind in brackets, leaving the rest unchanged."""
    return redact_documents(documents, lambda texts: mark_secrets(texts, threshold))


def score_literal(literal: Column) -> Column:
    """Score a literal by name sensitivity and value entropy, penalizing prose and placeholders."""
    is_prose = literal["is_phrase"] | ~literal["quoted"] & literal["is_one_word"]
    value_score = (
        F.when(literal["is_short"] | literal["is_placeholder"], 0.0)
        .when(is_prose & ~literal["has_encoded_run"], 0.3)
        .when(literal["is_only_words"], 0.6)
        .otherwise(F.least(0.5 + literal["bits"] / 128, F.lit(1.0)))
    )
    return literal["sensitivity"] * value_score


def sensitivity(name: str) -> float:
    """Score how likely a name like ``dbPassword`` or ``AWS_SECRET`` is to hold a secret (0-1)."""
    words = " ".join(re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)).lower()
    return next(
        (score for pattern, score in _SENSITIVE_NAMES if re.search(pattern, words)), 0.0
    )


def _findings_of(texts: pa.Array) -> pa.Array:
    pattern_masks = [
        to_numpy_mask(pc.match_substring_regex(texts, x))
        for x, _ in BASE_PATTERNS.values()
    ]
    assignment_mask = to_numpy_mask(pc.match_substring_regex(texts, _MAY_ASSIGN))
    findings = []
    for text, may_assign, *pattern_flags in zip(
        texts.to_pylist(), assignment_mask, *pattern_masks
    ):
        matches = [
            (kind, *match.span())
            for (kind, (pattern, min_length)), may_match in zip(
                BASE_PATTERNS.items(), pattern_flags
            )
            if may_match
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        findings.append(
            (
                matches,
                list(_find_sensitive_literals(text, matches)) if may_assign else [],
            )
        )
    return pa.array(findings, _FINDINGS)


def _find_sensitive_literals(
    text: str, matches: list[tuple[str, int, int]]
) -> Iterator[tuple]:
    """Yield each literal once, with the features of the most sensitive assignment it flows into."""
    covered = bytearray(len(text))
    for _, start, end in matches:
        covered[start:end] = b"\1" * (end - start)
    scored = [
        (score, value)
        for name, value in find_assignments(text)
        if (score := sensitivity(name))
    ]
    visited = set()
    for score, constant in sorted(
        scored, key=lambda pair: (-pair[0], -len(pair[1].head))
    ):
        if id(constant) in visited:
            continue
        value, literals = resolve_constant(text, constant, visited)
        trait_flags = (bool(re.search(pattern, value)) for pattern in _TRAITS.values())
        features = (
            score,
            constant.quoted,
            constant.has_encoded_run,
            _bits(value),
            *trait_flags,
        )
        yield from (
            (span.start, span.stop, *features)
            for span in literals
            if 0 in covered[span]
        )


def _bits(value: str) -> float:
    """Return the total Shannon entropy of a value in bits, based on its character frequencies."""
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
