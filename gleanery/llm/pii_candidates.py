"""Extract candidate PII spans from text in linear time."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from gleanery.llm.batches import to_numpy_mask, map_texts

CONTEXT_CHARACTERS = 40

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value": pa.string(),
            "before": pa.string(),
            "valid": pa.bool_(),
        }
    )
)


class Recognizer(NamedTuple):
    """A cheap regex prefilter with no false negatives, a full pattern and an optional validator."""

    hint: str
    pattern: str
    check: Callable[[str], bool] | None = None


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_valid_ipv4(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in _extract_digits(value)[::-1]]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _passes_mod_97(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


_LOCAL_PART_CHARACTER = "[A-Za-z0-9._%+-]"
_EMAIL = rf"{_LOCAL_PART_CHARACTER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_AT = r"(?: ?[\[({](?:at|AT)[\])}] ?| (?:at|AT) (?=[\w-]+ [\[({]?(?:dot|DOT)\b))"
_DOT = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?| dot | DOT )"
_NAME = "[A-ZÀ-Þ][a-zß-ÿ]{1,24}"
_STREET = (
    "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Way|Square)"
)

# Matches of these kinds that pass validation are treated as PII regardless of labeler votes.
HIGH_CONFIDENCE_RECOGNIZERS = {
    "email": Recognizer(
        "@", rf"(?<!{_LOCAL_PART_CHARACTER}){_EMAIL}", lambda value: True
    ),
    "ip": Recognizer(
        r"[0-9]\.[0-9]+\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_valid_ipv4
    ),
    "card": Recognizer("(?:[0-9][ -]?){13}", "[0-9](?:[ -]?[0-9]){12,}+", _passes_luhn),
    "phone": Recognizer(
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}
LOW_CONFIDENCE_RECOGNIZERS = {
    "spelled_email": Recognizer(
        r"(?i)[\[({]at[\])}]| [\[({]?dot\b",
        rf"(?<!{_LOCAL_PART_CHARACTER}){_LOCAL_PART_CHARACTER}{{1,64}}+{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{2,63}}){{1,4}}",
    ),
    "iban": Recognizer(
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _passes_mod_97,
    ),
    "national_id": Recognizer(
        "[0-9]-[0-9]{2}-", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
    ),
    "local_phone": Recognizer(
        r"[0-9](?:[ ./-]|\) ?)[0-9]{2}",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])(?:[0-9]{3,4}[ .-][0-9]{3,4}"
        r"|[0-9]{6,8}|[0-9]{2}(?:[ .][0-9]{2}){3})(?!\w|[.-][0-9])",
    ),
    "birth_date": Recognizer(
        "[0-9][./-][0-9]{1,2}[./-][0-9]",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    ),
    "street": Recognizer(
        rf" {_STREET}\b", rf"\b[0-9]{{1,5}} (?:{_NAME} ){{1,3}}{_STREET}\b"
    ),
    # Use a lookahead so a match starting at a preceding capitalised word cannot consume the name.
    "name": Recognizer(
        "[A-ZÀ-Þ][a-zß-ÿ]+ [A-ZÀ-Þ][a-zß-ÿ]",
        rf"\b(?=(?P<span>{_NAME} {_NAME}(?:-{_NAME})?)\b)",
    ),
}
RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS | LOW_CONFIDENCE_RECOGNIZERS


def extract_candidates() -> Column:
    """Return the PII candidates in ``text`` as ``kind, start, end, value, before, valid`` structs.

    ``before`` is the preceding context, and ``valid`` is null for kinds without a validator.
    Matching is leftmost per kind. Low-confidence matches that overlap a validated high-confidence
    span are skipped.
    """
    return map_texts(
        _extract_batch_candidates, from_arrow_type(_CANDIDATES_TYPE).simpleString()
    )


def _extract_batch_candidates(texts: pa.Array) -> pa.Array:
    prefilter_masks = np.array(
        [
            to_numpy_mask(pc.match_substring_regex(texts, x.hint))
            for x in RECOGNIZERS.values()
        ]
    )
    kinds = np.array(list(RECOGNIZERS))
    candidates = (
        (
            list(_iter_candidates(text.as_py(), kinds[kind_mask].tolist()))
            if kind_mask.any()
            else []
        )
        for text, kind_mask in zip(texts, prefilter_masks.T)
    )
    return pa.array(candidates, _CANDIDATES_TYPE)


def _iter_candidates(text: str, kinds: list[str]) -> Iterator[tuple]:
    high_confidence_mask = bytearray(len(text))
    for kind in kinds:
        validator = RECOGNIZERS[kind].check
        for start, end in _iter_match_spans(kind, text):
            value = text[start:end]
            valid = validator(value) if validator else None
            if kind in HIGH_CONFIDENCE_RECOGNIZERS and valid:
                high_confidence_mask[start:end] = b"\1" * len(value)
            elif any(high_confidence_mask[start:end]):
                continue
            yield kind, start, end, value, text[
                max(0, start - CONTEXT_CHARACTERS) : start
            ], valid


def _iter_match_spans(kind: str, text: str) -> Iterator[tuple[int, int]]:
    pattern = re.compile(RECOGNIZERS[kind].pattern)
    if kind != "email":
        yield from (
            match.span(match.lastgroup or 0) for match in pattern.finditer(text)
        )
        return
    # The lookbehind avoids quadratic search on long runs, but would miss an adjacent address.
    adjacent_pattern, end = re.compile(_EMAIL), 0
    while match := adjacent_pattern.match(text, end) or pattern.search(text, end):
        end = match.end()
        yield match.span()
