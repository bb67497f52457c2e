"""Labeling functions that vote on a candidate span: 1 for PII, -1 for non-PII, 0 to abstain.

No labeler is reliable on its own. Their weights are learned from the corpus rather than set here.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common English, German, French and Spanish names, plus place and organization terms.
GIVEN_NAMES = """
    Alice Ana Andrea Andreas Anna Anne Antonio Barbara Bob Camille Carlos Carmen Charles Claire
    Daniel David Elena Elizabeth Emily Emma Francisco Hans Isabel James Jane Javier Jean Jennifer
    Jessica John Jose José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Louis Lucas Luis
    Manuel Maria María Marie Mark Mary Michael Michel Monika Nicolas Patricia Paul Peter Pierre
    Richard Robert Sabine Sarah Sofia Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
SURNAMES = """
    Anderson Becker Bernard Brown Davis Doe Dubois Durand Fernández Fischer Garcia García González
    Hoffmann Jackson Johnson Jones Laurent Lee Leroy Lopez López Martin Martinez Martínez Meyer
    Miller Moore Moreau Müller Pérez Petit Rodriguez Rodríguez Sánchez Schmidt Schneider Smith
    Taylor Thompson Wagner Weber White Williams Wilson
"""
NON_PERSON_WORDS = """
    Agreement Airport Avenue Bank City College Commons Company Corporation County Dear Foundation
    General Hello Hotel Inc Institute Island Lake License Limited Mr Mrs Ms Museum New North Public
    River Road Saint San Santa School Software South States Street The United University
"""
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"


def _any_word_pattern(words: str) -> str:
    return rf"(?U)\b(?:{'|'.join(words.split())})\b"


def _preceding_cue_pattern(cues: str) -> str:
    return rf"(?iU)\b(?:{cues})\b[^\n!?]{{0,20}}\z"


_STRICT_FORMATS = {
    "email": r"\.[A-Za-z]{2,}$",
    "ip": r"^[1-9][0-9]{0,2}(?:\.[0-9]{1,3}){3}$",
    "card": r"^(?:[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4,6}){2,3})$",
    "phone": r"^\+[1-9](?:[ ().-]{0,2}[0-9]){7,14}$",
    "spelled_email": r"(?i)[\[({]at[\])}]|\bdot\W+(?:com|org|net|edu|de|fr|es|uk)$",
    "iban": r"^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL)",
    "national_id": r"^(?!000|666|9)...-(?!00)..-(?!0000)",
    "local_phone": r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
    "street": r"^[1-9]",
}
_CONTEXT_CUES = {
    "email": _preceding_cue_pattern(
        "e-?mail|mail|contact|write|reach|from|correo|courriel"
    ),
    "ip": _preceding_cue_pattern("ip|host|client|address|login"),
    "card": _preceding_cue_pattern("card|visa|mastercard|amex|karte|carte|tarjeta"),
    "phone": _preceding_cue_pattern(
        "call|phone|tel|tél|telephone|telefon|teléfono|mobile|cell|fax"
    ),
    "iban": _preceding_cue_pattern("iban|account|konto|compte|cuenta"),
    "national_id": _preceding_cue_pattern("ssn|social security|tax id"),
    "birth_date": _preceding_cue_pattern(
        "born|birth|birthday|dob|geboren|née?|nacid[oa]|nacimiento"
    ),
    "street": _preceding_cue_pattern("lives?|address|resides?|ship to|home"),
    "name": r"(?iU)\b(?:mrs?|ms|dr|prof|herr|frau|mme|sra?|dear|signed|name(?: is)?)[.:,]? \z",
}
_CONTEXT_CUES |= {
    "spelled_email": _CONTEXT_CUES["email"],
    "local_phone": _CONTEXT_CUES["phone"],
}
_NON_PII_NUMBER_CUE = (
    r"(?i)\b(?:version|order|invoice|isbn|serial|build|sku|ticket|part)\b\W{0,3}\z"
)
_KNOWN_ISSUERS = {
    "email": _any_word_pattern(MAIL_PROVIDERS),
    "spelled_email": _any_word_pattern(MAIL_PROVIDERS),
    "card": "^(?:4|5[1-5]|3[47]|6011)",
    "phone": r"^\+(?:1|3[1-49]|4[134-9]|5[245]|61|8[16]|91)",
    "street": _any_word_pattern("Avenue Boulevard Drive Lane Road Street"),
}


class Labeler(NamedTuple):
    name: str
    family: str
    vote: int
    applies: Callable[[Column], Column]


def _match_by_kind(
    field: str, patterns: Mapping[str, str]
) -> Callable[[Column], Column]:
    def predicate(found: Column) -> Column:
        cases = (
            F.when(found["kind"] == k, found[field].rlike(v))
            for k, v in patterns.items()
        )
        return F.coalesce(*cases)

    return predicate


def _is_non_pii_number(found: Column) -> Column:
    return found["before"].rlike(_NON_PII_NUMBER_CUE)


def _match_by_format(patterns: Mapping[str, str]) -> Callable[[Column], Column]:
    """Build a format predicate that skips values that fail validation or follow a non-PII cue."""

    def predicate(found: Column) -> Column:
        is_false_positive = found["valid"].eqNullSafe(False) | _is_non_pii_number(found)
        return _match_by_kind("value", patterns)(found) & ~is_false_positive

    return predicate


LABELERS = (
    Labeler("strict_format", "regex", 1, _match_by_format(_STRICT_FORMATS)),
    Labeler("check_passes", "regex", 1, lambda found: found["valid"]),
    Labeler("check_fails", "regex", -1, lambda found: ~found["valid"]),
    Labeler(
        "repeats",
        "regex",
        -1,
        lambda found: found["value"].rlike(r"^(\S{1,25})[ -]\1\b"),
    ),
    Labeler(
        "given_name",
        "gazetteer",
        1,
        _match_by_kind("value", {"name": _any_word_pattern(GIVEN_NAMES) + " "}),
    ),
    Labeler(
        "surname",
        "gazetteer",
        1,
        _match_by_kind("value", {"name": "[ -]" + _any_word_pattern(SURNAMES)}),
    ),
    Labeler("known_issuer", "gazetteer", 1, _match_by_format(_KNOWN_ISSUERS)),
    Labeler(
        "impersonal",
        "gazetteer",
        -1,
        _match_by_kind("value", {"name": _any_word_pattern(NON_PERSON_WORDS)}),
    ),
    Labeler("cue", "context", 1, _match_by_kind("before", _CONTEXT_CUES)),
    Labeler("other_number", "context", -1, _is_non_pii_number),
)


def votes(found: Column) -> Column:
    """Return the votes of all ``LABELERS`` on one candidate, as an array."""
    return F.array(*(F.when(x.applies(found), x.vote).otherwise(0) for x in LABELERS))
