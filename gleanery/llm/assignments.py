"""Extract constant assignments from source code and configuration files.

A single lexer handles Python, JavaScript, Java, Go, C, PHP, shell, JSON, YAML, TOML, INI,
Dockerfiles and XML, since they share a few assignment syntaxes. It does not need a complete file,
so it also works on snippets embedded in prose.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

# Chains such as ``a = a + a`` grow exponentially, so cap the text stored per constant.
# All literal spans are retained, and ``resolve_constant`` reads them in full.
MAX_CONSTANT_CHARACTERS = 4096

# No word is this long, so a value with such a run is key material even if it has spaces.
_MIN_ENCODED_RUN_LENGTH = 40
_ENCODED_RUN = re.compile(f"[A-Za-z0-9+/]{{{_MIN_ENCODED_RUN_LENGTH}}}")

_NAME_PATTERN = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT_TARGET = re.compile(
    rf"""
    (?:\#define|\bENV|\bARG|\bsetenv) [ \t]+ (?P<declared>{_NAME_PATTERN}) [ \t]+ (?!=)
    | <(?P<element>{_NAME_PATTERN})> (?=[^<>\s]++</)
    | \b(?:name|key)=["'](?P<attribute>{_NAME_PATTERN})["'] \s++ value=
    | \bset(?P<setter>[A-Z_]\w*+) \( [ \t]*+
    | \( ["'](?P<argument>{_NAME_PATTERN})["'] , [ \t]*+
    | (?<![\w.]) (?<![\w.-]-) -{{0,2}} (?P<assigned>{_NAME_PATTERN}) ["']? \]? [ \t]*+
      (?: :? [ \t]*+ &?(?:str|string|String|bytes) [ \t]*+ (?==) )?
      (?: := | => | =(?!=) | :(?!:|//) ) [ \t]*+
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""
    [rbfu]{0,2} (?P<quote>"{3}|'{3}|["'`]) (?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)
    | (?P<bare>(?:\$\{\w+\}|[^\s"'`,;&<>(){}\[\]])++) (?P<call>[(\[])?
    """,
    re.VERBOSE,
)
# Prefixes that leave a literal's value unchanged: a setting lookup that falls back to it,
# a string/bytes conversion, and an opening parenthesis.
_FALLBACK_PREFIX = re.compile(
    r"""
    (?: [\w.$]++ (?:[(\[] [^\n()\[\]]*+ [)\]])? [ \t]*+ (?: \|\| | \?[?:] | or\b ) \s*+ )*+
    (?P<opened> (?: \[\]byte | new\ String | Buffer\.from | bytes | str )? \( \s*+ )?
    (?= [rbfu]{0,2} ["'`] )
    """,
    re.VERBOSE,
)
_LINE_CONTINUATION = re.compile(r"""\s++(?:\+\s*+)?(?=[rbfu]{0,2}["'])""")
_SHELL_DEFAULT = re.compile(r"""["']?\$\{\w++:?[-=](?P<string>[^\s"'${}]++)\}""")
_CONCATENATION = re.compile(r"[ \t]*+[+.]\s*+(?=[\"'$])|[ \t]*+\+\s*+|[ \t]*+(?=[\"'])")
_INTERPOLATION = re.compile(r"\$?\{(\w+)\}|\$(\w+)")
_TRIPLE_QUOTED = re.compile(r"""[rbfu]{0,2}("{3}|'{3})\s*+(?P<body>.*?)\1""", re.DOTALL)
_YAML_BLOCK_HEADER = re.compile(r"[|>][+-]?[ \t]*+\r?\n")
_URL_PASSWORD = re.compile(r"""://[^\s:/@"']*+:(?P<string>[^\s/?@"']++)@""")


class Constant(NamedTuple):
    """A value's prefix, suffix and ordered parts (literal spans or nested constants)."""

    head: str
    tail: str
    quoted: bool
    has_encoded_run: bool
    parts: tuple[slice | Constant, ...]


def find_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield ``(name, constant)`` pairs, resolving earlier variables and ``+`` concatenation.

    A setting with a fallback, as in ``env.KEY || "x"`` or ``${KEY:-x}``, resolves to the fallback.
    A multiline value may be an embedded file, so it is also scanned for assignments.
    The password in ``scheme://user:password@host`` is reported under the name ``password``.
    """
    symbols: dict[str, Constant] = {}
    position = 0
    while target := _ASSIGNMENT_TARGET.search(text, position):
        name = target[target.lastgroup]
        constant = _parse_multiline_value(text, target)
        position = target.end()
        if not constant:
            constant, position = _parse_expression(text, position, symbols)
        if constant:
            symbols[name] = constant
            yield name, constant
        else:
            symbols.pop(name, None)
    for url_match in _URL_PASSWORD.finditer(text):
        yield "password", _parse_term(url_match, symbols)


def resolve_constant(
    text: str, constant: Constant, visited: set[int]
) -> tuple[str, list[slice]]:
    """Return a constant's value and the spans of its previously unvisited literals.

    New literals are read in full. Constants whose ids are already in ``visited`` contribute at
    most ``MAX_CONSTANT_CHARACTERS`` in total, which keeps the running time linear.
    """
    values = []
    literal_spans = []
    stack = [constant]
    char_budget = MAX_CONSTANT_CHARACTERS
    while stack:
        if isinstance(part := stack.pop(), slice):
            values.append(text[part])
            literal_spans.append(part)
        elif id(part) in visited:
            values.append(part.head[:char_budget])
            char_budget -= len(values[-1])
        else:
            visited.add(id(part))
            stack += reversed(part.parts)
    return "".join(values), literal_spans


def _concat_parts(text: str, parts: list[slice | Constant], quoted: bool) -> Constant:
    """Concatenate parts, detecting encoded runs both within and across them."""
    head, tail, has_run = "", "", False
    for part in parts:
        if isinstance(part, slice):
            prefix = suffix = text[part]
            part_has_run = _ENCODED_RUN.search(prefix)
        else:
            prefix = part.head
            suffix = part.tail
            part_has_run = part.has_encoded_run
        has_run = bool(
            has_run
            or part_has_run
            or _ENCODED_RUN.search(tail + prefix[:_MIN_ENCODED_RUN_LENGTH])
        )
        head += prefix[: MAX_CONSTANT_CHARACTERS - len(head)]
        tail = (tail + suffix)[-_MIN_ENCODED_RUN_LENGTH:]
    return Constant(head, tail, quoted, has_run, tuple(parts))


def _parse_multiline_value(text: str, target: re.Match) -> Constant | None:
    """Parse a YAML block scalar or a multiline triple-quoted string."""
    if header := _YAML_BLOCK_HEADER.match(text, target.end()):
        indent = target.start() - text.rfind("\n", 0, target.start())
        block_pattern = (
            rf" {{{indent},}}+(?P<body>[^\n]*+(?:\n[\r\n]*+ {{{indent}}}[^\n]*+)*)"
        )
        value_match = re.compile(block_pattern).match(text, header.end())
    else:
        value_match = _TRIPLE_QUOTED.match(text, target.end())
    if not value_match or not (header or "\n" in value_match[0]):
        return None
    start = value_match.start("body")
    body = value_match["body"].rstrip()
    return _concat_parts(text, [slice(start, start + len(body))], True)


def _parse_expression(
    text: str, position: int, symbols: dict[str, Constant]
) -> tuple[Constant | None, int]:
    """Parse concatenated terms into ``(constant, end_offset)``; a call makes the constant None."""
    if default := _SHELL_DEFAULT.match(text, position):
        return _parse_term(default, symbols), default.end()
    terms, in_parens = [], False
    if prefix := _FALLBACK_PREFIX.match(text, position):
        position = prefix.end()
        in_parens = bool(prefix["opened"])
    while term := _TERM.match(text, position):
        if term["call"]:
            return None, term.start("call")
        terms.append(_parse_term(term, symbols))
        position = term.end()
        continuation = in_parens and _LINE_CONTINUATION.match(text, position)
        separator = continuation or _CONCATENATION.match(text, position)
        if not separator or term["bare"] and not separator[0].strip():
            break
        position = separator.end()
    if len(terms) <= 1:
        return next(iter(terms), None), position
    return _concat_parts(text, terms, all(term.quoted for term in terms)), position


def _parse_term(term: re.Match, symbols: dict[str, Constant]) -> Constant:
    """Parse a literal, a reference to a known variable, or an interpolated string."""
    group = term.lastgroup
    if group == "bare" and term[group] in symbols:
        return symbols[term[group]]
    parts, (pos, end) = [], term.span(group)
    for reference in _INTERPOLATION.finditer(term.string, pos, end):
        if part := symbols.get(reference[reference.lastindex]):
            parts += [slice(pos, reference.start()), part]
            pos = reference.end()
    parts = [
        x
        for x in [*parts, slice(pos, end)]
        if isinstance(x, Constant) or x.start < x.stop
    ]
    only_references = all(isinstance(x, Constant) for x in parts)
    return _concat_parts(term.string, parts, group == "string" or only_references)
