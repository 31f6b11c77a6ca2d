"""Parse assignments in source code and configuration, and score the assigned literals as potential secrets.

One grammar covers the syntax that common languages and formats share: ``name = value`` with ``=``, ``:``, ``:=`` or
``=>``, quoted or subscripted names, type annotations, ``#define`` and ``ENV``, ``<name>value</name>``, and a ``name``
entry followed by a ``value`` entry. A value is one or more concatenated terms: quoted literals, indented blocks, bare
words and references to previously assigned names. A literal may contain references or nested assignments.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

MIN_SECRET_LENGTH = 6

# How strongly a word in a name suggests that the value is a secret.
SENSITIVE_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "pwd": 1.0,
    "secret": 1.0,
    "apikey": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "token": 0.9,
    "auth": 0.7,
    "pass": 0.7,
}
# Words that make a name sensitive when followed by "key".
KEY_KINDS = frozenset(
    {"access", "account", "api", "encryption", "master", "private", "signing"}
)
# Name suffixes that indicate metadata about a secret rather than the secret itself.
METADATA_WORDS = frozenset(
    {
        "count",
        "dir",
        "env",
        "field",
        "file",
        "header",
        "id",
        "label",
        "length",
        "name",
        "path",
        "prompt",
        "type",
        "url",
    }
)

_NAME = r"[A-Za-z_][\w.-]*+"
_ANNOTATION = r"(?::[ \t]*+[A-Za-z_&][\w\[\]]*+[ \t]++|(?:\[\d*+\]|string)[ \t]*+)"
_TARGET = re.compile(
    rf"""<(?P<tag>{_NAME})>(?P<content>[^<>\n]++)</(?P=tag)>
       | (?:\#define|\bENV)[ \t]++(?P<declared>{_NAME})[ \t]++(?![:=])
       | (?<![\w.-])-*+(?P<name>{_NAME})["']?\]?[ \t]*+(?:{_ANNOTATION}?=(?![=~>])|:=|=>|:(?![:/]))[ \t]*+""",
    re.ASCII | re.VERBOSE,
)
_TERM = re.compile(
    r"""[bfruBFRU]{0,2}(?P<fence>"{3}|'{3})(?P<fenced>(?:\\[\s\S]|(?!(?P=fence))[^\\])*+)(?P=fence)
      | (?:\(\s*+)?[bfruBFRU]{0,2}(?P<quote>["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
      | (?P<bare>(?:\$\{\w++\}|[^\s"'`,;&<>()\[\]{}])++)(?P<call>[(\[])?""",
    re.VERBOSE,
)
_BLOCK = re.compile(
    r"[|>][+-]?[ \t\r]*+\n(?P<indent>[ \t]++)(?P<lines>[^\r\n]++(?:\r?\n(?P=indent)[^\r\n]++)*+)"
)
_CONCAT_OPERATOR = re.compile(r"[ \t]*+\+\s*+|[ \t]++\.[ \t]++")
_CONCAT_IN_BRACKETS = re.compile(r"""\s*+(?:\+\s*+|(?=[bfruBFRU]{0,2}["']))""")
_FORMATTING = re.compile(r"\r?\n[ \t]*+|-----(?:BEGIN|END) [A-Z ]++-----")
_REFERENCE = re.compile(r"\$\{(\w+)\}|\$(\w+)|\{(\w+)\}")
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"^(\$\w+$|\$?\{|<.*>$|%\()|changeme|example|placeholder|redacted|your[_ -]",
    re.IGNORECASE,
)


class _Statement(NamedTuple):
    """A parsed assignment: its target name and a ``(start, end, is_quoted)`` tuple for each term."""

    name: str
    terms: list[tuple[int, int, bool]]


class ScoredLiteral(NamedTuple):
    """A literal's span in the text, the most sensitive name it flows into, and its score from 0 to 1."""

    start: int
    end: int
    name: str
    score: float


@dataclass
class _Assignment:
    """Summary of an assigned value. The value is never expanded, as repeated concatenation could exhaust memory."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[_Assignment] = field(default_factory=list)
    length: int = 0
    characters: frozenset[str] = frozenset()
    score: float = 0.0

    def grow(self, length: int, characters: frozenset[str]) -> None:
        self.length = min(self.length + length, MIN_SECRET_LENGTH)
        self.characters |= characters


def score_literals(text: str) -> list[ScoredLiteral]:
    """Score every literal assigned to a sensitive name, directly or through other constants.

    A forward pass resolves each reference to the name's latest assignment. A backward pass propagates each
    assignment's score to its sources. Both are linear in the length of the text.
    """
    assignments, constants = [], {}
    for name, terms in _pair_key_value_entries(
        text, _parse_statements(text, 0, len(text))
    ):
        assignment = _Assignment(name)
        for start, end, is_quoted in terms:
            sources, content = _resolve_term(text[start:end], is_quoted, constants)
            for source in sources:
                assignment.sources.append(source)
                assignment.grow(source.length, source.characters)
            if (
                content
                and not _PLACEHOLDER.search(content)
                and (is_quoted or any(map(str.isdigit, content)))
            ):
                assignment.literals.append((start, end))
                assignment.grow(len(content), frozenset(content))
        assignment.score = name_sensitivity(name) * _score_secret_plausibility(
            assignment
        )
        assignments.append(assignment)
        constants[name] = assignment

    scored = []
    for assignment in reversed(assignments):
        for source in assignment.sources:
            if assignment.score > source.score:
                source.name, source.score = assignment.name, assignment.score
        if assignment.score:
            scored += [
                ScoredLiteral(*span, assignment.name, assignment.score)
                for span in assignment.literals
            ]
    return sorted(literal for literal in scored if literal.end > literal.start)


def name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    is_sensitive_key = any(
        word in KEY_KINDS and next_word == "key"
        for word, next_word in zip(words, words[1:])
    )
    return max(
        SENSITIVE_WORDS["apikey"] * is_sensitive_key,
        *(SENSITIVE_WORDS.get(word, 0.0) for word in words),
    )


def _score_secret_plausibility(value: _Assignment) -> float:
    """Score a value by its number of character classes, penalizing prose. Short or near-uniform values score 0."""
    if value.length < MIN_SECRET_LENGTH or len(value.characters) < 3:
        return 0.0
    char_classes = {
        (char.islower(), char.isupper(), char.isdigit())
        for char in value.characters - {" "}
    }
    return min(1.0, 0.4 + 0.2 * len(char_classes)) * (
        0.4 if " " in value.characters and len(char_classes) > 1 else 1.0
    )


def _resolve_term(
    term: str, is_quoted: bool, constants: Mapping[str, _Assignment]
) -> tuple[list[_Assignment], str]:
    """Return the constants a term references, and its text with those references and any formatting removed."""
    if not is_quoted and term in constants:
        return [constants[term]], ""
    names = (reference[reference.lastindex] for reference in _REFERENCE.finditer(term))
    sources = [constants[name] for name in names if name in constants]
    return sources, _FORMATTING.sub("", _REFERENCE.sub("", term) if sources else term)


def _parse_statements(text: str, position: int, end: int) -> Iterator[_Statement]:
    """Yield the assignments in ``text[position:end]``. Function calls are not treated as terms.

    Secrets may contain any characters, so they are not parsed further. Other values may be assignments themselves,
    as in ``env: DB_PASS=...``, or contain them inside quotes, as in a connection string. Recursion depth is bounded
    by the number of quote styles.
    """
    while target := _TARGET.search(text, position, end):
        position = target.end()
        name = target["tag"] or target["declared"] or target["name"]
        is_sensitive = name_sensitivity(name) > 0
        if target["tag"]:
            yield _Statement(name, [(*target.span("content"), True)])
            continue
        if is_sensitive and (block := _BLOCK.match(text, position, end)):
            position = block.end()
            yield _Statement(name, [(*block.span("lines"), True)])
            continue
        terms = []
        concat_pattern = (
            _CONCAT_IN_BRACKETS if text.startswith("(", position) else _CONCAT_OPERATOR
        )
        while (is_sensitive or not _TARGET.match(text, position, end)) and (
            term := _TERM.match(text, position, end)
        ):
            position = term.end()
            is_quoted = term["bare"] is None
            span = term.span(
                "fenced" if term["fence"] else "quoted" if is_quoted else "bare"
            )
            if not term["call"]:
                terms.append((*span, is_quoted))
            if is_quoted and not is_sensitive:
                yield from _parse_statements(text, *span)
            if not (concat_match := concat_pattern.match(text, position, end)):
                break
            position = concat_match.end()
        yield _Statement(name, terms)


def _pair_key_value_entries(
    text: str, statements: Iterable[_Statement]
) -> Iterator[_Statement]:
    """Rename each ``value`` entry to the value of the ``name`` or ``key`` entry immediately before it."""
    pending_key = None
    for name, terms in statements:
        yield _Statement(
            pending_key if pending_key and name.lower() == "value" else name, terms
        )
        pending_key = (
            text[terms[0][0] : terms[0][1]]
            if name.lower() in ("name", "key") and len(terms) == 1
            else None
        )
