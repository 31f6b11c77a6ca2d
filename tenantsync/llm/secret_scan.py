"""Secret detection and redaction for text. Each runs in a single pass without a shuffle."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync.llm.assignments import score_literals
from tenantsync.llm.frames import valid_utf8_text

LITERAL = "literal"

# Regex detectors by kind: (pattern, capture group containing the secret, minimum secret length).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
KINDS = (*PATTERNS, LITERAL)

_SECRET_PREFILTER_PATTERN = r"[:=]|</|#define|ENV|AKIA|[0-9a-f]{32}"
_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "name": pa.string(),
        "score": pa.float64(),
        "match_start": pa.int32(),
    }
)


class Secret(NamedTuple):
    """A detected secret, with zero-based code point offsets and an exclusive ``end``. Only literals have a ``name``.

    The secret value begins at ``start``. The full match begins at ``match_start``, which for ``assign`` is the keyword.
    """

    kind: str
    start: int
    end: int
    name: str | None
    score: float
    match_start: int


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``secrets`` column, an array of (kind, start, end, name, score, match_start) structs.

    It contains the matches of PATTERNS and the literals that flow into a sensitive name and score at least
    ``min_score``, sorted by start and then by KINDS order. Spans of different kinds may overlap or be identical.
    Null or empty text produces an empty array. Every row, including duplicates, is scanned independently and in full.
    An existing ``secrets`` column is replaced and other columns are preserved. Empty input produces no rows.
    """

    @F.arrow_udf(
        "array<struct<kind: string, start: int, end: int, name: string, score: double, match_start: int>>"
    )
    def scan(texts: pa.Array) -> pa.Array:
        secrets = _map_candidate_texts(
            texts, lambda text: scan_text_for_secrets(text, min_score), []
        )
        return pa.array(secrets, pa.list_(_SECRET_TYPE))

    return docs.withColumn("secrets", scan(valid_utf8_text()))


def redact_secrets(
    docs: DataFrame, min_score: float = 0.5, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each span of ``text`` detected by :func:`find_secrets` with ``mask``.

    Overlapping or adjacent spans are merged. All rows are preserved.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted = _map_candidate_texts(
            texts,
            lambda text: _mask_secrets(
                text, scan_text_for_secrets(text, min_score), mask
            ),
            None,
        )
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", F.coalesce(redact(valid_utf8_text()), "text"))


def scan_text_for_secrets(text: str, min_score: float = 0.5) -> list[Secret]:
    literals = (
        literal for literal in score_literals(text) if literal.score >= min_score
    )
    secrets = [Secret(LITERAL, *literal, literal.start) for literal in literals]
    for kind, (pattern, group, min_length) in PATTERNS.items():
        matches = (
            match for match in pattern.finditer(text) if len(match[group]) >= min_length
        )
        secrets += [
            Secret(kind, *match.span(group), None, 1.0, match.start())
            for match in matches
        ]
    return sorted(secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind)))


def _map_candidate_texts(
    texts: pa.Array, func: Callable[[str], object], default: object
) -> list:
    """Apply ``func`` to texts that match the prefilter, and use ``default`` for the rest.

    Most prose can't match any detector, so prefiltering in Arrow avoids converting it to Python strings.
    """
    candidate_mask = pc.match_substring_regex(
        texts, _SECRET_PREFILTER_PATTERN
    ).to_pylist()
    return [
        func(texts[i].as_py()) if is_candidate else default
        for i, is_candidate in enumerate(candidate_mask)
    ]


def _mask_secrets(text: str, secrets: Iterable[Secret], mask: str) -> str:
    parts, masked_end = [], 0
    for secret in secrets:
        if secret.start > masked_end or not parts:
            parts += [text[masked_end : secret.start], mask]
        masked_end = max(masked_end, secret.end)
    return "".join([*parts, text[masked_end:]])
