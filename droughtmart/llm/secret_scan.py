"""Detect and redact credentials: matches of three fixed patterns, and literals assigned to sensitive names."""

import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from droughtmart.llm.assignments import SENSITIVE_WORDS, score_literals
from droughtmart.llm.texts import make_text_udf

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")
MASK = "[REDACTED]"

_ASSIGNMENT_PATTERN = r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Base kind -> (pattern, capture group containing the secret, minimum secret length).
_BASE_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
# Every finding requires a match of this pattern, so one linear scan can prefilter a whole batch.
_PREFILTER_PATTERN = rf"AKIA|[0-9a-f]{{16}}|(?i:{'|'.join(SENSITIVE_WORDS)}|connection)"
_FINDINGS_SCHEMA = "array<struct<kind string, start bigint, end bigint, secret_start bigint, score double>>"


class Finding(NamedTuple):
    """A matched span in code points, end exclusive. The secret value begins at ``secret_start``, after any name."""

    kind: str
    start: int
    end: int
    secret_start: int
    score: float


def find_secrets(text: str, threshold: float) -> list[Finding]:
    """Return the findings in a text, sorted by start and then kind. Findings of different kinds may overlap."""
    findings = [
        Finding(kind, *match.span(), match.start(group), 1.0)
        for kind, (pattern, group, min_length) in _BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    findings += (
        Finding("literal", s, end, s, score)
        for s, end, score in score_literals(text)
        if score > threshold
    )
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _find_secrets_in_batch(texts: pa.Array, threshold: float) -> list[list[Finding]]:
    is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        find_secrets(texts[row].as_py(), threshold) if is_candidate[row] else []
        for row in range(len(texts))
    ]


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in findings
    ):
        if start >= cursor:
            parts += (text[cursor:start], MASK)
        cursor = max(cursor, end)
    return "".join((*parts, text[cursor:]))


def with_secrets(docs: DataFrame, threshold: float = 0.45) -> DataFrame:
    """Add a ``secrets`` column listing every ``Finding`` in ``text``.

    The base kinds are a sensitive keyword with a value of at least 12 characters (``assign``), a cloud access key ID
    (``access``) and 16 or more hexadecimal digits (``hex``). A ``literal`` is a constant that flows into a sensitive
    name, directly or through variables, concatenation or interpolation, and scores above ``threshold``.

    Each row is scanned independently and returned once, so empty input returns no rows. Null or empty texts get an
    empty list. Texts and values are scanned in full regardless of length.
    """
    fields = zip(
        Finding._fields,
        (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()),
        strict=True,
    )
    arrow_type = pa.list_(pa.struct(list(fields)))
    scan_udf = make_text_udf(
        lambda texts: pa.array(_find_secrets_in_batch(texts, threshold), arrow_type),
        _FINDINGS_SCHEMA,
    )
    return docs.withColumn("secrets", scan_udf("text"))


def redact_secrets(docs: DataFrame, threshold: float = 0.45) -> DataFrame:
    """Replace each secret that ``with_secrets`` finds in ``text`` with ``MASK``. Overlapping secrets share one mask.

    Names and all other text are preserved, null texts stay null, and each row is returned once.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = zip(
            texts.to_pylist(), _find_secrets_in_batch(texts, threshold), strict=True
        )
        return pa.array(
            [
                _redact_text(text, findings) if findings else text
                for text, findings in scanned
            ],
            pa.string(),
        )

    return docs.withColumn("text", make_text_udf(redact_batch, "string")("text"))
