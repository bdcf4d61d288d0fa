"""Find and redact credentials in texts.

Three regexes produce the base findings. The rest come from lexing the text as code or configuration
(`airledger.llm.kernels.assignments`), which also catches values with spaces or symbols, names
that the regexes don't list, and constants that propagate to a sensitive name through other variables.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.common.documents import text_bytes, unique_column_name
from airledger.llm.kernels.assignments import SENSITIVITY, Finding, find_secret_literals

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal", "constant")

# Match a value assigned to a sensitive name, a cloud access key id, and a long hex string.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_MIN_ASSIGNED_LENGTH = 6

_STEMS = [
    stem.encode()
    for stem in SENSITIVITY
    if not any(other in stem for other in SENSITIVITY.keys() - {stem})
]
_HEX_AS_ZEROS = bytes.maketrans(b"123456789abcdef", b"0" * 15)
_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
            "lead": pa.int64(),
        }
    )
)


def _may_hold_secret(raw: bytes) -> bool:
    """Cheaply check whether the text contains any of the substrings required for a finding."""
    lowered = raw.lower()
    if any(stem in lowered for stem in _STEMS) or (b"://" in raw and b"@" in raw):
        return True
    return b"AKIA" in raw or b"0" * 24 in raw.translate(_HEX_AS_ZEROS)


def _base_findings(text: str) -> Iterator[Finding]:
    for match in _ASSIGN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield Finding(
                "assign", *match.span(2), 1.0, lead=match.start(2) - match.start()
            )
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        yield from (
            Finding(kind, *match.span(), 1.0) for match in pattern.finditer(text)
        )


def scan_text(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return a text's findings sorted by start, then ``KINDS`` order, dropping lexer duplicates of base spans."""
    base_findings = list(_base_findings(text))
    base_spans = {(finding.start, finding.end) for finding in base_findings}
    lexer_findings = [
        f
        for f in find_secret_literals(text, min_score)
        if (f.start, f.end) not in base_spans
    ]
    return sorted(
        [*base_findings, *lexer_findings],
        key=lambda finding: (finding.start, KINDS.index(finding.kind)),
    )


def redact_text(text: str, marker: str, min_score: float = 0.5) -> str:
    """Replace each run of overlapping or adjacent findings with a single ``marker``."""
    parts, cursor = [], 0
    for finding in scan_text(text, min_score):
        if finding.start > cursor or not parts:
            parts += [text[cursor : finding.start], marker]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def _prefilter_texts(column: pa.Array) -> Iterator[str | None]:
    """Yield each decoded text that may contain a secret, and ``None`` for the others."""
    for value in column:
        raw = value.as_py()
        yield raw.decode(errors="replace") if _may_hold_secret(raw) else None


def secret_spans(min_score: float = 0.5) -> Column:
    """Return the text's findings as an array of structs with ``kind``, ``start``, ``end``, ``score`` and ``lead``."""

    def scan_batch(column: pa.Array) -> pa.Array:
        return pa.array(
            [
                scan_text(text, min_score) if text else []
                for text in _prefilter_texts(column)
            ],
            _SPANS,
        )

    return_type = (
        "array<struct<kind: string, start: long, end: long, score: double, lead: long>>"
    )
    return F.arrow_udf(scan_batch, return_type)(text_bytes())


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``secrets`` column with the findings in each text, without a shuffle.

    A finding covers the secret value, not the name before it; the full match of an ``assign``
    starts ``lead`` characters earlier, at that name. Offsets are in code points, and ends
    are exclusive. Findings of different kinds may overlap. Base findings score 1, and lexer findings
    must score at least ``min_score``. Null and empty texts have no findings. Rows are scanned
    independently, regardless of id. Texts are never truncated, and empty input gives empty output.
    An existing ``secrets`` column is replaced, and all other columns pass through.
    """
    return docs.withColumn("secrets", secret_spans(min_score))


def redact_secrets(
    docs: DataFrame,
    marker: str = "<SECRET>",
    min_score: float = 0.5,
    length_column: str | None = None,
) -> DataFrame:
    """Replace the findings of `find_secrets` with ``marker``, and set ``length_column`` to the new character count.

    Rows without findings, including those with a null text, are unchanged.
    """

    def redact_batch(column: pa.Array) -> pa.Array:
        pairs = (
            (text, text and redact_text(text, marker, min_score))
            for text in _prefilter_texts(column)
        )
        return pa.array(
            [None if redacted == text else redacted for text, redacted in pairs],
            pa.string(),
        )

    redacted_col = unique_column_name(docs, "redacted")
    length_update = (
        {length_column: F.coalesce(F.length(redacted_col), length_column)}
        if length_column
        else {}
    )
    scanned_df = docs.withColumn(
        redacted_col, F.arrow_udf(redact_batch, "string")(text_bytes())
    )
    return scanned_df.withColumns(
        {"text": F.coalesce(redacted_col, "text"), **length_update}
    ).drop(redacted_col)
