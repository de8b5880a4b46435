"""Secret detection using regex patterns and data-flow tracking of assignments to sensitive names."""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelsift.llm.assignments import Assignment, parse_assignments
from reelsift.llm.corpus import text_or_empty
from reelsift.llm.text_arrays import make_text_udf

MIN_SCORE = 0.5

# Maps each regex-based kind to its pattern and the minimum length of the last group, which captures the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
KINDS = (*PATTERNS, "literal", "propagated")

# A standalone hex string is more often a checksum or a number than a credential.
CREDENTIAL_KINDS = tuple(kind for kind in KINDS if kind != "hex")

# Identifier suffixes (the last one or two words), keyed by how strongly they indicate a secret.
_SENSITIVE_SUFFIXES = {
    1.0: "password passwd passphrase pwd secret apikey secretkey privatekey accesskey signingkey encryptionkey",
    0.9: "token credential credentials authorization bearer",
    0.7: "pass auth dsn connectionstring salt",
    0.55: "key",
}
_SUFFIX_WEIGHTS = {
    suffix: weight
    for weight, suffixes in _SENSITIVE_SUFFIXES.items()
    for suffix in suffixes.split()
}

# Trailing words that do not change an identifier's meaning and are ignored when scoring it.
_QUALIFIERS = frozenset(
    "value val str raw plain hex base prod dev test live old new".split()
)

_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)null|none|true|false|change_?me|todo|redacted|your[ _-].*|<.*>|%.*%|%s|[x*.]{3,}"
)
_VARIABLE_PATTERN = re.compile(r"[^\W\d]+(?:[.-][^\W\d]+)*[.!?]*")

# Texts that do not match this pattern cannot produce a finding of any kind and are skipped.
_PREFILTER_PATTERN = r"""[:=]|AKIA|[0-9a-f]{16}|</|["'`]\s*,"""
_FULL_SCORE_LENGTH = 12


class SecretFinding(NamedTuple):
    kind: str
    start: int
    end: int
    secret_start: int
    name: str | None
    score: float


_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, secret_start: long, name: string, score: double>>"
_FIELD_TYPES = (
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.int64(),
    pa.string(),
    pa.float64(),
)


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a `secrets` column with each text's findings, sorted by `start` and then by kind in `KINDS` order.

    A regex-based finding spans the whole match, and the secret itself begins at `secret_start`.
    A "literal" is assigned directly to a sensitive `name`; a "propagated" one reaches it through other
    variables. Both require a `score` of at least `min_score` and are omitted if an "assign" match already
    covers them. Offsets are in code points and end-exclusive. Findings do not include the secret values.

    Null or empty texts have no findings. Duplicate rows are scanned independently.
    """
    return docs.withColumn(
        "secrets",
        make_text_udf(partial(_scan_batch, min_score=min_score), _FINDINGS_SCHEMA)(
            text_or_empty()
        ),
    )


def mask_secrets(
    docs: DataFrame,
    kinds: Sequence[str] = CREDENTIAL_KINDS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask with asterisks the secrets of the given `kinds` that `scan_secrets` finds in `text`. Null texts become empty."""
    mask_batch = partial(mask_texts, kinds=kinds, min_score=min_score)
    return docs.withColumn("text", make_text_udf(mask_batch, "string")(text_or_empty()))


def mask_texts(
    texts: pa.Array,
    kinds: Sequence[str] = CREDENTIAL_KINDS,
    min_score: float = MIN_SCORE,
) -> pa.Array:
    raw_texts = texts.cast(pa.binary())
    is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    masked_texts = []
    for raw_text in raw_texts.filter(is_candidate).to_pylist():
        text = raw_text.decode(errors="surrogateescape")
        parts = []
        cursor = 0
        findings = find_secrets(text, min_score)
        for start, end in sorted(
            (finding.secret_start, finding.end)
            for finding in findings
            if finding.kind in kinds
        ):
            parts += [text[cursor:start], "*" * (end - max(start, cursor))]
            cursor = max(cursor, end)
        masked_texts.append(
            "".join([*parts, text[cursor:]]).encode(errors="surrogateescape")
        )
    return pc.replace_with_mask(
        raw_texts, is_candidate, pa.array(masked_texts, pa.binary())
    ).view(pa.string())


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[SecretFinding]:
    regex_findings = [
        SecretFinding(
            kind,
            *match.span(),
            match.start(match.lastindex),
            match[1] if kind == "assign" else None,
            1.0
        )
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    assign_spans = {
        (finding.secret_start, finding.end)
        for finding in regex_findings
        if finding.kind == "assign"
    }
    literal_findings = [
        finding
        for finding in _find_sensitive_literals(text, min_score)
        if (finding.start, finding.end) not in assign_spans
    ]
    return sorted(
        regex_findings + literal_findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def name_sensitivity(name: str) -> float:
    """Score an identifier from 0 to 1 by its suffix: `dbPassword` is sensitive, but `password_file` is not."""
    words = [word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(name)]
    while len(words) > 1 and words[-1] in _QUALIFIERS:
        words.pop()
    return max(
        _SUFFIX_WEIGHTS.get("".join(words[-n_words:]), 0.0) for n_words in (1, 2)
    )


def _scan_batch(texts: pa.Array, min_score: float) -> pa.Array:
    findings = [[]] * len(texts)
    for row_index in np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ):
        findings[row_index] = find_secrets(
            texts[row_index].as_buffer().to_pybytes().decode(errors="replace"),
            min_score,
        )
    return pa.array(
        findings, pa.list_(pa.struct(zip(SecretFinding._fields, _FIELD_TYPES)))
    )


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[SecretFinding]:
    """Yield the literals that flow into sensitive names. Each is reported once, under the first such name."""
    visited = {}
    for assignment in parse_assignments(text):
        score = name_sensitivity(assignment.name) * _secret_likelihood(assignment, text)
        stack = [assignment.value] if score > 0 and score >= min_score else []
        while stack:
            value = stack.pop()
            if id(value) in visited:
                continue
            visited[id(value)] = value
            stack += value.references
            kind = "literal" if value is assignment.value else "propagated"
            for start, end in value.literals:
                if not _PLACEHOLDER_PATTERN.fullmatch(text, start, end):
                    yield SecretFinding(kind, start, end, start, assignment.name, score)


def _secret_likelihood(assignment: Assignment, text: str) -> float:
    """Score a value from 0 to 1 by its length. Unquoted words score 0, as they are likely prose or variable names."""
    literals = assignment.value.literals
    if (
        not assignment.quoted
        and literals
        and all(_VARIABLE_PATTERN.fullmatch(text, *literal) for literal in literals)
    ):
        return 0.0
    return min(1.0, assignment.value.length / _FULL_SCORE_LENGTH)
