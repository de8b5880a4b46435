"""Format-preserving pseudonymization of personally identifiable information (PII).

Email addresses, IBANs, card, social security and phone numbers, IPv4 addresses and dates are
validated and then permuted within their format using a secret key. The mapping is deterministic
across documents and runs, never gives different values the same pseudonym, and needs no lookup
table or shuffle.
"""

import logging
import re
import secrets

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from reelsift.llm.corpus import text_or_empty, with_struct_fields
from reelsift.llm.feistel import FeistelCipher
from reelsift.llm.pii_formats import FORMATS
from reelsift.llm.secret_scan import mask_texts
from reelsift.llm.text_arrays import make_text_udf, to_struct

_LOG = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.reelsift.pii.secret"

# A match must not be part of a longer word or number, although a date may be followed by a time.
_START = r"(?<![^\W_])(?<!\d\.)"
_END = r"(?:(?=T\d\d:)|(?![^\W_]|\.\d))"
_PATTERNS = {
    kind: re.compile(f"(?:{pattern}){_END}", re.ASCII)
    for kind, (pattern, _) in FORMATS.items()
}
_ANY_PII_PATTERN = re.compile(
    f"{_START}(?:{'|'.join(pattern.pattern for pattern in _PATTERNS.values())})",
    re.ASCII,
)
_HYPHEN_IN_NUMBER = re.compile(r"(?<=\d-)|(?=-\d)")

_RESULT_SCHEMA = (
    "struct<text: string, pii: array<struct<kind: string, start: long, end: long>>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def pseudonymize(docs: DataFrame, key: bytes, mask_secrets: bool = False) -> DataFrame:
    """Replace the PII in `text`, and add a `pii` column with the kind and code-point span of each replacement.

    Replacements preserve length, except for full month names. Values that fail validation, such as a card number
    with a wrong check digit, are left unchanged. A null text becomes empty, and duplicate rows get identical results.

    If `mask_secrets` is set, `secret_scan.mask_secrets` is applied first, in the same Python worker to avoid a second one.
    """
    return _pseudonymize_documents(docs, FeistelCipher(key), mask_secrets)


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymize` with the same key, unless a pseudonym happens to form a valid value with adjacent text."""
    return _pseudonymize_documents(docs, FeistelCipher(key, inverse=True))


def get_session_key(spark: SparkSession) -> bytes:
    """Return the key in `spark.reelsift.pii.secret`. If it is unset, generate a random key for this session."""
    if not spark.conf.get(SECRET_CONFIG_KEY, None):
        _LOG.warning(
            "%s is not set, so pseudonyms will not match those of any other run",
            SECRET_CONFIG_KEY,
        )
        spark.conf.set(SECRET_CONFIG_KEY, secrets.token_hex(32))
    return spark.conf.get(SECRET_CONFIG_KEY).encode()


def pseudonymize_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with every valid PII value replaced, and the spans of the replacements in the output."""
    parts = []
    spans = []
    n_read = 0
    n_written = 0
    pos = 0
    while match := _ANY_PII_PATTERN.search(text, pos):
        start, pos = match.start(), match.start() + 1
        if valid_match := _match_valid_value(text, start, cipher):
            kind, pos, pseudonym = valid_match
            parts += [text[n_read:start], pseudonym]
            n_read, n_written = pos, n_written + start - n_read + len(pseudonym)
            spans.append((kind, n_written - len(pseudonym), n_written))
    return "".join([*parts, text[n_read:]]), spans


def _match_valid_value(
    text: str, start: int, cipher: FeistelCipher
) -> tuple[str, int, str] | None:
    """Return the kind, end offset and pseudonym of the valid value at `start`, or None.

    An invalid match is retried without its last space-separated group.
    """
    for kind, pattern in _PATTERNS.items():
        limit = len(text)
        while limit > start and (match := pattern.match(text, start, limit)):
            # A hyphen between two dotted values denotes a range. Between other values it forms one longer number.
            is_standalone = "." in match[0] or not any(
                _HYPHEN_IN_NUMBER.match(text, boundary) for boundary in match.span()
            )
            if is_standalone and (pseudonym := FORMATS[kind][1](match[0], cipher)):
                return kind, match.end(), pseudonym
            limit = text.rfind(" ", start, match.end())
    return None


def _pseudonymize_documents(
    docs: DataFrame, cipher: FeistelCipher, mask_secrets: bool = False
) -> DataFrame:
    if not cipher.key:
        raise ValueError("the key must not be empty")
    pii_udf = make_text_udf(
        lambda texts: _pseudonymize_batch(
            mask_texts(texts) if mask_secrets else texts, cipher
        ),
        _RESULT_SCHEMA,
    )
    return with_struct_fields(docs, pii_udf(text_or_empty()))


def _pseudonymize_batch(texts: pa.Array, cipher: FeistelCipher) -> pa.Array:
    may_contain_pii = pc.match_substring_regex(texts, "[0-9@]")
    text_bytes = texts.cast(pa.binary())
    replacements = []
    spans = [[]] * len(texts)
    for row in np.flatnonzero(may_contain_pii):
        text, spans[row] = pseudonymize_text(
            text_bytes[row].as_py().decode(errors="surrogateescape"), cipher
        )
        replacements.append(text.encode(errors="surrogateescape"))
    pseudonymized = pc.replace_with_mask(
        text_bytes, may_contain_pii, pa.array(replacements, pa.binary())
    )
    return to_struct(
        text=pseudonymized.view(pa.string()), pii=pa.array(spans, _SPANS_ARROW_TYPE)
    )
