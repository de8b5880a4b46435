"""Document quality filtering based on repetition counts and line-level boilerplate classification.

A conditional random field (CRF) labels the lines of a document jointly, so a short line surrounded by
prose is still content, while an ordinary line inside a menu is boilerplate. Inference needs no shuffle.
"""

import logging
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, xxhash64

from reelsift.kernels.arrays import positions_in_runs, to_list_array
from reelsift.llm.corpus import (
    sample_labelled_documents,
    text_or_empty,
    with_struct_fields,
)
from reelsift.llm.line_crf import LineCrf
from reelsift.llm.text_arrays import (
    WordSpans,
    byte_lengths,
    range_coverage_mask,
    concatenated_bytes,
    segment_sums,
    mix_hash64,
    split_words,
    window_start_mask,
    make_text_udf,
    to_struct,
    window_hashes,
)

_LOG = logging.getLogger(__name__)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MIN_CONTENT_FRACTION = 0.5

MAX_TRAINING_DOCUMENTS = 4000
MAX_TRAINING_LINES = 32_000

# Line features and their initial weights for training. Positive weights favour boilerplate.
_PRIOR_WEIGHTS = {
    "constant": -2.0,
    "symbol_share": 12.0,
    "capital_share": 3.0,
    "digit_share": 3.0,
    "letterless_words": 5.0,
    "stuttered_words": 5.0,
    "repeats_a_line": 2.0,
    "shortness": 2.0,
    "ends_a_sentence": -1.0,
    "is_notice": 6.0,
}
DEFAULT_LINE_MODEL = LineCrf(tuple(_PRIOR_WEIGHTS.values()), switch=-1.5)

# Phrases typical of legal and navigation notices.
_LEGAL_NOTICE_PATTERN = r"all rights reserved|copyright|(licensed|released) under|privacy policy|terms of (use|service)|uses cookies"
_MAX_NOTICE_WORDS = 15

# Byte classes to count. Every byte except a UTF-8 continuation byte counts as a character.
_BYTE_CLASSES = {
    "characters": bytes([*range(0x80), *range(0xC0, 0x100)]),
    "letters": bytes(
        [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xE2), *range(0xE3, 0xF0)]
    ),
    "capitals": bytes(range(0x41, 0x5B)),
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>",
}
_BYTE_CLASS_MASKS = {
    byte_class: np.isin(np.arange(256), list(members))
    for byte_class, members in _BYTE_CLASSES.items()
}

_LINES_PER_RUN = 8
_LINES_PER_CHAIN = 32
_QUALITY_RESULT_SCHEMA = """struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    base_failed: boolean, kept: boolean, content_share: double, boilerplate_lines: array<int>>"""


class _LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch. `per_text` counts lines per text; the other fields are per line."""

    per_text: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def assess_quality(
    docs: DataFrame,
    model: LineCrf = DEFAULT_LINE_MODEL,
    min_content_share: float = MIN_CONTENT_FRACTION,
) -> DataFrame:
    """Add quality metrics, line labels and a `kept` flag to each document.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`),
    `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words` (words in repeated
    5-grams). `base_failed` is true if there are fewer than ten words or over 20% of them are repeated.
    `boilerplate_lines` holds zero-based line numbers, and `content_share` is the fraction of `word_chars`
    outside those lines. A document is kept if it passes the base rules and reaches `min_content_share`.

    Null or blank texts have zero counts and are not kept. Duplicate rows are assessed independently.
    """
    assess_batch = partial(
        _assess_quality_batch, model=model, min_content_share=min_content_share
    )
    return with_struct_fields(
        docs, make_text_udf(assess_batch, _QUALITY_RESULT_SCHEMA)(text_or_empty())
    )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> LineCrf:
    """Train the line classifier on up to `max_lines` lines from `max_documents` documents with a quality `label`.

    Lines inherit their document's label, except that short notices are always boilerplate. Runs of lines
    from different documents are concatenated so that the training sequences contain label transitions.
    Returns the untrained default model unless the sample contains both good and bad documents.
    """
    n_features = len(_PRIOR_WEIGHTS)
    feature_runs = make_text_udf(_extract_feature_runs, "array<array<float>>")(
        col("text")
    )
    sample = (
        sample_labelled_documents(docs, labels, max_documents)
        .select("label", xxhash64("text").alias("seed"), feature_runs.alias("runs"))
        .select("label", "seed", posexplode("runs").alias("place", "run"))
        .orderBy(xxhash64("seed", "place", "label"))
        .limit(max_lines // _LINES_PER_RUN)
        .toArrow()
    )
    if len(sample["label"].unique()) < 2:
        _LOG.warning(
            "The labels lack good or bad documents, so the line model stays untrained"
        )
        return DEFAULT_LINE_MODEL
    features = (
        pc.list_flatten(sample["run"]).to_numpy().astype(float).reshape(-1, n_features)
    )
    run_lengths = pc.list_value_length(sample["run"]).to_numpy() // n_features
    in_bad_document = np.repeat(sample["label"].to_numpy() == 0, run_lengths)
    is_boilerplate = in_bad_document | (
        features[:, list(_PRIOR_WEIGHTS).index("is_notice")] > 0
    )
    chain_indices = np.resize(
        np.arange(len(is_boilerplate)),
        (-(-len(is_boilerplate) // _LINES_PER_CHAIN), _LINES_PER_CHAIN),
    ).T
    return DEFAULT_LINE_MODEL.fitted(
        features[chain_indices], is_boilerplate[chain_indices]
    )


def _assess_quality_batch(
    texts: pa.Array, model: LineCrf, min_content_share: float
) -> pa.Array:
    lines = _extract_line_features(texts)
    is_boilerplate = model.viterbi(lines.features, lines.per_text)
    totals = {
        name: segment_sums(counts, lines.per_text)
        for name, counts in lines.counts.items()
    }
    n_words = totals["n_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * totals["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    content_share = segment_sums(
        lines.counts["word_chars"] * ~is_boilerplate, lines.per_text
    ) / np.maximum(totals["word_chars"], 1)
    return to_struct(
        **totals,
        base_failed=base_failed,
        kept=~base_failed & (content_share >= min_content_share),
        content_share=content_share,
        boilerplate_lines=to_list_array(
            lines.numbers[is_boilerplate].astype(np.int32),
            segment_sums(is_boilerplate, lines.per_text),
        ),
    )


def _extract_feature_runs(texts: pa.Array) -> pa.Array:
    """Return each text's line features, split into runs of up to `_LINES_PER_RUN` consecutive lines."""
    lines = _extract_line_features(texts)
    n_runs = -(-lines.per_text // _LINES_PER_RUN)
    run_lengths = np.minimum(
        np.repeat(lines.per_text, n_runs) - positions_in_runs(n_runs) * _LINES_PER_RUN,
        _LINES_PER_RUN,
    )
    return to_list_array(
        to_list_array(
            lines.features.astype(np.float32).ravel(), run_lengths * len(_PRIOR_WEIGHTS)
        ),
        n_runs,
    )


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    line_lists = pc.split_pattern(texts, "\n")
    all_lines = line_lists.flatten()
    n_lines = line_lists.value_lengths().to_numpy()
    words = split_words(all_lines)
    has_words = words.counts > 0
    lines = all_lines.filter(has_words)
    n_words = words.counts[has_words]
    lines_per_text = segment_sums(has_words, n_lines)

    vocab_bytes = concatenated_bytes(words.vocabulary)
    vocab_lengths = byte_lengths(words.vocabulary)
    word_stats = {
        byte_class: segment_sums(mask.take(vocab_bytes), vocab_lengths)
        for byte_class, mask in _BYTE_CLASS_MASKS.items()
    }
    word_stats["letterless"] = word_stats.pop("letters") == 0
    line_stats = {
        name: segment_sums(counts.take(words.ids), n_words)
        for name, counts in word_stats.items()
    }
    last_bytes = vocab_bytes[np.cumsum(vocab_lengths) - 1][
        words.ids[np.cumsum(n_words) - 1]
    ]
    is_notice = pc.match_substring_regex(
        lines, _LEGAL_NOTICE_PATTERN, ignore_case=True
    ).to_numpy(zero_copy_only=False)
    is_duplicate = _is_duplicate_line(lines, lines_per_text)
    equals_next_word = (np.diff(words.ids, append=-1) == 0) & window_start_mask(
        n_words, 2
    )
    features = {
        "constant": np.ones(len(lines)),
        "symbol_share": line_stats["symbols"] / np.maximum(line_stats["characters"], 1),
        "capital_share": line_stats["capitals"]
        / np.maximum(line_stats["characters"], 1),
        "digit_share": line_stats["digits"] / np.maximum(line_stats["characters"], 1),
        "letterless_words": line_stats["letterless"] / n_words,
        "stuttered_words": segment_sums(equals_next_word, n_words) / n_words,
        "repeats_a_line": is_duplicate,
        "shortness": 1 / n_words,
        "ends_a_sentence": np.isin(last_bytes, list(b".!?")),
        "is_notice": is_notice & (n_words <= _MAX_NOTICE_WORDS),
    }
    counts = {
        "n_words": n_words,
        "word_chars": line_stats["characters"],
        "n_symbols": line_stats["symbols"],
        "n_dup_lines": is_duplicate,
        "n_repeat_words": segment_sums(
            _in_repeated_window(words, segment_sums(n_words, lines_per_text)), n_words
        ),
    }
    feature_matrix = np.column_stack([features[name] for name in _PRIOR_WEIGHTS])
    return _LineFeatures(
        lines_per_text, positions_in_runs(n_lines)[has_words], counts, feature_matrix
    )


def _is_duplicate_line(lines: pa.Array, lines_per_text: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same text."""
    keys = (
        np.repeat(np.arange(len(lines_per_text)), lines_per_text) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _in_repeated_window(words: WordSpans, words_per_text: np.ndarray) -> np.ndarray:
    """Return a mask of the words in an n-gram that repeats within its text. N-grams are compared by 64-bit hash."""
    text_word_hashes = mix_hash64(
        np.repeat(np.arange(len(words_per_text)), words_per_text)
        * len(words.vocabulary)
        + words.ids
    )
    window_starts = np.flatnonzero(window_start_mask(words_per_text, REPEAT_WINDOW))
    hashes = window_hashes(text_word_hashes, REPEAT_WINDOW)[window_starts]
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = np.sort(
        window_starts[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    )
    return range_coverage_mask(
        repeated_starts, repeated_starts + REPEAT_WINDOW, len(words.ids)
    )
