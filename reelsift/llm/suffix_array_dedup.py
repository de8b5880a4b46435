"""Byte-level substring deduplication using longest-previous-factor arrays.

No corpus-wide suffix array is needed. Candidate passages are partitioned into shards by route key
(see `passages`), and each shard concatenates its distinct passages in corpus order. A position whose
longest previous factor meets the threshold is the start of a duplicate of earlier text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from reelsift.llm.passages import (
    SPANS_SCHEMA,
    MatchCandidates,
    Windows,
    byte_units,
    apply_span_removal,
    find_repeated_spans,
    shard_reference_passages,
)
from reelsift.llm.suffix_array import SuffixArray
from reelsift.llm.text_arrays import byte_lengths, concatenated_bytes
from reelsift.sources.workspace import Materializer

MIN_BYTES = 400

_SHARD_BYTES = 64 << 10


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, keep_first: bool = True
) -> DataFrame:
    """Remove every byte in a substring of `min_bytes` UTF-8 bytes that also occurs earlier in the corpus.

    If `keep_first` is false, the first occurrence is removed as well. Adds `spans` (the maximal removed
    ranges) and `kept_bytes`, which may begin or end in the middle of a multi-byte character. Matches
    may overlap but never cross document boundaries, and are computed on the original input.

    The corpus is ordered by `doc_id` with nulls last, then by the SHA-256 of the text. Rows with the same
    id and text get the same result if `keep_first` is true, and count as duplicates of each other
    otherwise. Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged.
    """
    windows = Windows(byte_units, min_bytes, anchor=max(1, min_bytes // 4))

    def match_shard(shard: pa.Table) -> pa.Table:
        shard = shard.take(
            shard["first_site"]
            .combine_chunks()
            .to_numpy(zero_copy_only=False)
            .argsort()
        )
        passages = shard["passage"].combine_chunks()
        spans = windows.spans(
            passages, _longest_factors(passages, keep_first) >= min_bytes
        )
        return shard.select(
            ["route", "passage_id", "n_sites", "first_site"]
        ).append_column("spans", spans)

    def match_candidates(
        candidates: MatchCandidates, materialize: Materializer
    ) -> DataFrame:
        first_occurrence = F.min(_corpus_sort_key()).alias("first_site")
        shards = shard_reference_passages(
            candidates.sites, candidates.shard(_SHARD_BYTES), first_occurrence
        )
        schema = f"route long, passage_id long, n_sites long, first_site binary, spans {SPANS_SCHEMA}"
        matches = materialize(
            shards.groupBy("shard")
            .applyInArrow(match_shard, schema)
            .filter("n_sites > 1 OR size(spans) > 0")
        )
        # A shard holds one occurrence of each passage. The others are exact duplicates and are removed in full.
        is_duplicate = (
            _corpus_sort_key() != col("first_site")
            if keep_first
            else col("n_sites") > 1
        )
        spans = when(
            is_duplicate, expr("array(struct(0 AS start, n_bytes AS end))")
        ).otherwise(col("spans"))
        return candidates.sites.join(matches, ["route", "passage_id"]).select(
            "key", "start", spans.alias("spans")
        )

    docs_with_spans = find_repeated_spans(docs, windows, match_candidates, keep_first)
    return docs_with_spans.withColumn(
        "kept_bytes", apply_span_removal(lambda texts, kept: kept, "binary")
    )


def _corpus_sort_key() -> Column:
    """Build a binary sort key that orders occurrences by document id (nulls last), text hash and start offset."""
    unsigned_id = "coalesce(first_doc_id ^ shiftleft(1L, 63), -1L)"
    return expr(
        f"concat(unhex(lpad(hex({unsigned_id}), 16, '0')), key, unhex(lpad(hex(start), 8, '0')))"
    )


def _longest_factors(passages: pa.Array, earlier_only: bool) -> np.ndarray:
    """Return the longest match length at each byte. A unique sentinel after each passage stops matches from crossing it."""
    end_offsets = np.cumsum(byte_lengths(passages))
    symbols = np.insert(
        concatenated_bytes(passages).astype(np.int32),
        end_offsets,
        256 + np.arange(len(passages)),
    )
    suffix_array = SuffixArray.of(symbols)
    factors = suffix_array.longest_previous_factors()
    if not earlier_only:
        factors = np.maximum(factors, suffix_array.longest_next_factors())
    return factors[symbols < 256]
