"""Exact BM25 ranking over a corpus, using no-random-access (NRA) search on impact-sorted posting lists.

The index is partitioned by document into *segments* of bounded size, so a term found in every document
has one short posting list per segment. Queries are hash-partitioned into blocks, each block is joined
with its terms' posting lists in each segment, and only each segment's top documents per query are merged.

Terms are maximal runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
Everything except the IDF weight uses integer arithmetic, so equal scores are exact ties.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    length,
    lit,
    log,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from reelsift.kernels.arrays import to_list_array
from reelsift.llm.corpus import text_or_empty
from reelsift.llm.nra import ImpactLists
from reelsift.llm.text_arrays import (
    byte_lengths,
    count_words,
    concatenated_bytes,
    iter_slices,
    split_words,
    make_text_udf,
    to_binary,
)
from reelsift.operators.batches import Batches, map_batches
from reelsift.operators.joins import lookup_join
from reelsift.operators.ordering import top_per_group
from reelsift.sources.workspace import Materializer, materialize, working_tables

# A segment is flushed once it reaches this many postings or documents.
SEGMENT_POSTINGS = 1 << 20
SEGMENT_DOCUMENTS = 1 << 15

# Average number of query terms per block. If there is only one block, its terms are broadcast.
BLOCK_TERMS = 50_000

# A vocabulary up to this size is broadcast, and the index is then restricted to its terms.
MAX_VOCABULARY_BYTES = 16 << 20

# Byte lookup table that lowercases term characters and maps delimiters to a space.
_NORMALIZATION_TABLE = np.frombuffer(
    bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower(),
    np.uint8,
)

_INDEX_SCHEMA = "segment long, term binary, n int, documents array<int>, impacts array<int>, doc_ids array<long>"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: term frequency saturation `k1` in tenths, and length normalization `b` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative, and b must lie from 0 to 100: {self}"
            )

    def dampings(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's `k1 * (1 - b + b * dl / avgdl)`, scaled by 1000. Python ints avoid overflow."""
        scaled_lengths = (
            self.b_percent * lengths.astype(object) * n_documents // max(n_terms, 1)
        )
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths.astype(np.int64))


DEFAULT_BM25 = Bm25Params()


class _Postings(NamedTuple):
    """A batch of documents with their `lengths`, and the term frequency (`counts`) of each (`rows`, `terms`) pair."""

    doc_ids: pa.Array
    lengths: np.ndarray
    rows: np.ndarray
    terms: pa.DictionaryArray
    counts: np.ndarray


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index, materialized as a `table` of segments, over `n_documents` documents with at least one term.

    A segment has one row per `term`, listing its `n` `documents` and their `impacts` in descending impact order.
    Its header row has a null term and holds each document's id and its impact at a term frequency of 1.
    """

    table: DataFrame
    n_documents: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        bm25: Bm25Params = DEFAULT_BM25,
        vocabulary: DataFrame | None = None,
        keep: Materializer = materialize,
    ) -> "LexicalIndex":
        """Index every row of `docs`, scanning it twice. If `vocabulary` is given, other terms may be omitted."""
        doc_length = make_text_udf(
            lambda texts: pa.array(count_words(_normalize_texts(texts))), "long"
        )(text_or_empty())
        n_documents, n_terms = (
            docs.select(doc_length.alias("n"))
            .selectExpr("count_if(n > 0)", "sum(n)")
            .first()
        )
        term_filter = docs.sparkSession.sparkContext.broadcast(
            None if vocabulary is None else _collect_vocabulary_if_small(vocabulary)
        )

        def index_partition(batches: Batches) -> Batches:
            for segment_index, parts in enumerate(
                _iter_segments(batches, term_filter.value)
            ):
                lengths = np.concatenate([part.lengths for part in parts])
                segment = TaskContext.get().partitionId() << 32 | segment_index
                yield from _build_segment_rows(
                    segment, parts, bm25.dampings(lengths, n_documents, n_terms)
                )

        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        return cls(
            keep(map_batches(texts, index_partition, _INDEX_SCHEMA)), n_documents
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Rank documents like the module-level `search`, reusing this index across query tables."""
        return self._rank(materialize(extract_query_terms(queries)), k, materialize)

    def _rank(self, query_terms: DataFrame, k: int, keep: Materializer) -> DataFrame:
        if k < 1:
            raise ValueError(f"a ranking holds at least one document, not {k}")
        postings = self.table.filter("term IS NOT NULL")
        n_blocks = max(1, math.ceil(query_terms.count() / BLOCK_TERMS))
        weights = (
            postings.groupBy("term")
            .agg(_idf_weight(F.sum("n"), self.n_documents).alias("weight"))
            .filter("weight > 0")
        )
        # The struct stops collect_list from dropping null ids. Block size bounds the inner list, block count the outer.
        grouped = query_terms.groupBy(
            "term", pmod(xxhash64("query_id"), lit(n_blocks)).cast("int").alias("block")
        )
        by_block = grouped.agg(collect_list(struct("query_id")).alias("askers"))
        by_term = by_block.groupBy("term").agg(
            collect_list(struct("block", "askers")).alias("blocks")
        )
        weighted_terms = keep(by_term.join(weights, "term"))
        matched = (
            postings.join(broadcast(weighted_terms), "term")
            if n_blocks == 1
            else lookup_join(postings, weighted_terms, "term", "inner")
        )
        block_postings = matched.select(
            "segment", inline("blocks"), "weight", "documents", "impacts"
        )

        all_blocks = explode(sequence(lit(0), lit(n_blocks - 1))).alias("block")
        headers = self.table.filter("term IS NULL").select(
            "segment", all_blocks, "doc_ids", "impacts"
        )
        cogrouped = block_postings.groupBy("segment", "block").cogroup(
            headers.toDF(*headers.columns).groupBy("segment", "block")
        )
        schema = f"query_id {query_terms.schema['query_id'].dataType.simpleString()}, doc_id long, score long"
        hits = cogrouped.applyInArrow(
            lambda segment_postings, header: _search_segment(
                segment_postings, header, k
            ),
            schema,
        )
        top_hits = top_per_group(
            hits, ["query_id"], [desc("score"), asc_nulls_last("doc_id")], k
        )
        return top_hits.select("query_id", col("rank").cast("int"), "doc_id", "score")


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, bm25: Bm25Params = DEFAULT_BM25
) -> DataFrame:
    """Return the top `k` documents per query (`query_id`, `text`) as `query_id`, `rank`, `doc_id` and `score`.

    The score is the sum of weight times impact over the query's distinct terms, and only positive
    scores are returned. Ties are broken by ascending `doc_id`, nulls last. Each row of `docs` is a
    document, even if duplicated. Rows of `queries` with the same id, including null, are merged into
    one query. Null or empty queries and documents have no terms and never match, and an empty input
    table returns no rows. Other columns are dropped. Runs eagerly.
    """
    with working_tables(docs.sparkSession) as keep:
        query_terms = keep(extract_query_terms(queries))
        return materialize(
            LexicalIndex.build(docs, bm25, query_terms, keep)._rank(
                query_terms, k, keep
            )
        )


def extract_query_terms(queries: DataFrame) -> DataFrame:
    """Return the distinct (`query_id`, `term`) pairs."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = split_words(_normalize_texts(texts))
        return to_list_array(
            words.vocabulary.take(words.ids).cast(pa.binary()), words.counts
        )

    tokenized = queries.select(
        "query_id",
        make_text_udf(tokenize, "array<binary>")(text_or_empty()).alias("terms"),
    )
    return tokenized.select("query_id", explode("terms").alias("term")).distinct()


def _idf_weight(doc_freq: Column, n_documents: int) -> Column:
    return floor(1000 * log(lit(2.0 * n_documents + 2) / (2 * doc_freq + 1)))


def _compute_impacts(term_freqs: np.ndarray | int, dampings: np.ndarray) -> np.ndarray:
    """Return the saturated term frequencies, in millionths."""
    return (1_000_000_000 * term_freqs // (1000 * term_freqs + dampings)).astype(
        np.int32
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return to_binary(
        _NORMALIZATION_TABLE[concatenated_bytes(texts)], byte_lengths(texts)
    )


def _collect_vocabulary_if_small(vocabulary: DataFrame) -> pa.Array | None:
    terms = vocabulary.select("term").distinct()
    n_bytes = terms.agg(F.sum(length("term") + 8)).first()[0] or 0
    return (
        terms.toArrow()["term"].combine_chunks().cast(pa.large_binary())
        if n_bytes <= MAX_VOCABULARY_BYTES
        else None
    )


def _iter_segments(
    batches: Batches, term_filter: pa.Array | None
) -> Iterator[list[_Postings]]:
    parts, n_postings, n_documents = [], 0, 0
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            parts.append(
                part := _count_terms(
                    batch["doc_id"][rows], batch["text"][rows], term_filter
                )
            )
            n_postings = n_postings + len(part.rows)
            n_documents = n_documents + len(part.lengths)
            if n_postings >= SEGMENT_POSTINGS or n_documents >= SEGMENT_DOCUMENTS:
                yield parts
                parts, n_postings, n_documents = [], 0, 0
    if parts:
        yield parts


def _count_terms(
    doc_ids: pa.Array, texts: pa.Array, term_filter: pa.Array | None
) -> _Postings:
    words = split_words(_normalize_texts(texts))
    rows = np.repeat(np.arange(len(texts)), words.counts)
    terms = words.ids
    vocabulary = words.vocabulary
    if term_filter is not None:
        in_filter = pc.is_in(vocabulary, term_filter).to_numpy(zero_copy_only=False)
        mask = in_filter[terms]
        rows = rows[mask]
        terms = (np.cumsum(in_filter) - 1)[terms[mask]]
        vocabulary = vocabulary.filter(in_filter)
    pairs, counts = np.unique(rows << 32 | terms, return_counts=True)
    terms = pa.DictionaryArray.from_arrays(pairs.astype(np.int32), vocabulary)
    # Copy the ids, since a slice would keep its whole batch of texts in memory.
    return _Postings(
        pa.concat_arrays([doc_ids]), words.counts, pairs >> 32, terms, counts
    )


def _build_segment_rows(
    segment: int, parts: Sequence[_Postings], dampings: np.ndarray
) -> Batches:
    """Build a segment's header row and posting lists. Documents are numbered in id order, so the lower number wins ties."""
    doc_ids = pa.concat_arrays([part.doc_ids for part in parts])
    id_order = pc.sort_indices(doc_ids).to_numpy()
    offsets = np.cumsum([0, *(len(part.lengths) for part in parts)])
    rows = np.concatenate([part.rows + offset for part, offset in zip(parts, offsets)])
    terms = (
        pa.chunked_array([part.terms for part in parts])
        .unify_dictionaries()
        .combine_chunks()
    )
    impacts = _compute_impacts(
        np.concatenate([part.counts for part in parts]), dampings[rows]
    )
    order = np.argsort((terms.indices.to_numpy().astype(np.int64) << 32) - impacts)
    doc_freqs = np.bincount(
        terms.indices.to_numpy(), minlength=len(terms.dictionary)
    ).astype(np.int32)
    postings = pa.record_batch(
        {
            "segment": np.full(len(doc_freqs), segment),
            "term": terms.dictionary.cast(pa.binary()),
            "n": doc_freqs,
            "documents": to_list_array(
                np.argsort(id_order).astype(np.int32)[rows[order]], doc_freqs
            ),
            "impacts": to_list_array(impacts[order], doc_freqs),
            "doc_ids": pa.nulls(len(doc_freqs), pa.list_(pa.int64())),
        }
    )
    header = {
        "segment": segment,
        "impacts": _compute_impacts(1, dampings[id_order]),
        "doc_ids": doc_ids.take(id_order).to_pylist(),
    }
    return [pa.RecordBatch.from_pylist([header], postings.schema), postings]


def _search_segment(postings: pa.Table, header: pa.Table, k: int) -> pa.Table:
    """Return one segment's top `k` documents for each query with a term in `postings`."""
    term_queries = postings["askers"].combine_chunks()
    documents = postings["documents"].combine_chunks()
    queries = (
        term_queries.flatten()
        .field("query_id")
        .dictionary_encode(null_encoding="encode")
    )
    query_codes = queries.indices.to_numpy()
    weights = postings["weight"].to_numpy()
    terms_by_query = pc.list_parent_indices(term_queries).to_numpy()[
        np.argsort(query_codes, kind="stable")
    ]
    impact_lists = ImpactLists(
        offsets=np.append(0, np.cumsum(documents.value_lengths().to_numpy())),
        documents=documents.flatten().to_numpy(),
        impacts=pc.list_flatten(postings["impacts"]).to_numpy(),
        floors=pc.list_flatten(header["impacts"]).to_numpy(),
    )
    results = [
        impact_lists.top(terms, weights[terms], k)
        for terms in np.split(terms_by_query, np.cumsum(np.bincount(query_codes)))[:-1]
    ]
    empty = np.zeros(0, np.int64)
    query_indices = np.repeat(
        np.arange(len(results)), [len(result.scores) for result in results]
    )
    doc_indices = np.concatenate([empty, *(result.documents for result in results)])
    return pa.table(
        {
            "query_id": queries.dictionary.take(query_indices),
            "doc_id": pc.list_flatten(header["doc_ids"]).take(doc_indices),
            "score": np.concatenate([empty, *(result.scores for result in results)]),
        }
    )
