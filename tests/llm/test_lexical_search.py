import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsift.llm import jobs, jobs_sql, lexical_search, nra
from reelsift.llm.lexical_search import Bm25Params, LexicalIndex, search
from reelsift.operators.reports import create_local_table
from tests.llm.samples import to_multiset, documents, make_edge_case_docs, generate_text
from tests.support import assert_matches_sql

DOCS = [
    *make_edge_case_docs(),
    *(
        (doc_id, generate_text(doc_id, 5 + doc_id % 60, vocabulary=80))
        for doc_id in range(300)
    ),
    *((doc_id, "The same WORDS, again; ba de.") for doc_id in range(450, 300, -1)),
]
QUERIES = [
    (1, "the same words"),
    (1, "the same words"),
    (2, generate_text(7, 12, vocabulary=80)),
    (2, "one"),
    (None, generate_text(908, 90)),
    (3, None),
    (4, "?! unheard-of"),
    (5, "NUL Àb àb wide　 \U0001f600"),
    (6, generate_text(905, 3000)),
    (7, generate_text(907, 20)),
]


def terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_bm25(docs, queries, k=10, k1=8, b=90) -> list[tuple]:
    """Return the top-k BM25 results for each query by scoring every document."""
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    rows = []
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    for query_id in {query_id for query_id, _ in queries}:
        query_terms, scored = {
            term for qid, text in queries if qid == query_id for term in terms(text)
        }, []
        for doc_id, tf in term_freqs:
            length_norm = 100 - b + b * tf.total() * n_docs // total_terms
            score = sum(
                idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
                for term in query_terms & set(tf)
            )
            scored += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        rows += [
            (query_id, rank, hit[-1], -hit[0])
            for rank, hit in enumerate(sorted(scored)[:k], start=1)
        ]
    return rows


def make_queries_df(spark, queries):
    return create_local_table(
        spark,
        [(*query, "own") for query in queries],
        "query_id long, text string, term string",
    )


def make_impact_lists(matrix: np.ndarray) -> nra.ImpactLists:
    """Build impact-ordered posting lists from a term-document matrix, where 0 means the term is absent."""
    term_ids, doc_ids = np.nonzero(matrix)
    order = np.lexsort((-doc_ids, -matrix[term_ids, doc_ids], term_ids))
    offsets = np.append(0, np.cumsum(np.count_nonzero(matrix, axis=1)))
    min_impacts = np.where(matrix > 0, matrix, matrix.max() + 1).min(axis=0)
    return nra.ImpactLists(
        offsets, doc_ids[order], matrix[term_ids, doc_ids][order], min_impacts
    )


@settings(max_examples=400, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 6),
    st.integers(1, 80),
    st.sampled_from([2, 3, 50]),
    st.integers(1, 12),
)
def test_nra_top_k_matches_brute_force_including_ties(
    seed, n_lists, n_documents, n_levels, k
):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, n_levels, (n_lists, n_documents))
    weights = rng.integers(1, 4, n_lists)
    matrix[0, 0] = 1
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(nra, "FIRST_READ", 1)
        top_k = make_impact_lists(matrix).top(np.arange(n_lists), weights, k)
    expected = sorted(
        (-score, doc_id) for doc_id, score in enumerate(weights @ matrix) if score
    )[:k]
    assert list(zip(-top_k.scores, top_k.documents)) == expected


def test_nra_terminates_early_when_top_scores_are_well_separated():
    matrix = np.random.default_rng(0).integers(1, 100, (4, 20_000))
    matrix[:, 5000:5010] += 1000
    top_k = make_impact_lists(matrix).top(np.arange(4), np.ones(4, np.int64), 10)
    assert (
        sorted(top_k.documents) == list(range(5000, 5010))
        and top_k.n_read < matrix.size / 100
    )


def test_search_matches_brute_force_bm25(spark):
    assert to_multiset(
        search(documents(spark, DOCS), make_queries_df(spark, QUERIES)).collect()
    ) == to_multiset(brute_force_bm25(DOCS, QUERIES))


@pytest.mark.usefixtures("as_if_large")
def test_search_matches_brute_force_with_multiple_segments_and_query_blocks(
    spark, monkeypatch, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCUMENTS", 50)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 600)
    monkeypatch.setattr(lexical_search, "MAX_VOCABULARY_BYTES", 0)
    assert to_multiset(
        search(documents(spark, DOCS), make_queries_df(spark, QUERIES)).collect()
    ) == to_multiset(brute_force_bm25(DOCS, QUERIES))


def test_index_with_custom_bm25_params_is_reusable_across_searches(spark):
    index = LexicalIndex.build(
        documents(spark, DOCS), Bm25Params(k1_tenths=12, b_percent=75)
    )
    for queries, k in ((QUERIES[:3], 1), (QUERIES[3:], 200)):
        assert to_multiset(
            index.search(make_queries_df(spark, queries), k).collect()
        ) == to_multiset(brute_force_bm25(DOCS, queries, k, 12, 75))


@pytest.mark.parametrize(
    ("docs", "queries"), [([], QUERIES), (DOCS, []), ([(1, None), (2, "...")], QUERIES)]
)
def test_search_without_matches_returns_empty_result(spark, docs, queries):
    result_df = search(documents(spark, docs), make_queries_df(spark, queries))
    assert (
        result_df.columns == ["query_id", "rank", "doc_id", "score"]
        and result_df.isEmpty()
    )


def test_benchmark_matches(spark, medium_data):
    assert_matches_sql(
        jobs.benchmark_matches(spark, medium_data),
        jobs_sql.BENCHMARK_MATCHES,
        medium_data,
    )
