"""Tests for word- and byte-level substring deduplication and the underlying suffix data structures."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsift.llm import passages, substring_dedup
from reelsift.llm.suffix_array import SuffixArray
from reelsift.llm.suffix_array_dedup import remove_repeated_bytes
from reelsift.llm.suffix_automaton import SuffixAutomaton
from reelsift.sources.workspace import materialize
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_docs,
    generate_text,
    find_repeated_positions,
    words,
)


def make_docs_with_repeats():
    """Build documents covering edge cases, a shared phrase, within-document repeats and a tiny vocabulary."""
    phrase = generate_text(0, 9)
    rng = random.Random(0)
    texts = [
        f"{generate_text(n, n % 7, 3)} {phrase} {generate_text(-n, 12, 4)}"
        for n in range(1, 30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(30)]
    texts += [
        f"{generate_text(70, 30)} x {generate_text(70, 20)}",
        "la " * 200,
        "ha ho " * 6,
        generate_text(71, 40),
        generate_text(71, 40) + " y",
    ]
    texts += [
        "\t " + generate_text(72, 40).replace(" ", " \r\n") + " ",
        generate_text(72, 10),
    ]
    return make_edge_case_docs() + list(enumerate(texts))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.text("ab", max_size=12), st.integers(1, 2)), max_size=4),
    st.text("abc", max_size=15),
)
def test_matching_statistics_match_brute_force(reference, text):
    def count_occurrences(substring):
        return sum(
            count
            for passage, count in reference
            for start in range(len(passage))
            if passage.startswith(substring, start)
        )

    automaton = SuffixAutomaton.of(
        [passage for passage, _ in reference], [count for _, count in reference]
    )
    ends = range(1, len(text) + 1)
    expected = [
        max(
            (
                end - start
                for start in range(end)
                if count_occurrences(text[start:end]) > 1
            ),
            default=0,
        )
        for end in ends
    ]
    assert automaton.matching_statistics(text) == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=25), st.integers(1, 3))
def test_suffix_and_factor_arrays_match_brute_force(pattern, n_repeats):
    symbols = pattern * n_repeats + [300]
    suffix_array = SuffixArray.of(np.array(symbols))
    positions = range(len(symbols))
    lcp = [
        [len(commonprefix([symbols[i:], symbols[j:]])) for j in positions]
        for i in positions
    ]
    assert suffix_array.positions.tolist() == sorted(
        positions, key=lambda i: symbols[i:]
    )
    assert suffix_array.longest_previous_factors().tolist() == [
        max(lcp[i][:i], default=0) for i in positions
    ]
    assert suffix_array.longest_next_factors().tolist() == [
        max(lcp[i][i + 1 :], default=0) for i in positions
    ]


def test_word_dedup_matches_brute_force_with_oversized_routes(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(passages, "MAX_ROUTE_PASSAGES", 8)
    monkeypatch.setattr(substring_dedup, "BROADCAST_BYTES", 1500)
    docs = make_docs_with_repeats()
    tokenized = [tuple(words(text)) for _, text in docs]
    expected = [
        (
            doc[0],
            len(doc_words),
            *(word for pos, word in enumerate(doc_words) if pos not in removed),
        )
        for doc, doc_words, removed in zip(
            docs, tokenized, find_repeated_positions(tokenized, 10)
        )
    ]
    rows = substring_dedup.remove_repeated_words(
        documents(spark, docs), min_words=10
    ).collect()
    assert to_multiset(
        (row["doc_id"], row["n_words"], *words(row["kept_text"])) for row in rows
    ) == to_multiset(expected)
    assert all(
        row["kept_text"] == (row["text"] or "") for row in rows if not row["spans"]
    )
    assert {(row["repeats"], row["key"]) for row in rows} == {("own", "own")}


@pytest.mark.parametrize(("keep_first", "max_passages"), [(True, 8), (False, 1000)])
def test_byte_dedup_matches_brute_force(spark, monkeypatch, keep_first, max_passages):
    monkeypatch.setattr(passages, "MAX_ROUTE_PASSAGES", max_passages)
    docs = make_docs_with_repeats()
    sorted_docs = sorted(
        set(docs) if keep_first else docs, key=lambda doc: (doc[0] is None, doc[0] or 0)
    )
    removed_by_doc = dict(
        zip(
            sorted_docs,
            find_repeated_positions(
                [(text or "").encode() for _, text in sorted_docs], 30, keep_first
            ),
        )
    )
    rows = remove_repeated_bytes(
        documents(spark, docs), min_bytes=30, keep_first=keep_first
    ).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(docs)
    for row in rows:
        text_bytes, removed = (row["text"] or "").encode(), removed_by_doc[row[:2]]
        assert row["kept_bytes"] == bytes(
            byte for pos, byte in enumerate(text_bytes) if pos not in removed
        )
        assert [span["start"] for span in row["spans"]] == sorted(
            pos for pos in removed if pos - 1 not in removed
        )


def test_preserves_rows_and_columns_when_bypassing_final_shuffle(spark, as_if_large):
    docs_df = documents(spark, make_edge_case_docs()).selectExpr(
        "*", "'own' AS word", "'own' AS bits"
    )
    deduped_df = remove_repeated_bytes(materialize(docs_df), keep_first=False)
    assert "LeftAnti" in deduped_df._jdf.queryExecution().executedPlan().toString()
    assert deduped_df.columns == [*docs_df.columns, "kept_bytes"]
    rows = deduped_df.collect()
    repeated_texts = (generate_text(908, 90), generate_text(910, 90), "x" * 20_000)
    assert to_multiset(row[:2] for row in rows) == to_multiset(make_edge_case_docs())
    assert all(
        row["kept_bytes"].decode()
        == ("" if row["text"] in repeated_texts else row["text"] or "")
        for row in rows
    )
    assert {(row["word"], row["bits"], row["key"]) for row in rows} == {
        ("own", "own", "own")
    }


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
