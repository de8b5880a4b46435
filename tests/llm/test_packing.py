import math
import random
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from reelsift.llm import packing
from tests.llm.samples import to_multiset, documents, make_edge_case_docs, generate_text


def reference_best_two_fit(lengths, capacity):
    """Yield the item lengths in each bin, using a brute-force search over items and then pairs."""
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        *others, smallest = current_bin
        large_pairs = (
            pair for pair in combinations(unpacked, 2) if 6 * min(pair) >= capacity
        )
        swap_candidates = [
            pair
            for pair in large_pairs
            if smallest < sum(pair) <= capacity - sum(others)
        ]
        if others and swap_candidates:
            pair = max(swap_candidates, key=lambda pair: (sum(pair), min(pair)))
            for length in pair:
                unpacked.remove(length)
            current_bin, unpacked = [*others, *pair], sorted(
                [*unpacked, smallest], reverse=True
            )
        yield current_bin


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=40), st.integers(30, 70))
def test_best_two_fit_matches_brute_force(lengths, capacity):
    bins = [
        [lengths[item] for item in items]
        for items in packing.best_two_fit(lengths, capacity)
    ]
    assert bins == list(reference_best_two_fit(lengths, capacity))


def test_smallest_item_is_swapped_for_better_fitting_pair():
    lengths = [6, 5, 3, 3, 7]
    assert [
        [lengths[item] for item in items] for items in packing.best_two_fit(lengths, 15)
    ] == [[7, 5, 3], [6, 3]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_every_item_is_placed_once_within_capacity(lengths):
    bins = list(packing.best_two_fit(lengths, 30))
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(sum(lengths[item] for item in items) <= 30 for items in bins)


def test_bin_count_is_within_one_percent_of_lower_bound():
    lengths = random.Random(2).choices(range(1, 800), k=5000)
    assert len(list(packing.best_two_fit(lengths, 1024))) <= 1.01 * math.ceil(
        sum(lengths) / 1024
    )


def test_pieces_preserve_all_tokens_and_sequences_are_contiguous(
    spark, vocabulary, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 30)
    docs = (
        make_edge_case_docs()
        + [(n, generate_text(n, n)) for n in range(60)]
        + [(100 + n, " a" * n) for n in (62, 63, 64, 127)]
    )
    docs.append((200, "before  <|endoftext|> after"))
    expected = []
    for doc_id, text in docs:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        boundaries = [0, *range(len(token_ids) % 64 or 64, len(token_ids) + 1, 64)]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    np.array(token_ids[start:end], "<u4").tobytes(),
                )
            )

    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(documents(spark, docs), vocabulary, capacity=64),
        capacity=64,
    )
    pieces = sorted(packed_df.collect(), key=lambda piece: piece["offset"])
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)
    pieces_by_sequence = {}
    for piece in pieces:
        pieces_by_sequence.setdefault(piece["sequence_id"], []).append(piece)
    for sequence in packing.assemble_sequences(packed_df).collect():
        sequence_pieces = pieces_by_sequence.pop(sequence["sequence_id"])
        *offsets, total = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert total <= 64 and sequence["offsets"] == offsets
        assert sequence["tokens"] == b"".join(
            piece["tokens"] for piece in sequence_pieces
        )
    assert not pieces_by_sequence


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark, vocabulary):
    assert (
        packing.pack_pieces(
            packing.tokenize_into_pieces(documents(spark, []), vocabulary)
        ).collect()
        == []
    )
    with pytest.raises(PythonException, match="from 1 to 1024"):
        packing.pack_pieces(spark.sql("SELECT 1025L AS length")).collect()


def test_preserves_columns_that_conflict_with_internal_names(spark):
    pieces_df = spark.sql(
        "SELECT id + 1 AS length, 'own' AS number, 'own' AS shard FROM range(5)"
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=8).select(
        "length", "number", "shard"
    )
    assert to_multiset(packed_df.collect()) == to_multiset(
        (length, "own", "own") for length in range(1, 6)
    )
