import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsift.llm import components, jaccard_join
from reelsift.llm.components import connected_components
from reelsift.llm.count_tree import CountTree, group_signatures
from reelsift.sources.workspace import materialize
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_docs,
    generate_text,
    words,
)


def get_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def brute_force_jaccard_join(docs, width, threshold):
    shingle_sets = [get_shingles(text, width) for _, text in docs]
    labels = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if n_shared and n_shared >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = [
        [
            doc[0]
            for doc, label in zip(docs, labels)
            if label == component and doc[0] is not None
        ]
        for component in labels
    ]
    return [
        (doc[0], len(shingles), min(ids, default=None))
        for doc, shingles, ids in zip(docs, shingle_sets, member_ids)
    ]


def make_near_duplicates(seed: int, count: int, vocabulary: int) -> list[str]:
    """Generate texts by changing a few words of an earlier one, so that many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [words(generate_text(seed, 40, vocabulary))]
    for _ in range(count):
        variant = list(rng.choice(texts))
        for position in rng.sample(range(len(variant)), rng.randint(1, 5)):
            variant[position] = generate_text(rng.random(), 1, vocabulary)
        texts.append(variant)
    return [" ".join(text) for text in texts]


def test_count_tree_keeps_all_similar_sets_and_prunes_most_others():
    rng = np.random.default_rng(1)
    base_sets = rng.integers(-(2**62), 2**62, (40, 60))
    sets = [
        np.sort(rng.permutation(base_set)[: 50 + n_extra])
        for base_set in base_sets
        for n_extra in range(5)
    ]
    tree = CountTree(sets)
    for probe_idx in range(0, len(sets), 7):
        probe_set, candidates = set(sets[probe_idx]), set(
            tree.candidates(probe_idx, Fraction(4, 5))
        )
        similar = {
            i
            for i, other in enumerate(sets)
            if 5 * len(probe_set & set(other)) >= 4 * len(probe_set | set(other))
        }
        assert similar <= candidates and len(candidates) <= 10


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 400), st.integers(50, 100), st.floats(0, 1))
def test_sets_at_similarity_threshold_share_a_signature(
    n_shared, threshold_percent, left_fraction
):
    threshold = Fraction(threshold_percent, 100)
    # Worst case: consecutive tokens fall into different groups, so as many signatures as possible differ.
    shared = np.arange(n_shared) * 7919 - 2**62
    differing = np.arange(1, int(n_shared / threshold) - n_shared + 1)
    left, right = (
        np.append(shared, exclusive)
        for exclusive in np.split(differing, [round(left_fraction * len(differing))])
    )
    assert set(group_signatures(left, threshold)) & set(
        group_signatures(right, threshold)
    )


def test_templated_texts_keep_all_edges_with_less_replication(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 4)
    original_remaining_tiles = jaccard_join._remaining_tiles
    row_counts = {}

    def spy_remaining_tiles(members, sets, threshold, materialize_fn):
        tiles_df = original_remaining_tiles(members, sets, threshold, materialize_fn)
        baseline_df = jaccard_join._tile_unresolved_cells(
            members, jaccard_join._find_unresolved_cells(members, materialize_fn)
        )
        row_counts.update(dealt=tiles_df.count(), paired=baseline_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_remaining_tiles", spy_remaining_tiles)
    rng = random.Random(5)
    sentences = [generate_text(seed, 12) for seed in range(9)]
    docs = [
        (doc_id, " ".join(rng.sample(sentences, rng.randint(5, 7))))
        for doc_id in range(700)
    ]
    expected = brute_force_jaccard_join(docs, 4, Fraction(85, 100))
    assert to_multiset(
        jaccard_join.similarity_classes(documents(spark, docs), 4, 0.85).collect()
    ) == to_multiset(expected)
    assert 300 < len({component for *_, component in expected}) < 680
    assert row_counts["dealt"] < row_counts["paired"] / 2


def test_similarity_classes_handles_empty_table(spark):
    assert jaccard_join.similarity_classes(documents(spark, [])).collect() == []


def test_similarity_classes_matches_brute_force_with_skewed_cells(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 4)
    texts = (
        make_near_duplicates(1, 50, 5000)
        + make_near_duplicates(2, 50, 9)
        + ["One", "one", "a b", "É", "é", "b  a"]
    )
    texts += [
        "c d e f g h i j k l m",
        "c d e f g h i j",
        "n o p q r s t u v w x y",
        "n o p q r s t u",
    ]
    random.Random(3).shuffle(texts)
    docs = make_edge_case_docs() + list(enumerate(texts))
    classes_df = jaccard_join.similarity_classes(
        documents(spark, docs), shingle_words=2, threshold=0.7
    )
    assert to_multiset(classes_df.collect()) == to_multiset(
        brute_force_jaccard_join(docs, 2, Fraction(7, 10))
    )


def test_similar_pairs_finds_all_matches_between_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 4)
    texts = make_near_duplicates(4, 40, 5000)
    sets = [get_shingles(text, 2) for text in texts]
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    docs = [*enumerate(texts), (100, texts[0]), (None, texts[1]), (101, None)]
    pairs_df, membership_df = jaccard_join.similar_pairs(
        documents(spark, docs), shingle_words=2, threshold=0.75
    )
    assert to_multiset(pairs_df.collect()) == to_multiset(
        pair for pair in scored_pairs if pair[2] >= 0.75
    )
    assert to_multiset(membership_df.collect()) == to_multiset(
        [*((i, i) for i in range(len(texts))), (100, 0), (None, 1), (101, 101)]
    )


def test_drop_near_duplicates_keeps_one_row_per_class_and_shuffles_texts_once(
    spark, as_if_large
):
    original = generate_text(1, 200)
    docs = [
        *make_edge_case_docs(),
        (3, original),
        (2, original + " more"),
        (None, original.upper().replace("É", "é")),
    ]
    deduped_df = jaccard_join.drop_near_duplicates(documents(spark, docs))
    # Expect one exchange for the documents and one for the class representatives.
    assert (
        deduped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    rows = deduped_df.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        {*make_edge_case_docs()[:-1], (2, original + " more")}
    )
    assert {(row["identity"], row["key"]) for row in rows} == {("own", "own")}


@pytest.mark.parametrize("links_per_step", [2, 100])
def test_connected_components_on_shuffled_chain(spark, monkeypatch, links_per_step):
    monkeypatch.setattr(components, "LINKS_PER_STEP", links_per_step)
    chain = random.Random(1).sample(range(12), 12)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (101, 100)
    ] * 3
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, parent long"), materialize
    )
    assert to_multiset(components_df.collect()) == to_multiset(
        [*((node, 0) for node in range(1, 12)), (101, 100)]
    )
