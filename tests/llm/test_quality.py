from itertools import product

import numpy as np
import pytest

from reelsift.llm import quality
from reelsift.llm.corpus import read_documents, read_labels
from reelsift.llm.line_crf import LineCrf
from tests.llm.samples import (
    documents,
    make_edge_case_docs,
    generate_text,
    find_repeated_positions,
    words,
)


def reference_quality_counts(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeated = len(find_repeated_positions([tuple(doc_words)], 5)[0])
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(doc_words) < 10 or 100 * n_repeated > 20 * len(doc_words)
    return (
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.mark.parametrize("switch", [-1.5, 0.7])
def test_crf_inference_matches_brute_force(switch):
    features = np.random.default_rng(3).normal(size=(7, 20, 2))
    model = LineCrf((1.0, -2.0), switch)
    label_sequences = np.array(list(product([False, True], repeat=7)))
    transitions = label_sequences[:, 1:] != label_sequences[:, :-1]
    scores = label_sequences @ (features @ model.weights) + switch * transitions.sum(
        axis=1, keepdims=True
    )
    probs = np.exp(scores) / np.exp(scores).sum(axis=0)
    best_labels = model.viterbi(
        features.transpose(1, 0, 2).reshape(-1, 2), np.full(20, 7)
    )
    assert (best_labels.reshape(20, 7) == label_sequences[scores.argmax(axis=0)]).all()
    for expected, actual in zip(
        (label_sequences.T @ probs, transitions.T @ probs), model.expectations(features)
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_quality_counts_match_brute_force(spark):
    docs = make_edge_case_docs() + [
        (n, generate_text(n, 5 * n, vocabulary=2 + n % 4)) for n in range(40)
    ]
    docs += [
        (50, "a | b\n\n \n \na | b\na | b\r\n<c> #$"),
        (51, "a b c d e " * 2 + generate_text(1, 40)),
        (52, generate_text(1, 10)),
    ]
    rows = quality.assess_quality(documents(spark, docs)).collect()
    assert len(rows) == len(docs)
    for row in rows:
        columns = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        )
        assert tuple(row[column] for column in columns) == reference_quality_counts(
            row["text"]
        )
        assert not (row["base_failed"] and row["kept"]) and row["fields"] == "own"


def test_content_ratio_determines_whether_document_is_kept(spark):
    menu = "Home | News | Shop | Help | Contact"
    article = f"{menu}\n\n{generate_text(1, 34)}\nYes\n{generate_text(2, 34)}\nAll rights reserved."
    listing = generate_text(3, 80).replace(" ", " | ") + "\n" + generate_text(4, 17)
    rows = quality.assess_quality(
        documents(spark, [(1, article), (2, listing)])
    ).collect()
    assert [(row["base_failed"], row["kept"]) for row in rows] == [
        (False, True),
        (False, False),
    ]
    assert rows[0]["boilerplate_lines"] == [0, 7]


def test_trained_model_on_held_out_documents(spark, medium_data):
    docs_df = read_documents(spark, medium_data)
    labels_df = read_labels(spark, medium_data, "quality")
    model = quality.fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    rows = (
        quality.assess_quality(
            docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
        )
        .filter("NOT base_failed")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row["kept"] == label for row in rows if row["label"] == label])
            >= 0.95
        )
    assert model != quality.DEFAULT_LINE_MODEL


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    assert (
        quality.fit_line_model(empty_df, empty_df.selectExpr("doc_id", "1 AS label"))
        == quality.DEFAULT_LINE_MODEL
    )
    assert quality.assess_quality(empty_df).collect() == []
