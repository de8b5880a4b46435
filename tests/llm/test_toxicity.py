"""The insults and their obfuscated variants in this file are synthetic test data."""

from itertools import product

import numpy as np
import pytest

from reelsift.llm.corpus import read_documents, read_labels
from reelsift.llm.deobfuscation import Deobfuscator, count_ngrams, build_lattice
from reelsift.llm.logistic import SparseMatrix, sigmoid, fit_logistic
from reelsift.llm.toxicity import ToxicityModel
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, documents, make_edge_case_docs


@pytest.fixture(scope="module")
def model(spark, medium_data) -> ToxicityModel:
    labels_df = read_labels(spark, medium_data, "toxic").filter("doc_id % 3 > 0")
    return ToxicityModel.fit(read_documents(spark, medium_data), labels_df)


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("The 1D10T!!", "the idiot!!"),
        ("$tup!d m0r0n", "stupid moron"),
        ("the l o s e r, and", "the loser, and"),
        ("a c.l.0.w.n", "a clown"),
        ("stuuuupid loooserrr iidiot", "stupid loser idiot"),
        ("tr*sh p4th_et1c", "trash pathetic"),
        ("you are a l o s e r, an i d i o t", "you are a loser, an idiot"),
        (
            "happy with coffee and an mp3 on the 4th",
            "happy with coffee and an mp3 on the 4th",
        ),
        ("the 2024 | and 4.0", "the 2024 | and 4.0"),
    ],
)
def test_restores_obfuscated_text(model, disguised, plain):
    assert Deobfuscator(model.characters).restore(disguised) == plain


@pytest.mark.parametrize("word", ["1d10t", "a c.l.0", "tr*sh", "l0$$er", "ñ4_é!x"])
def test_viterbi_finds_minimum_cost_path(model, word):
    def evaluate_path(path):
        text = "".join(candidate for candidate, _ in path)
        counts = count_ngrams([text.encode()])
        ngram_ids = np.flatnonzero(counts)
        return (
            sum(cost for _, cost in path)
            + counts[ngram_ids] @ model.characters.costs[ngram_ids],
            text,
        )

    paths = sorted(map(evaluate_path, product(*build_lattice(word))))
    cost, text = Deobfuscator(model.characters).best_path(build_lattice(word))
    assert cost == pytest.approx(paths[0][0]) and (pytest.approx(cost), text) in paths


def test_logistic_fit_reaches_zero_gradient_with_thousands_of_features():
    rng = np.random.default_rng(0)
    row_indices = np.arange(600).repeat(20)
    features = SparseMatrix(
        row_indices,
        rng.integers(0, 5000, len(row_indices)),
        np.ones(len(row_indices)),
        600,
        5000,
    )
    weights = fit_logistic(features, labels := np.arange(600) % 2, penalty=0.1)
    assert features.transposed_times(
        labels - sigmoid(features.times(weights))
    ) == pytest.approx(0.1 * weights, abs=1e-6)


def test_scoring_preserves_other_columns(spark, model):
    row = model.score(documents(spark, [(1, "text")])).first()
    assert [name for name in CONFLICTING_COLUMN_NAMES if row[name] != "own"] == [
        "score"
    ]


def test_held_out_accuracy(spark, medium_data, model):
    held_out_df = read_labels(spark, medium_data, "toxic").filter("doc_id % 3 = 0")
    docs_df = read_documents(spark, medium_data).join(held_out_df, "doc_id")
    rows = model.score(docs_df).select("label", "predicted").collect()
    assert np.mean([predicted for label, predicted in rows if label]) >= 0.75
    assert np.mean([predicted for label, predicted in rows if not label]) <= 0.03


def test_flags_obfuscated_insults_but_not_edge_case_docs(spark, model):
    insults = [
        (1, "the 1d10t, l o s e r and m0r0n"),
        (2, "the " * 50_000 + "idiot, loser and moron"),
    ]
    rows = (
        model.score(documents(spark, make_edge_case_docs() + insults))
        .select("doc_id", "score", "predicted")
        .collect()
    )
    assert len(rows) == len(make_edge_case_docs()) + 2 and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert [row["doc_id"] for row in rows if row["predicted"]] == [1, 2]
    assert rows[-1]["score"] == rows[-2]["score"]


def test_flags_insult_with_elongated_double_letter_despite_four_gram_ambiguity(
    spark, model
):
    row = model.score(
        documents(spark, [(1, "the worthlesssss and the stuuuupid")])
    ).first()
    assert (
        row["restored"].split()[1] in ("worthless", "worthles")
        and row["predicted"] == 1
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    untrained_model = ToxicityModel.fit(
        empty_df, empty_df.selectExpr("doc_id", "1 AS label")
    )
    assert untrained_model.score(empty_df).collect() == []
    assert (
        untrained_model.score(documents(spark, [(1, "an 1d10t")])).first()["score"]
        == 0.5
    )
