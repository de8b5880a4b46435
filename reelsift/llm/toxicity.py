"""Toxicity scoring on deobfuscated text (see `deobfuscation`).

A cue is a word or word prefix that is much more frequent in toxic texts. The score is a logistic
regression on the number of distinct words matching each cue and the total distinct word count. Cues
and weights are learned from labels, in whichever languages they cover. Scores depend only on the text.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    flatten,
    least,
    lit,
    log,
    rpad,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from reelsift.llm.corpus import (
    sample_labelled_documents,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from reelsift.llm.deobfuscation import CharacterModel, Deobfuscator, fit_character_model
from reelsift.llm.logistic import SparseMatrix, sigmoid, fit_logistic
from reelsift.llm.text_arrays import make_text_udf, to_struct
from reelsift.sources.workspace import working_tables

THRESHOLD = 0.7
MAX_TRAINING_DOCUMENTS = 8000

# Minimum log-likelihood ratio for a cue, high enough that few words reach it by chance.
MIN_EVIDENCE = 7.5

_SHORTEST_CUE, _LONGEST_CUE = 3, 12
_PRIOR_PRECISION = 0.03
_TYPICAL_DISTINCT_WORDS = 200
_NON_WORD_PATTERN = re.compile(r"[^\w ]+")


class CueModel(NamedTuple):
    """Cue prefixes (whole words end in a space) and their `weights`: intercept, length, then one per prefix."""

    starts: Sequence[str] = ()
    weights: Sequence[float] = (0.0, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    cues: CueModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
    ) -> "ToxicityModel":
        """Fit the character model on all texts, and the cue model on up to `max_documents` with a toxicity `label`.

        Without labels there are no cues, and every text scores 0.5.
        """
        character_model = fit_character_model(docs)
        with working_tables(docs.sparkSession) as materialize:
            restored = cls(character_model, CueModel()).score(
                sample_labelled_documents(docs, labels, max_documents)
            )
            words = restored.select(
                "label", array_distinct(split_words(col("restored"))).alias("words")
            )
            examples = words.select(
                "label",
                size("words").alias("n_words"),
                _word_prefixes().alias("starts"),
            )
            return cls(character_model, _fit_cue_model(materialize(examples)))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add the deobfuscated text as `restored`, the matched `cues`, a `score` from 0 to 1, and `predicted`.

        `predicted` is 1 when the score is at least `threshold`. Null or empty texts are scored as having no cues.
        Identical texts get identical scores.
        """
        broadcast_costs = docs.sparkSession.sparkContext.broadcast(
            self.characters.costs
        )
        rarely_doubled = self.characters.rarely_doubled
        cue_model = self.cues
        task_cache = []

        def score_texts(texts: pa.Array) -> pa.Array:
            if not task_cache:
                task_cache.extend(
                    [
                        Deobfuscator(
                            CharacterModel(broadcast_costs.value, rarely_doubled)
                        ),
                        _make_cue_counter(cue_model.starts),
                    ]
                )
            return _score_batch(texts, *task_cache, cue_model)

        result_col = make_text_udf(
            score_texts, "struct<restored: string, cues: array<string>, score: double>"
        )(text_or_empty())
        return with_struct_fields(docs, result_col).withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


def _score_batch(
    texts: pa.Array,
    deobfuscator: Deobfuscator,
    count_cues: Callable[[set[str]], Counter],
    cue_model: CueModel,
) -> pa.Array:
    restored = [
        _NON_WORD_PATTERN.sub(" ", deobfuscator.restore(text))
        for text in texts.to_pylist()
    ]
    intercept, length_weight, *cue_weights = cue_model.weights
    matched_cues, log_odds = [], []
    for words in (set(text.split()) for text in restored):
        counts = sorted(count_cues(words).items())
        matched_cues.append([cue_model.starts[cue_index] for cue_index, _ in counts])
        cue_score = sum(
            cue_weights[cue_index] * math.sqrt(count) for cue_index, count in counts
        )
        log_odds.append(
            intercept
            + length_weight * _length_feature(len(words), len(counts))
            + cue_score
        )
    return to_struct(
        restored=pa.array(restored, pa.string()),
        cues=pa.array(matched_cues, pa.list_(pa.string())),
        score=sigmoid(np.array(log_odds, float)),
    )


def _make_cue_counter(prefixes: Sequence[str]) -> Callable[[set[str]], Counter]:
    if not prefixes:
        return lambda words: Counter()
    automaton = ahocorasick.Automaton()
    for cue_index, prefix in enumerate(prefixes):
        automaton.add_word(f" {prefix}", cue_index)
    automaton.make_automaton()
    return lambda words: Counter(
        cue_index for _, cue_index in automaton.iter(f" {' '.join(words)} ")
    )


def _word_prefixes() -> Column:
    """Return all candidate cue prefixes, repeated once for each of the distinct `words` they match."""

    def get_prefixes(word: Column) -> Column:
        lengths = sequence(
            lit(_SHORTEST_CUE), least(F.length(word) + 1, lit(_LONGEST_CUE))
        )
        return transform(lengths, lambda length: rpad(word, length, " "))

    return flatten(
        transform(
            F.filter("words", lambda word: F.length(word) + 1 >= _SHORTEST_CUE),
            get_prefixes,
        )
    )


def _fit_cue_model(examples: DataFrame) -> CueModel:
    prefixes = _select_cues(examples)
    matches = examples.select(
        "label",
        "n_words",
        F.filter("starts", lambda prefix: prefix.isin(prefixes)).alias("cues"),
    )
    table = matches.orderBy(matches.columns).toArrow().combine_chunks()
    row_indices = np.arange(len(table))
    n_features = 2 + len(prefixes)
    col_indices = (
        2
        + pc.index_in(
            pc.list_flatten(table["cues"]), pa.array(prefixes, pa.string())
        ).to_numpy()
    )
    flat_indices, counts = np.unique(
        pc.list_parent_indices(table["cues"]).to_numpy() * n_features + col_indices,
        return_counts=True,
    )
    flat_indices = np.concatenate(
        [row_indices * n_features, row_indices * n_features + 1, flat_indices]
    )
    length_features = _length_feature(
        table["n_words"].to_numpy(), pc.list_value_length(table["cues"]).to_numpy()
    )
    values = np.concatenate(
        [np.ones(len(row_indices)), length_features, np.sqrt(counts)]
    )
    features = SparseMatrix(
        *np.divmod(flat_indices, n_features), values, len(row_indices), n_features
    )
    return CueModel(
        prefixes,
        fit_logistic(features, table["label"].to_numpy(), _PRIOR_PRECISION).tolist(),
    )


def _select_cues(examples: DataFrame) -> list[str]:
    """Select prefixes found in at least two distinct toxic texts, with toxicity odds over four times the base odds."""
    n_texts, n_toxic = examples.agg(F.count("*"), F.sum("label")).first()
    if not n_toxic or n_toxic == n_texts:
        return []
    toxic_count = col("toxic")
    clean_count = col("n") - col("toxic")
    base_rate = n_toxic / n_texts
    log_likelihood_ratio = sum(
        when(count > 0, count * log(count / (col("n") * rate))).otherwise(0)
        for count, rate in ((toxic_count, base_rate), (clean_count, 1 - base_rate))
    )
    selected = (
        examples.withColumn("toxic_text", when(col("label") == 1, xxhash64("starts")))
        .select("label", "toxic_text", explode("starts").alias("start"))
        .groupBy("start")
        .agg(
            expr("count(*) AS n"),
            expr("sum(label) AS toxic"),
            expr("min(toxic_text) < max(toxic_text) AS two"),
        )
        .filter(
            col("two")
            & (toxic_count * (1 - base_rate) > 4 * base_rate * clean_count)
            & (log_likelihood_ratio >= MIN_EVIDENCE)
        )
    )
    return sorted(row["start"] for row in selected.collect())


def _length_feature(n_words: np.ndarray | int, n_cues: np.ndarray | int) -> np.ndarray:
    """Return the log-length feature, or 0 if no cue matched: length dilutes cues but does not signal toxicity itself."""
    return np.log(n_words / _TYPICAL_DISTINCT_WORDS + 0.1) * (n_cues > 0)
