"""Text deobfuscation with a noisy-channel model.

Each character of a suspicious segment has several candidate decodings: a letter it resembles, itself,
or the empty string if it is padding or a repeat. Viterbi decoding finds the minimum-cost path through
that lattice under the channel model and a character language model trained on the corpus.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.corpus import text_or_empty
from reelsift.llm.text_arrays import iter_slices
from reelsift.operators.batches import Batches, map_batches

# The model's 32 symbols: a word boundary, a to z, any digit, and four classes of other characters.
_BITS, _ORDER = 5, 4
_SYMBOLS = 1 << _BITS
_CONTEXTS = 1 << _BITS * (_ORDER - 1)
_BYTE_TO_SYMBOL = bytes(
    (
        28 + byte % 4
        if byte >= 0x80
        else 27 if chr(byte) in digits else ascii_lowercase.find(chr(byte)) + 1
    )
    for byte in range(256)
)
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))

# Maps each homoglyph to the letters it can replace.
_HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
_SEPARATOR_CHARS = " .-_*"

# Channel costs in nats: decoding a homoglyph as a letter or as itself, and deleting padding or a repeat.
_LOOK_ALIKE_COST = 1.0
_SIGN_COST = 5.0
_PADDING_COST = 0.2
_REPEAT_COST = 1.5
_GAP_COST = 3.0

# Allowlists: letters doubled in normal spelling regardless of corpus counts, and ordinals and short codes such as "mp3".
_COMMONLY_DOUBLED_LETTERS = "bcdefglmnoprstz"
_ORDINARY_ALPHANUMERIC_PATTERN = re.compile(r"\d+(?:st|nd|rd|th)|[a-z]{1,2}\d")

_RARE_DOUBLE_PROBABILITY = 1e-3
_SEGMENT_CACHE_SIZE = 1 << 16

# One column per character, listing its candidate decodings and their channel costs.
Lattice = Iterable[list[tuple[str, float]]]


@dataclass(frozen=True)
class CharacterModel:
    """A character 4-gram model: each symbol's cost in nats given the previous three, plus the rarely doubled letters."""

    costs: np.ndarray
    rarely_doubled: str

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Build a model from 4-gram counts, interpolating all orders with Witten-Bell smoothing."""
        probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for order in range(1, _ORDER + 1):
            ngram_counts = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
            n_distinct = np.maximum(
                np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
            )
            probabilities = (ngram_counts + n_distinct * probabilities) / (
                ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
            )
        bigram_counts = counts.reshape(-1, _SYMBOLS, _SYMBOLS).sum(axis=0)
        is_rare = (
            bigram_counts.diagonal()
            <= _RARE_DOUBLE_PROBABILITY * bigram_counts.sum(axis=1)
        )
        rarely_doubled = "".join(
            sorted(
                set(compress(ascii_lowercase, is_rare[1:]))
                - set(_COMMONLY_DOUBLED_LETTERS)
            )
        )
        return cls(-np.log(probabilities).astype(np.float32).ravel(), rarely_doubled)


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a smoothed model to the character 4-gram counts of all texts (at most 2^20 distinct 4-grams)."""
    partial_counts = map_batches(
        docs.select(text_or_empty().alias("text")),
        _count_ngrams_in_batches,
        "gram int, n long",
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_CONTEXTS * _SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return CharacterModel.from_counts(counts)


class Deobfuscator:
    """Decodes texts within a single task, caching the decoded segments."""

    def __init__(self, model: CharacterModel):
        self._costs = memoryview(model.costs)
        word_char = r"[\w@$!*+|]"
        rare_double_branch = (
            f"|(?<=[{model.rarely_doubled}])" if model.rarely_doubled else ""
        )
        spaced_pattern = rf"(?:{word_char}[ .-]{{1,2}}){{2,}}{word_char}(?![\w@$*+|])"
        altered_pattern = rf"(?:(\w)\1|{word_char}*?(?:[0-9@$*+|_]|!\w|(\w)\2(?:\2{rare_double_branch}))){word_char}*"
        self._suspicious = re.compile(
            rf"(?<!{word_char})(?:{spaced_pattern}|{altered_pattern})"
        )
        self._decode = lru_cache(_SEGMENT_CACHE_SIZE)(self._restore_stretch)

    def restore(self, text: str) -> str:
        """Lowercase the text and decode its suspicious segments."""
        return self._suspicious.sub(lambda match: self._decode(match[0]), text.lower())

    def best_path(self, lattice: Lattice) -> tuple[float, str]:
        """Return the cost and text of the minimum-cost (Viterbi) path. Ties go to the first path explored."""
        # Maps each language model context to its minimum cost and path, stored as a linked list of backpointers.
        paths = {0: (0.0, None)}
        for column in lattice:
            next_paths = {}
            for candidate, channel_cost in column:
                symbols = _encode_symbols(candidate.encode())
                for context, (cost, path) in paths.items():
                    context, cost = self._advance(context, cost + channel_cost, symbols)
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = (cost, (candidate, path))
            paths = next_paths
        final_costs = {
            context: self._advance(context, cost, b"\0")[1]
            for context, (cost, _) in paths.items()
        }
        reversed_chars, (_, path) = [], paths[min(final_costs, key=final_costs.get)]
        while path:
            candidate, path = path
            reversed_chars.append(candidate)
        return min(final_costs.values()), "".join(reversed(reversed_chars))

    def _restore_stretch(self, segment: str) -> str:
        word = segment.rstrip("!")
        if not any(map(str.isalpha, word)) or _ORDINARY_ALPHANUMERIC_PATTERN.fullmatch(
            word
        ):
            return segment
        return self.best_path(build_lattice(word))[1] + segment[len(word) :]

    def _advance(self, context: int, cost: float, symbols: bytes) -> tuple[int, float]:
        """Return the context and cost after `symbols`. A word boundary resets the context; repeated boundaries cost nothing."""
        for symbol in symbols:
            if ngram := context << _BITS | symbol:
                context = ngram % _CONTEXTS if symbol else 0
                cost = cost + self._costs[ngram]
        return context, cost


def build_lattice(word: str) -> Lattice:
    """Yield each character's candidates. A space after the first character is not penalized, to allow one-letter words."""
    for position, (previous, character) in enumerate(zip(f"\n{word}", word)):
        yield _decoding_candidates(
            character,
            previous,
            gap_cost=0.0 if (position, character) == (1, " ") else _GAP_COST,
        )


def count_ngrams(texts: list[bytes]) -> np.ndarray:
    """Count the symbol 4-grams in lowercase texts. Contexts are truncated at the start of each word."""
    symbols = np.frombuffer(_encode_symbols(b" ".join([b"  ", *texts, b""])), np.uint8)
    ngrams = symbols[_ORDER - 1 :].astype(np.int32)
    in_word = True
    for lag in range(1, _ORDER):
        lagged_symbols = symbols[_ORDER - 1 - lag : -lag] * in_word
        ngrams |= lagged_symbols.astype(np.int32) << _BITS * lag
        in_word = lagged_symbols > 0
    counts = np.bincount(ngrams, minlength=_CONTEXTS * _SYMBOLS)
    counts[0] = 0
    return counts


def _count_ngrams_in_batches(batches: Batches) -> Batches:
    counts = np.zeros(_CONTEXTS * _SYMBOLS, np.int64)
    for texts in (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        counts += count_ngrams(pc.utf8_lower(texts).cast(pa.binary()).to_pylist())
    ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngrams.astype(np.int32), "n": counts[ngrams]})


def _encode_symbols(text: bytes) -> bytes:
    return text.translate(_BYTE_TO_SYMBOL, _UTF8_LEAD_BYTES)


def _decoding_candidates(
    character: str, previous: str, gap_cost: float
) -> list[tuple[str, float]]:
    """Return one lattice column: the candidate decodings of a character and their channel costs."""
    letters = _HOMOGLYPHS.get(character, "")
    is_repeat = character == previous
    literal_cost = (
        0.0
        if is_repeat
        else (
            _SIGN_COST
            if letters
            else gap_cost if character in _SEPARATOR_CHARS else 0.0
        )
    )
    candidates = [
        (character, literal_cost),
        *((letter, _LOOK_ALIKE_COST) for letter in letters),
    ]
    if character in _SEPARATOR_CHARS or is_repeat:
        candidates.append(
            ("", _PADDING_COST if character in _SEPARATOR_CHARS else _REPEAT_COST)
        )
    return candidates
