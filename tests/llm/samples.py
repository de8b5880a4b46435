"""Small synthetic corpora and pure Python reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "key spans ids fields repeats identity number node score kept n_words anchors pii secrets length".split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of synthetic lowercase words."""
    rng = random.Random(seed)
    syllables = ["ba", "de", "ki", "lo", "mu", "na", "ré", "so", "ti", "vu"]
    words = [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    ]
    return "".join(
        word + (".\n" if i % 17 == 16 else " ") for i, word in enumerate(words)
    ).strip()


def make_edge_case_docs() -> list[Doc]:
    """Return documents with null, empty, blank and very long texts; null, duplicate, negative and huge ids; and duplicate rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "one"),
        (904, "nul\x00 nbsp wide　 \U0001f600 é \x1c ÀB"),
        (905, generate_text(905, 30_000)),
        (906, "x" * 20_000),
        (None, generate_text(907, 90)),
        (None, None),
        (908, generate_text(908, 90)),
        (908, generate_text(908, 90)),
        (908, generate_text(909, 90)),
        (-5, generate_text(910, 90)),
        (2**62 + 1, generate_text(910, 90)),
    ]


def documents(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    """Create a documents DataFrame with null metadata and extra columns that test for name collisions."""
    ids = pa.array([doc[0] for doc in docs], pa.int64())
    texts = pa.array([doc[1] for doc in docs], pa.string())
    table = pa.table({"doc_id": ids, "text": texts})
    metadata_types = {"lang": "string", "source": "string", "n_chars": "long"}
    extra_columns = {
        name: lit(None).cast(dtype) for name, dtype in metadata_types.items()
    } | dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("own"))
    return spark.createDataFrame(table).withColumns(extra_columns)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_positions(
    sequences: Sequence[Sequence], width: int, keep_first: bool = False
) -> list[set[int]]:
    """Return each sequence's positions covered by a repeated n-gram. `keep_first` skips each n-gram's first occurrence."""
    ngrams_by_sequence = [
        [sequence[start : start + width] for start in range(len(sequence) - width + 1)]
        for sequence in sequences
    ]
    counts = Counter(ngram for ngrams in ngrams_by_sequence for ngram in ngrams)
    seen = set()
    positions = []
    for ngrams in ngrams_by_sequence:
        positions.append(set())
        for start, ngram in enumerate(ngrams):
            if ngram in seen if keep_first else counts[ngram] > 1:
                positions[-1].update(range(start, start + width))
            seen.add(ngram)
    return positions


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows))
