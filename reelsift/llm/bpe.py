"""Byte-level BPE encoding and decoding that produces the same token ids as the `tokenizers` library.

Each task splits its texts into words, deduplicates them, and encodes them in a single trie traversal
(see `bpe_trie`). There is no shuffle, because re-encoding a word is cheaper than shuffling it.
"""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import StructType

from reelsift.kernels.arrays import to_list_array
from reelsift.llm.bpe_trie import MergeTable, WordTrie
from reelsift.llm.bpe_words import encode_by_words
from reelsift.llm.corpus import text_or_empty
from reelsift.llm.text_arrays import (
    byte_lengths,
    concatenated_bytes,
    segment_sums,
    to_binary,
)
from reelsift.operators.batches import Batches, map_batches

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_DECODE_BATCH_ROWS = 256


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model: the bytes of each token id, the merges in rank order, and the special tokens."""

    token_bytes: list[bytes]
    merges: list[tuple[bytes, bytes]]
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Load a `tokenizers` JSON file. Defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
            ).read_bytes()
        )
        _validate_byte_level_bpe(spec)
        to_latin1 = _unicode_to_byte_map()
        raw_bytes = {
            token: token.translate(to_latin1).encode("latin-1", "replace")
            for token in spec["model"]["vocab"]
        }
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        bytes_by_id = {
            token_id: raw_bytes[token]
            for token, token_id in spec["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [(raw_bytes[left], raw_bytes[right]) for left, right in pairs]
        return cls(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            merges,
            special_tokens,
        )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize `text` and return the `keep` columns plus `ids`, without truncation, padding or added tokens.

    With `round_trip`, the same task also adds `decoded`, as `decode` would. Null text is treated as
    empty and produces no ids. A special token that appears literally in the text is encoded as its id.
    Duplicate rows are preserved.
    """
    merge_table = MergeTable.of(vocabulary.token_bytes, vocabulary.merges)
    merges_bc = docs_df.sparkSession.sparkContext.broadcast(tuple(merge_table))
    special_tokens = vocabulary.specials
    tokens_bc = _broadcast_token_bytes(docs_df, vocabulary)

    def encode_words(words: pa.Array) -> pa.Array:
        order = pc.sort_indices(words).to_numpy()
        trie = WordTrie(words.take(order).to_numpy(zero_copy_only=False))
        return to_list_array(*trie.encode(MergeTable(*merges_bc.value))).take(
            np.argsort(order)
        )

    def tokenize(batches: Batches) -> Batches:
        for batch, ids in encode_by_words(batches, encode_words, special_tokens):
            encoded = batch.select(aliases).append_column("ids", ids)
            yield (
                encoded.append_column(
                    "decoded", _decode_token_ids(ids, tokens_bc.value)
                )
                if round_trip
                else encoded
            )
        # The Python worker is reused across jobs and would otherwise retain the memory of its largest batch.
        pa.default_memory_pool().release_unused()

    keep = [name for name in keep if name not in ("ids", "decoded")]
    # Spark parses a dot in a column name as field access when passing data to Python, so use positional aliases.
    aliases = [f"column_{i}" for i in range(len(keep))]
    filled_df = docs_df.withColumn("text", text_or_empty())
    text_df = filled_df.select(*(struct("*")[name] for name in keep), "text").toDF(
        *aliases, "text"
    )
    added = StructType.fromDDL(
        "ids array<int>, decoded string" if round_trip else "ids array<int>"
    )
    return map_batches(
        text_df, tokenize, StructType([*text_df.drop("text").schema, *added])
    ).toDF(*keep, *added.names)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the `ids` column into a new `decoded` text column, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    tokens_bc = _broadcast_token_bytes(df, vocabulary)

    def decode_batch(ids: pa.Array) -> pa.Array:
        parts = (
            ids[start : start + _DECODE_BATCH_ROWS]
            for start in range(0, len(ids) or 1, _DECODE_BATCH_ROWS)
        )
        return pa.concat_arrays(
            [_decode_token_ids(part, tokens_bc.value) for part in parts]
        )

    return df.withColumn("decoded", arrow_udf(decode_batch, "string")("ids"))


def _broadcast_token_bytes(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
    return df.sparkSession.sparkContext.broadcast(
        pa.array([*vocabulary.token_bytes, b""], pa.binary())
    )


def _decode_token_ids(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(token_bytes) - 1
    tokens = token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    lengths = segment_sums(
        byte_lengths(tokens), id_lists.value_lengths().fill_null(0).to_numpy()
    )
    texts = to_binary(concatenated_bytes(tokens), lengths).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _unicode_to_byte_map() -> dict[int, int]:
    """Map the placeholder code points that vocabulary files use for non-printable bytes back to those bytes."""
    non_printable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(non_printable, 256))


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in spec["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            re.search(r"[\s.,]", token["content"]),
        ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )
