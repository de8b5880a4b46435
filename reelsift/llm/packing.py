"""Pack tokenized documents into training sequences using best-two-fit (Friesen and Langston, 1991).

Bin packing uses only each piece's row id and length. Pieces are hash-partitioned into shards of
bounded size, each with the length distribution of the whole corpus, and shards are packed independently.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer, models

from reelsift.kernels.arrays import positions_in_runs, to_list_array
from reelsift.llm.bpe import Vocabulary
from reelsift.llm.bpe_words import encode_by_words
from reelsift.llm.corpus import unique_column_name, text_or_empty
from reelsift.llm.text_arrays import byte_lengths, concatenated_bytes, to_binary
from reelsift.operators.batches import Batches, map_batches
from reelsift.sources.workspace import materialize

SEQUENCE_CAPACITY = 1024
SEPARATOR_ID = 2
PIECES_PER_SHARD = 200_000

# This character is outside the byte range, so it prevents BPE merges across word boundaries.
_WORD_END_MARKER = "\u0100"
_WORDS_PER_CALL = 32


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_CAPACITY,
    separator: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenize each text, append `separator`, and split it into pieces of `capacity` tokens. The first may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `tokens`, the ids as little-endian unsigned
    32-bit integers. A null or empty text yields one piece containing only the separator. Duplicate rows
    yield duplicate pieces, and other columns are dropped.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        _build_word_tokenizer(vocabulary)
    )
    specials = vocabulary.specials

    def tokenize_batches(batches: Batches) -> Batches:
        for batch, ids in encode_by_words(
            batches, partial(_encode_words, tokenizer_bc.value), specials
        ):
            yield _split_token_lists(batch["doc_id"], ids, capacity, separator)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, tokens binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous `offset` within that sequence.

    Every row, including duplicates, is assigned exactly once. A `length` outside 1 to `capacity` is an
    error. Pieces of equal length are interchangeable, so their assignment depends on the input order.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "number")
    indexed_df = materialize(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    is_full = col("length").eqNullSafe(capacity)
    full_df = indexed_df.filter(is_full)
    short_df = indexed_df.filter(~is_full)

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard.sort_by("number"), capacity)

    n_shards = max(1, math.ceil(short_df.count() / PIECES_PER_SHARD))
    assignments_df = (
        short_df.select(
            col(row_id_col).alias("number"),
            "length",
            pmod(xxhash64(row_id_col), n_shards).alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "number long, sequence_id long, offset long")
        .withColumnRenamed("number", row_id_col)
    )
    single_piece_df = full_df.withColumns(
        {"sequence_id": col(row_id_col), "offset": lit(0).cast("long")}
    )
    return single_piece_df.unionByName(short_df.join(assignments_df, row_id_col)).drop(
        row_id_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `tokens` and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.tokens", lit(b""), lambda acc, tokens: concat(acc, tokens)
            ).alias("tokens"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: list[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins of item indices. Each is filled greedily, then swaps its smallest item for a pair if that fits tighter.

    As in the paper, both replacements must be at least a sixth of the capacity. Shorter items are saved for later gaps.
    """
    pool = _UnpackedItemPool(lengths)
    min_length = math.ceil(capacity / 6)
    while pool.lengths:
        bin_items, remaining = [], capacity
        while length := pool.longest_within(remaining):
            bin_items.append(pool.take(length))
            remaining -= length
        smallest = lengths[bin_items[-1]]
        if (
            remaining
            and len(bin_items) > 1
            and (
                pair := pool.best_pair(
                    min_length, above=smallest, within=smallest + remaining
                )
            )
        ):
            replacements = [pool.take(length) for length in pair]
            pool.put(bin_items.pop(), smallest)
            bin_items += replacements
        yield bin_items


class _UnpackedItemPool:
    """Items not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: list[int]):
        self.items: dict[int, list[int]] = {}
        self.lengths: list[int] = []
        for item, length in enumerate(lengths):
            self.put(item, length)

    def put(self, item: int, length: int) -> None:
        if not self.items.setdefault(length, []):
            insort(self.lengths, length)
        self.items[length].append(item)

    def take(self, length: int) -> int:
        if len(self.items[length]) == 1:
            self.lengths.remove(length)
        return self.items[length].pop()

    def longest_within(self, max_length: int) -> int | None:
        n_fitting = bisect_right(self.lengths, max_length)
        return self.lengths[n_fitting - 1] if n_fitting else None

    def best_pair(
        self, min_length: int, above: int, within: int
    ) -> tuple[int, int] | None:
        """Return two lengths of at least `min_length` with the largest sum in (`above`, `within`].

        Ties go to the most balanced pair.
        """
        best, lengths = None, self.lengths
        for shorter in reversed(
            lengths[
                bisect_left(lengths, min_length) : bisect_right(lengths, within // 2)
            ]
        ):
            longer = self.longest_within(within - shorter)
            if longer + shorter > above and (
                longer > shorter or len(self.items[shorter]) > 1
            ):
                best, above = (longer, shorter), longer + shorter
                if above == within:
                    break
        return best


def _build_word_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    """Build a native `tokenizers` BPE tokenizer for pre-tokenized words, with bytes decoded as Latin-1."""
    token_to_id = {
        token.decode("latin-1"): token_id
        for token_id, token in enumerate(vocabulary.token_bytes)
    }
    merges = [
        (left.decode("latin-1"), right.decode("latin-1"))
        for left, right in vocabulary.merges
    ]
    return Tokenizer(
        models.BPE(
            token_to_id | {_WORD_END_MARKER: len(vocabulary.token_bytes)}, merges
        )
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the token ids of each word. Words are batched because call overhead exceeds the cost of encoding one."""
    ends = np.cumsum(byte_lengths(words))
    delimited = (
        np.insert(concatenated_bytes(words).astype("<u2"), ends, ord(_WORD_END_MARKER))
        .tobytes()
        .decode("utf-16-le")
    )
    chunk_offsets = [
        0,
        *(ends + np.arange(len(words)))[::_WORDS_PER_CALL].tolist(),
        len(delimited),
    ]
    encodings = (
        tokenizer.encode_batch_fast([delimited[start:end]])[0]
        for start, end in pairwise(chunk_offsets)
    )
    ids = np.concatenate([np.array(encoding.ids, np.int32) for encoding in encodings])
    is_word_end = ids == tokenizer.token_to_id(_WORD_END_MARKER)
    return to_list_array(
        ids[~is_word_end], np.diff(np.flatnonzero(is_word_end), prepend=-1) - 1
    )


def _split_token_lists(
    doc_ids: pa.Array, ids: pa.Array, capacity: int, separator: int
) -> pa.RecordBatch:
    n_ids = ids.value_lengths().to_numpy().astype(np.int64)
    tokens = np.insert(ids.flatten().to_numpy(), np.cumsum(n_ids), separator).astype(
        "<u4"
    )
    n_pieces = n_ids // capacity + 1
    first_length = n_ids % capacity + 1
    doc_indices = np.repeat(np.arange(len(ids)), n_pieces)
    piece_indices = positions_in_runs(n_pieces)
    length = np.where(piece_indices == 0, first_length[doc_indices], capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": first_length[doc_indices] + piece_indices * capacity - length,
            "length": length,
            "tokens": to_binary(tokens.view(np.uint8), length * tokens.itemsize).cast(
                pa.binary()
            ),
        }
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    row_ids = shard["number"].to_numpy()
    lengths = shard["length"].fill_null(0).to_numpy().tolist()
    if min(lengths) < 1 or max(lengths) > capacity:
        raise ValueError(f"every length must be from 1 to {capacity}")
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for bin_items in best_two_fit(lengths, capacity):
        offset = 0
        for item in bin_items:
            sequence_ids[item], offsets[item] = row_ids[bin_items[0]], offset
            offset += lengths[item]
    return pa.table({"number": row_ids, "sequence_id": sequence_ids, "offset": offsets})
