"""Pre-tokenization for byte-level BPE. Merges never cross word boundaries, so each distinct word is encoded once."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, pre_tokenizers

from reelsift.kernels.arrays import to_list_array
from reelsift.llm.text_arrays import (
    byte_lengths,
    concatenated_bytes,
    segment_sums,
    iter_slices,
    to_binary,
)
from reelsift.operators.batches import Batches

# The pre-tokenization pattern of byte-level BPE.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes of text to deduplicate and encode together. Larger batches have fewer distinct words per byte.
_BATCH_BYTES = 48 << 20

_BYTE_VALUES = np.arange(256)
_IS_WHITESPACE_END_BYTE = np.isin(
    _BYTE_VALUES,
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in _BYTE_VALUES])

WordEncoder = Callable[[pa.Array], pa.Array]


def encode_by_words(
    batches: Batches, encode_words: WordEncoder, special_tokens: dict[str, int]
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield batch slices with the token ids of each `text`. `encode_words` maps distinct words, as bytes, to ids.

    Texts are first split into chunks at boundaries that no word can span, which does not require a regular
    expression. The chunks are then deduplicated before being split into words.
    """
    for batch in (
        source[part]
        for source in batches
        for part in iter_slices(source["text"], _BATCH_BYTES)
    ):
        parts = [batch[part] for part in iter_slices(batch["text"])]
        chunks, indices, counts = _deduplicate_chunks([part["text"] for part in parts])
        chunk_token_ids = _encode_chunks(chunks, encode_words, special_tokens)
        for part, part_indices, part_counts in zip(parts, indices, counts):
            yield part, _gather_and_concat(chunk_token_ids, part_indices, part_counts)


def _deduplicate_chunks(
    parts: list[pa.Array],
) -> tuple[pa.Array, Iterator[pa.Array], tuple[np.ndarray, ...]]:
    """Return the distinct chunks and, for each text array, its dictionary indices and the chunk count per text."""
    chunks, counts = zip(*map(_split_into_chunks, parts))
    encoded = pa.chunked_array([*chunks, pa.array([b" "])]).dictionary_encode()
    indices = pa.chunked_array([part.indices for part in encoded.chunks])
    offsets = np.cumsum([0, *map(len, chunks)])
    indices_by_part = (
        indices[start:end].combine_chunks() for start, end in pairwise(offsets)
    )
    return encoded.chunk(0).dictionary, indices_by_part, counts


def _encode_chunks(
    chunks: pa.Array, encode_words: WordEncoder, special_tokens: dict[str, int]
) -> pa.Array:
    words_by_chunk = _split_into_words(chunks, special_tokens)
    words = words_by_chunk.flatten().dictionary_encode()
    # Release the memory Arrow retains from both dictionaries' hash tables before Python starts allocating.
    pa.default_memory_pool().release_unused()
    word_token_ids = _apply_special_token_ids(
        words.dictionary, encode_words(words.dictionary), special_tokens
    )
    return _gather_and_concat(
        word_token_ids, words.indices, words_by_chunk.value_lengths().to_numpy()
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before a space or newline that follows non-whitespace, and before a comma or period after a letter."""
    data = concatenated_bytes(texts)
    text_ends = np.cumsum(byte_lengths(texts))
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_end = np.zeros(len(data) + 1, bool)
    is_end[spaces] = ~_IS_WHITESPACE_END_BYTE[data[spaces - 1]]
    is_end[punctuation] = _IS_LETTER[data[punctuation - 1]]
    is_end[text_ends] = True
    is_end[0] = False
    ends = np.flatnonzero(is_end)
    counts = np.diff(np.searchsorted(ends, text_ends, side="right"), prepend=0)
    return to_binary(data, np.diff(ends, prepend=0)).cast(pa.binary()), counts


def _split_into_words(chunks: pa.Array, special_tokens: dict[str, int]) -> pa.Array:
    """Split each chunk into words, treating each special token as a separate word."""
    find_words = regex.compile(WORD_PATTERN).findall
    special_re = regex.compile(
        "("
        + "|".join(map(regex.escape, sorted(special_tokens, key=len, reverse=True)))
        + ")"
    )
    # Regex engines disagree on newly assigned Unicode characters, so fall back to `tokenizers` for those.
    reference_splitter = pre_tokenizers.Split(Regex(WORD_PATTERN), "isolated")

    def split_chunk(chunk: str) -> list[str]:
        if chunk in special_tokens:
            return [chunk]
        if special_tokens and special_re.search(chunk):
            return [
                word for part in special_re.split(chunk) for word in split_chunk(part)
            ]
        if chunk.lstrip().isprintable():
            return find_words(chunk)
        return [word for word, _ in reference_splitter.pre_tokenize_str(chunk)]

    is_single_word = pc.match_substring_regex(
        chunks.view(pa.string()), r"^ ?\pL+$"
    ).to_numpy(zero_copy_only=False)
    chunks_to_split = chunks.filter(~is_single_word).to_numpy(zero_copy_only=False)
    unsplit = to_list_array(chunks, np.ones(len(chunks), int))
    split = pa.array(
        (split_chunk(chunk.decode(errors="replace")) for chunk in chunks_to_split),
        unsplit.type,
    )
    indices = np.where(
        is_single_word,
        np.arange(len(chunks)),
        len(chunks) + np.cumsum(~is_single_word) - 1,
    )
    return pa.concat_arrays([unsplit, split]).take(indices)


def _apply_special_token_ids(
    words: pa.Array, word_token_ids: pa.Array, special_tokens: dict[str, int]
) -> pa.Array:
    special_indices = (
        pc.index_in(words, pa.array(list(special_tokens), words.type))
        .fill_null(-1)
        .to_numpy()
    )
    special_ids = pa.array(
        [[token_id] for token_id in special_tokens.values()], word_token_ids.type
    )
    indices = np.where(
        special_indices < 0, np.arange(len(words)), len(words) + special_indices
    )
    return pa.concat_arrays([word_token_ids, special_ids]).take(indices)


def _gather_and_concat(
    lists: pa.Array, indices: pa.Array, counts: np.ndarray
) -> pa.Array:
    """Gather `lists` at `indices`, then concatenate them in consecutive groups whose sizes are given by `counts`."""
    gathered = lists.take(indices)
    return to_list_array(
        gathered.flatten(), segment_sums(gathered.value_lengths().to_numpy(), counts)
    )
