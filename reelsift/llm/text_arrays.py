"""NumPy helpers for processing Arrow text batches as arrays of bytes, words and hashes."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20

# The odd constants of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class WordSpans(NamedTuple):
    """The words in a batch of texts, in order. Byte offsets are relative to the start of the batch."""

    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike `ids`, hashes are stable across batches."""
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[self.ids]


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies `batch_fn` to slices of about `slice_bytes`, without splitting any text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(texts[row_slice])
                for row_slice in iter_slices(texts, slice_bytes)
            ]
        )

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, each covering one text plus at most `slice_bytes` of additional texts."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(byte_lengths(texts)) // slice_bytes)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def concatenated_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all texts."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [binary.offset, binary.offset + len(binary)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def to_binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a byte buffer into an Arrow binary array with the given value lengths."""
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.Array) -> WordSpans:
    """Tokenise each text on ASCII whitespace."""
    data = concatenated_bytes(texts)
    text_ends = np.cumsum(byte_lengths(texts))
    in_word, continues_word = _word_byte_masks(data, text_ends)
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = to_binary(data[in_word], ends - starts).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return WordSpans(
        counts, starts, ends, encoded.indices.to_numpy(), encoded.dictionary
    )


def count_words(texts: pa.Array) -> np.ndarray:
    text_ends = np.cumsum(byte_lengths(texts))
    in_word, continues_word = _word_byte_masks(concatenated_bytes(texts), text_ends)
    return np.diff(
        np.searchsorted(np.flatnonzero(in_word & ~continues_word[:-1]), text_ends),
        prepend=0,
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the rows of `values` in consecutive segments of the given lengths. Empty segments sum to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[non_empty], dtype=sums.dtype
    )
    return sums


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the `size` positions, true inside any range. `starts` and `ends` must both be sorted."""
    starts = np.maximum(starts, np.append(0, ends)[:-1])
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def window_start_mask(counts: np.ndarray, width: int) -> np.ndarray:
    """Mask the positions that start a window of `width` tokens within one text, given per-text token `counts`."""
    text_starts = np.cumsum(counts) - counts
    return range_coverage_mask(
        text_starts, text_starts + np.maximum(counts - width + 1, 0), counts.sum()
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + _GOLDEN
    mixed = (mixed ^ mixed >> 30) * _MIX_1
    mixed = (mixed ^ mixed >> 27) * _MIX_2
    return mixed ^ mixed >> 31


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeated doubling. The combined halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` well-mixed `hashes`, indexed by its start position."""
    return reduce_windows(hashes, width, _combine_hashes)


def _word_byte_masks(
    data: np.ndarray, text_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the bytes inside a word and of the positions, including the end, that continue a word."""
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_ends] = False
    return in_word, continues_word


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * _MIX_1
    combined += right
    combined ^= combined >> 29
    return combined
