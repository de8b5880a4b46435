"""Document fingerprints from closed syncmers (Edgar, 2021), implemented as native column expressions.

Texts are tokenized into words. A k-mer (`k` consecutive words) is an anchor if its minimum-hash s-mer
(`s` consecutive words) is its first or last. This depends only on the k-mer itself, so edits
elsewhere never affect it. About two in `k - s + 1` k-mers are anchors, and two texts that share
`2k - s` consecutive words share at least one anchor.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reelsift.llm.corpus import text_or_empty

KMER_WORDS = 8
SMER_WORDS = 2

# Thai, Chinese and Japanese are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0E7F\u3040-\u9FFF"
_TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"


def add_fingerprints(
    docs: DataFrame, k: int = KMER_WORDS, s: int = SMER_WORDS
) -> DataFrame:
    """Add an `anchors` column and its string form, `fingerprint`. Identical word sequences get identical values.

    Null text is treated as empty. A text with no closed syncmer, such as one under `k` words, gets a single
    anchor for the whole text. A k-mer also qualifies if its first or last s-mer ties for the minimum hash.
    """
    return docs.withColumn(
        "anchors", extract_anchors(text_or_empty(), k, s)
    ).withColumn("fingerprint", format_anchors(col("anchors")))


def extract_anchors(text: Column, k: int = KMER_WORDS, s: int = SMER_WORDS) -> Column:
    """Return the closed syncmers of a text in order, each as a zero-based word `position` and a 32-bit `hash`."""
    if not 0 < s < k - 1:
        raise ValueError(
            "an inner run needs one word at least, and two fewer than a k-mer at most"
        )
    last_offset = k - s
    covering_offsets = [*range(0, last_offset, s), last_offset]

    def select_syncmers(hashes: Column) -> Column:
        def is_closed_syncmer(pos: Column) -> Column:
            interior_hashes = [hashes[pos + offset] for offset in range(1, last_offset)]
            return least(hashes[pos], hashes[pos + last_offset]) <= (
                least(*interior_hashes) if last_offset > 2 else interior_hashes[0]
            )

        starts = F.filter(
            sequence(lit(0), size(hashes) - last_offset - 1), is_closed_syncmer
        )
        return transform(
            starts,
            lambda pos: _build_anchor(
                pos, *(hashes[pos + offset] for offset in covering_offsets)
            ),
        )

    def extract_from_words(words: Column) -> Column:
        positions = sequence(lit(0), size(words) - s)
        smer_hashes = transform(
            positions,
            lambda pos: F.hash(
                words[pos], *(words[pos + offset] for offset in range(1, s))
            ),
        )
        syncmers = when(size(words) >= k, _let(smer_hashes, select_syncmers))
        fallback = array(_build_anchor(lit(0), words))
        return _let(
            syncmers,
            lambda anchors: when(size(anchors) > 0, anchors).otherwise(fallback),
        )

    return _let(
        regexp_extract_all(coalesce(text, lit("")), lit(_TOKEN_PATTERN), 0),
        extract_from_words,
    )


def format_anchors(anchors: Column) -> Column:
    """Format anchors as comma-separated `position:hash` pairs, with the hash in hexadecimal."""

    def format_anchor(anchor: Column) -> Column:
        return concat_ws(
            ":", anchor["position"], F.hex(anchor["hash"].bitwiseAND(0xFFFFFFFF))
        )

    return array_join(transform(anchors, format_anchor), ",")


def anchor_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchors, ignoring position: 1 for identical texts, 0 for unrelated ones."""

    def compute_jaccard(hash_sets: Column) -> Column:
        total_size = size(hash_sets[0]) + size(hash_sets[1])
        return _let(
            size(array_intersect(hash_sets[0], hash_sets[1])),
            lambda overlap: overlap / (total_size - overlap),
        )

    return _let(
        array(array_distinct(left["hash"]), array_distinct(right["hash"])),
        compute_jaccard,
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Return the `left` and `right` positions of the anchors that occur exactly once in each text.

    Matches are sorted by left position. A shared passage appears as consecutive matches with a constant offset.
    """

    def tag_with_side(anchors: Column, side: int) -> Column:
        tag = lit(side).alias("side")
        return transform(
            anchors,
            lambda anchor: struct(
                anchor["hash"].alias("hash"), tag, anchor["position"].alias("at")
            ),
        )

    def find_matches(sorted_anchors: Column) -> Column:
        def match_with_next(anchor: Column, index: Column) -> Column:
            previous, candidate, following = (
                get(sorted_anchors, index + offset) for offset in (-1, 1, 2)
            )
            is_ambiguous = anchor["hash"].eqNullSafe(previous["hash"]) | anchor[
                "hash"
            ].eqNullSafe(following["hash"])
            is_match = (
                (anchor["hash"] == candidate["hash"])
                & (anchor["side"] < candidate["side"])
                & ~is_ambiguous
            )
            return when(
                is_match,
                struct(anchor["at"].alias("left"), candidate["at"].alias("right")),
            )

        return sort_array(array_compact(transform(sorted_anchors, match_with_next)))

    return _let(
        sort_array(concat(tag_with_side(left, 0), tag_with_side(right, 1))),
        find_matches,
    )


def _build_anchor(position: Column, *hash_inputs: Column) -> Column:
    return struct(position.alias("position"), F.hash(*hash_inputs).alias("hash"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
