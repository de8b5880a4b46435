"""Deduplicate substrings by co-locating identical text windows and removing the repeated ones.

A window is a fixed number of units (words or bytes) of one text. Its `route` is its minimizer, the
minimum hash of the shorter n-grams (anchors) inside it, so identical windows share a partition key.
A site is a run of consecutive windows with the same route, and a passage is the text of a site.
Only sites whose route occurs more than once can contain a duplicate, so only their passages are
shuffled. A matcher then finds the duplicate windows within each route. Hashes are used only for
partitioning: a collision adds work but never changes the result.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelsift.kernels.arrays import positions_in_runs, run_start_offsets, to_list_array
from reelsift.llm.corpus import (
    join_texts,
    text_hash_key,
    unique_column_name,
    text_or_empty,
)
from reelsift.llm.text_arrays import (
    byte_lengths,
    range_coverage_mask,
    reduce_windows,
    concatenated_bytes,
    segment_sums,
    mix_hash64,
    iter_slices,
    split_words,
    window_start_mask,
    make_text_udf,
    to_binary,
    to_struct,
    window_hashes,
)
from reelsift.operators.batches import Batches, map_batches
from reelsift.operators.joins import BITMAP_BITS, lookup_join, split_by_keys
from reelsift.operators.sizing import fits_broadcast
from reelsift.sources.workspace import Materializer, materialize, working_tables

SPANS_SCHEMA = "array<struct<start: int, end: int>>"

# Routes with more distinct passages than this are split, which bounds a matcher's memory use.
MAX_ROUTE_PASSAGES = 1000

_SITES_SCHEMA = "array<struct<route: long, start: int, end: int, periodic: boolean>>"
_BYTE_HASHES = mix_hash64(np.arange(256))
_SLICE_BYTES = 96 << 10


class TextUnits(NamedTuple):
    """The units of a batch of texts: counts per text, hashes, and lookups from unit index to start and end offset."""

    counts: np.ndarray
    hashes: Callable[[], np.ndarray]
    start_of: Callable[[np.ndarray], np.ndarray]
    end_of: Callable[[np.ndarray], np.ndarray]


def word_units(texts: pa.Array) -> TextUnits:
    words = split_words(texts)
    return TextUnits(words.counts, words.hashes, words.starts.take, words.ends.take)


def byte_units(texts: pa.Array) -> TextUnits:
    return TextUnits(
        byte_lengths(texts),
        lambda: _BYTE_HASHES.take(concatenated_bytes(texts)),
        lambda i: i,
        lambda i: i + 1,
    )


@dataclass(frozen=True)
class Windows:
    """Sliding windows of `width` units, routed by the minimum hash of their n-grams of `anchor` units."""

    units: Callable[[pa.Array], TextUnits]
    width: int
    anchor: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.width:
            raise ValueError("a window needs one unit at least")

    def with_longer_anchors(self) -> "Windows":
        """Return a copy with finer routes. Once the anchor spans the window, a route holds copies of a single window."""
        return replace(self, anchor=self.width - (self.width - self.anchor) // 8)

    def sites(self, texts: pa.Array) -> pa.Array:
        """Return each text's sites. A periodic site contains its anchor more than once, so it may repeat internally."""
        units = self.units(texts)
        anchor_hashes = window_hashes(units.hashes(), self.anchor)
        routes = reduce_windows(anchor_hashes, self.width - self.anchor + 1, np.minimum)
        same_route = routes[1:] == routes[:-1]
        firsts, lasts = _find_runs(
            window_start_mask(units.counts, self.width)[: len(routes)],
            units.counts,
            same_route,
        )
        anchor_repeats = np.flatnonzero(
            same_route & (anchor_hashes[: len(same_route)] == routes[:-1])
        )
        # A periodic run can span its entire text, so split it into sites of bounded length.
        n_parts = (lasts - firsts) // self.width + 1
        firsts = np.repeat(firsts, n_parts) + positions_in_runs(n_parts) * self.width
        lasts = np.repeat(lasts, n_parts)
        lasts = np.minimum(lasts, firsts + self.width - 1)
        periodic = np.searchsorted(anchor_repeats, lasts) > np.searchsorted(
            anchor_repeats, firsts
        )
        counts, start, end = self._in_bytes(texts, units, firsts, lasts)
        return to_list_array(
            to_struct(
                route=routes[firsts].view(np.int64),
                start=start,
                end=end,
                periodic=periodic,
            ),
            counts,
        )

    def spans(self, texts: pa.Array, start_mask: np.ndarray) -> pa.Array:
        """Return each text's byte ranges covered by the windows that start at the units in `start_mask`."""
        units = self.units(texts)
        counts, start, end = self._in_bytes(
            texts, units, *_find_runs(start_mask, units.counts, True)
        )
        return to_list_array(to_struct(start=start, end=end), counts)

    def _in_bytes(
        self, texts: pa.Array, units: TextUnits, firsts: np.ndarray, lasts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        text_indices = np.searchsorted(np.cumsum(units.counts), firsts, side="right")
        text_offsets = run_start_offsets(byte_lengths(texts))[text_indices]
        start = units.start_of(firsts) - text_offsets
        end = units.end_of(lasts + self.width - 1) - text_offsets
        return (
            np.bincount(text_indices, minlength=len(texts)),
            start.astype(np.int32),
            end.astype(np.int32),
        )


class MatchCandidates(NamedTuple):
    """The input tables of a matcher.

    `sites` has the `key` and `first_doc_id` of a distinct text, plus `start`, `route`, `periodic`,
    `passage` and `passage_id`. `routes` has each `route` that may contain a duplicate, with `n_sites`
    and the `n_passages` and `n_bytes` of its distinct passages.
    """

    sites: DataFrame
    routes: DataFrame

    def shard(self, shard_bytes: int) -> Column:
        """Return a column that hash-partitions routes into shards with about `shard_bytes` of distinct passages."""
        total_bytes = self.routes.agg(F.sum("n_bytes")).first()[0] or 1
        return pmod(xxhash64("route"), math.ceil(total_bytes / shard_bytes))


# Returns the `key` and `start` of sites, with the `spans` to remove from their passages.
Matcher = Callable[[MatchCandidates, Materializer], DataFrame]


def find_repeated_spans(
    docs: DataFrame, windows: Windows, match: Matcher, keep_first: bool = False
) -> DataFrame:
    """Add `spans`, the maximal byte ranges of each text that `match` flags or that belong to an exact duplicate.

    Identical texts are matched only once. They are flagged in full, except for those with the lowest
    `doc_id` if `keep_first` is set. This function runs eagerly.
    """
    with working_tables(docs.sparkSession) as keep:
        sites = make_text_udf(windows.sites, _SITES_SCHEMA, _SLICE_BYTES)(
            text_or_empty()
        )
        routed = keep(
            docs.select(
                "doc_id", text_hash_key().alias("key"), sites.alias("sites")
            ).filter("size(sites) > 0")
        )
        text_stats = keep(
            routed.groupBy("key").agg(
                count("*").alias("n_copies"),
                F.min("doc_id").alias("first_doc_id"),
                expr(
                    "array(struct(min(sites[0].start) AS start, max(array_max(sites.end)) AS end)) AS whole"
                ),
            )
        )
        candidate_sites = keep(
            _find_sites_on_shared_routes(routed, keep).join(
                text_stats.select("key", "first_doc_id"), "key"
            )
        )
        texts = join_texts(docs, candidate_sites).select(
            "key", "first_doc_id", lit(0).alias("start"), "text", "sites"
        )
        candidates = _split_skewed_routes(
            _extract_passages(texts, lambda batch: batch["sites"]), windows, keep
        )
        matched_spans = _merge_spans(match(candidates, keep))
        affected = materialize(
            text_stats.join(matched_spans, "key", "left").filter(
                "n_copies > 1 OR spans IS NOT NULL"
            )
        )

    struct_col = unique_column_name(docs, "repeats")
    repeats = col(struct_col)
    is_duplicate = (
        ~col("doc_id").eqNullSafe(repeats["first_doc_id"])
        if keep_first
        else repeats["n_copies"] > 1
    )
    spans = coalesce(
        when(is_duplicate, repeats["whole"]),
        repeats["spans"],
        array().cast(SPANS_SCHEMA),
    )
    return (
        _join_affected_texts(docs, affected, struct_col)
        .withColumn("spans", spans)
        .drop(struct_col)
    )


def shard_reference_passages(
    sites: DataFrame, shard: Column, *aggregates: Column
) -> DataFrame:
    """Return the distinct passages with `n_sites` and `shard`, excluding non-periodic ones on single-site routes."""
    route_window = Window.partitionBy("shard", "route")
    return (
        sites.groupBy("route", "passage_id", "passage")
        .agg(
            count("*").alias("n_sites"),
            F.max("periodic").alias("periodic"),
            *aggregates
        )
        .withColumn("shard", shard)
        .repartition("shard")
        .withColumn(
            "shared", col("periodic") | (F.sum("n_sites").over(route_window) > 1)
        )
        .filter("shared")
    )


def apply_span_removal(
    build_result: Callable[[pa.Array, pa.Array], pa.Array], return_type: str
) -> Column:
    """Return a column that applies `build_result` to each row's text and the bytes left after removing its `spans`."""

    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                build_result(texts[part], _remove_spans(texts[part], spans[part]))
                for part in iter_slices(texts)
            ]
        )

    return arrow_udf(strip_spans, return_type).asNondeterministic()(
        text_or_empty(), "spans"
    )


def _join_affected_texts(
    docs: DataFrame, affected: DataFrame, struct_col: str
) -> DataFrame:
    """Left join `affected` on each text's `key`, adding the matching row (or null) as the struct `struct_col`.

    Texts that cannot match skip the shuffle, unless there are too many keys for a bitmap filter to be selective.
    """
    join_key = unique_column_name(docs, "key")
    keyed = docs.withColumn(join_key, text_hash_key())
    lookup = affected.select(col("key").alias(join_key), struct("*").alias(struct_col))
    if fits_broadcast(lookup) or affected.count() > BITMAP_BITS:
        return keyed.join(lookup, join_key, "left").drop(join_key)
    maybe_matched, unmatched = split_by_keys(keyed, lookup.select(join_key))
    return (
        maybe_matched.join(lookup, join_key, "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .drop(join_key)
    )


def _find_sites_on_shared_routes(routed: DataFrame, keep: Materializer) -> DataFrame:
    """Return, for each distinct text, the `sites` whose route is periodic or shared with another site."""
    sites = routed.select("key", inline("sites"))
    site_id = xxhash64("key", "start")
    is_shared = (F.min(site_id) != F.max(site_id)) | F.max("periodic")
    shared_routes = keep(
        sites.groupBy("route")
        .agg(is_shared.alias("shared"))
        .filter("shared")
        .select("route")
    )
    site = struct("route", "start", "end", "periodic")
    return (
        sites.join(shared_routes, "route", "left_semi")
        .groupBy("key")
        .agg(sort_array(collect_set(site)).alias("sites"))
    )


def _extract_passages(
    texts: DataFrame, get_sites: Callable[[pa.RecordBatch], pa.Array]
) -> DataFrame:
    """Explode each `text` into one row per site. The input `start` is the text's offset in its document."""

    def explode_sites(batches: Batches) -> Batches:
        for batch in (
            full_batch[part]
            for full_batch in batches
            for part in iter_slices(full_batch["text"], _SLICE_BYTES)
        ):
            site_lists = get_sites(batch)
            sites, row_indices = site_lists.flatten(), np.repeat(
                np.arange(len(site_lists)), site_lists.value_lengths()
            )
            text_bytes = batch["text"].cast(pa.binary()).to_pylist()
            bounds = zip(
                row_indices.tolist(),
                *(sites.field(name).to_numpy().tolist() for name in ("start", "end"))
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "first_doc_id": batch["first_doc_id"].take(row_indices),
                    "start": pc.add(
                        batch["start"].take(row_indices), sites.field("start")
                    ),
                    "route": sites.field("route"),
                    "periodic": sites.field("periodic"),
                    "passage": pa.array(
                        [text_bytes[row][start:end] for row, start, end in bounds],
                        pa.binary(),
                    ),
                }
            )

    schema = "key binary, first_doc_id long, start int, route long, periodic boolean, passage binary"
    sites = map_batches(
        texts.withColumn("first_doc_id", col("first_doc_id").cast("long")),
        explode_sites,
        schema,
    )
    return sites.withColumns(
        {"passage_id": xxhash64("passage"), "n_bytes": length("passage")}
    )


def _split_skewed_routes(
    sites: DataFrame, windows: Windows, keep: Materializer
) -> MatchCandidates:
    """Split skewed routes using longer anchors. Skew arises when a phrase occurs in many different contexts."""
    unskewed_parts = []
    while True:
        sites = keep(sites)
        routes = keep(
            sites.groupBy("route", "passage_id", "n_bytes")
            .agg(count("*").alias("n_sites"), F.max("periodic").alias("periodic"))
            .groupBy("route")
            .agg(
                F.sum("n_sites").alias("n_sites"),
                count("*").alias("n_passages"),
                F.sum("n_bytes").alias("n_bytes"),
                F.max("periodic").alias("periodic"),
            )
            .filter("n_sites > 1 OR periodic")
        )
        is_skewed = col("n_passages") > MAX_ROUTE_PASSAGES
        if windows.anchor == windows.width or routes.filter(is_skewed).isEmpty():
            break
        skewed_routes = keep(routes.filter(is_skewed).select("route").hint("rebalance"))
        unskewed_parts.append(
            MatchCandidates(
                lookup_join(sites, skewed_routes, "route", "left_anti"),
                routes.filter(~is_skewed),
            )
        )
        windows = windows.with_longer_anchors()
        texts = lookup_join(sites, skewed_routes, "route", "left_semi").selectExpr(
            "key", "first_doc_id", "start", "passage text"
        )
        sites = _extract_passages(
            texts,
            lambda batch, finer_windows=windows: finer_windows.sites(batch["text"]),
        )
    if not unskewed_parts:
        return MatchCandidates(sites, routes)
    # A matcher reads the sites several times, so materialize them to avoid repeating the anti joins on each read.
    return MatchCandidates(
        *(
            keep(reduce(DataFrame.unionByName, tables))
            for tables in zip(*unskewed_parts, (sites, routes))
        )
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans. All windows have one width, so sorting by start also sorts the ends."""
    absolute_spans = expr(
        "transform(spans, span -> struct(start + span.start AS start, start + span.end AS end))"
    )
    return (
        matches.groupBy("key")
        .agg(sort_array(flatten(collect_list(absolute_spans))).alias("parts"))
        .selectExpr(
            "key",
            """zip_with(
                filter(parts, (part, i) -> coalesce(part.start > get(parts, i - 1).end, true)),
                filter(parts, (part, i) -> coalesce(part.end < get(parts, i + 1).start, true)),
                (opening, closing) -> struct(opening.start AS start, closing.end AS end)
            ) AS spans""",
        )
    )


def _find_runs(
    mask: np.ndarray, counts: np.ndarray, can_merge: np.ndarray | bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run in `mask`. Runs break between texts and where `can_merge` is false."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1] & can_merge
    continues[np.minimum(np.cumsum(counts), len(mask))] = False
    return np.flatnonzero(mask & ~continues[:-1]), np.flatnonzero(mask & ~continues[1:])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data = concatenated_bytes(texts)
    lengths = byte_lengths(texts)
    counts = spans.value_lengths().to_numpy()
    text_offsets = np.repeat(run_start_offsets(lengths), counts)
    starts, ends = (
        spans.flatten().field(name).to_numpy() + text_offsets
        for name in ("start", "end")
    )
    remaining_lengths = lengths - segment_sums(ends - starts, counts)
    return to_binary(
        data[~range_coverage_mask(starts, ends, len(data))], remaining_lengths
    ).cast(pa.binary())
