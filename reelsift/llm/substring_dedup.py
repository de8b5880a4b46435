"""Word-level substring deduplication that matches text against suffix automata of reference shards.

The reference is the corpus itself, reduced to distinct candidate passages and partitioned into shards
by route key (see `passages`), so each passage of a document is matched against only one automaton.

Automata for the most frequent passages are broadcast, up to a size limit, and matched map-side, so a
passage shared by a third of all documents is never shuffled. The rest of the reference grows with
the corpus, so each of its automata stays local to the task that builds it.
"""

import pickle
from collections.abc import Iterable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, floor

from reelsift.llm.corpus import with_struct_fields
from reelsift.llm.passages import (
    SPANS_SCHEMA,
    MatchCandidates,
    Windows,
    apply_span_removal,
    find_repeated_spans,
    shard_reference_passages,
    word_units,
)
from reelsift.llm.suffix_automaton import SuffixAutomaton
from reelsift.llm.text_arrays import count_words, to_struct
from reelsift.operators.batches import Batches, map_batches
from reelsift.sources.workspace import Materializer

MIN_WORDS = 35

# Maximum total size of the passages in the broadcast automata. The automata use about 100x as much memory.
BROADCAST_BYTES = 1 << 20

_SHARD_BYTES = 128 << 10
_MAX_BROADCAST_ROUTES = 10_000


def remove_repeated_words(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every word in a sequence of `min_words` words that occurs more than once in the corpus.

    Adds `spans` (the removed ranges, as UTF-8 byte offsets), `kept_text` (with whitespace preserved),
    and the word counts `n_words` and `n_removed`. All occurrences are removed, including the first, and
    matches are computed on the original input. Null texts are treated as empty, and texts shorter than
    `min_words` are unchanged. Rows with the same text count as duplicates regardless of their ids.
    """
    windows = Windows(word_units, min_words, anchor=max(1, min_words * 2 // 5))

    def match_candidates(
        candidates: MatchCandidates, materialize: Materializer
    ) -> DataFrame:
        occurrences = candidates.sites.join(
            broadcast(materialize(_select_hot_routes(candidates.routes))),
            "route",
            "left",
        )
        hot_occurrences = occurrences.filter("shard IS NOT NULL")
        cold_occurrences = occurrences.filter("shard IS NULL")
        shards = shard_reference_passages(
            cold_occurrences, candidates.shard(_SHARD_BYTES)
        )
        cold_matches = cold_occurrences.join(
            materialize(_match_by_shard(shards, windows)), ["route", "passage_id"]
        )
        return _match_by_broadcast(hot_occurrences, windows).unionByName(
            cold_matches.select("key", "start", "spans")
        )

    result_struct = apply_span_removal(
        _summarize_kept_text,
        "struct<kept_text: string, n_words: long, n_removed: long>",
    )
    return with_struct_fields(
        find_repeated_spans(docs, windows, match_candidates), result_struct
    )


def _summarize_kept_text(texts: pa.Array, kept: pa.Array) -> pa.Array:
    n_words = count_words(texts)
    return to_struct(
        kept_text=kept.view(pa.string()),
        n_words=n_words,
        n_removed=n_words - count_words(kept),
    )


def _select_hot_routes(routes: DataFrame) -> DataFrame:
    """Select the most frequent routes whose passages together fit in `BROADCAST_BYTES`, and assign each a `shard`."""
    sort_keys = [desc("n_sites"), "route"]
    route_totals = routes.groupBy("route").agg(
        F.sum("n_sites").alias("n_sites"), F.sum("n_bytes").alias("n_bytes")
    )
    return (
        route_totals.orderBy(*sort_keys)
        .limit(_MAX_BROADCAST_ROUTES)
        .withColumn("bytes_so_far", F.sum("n_bytes").over(Window.orderBy(*sort_keys)))
        .filter(col("bytes_so_far") <= BROADCAST_BYTES)
        .select("route", floor(col("bytes_so_far") / _SHARD_BYTES).alias("shard"))
    )


def _match_by_broadcast(occurrences: DataFrame, windows: Windows) -> DataFrame:
    def build_serialized_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [pickle.dumps(tuple(_build_automaton(shard)))],
            }
        )

    passage_counts = occurrences.groupBy("shard", "passage").agg(
        count("*").alias("n_sites")
    )
    automata_df = passage_counts.groupBy("shard").applyInArrow(
        build_serialized_automaton, "shard long, automaton binary"
    )
    broadcast_automata = occurrences.sparkSession.sparkContext.broadcast(
        {shard: pickle.loads(data) for shard, data in automata_df.collect()}
    )

    def match_batches(batches: Batches) -> Batches:
        for batch in batches:
            automata = (
                SuffixAutomaton(*broadcast_automata.value[shard])
                for shard in batch["shard"].to_pylist()
            )
            spans = _find_repeated_spans(batch["passage"], automata, windows)
            yield batch.select(["key", "start"]).append_column("spans", spans)

    schema = f"key binary, start int, spans {SPANS_SCHEMA}"
    return map_batches(
        occurrences.select("key", "start", "shard", "passage"), match_batches, schema
    )


def _match_by_shard(shards: DataFrame, windows: Windows) -> DataFrame:
    def match_shard(shard: pa.Table) -> pa.Table:
        spans = _find_repeated_spans(
            shard["passage"].combine_chunks(), repeat(_build_automaton(shard)), windows
        )
        return shard.select(["route", "passage_id"]).append_column("spans", spans)

    schema = f"route long, passage_id long, spans {SPANS_SCHEMA}"
    return (
        shards.groupBy("shard")
        .applyInArrow(match_shard, schema)
        .filter("size(spans) > 0")
    )


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton.of(
        map(bytes.split, shard["passage"].to_pylist()), shard["n_sites"].to_pylist()
    )


def _find_repeated_spans(
    passages: pa.Array, automata: Iterable[SuffixAutomaton], windows: Windows
) -> pa.Array:
    match_lengths = (
        automaton.matching_statistics(text.split())
        for text, automaton in zip(passages.to_pylist(), automata)
    )
    is_repeat_end = (
        np.fromiter(chain.from_iterable(match_lengths), np.int64) >= windows.width
    )
    return windows.spans(passages, np.roll(is_repeat_end, 1 - windows.width))
