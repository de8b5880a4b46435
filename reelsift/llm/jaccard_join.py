"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A single tree over the whole corpus would neither fit in one task nor prune well, so texts are first
partitioned into cells such that every similar pair shares at least one cell:

1. Exact duplicates are collapsed, and texts with too many private shingles (found in no other text) are pruned.
2. Prefix filtering: two similar texts share one of their rarest shingles. Each of those maps to a cell.
3. Each cell is self-joined with a `CountTree`. Oversized cells are split into overlapping blocks.
4. Blocks of an oversized cell are then joined pairwise, but only where their members are not yet connected.
   A large near-duplicate cluster therefore takes linear work, and no edge between two clusters is missed.
5. Templated texts have no rare shingles, so they inflate cells without being similar. They are
   repartitioned by their `group_signatures` if that needs less replication than pairing blocks.

A tile is the group of rows joined in one UDF call. Shingles are compared by 64-bit hash.
"""

import math
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelsift.kernels.arrays import run_start_offsets, to_list_array
from reelsift.llm.components import connected_components
from reelsift.llm.corpus import (
    join_texts,
    text_hash_key,
    unique_column_name,
    text_or_empty,
)
from reelsift.llm.count_tree import (
    group_signatures,
    merge_similar_classes,
    find_similar_pairs,
)
from reelsift.llm.text_arrays import (
    segment_sums,
    split_words,
    make_text_udf,
    to_struct,
    window_hashes,
)
from reelsift.operators.reports import union_tables
from reelsift.sources.workspace import Materializer, materialize, working_tables

SHINGLE_WORDS = 5
DEFAULT_JACCARD_THRESHOLD = 0.8

# Upper bounds on the average block size.
BLOCK_TEXTS = 128
SHINGLES_PER_BLOCK = 1 << 20

# A cell is dense if it has more blocks than this outside its largest component.
_DENSE_BLOCKS = 4

# Below this threshold a text has about as many signatures as shingles, so they are no longer selective.
_MIN_SIGNATURE_THRESHOLD = Fraction(1, 2)

# The prefilter's shingle sampling rate, as a multiple of the fraction by which similar texts may differ.
_PREFILTER_MARGIN = 1.6

# Sampled shingles are shuffled in this many sequential slices to reduce disk usage.
_PREFILTER_SLICES = 2


class SimilarityJoinResult(NamedTuple):
    """Similarity join output, in which exact duplicates are represented by their smallest id.

    `pairs` has `doc_id`, `other_id` and `similarity`. `membership` maps each row to its `representative_id`.
    """

    pairs: DataFrame
    membership: DataFrame


class _JoinInputs(NamedTuple):
    """All `rows`, the distinct `texts` with at least one word, the candidates' shingle `sets`, and cell `members`."""

    rows: DataFrame
    texts: DataFrame
    sets: DataFrame
    members: DataFrame
    threshold: Fraction


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Each text is reduced to its distinct shingles, with A-Z lowercased; a text shorter than `shingle_words`
    is a single shingle. Two documents are connected when their Jaccard similarity is at least `threshold`.
    Null texts and texts without words match nothing. Each row is a document, even if its id is duplicated,
    and null ids are ignored when choosing the component id. Other columns are dropped. Runs eagerly.
    """
    classes = _assign_classes(docs, shingle_words, threshold)
    return classes.select(
        "doc_id", "n_shingles", col("head.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep one row per class from `similarity_classes`, preserving all columns.

    The row with the smallest `doc_id` is kept. Ties are broken by the SHA-256 of the text, then
    arbitrarily. Texts without words count as duplicates only if their ids are also equal.
    """
    identity_col = unique_column_name(docs, "identity")
    representatives = (
        _assign_classes(docs, shingle_words, threshold)
        .select(col("head").alias(identity_col))
        .distinct()
    )
    # Match the key types exactly, or the join casts its key and shuffles the texts a second time.
    identity = _row_identity(text_hash_key()).cast(
        representatives.schema[identity_col].dataType
    )
    return (
        docs.withColumn(identity_col, identity)
        .dropDuplicates([identity_col])
        .join(representatives, identity_col, "left_semi")
        .drop(identity_col)
    )


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
) -> SimilarityJoinResult:
    """Return every pair of distinct texts that is similar as defined by `similarity_classes`.

    The output is quadratic in the size of a near-duplicate cluster, so prefer `similarity_classes` for large ones.
    """
    with working_tables(docs.sparkSession) as keep:
        rows, texts, sets, members, exact_threshold = _prepare_join_inputs(
            docs, shingle_words, threshold, keep
        )

        def join_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("doc_id", "ascending"), ("node", "ascending")])
            matches = np.array(
                list(find_similar_pairs(tile["shingles"].to_numpy(), exact_threshold)),
                "i8, i8, f8",
            )
            endpoints = [
                tile[name].take(matches[side])
                for name in ("node", "doc_id")
                for side in ("f0", "f1")
            ]
            return pa.table(
                [*endpoints, matches["f2"]],
                ["node", "other", "doc_id", "other_id", "similarity"],
            )

        n_blocks = col("size")
        tiles = _replicate_to_tiles(
            members, _hash_to_block(n_blocks, 3), n_blocks, n_blocks
        ).select("cell", "tile", "node")
        with_shingles = tiles.join(
            sets.select("node", col("doc_id").cast("long"), "shingles"), "node"
        )
        schema = "node long, other long, doc_id long, other_id long, similarity double"
        pairs = (
            with_shingles.groupBy("cell", "tile")
            .applyInArrow(join_tile, schema)
            .distinct()
            .drop("node", "other")
        )
        with_first_id = rows.join(
            texts.selectExpr("key", "doc_id AS first_id"), "key", "left"
        )
        membership = with_first_id.selectExpr(
            "doc_id", "coalesce(first_id, doc_id) AS representative_id"
        )
        return SimilarityJoinResult(materialize(pairs), materialize(membership))


def shingle_sets(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = window_hashes(hashes, shingle_words).view(np.int64)
    sets = [np.zeros(0, np.int64)] * len(texts)
    for row, (start, count) in enumerate(
        zip(run_start_offsets(words.counts).tolist(), words.counts.tolist())
    ):
        if count >= shingle_words:
            row_shingles = np.sort(shingles[start : start + count - shingle_words + 1])
            sets[row] = row_shingles[
                np.append(True, row_shingles[1:] != row_shingles[:-1])
            ]
        elif count:
            sets[row] = np.frombuffer(
                xxhash.xxh3_64_digest(hashes[start : start + count].tobytes()), np.int64
            )
    return to_list_array(
        np.concatenate([shingles[:0], *sets]),
        np.array([len(row_shingles) for row_shingles in sets], np.int64),
    )


def _assign_classes(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `head`, the id and text key of its class representative."""
    with working_tables(docs.sparkSession) as keep:
        rows, texts, sets, members, exact_threshold = _prepare_join_inputs(
            docs, shingle_words, threshold, keep
        )
        nodes = keep(
            _with_component(
                sets.select("node", "key", "doc_id"),
                _compute_components(members, sets, exact_threshold, keep),
            )
        )
        identity = _row_identity(col("key"))
        representatives = keep(
            nodes.groupBy("component").agg(F.min(identity).alias("head"))
        )
        assigned = nodes.join(representatives, "component").select("key", "head")
        representative = coalesce("head", identity).alias("head")
        by_text = keep(
            texts.join(assigned, "key", "left").select("key", representative)
        )
        return materialize(
            rows.join(by_text, "key", "left").select(
                "doc_id", "n_shingles", representative
            )
        )


def _row_identity(key: Column) -> Column:
    """Build a struct that identifies a row and sorts by id, nulls last."""
    return struct(col("doc_id").isNull().alias("no_id"), "doc_id", key.alias("key"))


def _prepare_join_inputs(
    docs: DataFrame, shingle_words: int, threshold: float, keep: Materializer
) -> _JoinInputs:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word at least, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    sketch_fn = partial(
        _sketch_shingles,
        shingle_words=shingle_words,
        share=_PREFILTER_MARGIN * (1 - threshold),
    )
    sketch = make_text_udf(sketch_fn, "struct<n_shingles: long, tested: array<long>>")(
        text_or_empty()
    ).alias("sketch")
    # The sampled shingles are the largest table, so release them as soon as the prefilter has read them.
    with working_tables(docs.sparkSession) as keep_temp:
        sketches = keep_temp(
            docs.select("doc_id", text_hash_key().alias("key"), sketch).select(
                "doc_id", "key", "sketch.*"
            )
        )
        rows = keep(sketches.drop("tested"))
        texts = keep(
            rows.filter("n_shingles > 0")
            .groupBy("key", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        candidates = keep(
            _prefilter_candidates(texts, sketches, exact_threshold, keep_temp)
        )
    shingles = make_text_udf(
        partial(shingle_sets, shingle_words=shingle_words), "array<long>"
    )(col("text"))
    sets = keep(
        join_texts(docs, candidates)
        .withColumns({"shingles": shingles, "node": monotonically_increasing_id()})
        .drop("text")
    )
    cells = _assign_cells(sets, exact_threshold, keep)
    sizes = cells.groupBy("cell").agg(
        F.count("*").alias("n_nodes"), ceil(F.sum("load")).cast("long").alias("size")
    )
    return _JoinInputs(
        rows,
        texts,
        sets,
        keep(cells.join(keep(sizes.filter("n_nodes > 1")), "cell")),
        exact_threshold,
    )


def _sketch_shingles(texts: pa.Array, shingle_words: int, share: float) -> pa.Array:
    """Return each text's shingle count and a sample of its shingles, taken from a fixed `share` of the hash range."""
    sets = shingle_sets(texts, shingle_words)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    shingles = sets.flatten().to_numpy()
    is_sampled = shingles & 0xFFFF < share * 0x10000
    return to_struct(
        n_shingles=sizes,
        tested=to_list_array(shingles[is_sampled], segment_sums(is_sampled, sizes)),
    )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of its `n_shingles` that a text must share with any similar text."""
    return expr(
        f"({threshold.numerator} * n_shingles + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )


def _prefilter_candidates(
    texts: DataFrame, sketches: DataFrame, threshold: Fraction, keep: Materializer
) -> DataFrame:
    """Drop texts that provably have too many private shingles to match any other text.

    A shingle is sampled either in every text or in none, so one found in a single text's sample is private to it.
    """
    # Use two numeric hashes as a surrogate key, since aggregating binary values makes Spark sort every row.
    owner_cols = {"owner": xxhash64("key"), "check": F.hash("key")}
    sampled = sketches.withColumns(owner_cols).select(
        *owner_cols, explode("tested").alias("shingle")
    )

    def count_private_shingles(slice_id: int) -> DataFrame:
        return keep(
            sampled.filter(pmod("shingle", lit(_PREFILTER_SLICES)) == slice_id)
            .groupBy("shingle")
            .agg(
                F.min("owner").alias("owner"),
                F.max("owner").alias("last_owner"),
                F.min("check").alias("check"),
            )
            .filter("owner = last_owner")
            .groupBy(*owner_cols)
            .count()
        )

    private_counts = (
        union_tables(map(count_private_shingles, range(_PREFILTER_SLICES)))
        .groupBy(*owner_cols)
        .agg(F.sum("count").alias("n_private"))
    )
    with_counts = texts.withColumns(owner_cols).join(
        private_counts, list(owner_cols), "left"
    )
    return with_counts.filter(
        expr("n_shingles - coalesce(n_private, 0)") >= _min_overlap(threshold)
    )[texts.columns]


def _assign_cells(
    sets: DataFrame, threshold: Fraction, keep: Materializer
) -> DataFrame:
    """Assign each node to cells by prefix filtering. Its `load` is the fraction of a block it occupies.

    Shingles are ordered by document frequency, rarest first. A text's prefix ends where only its minimum
    overlap remains, so it contains the first shingle shared with any similar text. A shingle's cell is the
    smallest node containing it, which maps the many shingles of a near-duplicate cluster to a few cells.
    """
    postings = sets.select("node", "n_shingles", explode("shingles").alias("shingle"))
    doc_freqs = postings.groupBy("shingle").agg(
        F.count("*").alias("n_texts"), F.min("node").alias("cell")
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(
        desc("n_texts"), desc("cell")
    )
    load = greatest(col("n_shingles") / SHINGLES_PER_BLOCK, lit(1 / BLOCK_TEXTS))
    return keep(
        postings.join(keep(doc_freqs.filter("n_texts > 1")), "shingle")
        .select("node", "n_shingles", "n_texts", "cell")
        .repartition("node")
        .groupBy("node", "n_shingles", "n_texts", "cell")
        .count()
        .withColumn(
            "in_prefix",
            F.sum("count").over(by_frequency_desc) >= _min_overlap(threshold),
        )
        .filter("in_prefix")
        .select("cell", "node", load.cast("decimal(18, 9)").alias("load"))
        .distinct()
    )


def _compute_components(
    members: DataFrame, sets: DataFrame, threshold: Fraction, keep: Materializer
) -> DataFrame:
    """Return connected components across all cells as `node` to root `parent` edges. A cell's `size` is in blocks."""
    # Hash each member of an oversized cell to two blocks, so the overlap connects a cluster across blocks.
    block_ids = array_distinct(
        array(*(_hash_to_block(2 * col("size"), seed) for seed in (1, 2)))
    )
    tile = explode(when(col("size") > 1, block_ids).otherwise(array(lit(0))))
    blocks = members.select(
        "cell", tile.alias("tile"), "node", col("node").alias("component")
    )
    components = connected_components(_join_tiles(blocks, sets, threshold), keep)

    oversized = members.filter("size > 1")
    if oversized.isEmpty():
        return components
    tiles = _remaining_tiles(
        keep(_with_component(oversized, components)), sets, threshold, keep
    )
    new_edges = keep(_join_tiles(tiles, sets, threshold))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.unionByName(new_edges), keep)
    )


def _remaining_tiles(
    members: DataFrame, sets: DataFrame, threshold: Fraction, keep: Materializer
) -> DataFrame:
    """Build tiles that co-locate every similar pair of a cell's `members` that is not yet connected."""
    cell_stats = _find_unresolved_cells(members, keep)
    is_dense = col("n_outer") > _DENSE_BLOCKS
    dense_cells = cell_stats.filter(is_dense)
    if threshold >= _MIN_SIGNATURE_THRESHOLD and (
        pairwise_load := _estimate_tile_load(dense_cells)
    ):
        nodes = (
            members.join(dense_cells, "cell", "left_semi")
            .select("node", "component", "load")
            .distinct()
        )
        cell = explode(_compute_signatures(col("shingles"), threshold)).alias("cell")
        by_signature = keep(
            nodes.join(sets.select("node", "shingles"), "node").select(
                cell, *nodes.columns
            )
        )
        signature_stats = _find_unresolved_cells(by_signature, keep)
        if _estimate_tile_load(signature_stats) < pairwise_load:
            pairwise_tiles = [
                _tile_unresolved_cells(members, cell_stats.filter(~is_dense)),
                _tile_unresolved_cells(
                    by_signature, signature_stats.filter("total > 1")
                ),
            ]
            return union_tables(
                [
                    *pairwise_tiles,
                    _coalesce_small_cells(
                        by_signature, signature_stats.filter("total <= 1")
                    ),
                ]
            )
    return _tile_unresolved_cells(members, cell_stats)


def _compute_signatures(shingles: Column, threshold: Fraction) -> Column:
    def compute_batch_signatures(sets: pa.Array) -> pa.Array:
        signatures = [
            group_signatures(tokens, threshold)
            for tokens in sets.to_numpy(zero_copy_only=False)
        ]
        return pa.array(signatures, pa.list_(pa.int64()))

    return arrow_udf(compute_batch_signatures, "array<long>")(shingles)


def _find_unresolved_cells(members: DataFrame, keep: Materializer) -> DataFrame:
    """Return multi-component cells with their `total` load and block counts inside and outside the `largest` component."""
    return keep(
        members.groupBy("cell", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("cell")
        .agg(
            F.sum("load").alias("total"),
            max_by("component", "load").alias("largest"),
            ceil(F.max("load")).cast("long").alias("n_inner"),
            ceil(F.sum("load") - F.max("load")).cast("long").alias("n_outer"),
        )
        .filter("n_outer > 0")
    )


def _estimate_tile_load(cell_stats: DataFrame) -> float:
    """Estimate the total size, in blocks, of the tiles for these cells."""
    replication_factor = expr(
        "n_outer * (2 * n_inner + n_outer - 1) / (n_inner + n_outer)"
    )
    return cell_stats.agg(F.sum(col("total") * replication_factor)).first()[0] or 0.0


def _coalesce_small_cells(members: DataFrame, cell_stats: DataFrame) -> DataFrame:
    """Coalesce small cells into tiles of about one block, to avoid the overhead of building a tree per cell."""
    n_tiles = math.ceil(cell_stats.agg(F.sum("total")).first()[0] or 1)
    coalesced = members.join(cell_stats, "cell", "left_semi").withColumn(
        "tile", pmod(xxhash64("cell"), lit(n_tiles))
    )
    return coalesced.select(
        lit(None).cast("long").alias("cell"), "tile", "node", "component"
    )


def _tile_unresolved_cells(members: DataFrame, cell_stats: DataFrame) -> DataFrame:
    """Build a tile per block pair of each cell in `cell_stats`, skipping pairs within its largest component."""
    in_largest = col("component") == col("largest")
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    block_id = when(in_largest, n_outer + _hash_to_block(n_inner, 3)).otherwise(
        _hash_to_block(n_outer, 3)
    )
    n_partners = when(in_largest, n_outer).otherwise(n_outer + n_inner)
    tiles = _replicate_to_tiles(
        members.join(cell_stats, "cell"), block_id, n_partners, n_outer + n_inner
    )
    return tiles.select("cell", "tile", "node", "component")


def _replicate_to_tiles(
    members: DataFrame, block_id: Column, n_partners: Column, n_blocks: Column
) -> DataFrame:
    """Replicate each member to every `tile` that pairs its `block_id` with another of the first `n_partners` blocks."""
    return (
        members.withColumn("own", block_id)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .filter((col("partner") != col("own")) | (n_blocks == 1))
        .withColumn(
            "tile", least("own", "partner") * n_blocks + greatest("own", "partner")
        )
    )


def _hash_to_block(n_blocks: Column, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "cell", "node"), n_blocks)


def _join_tiles(tiles: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return at most one edge per component and tile, pointing to the smallest component reachable in that tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("component")
        old_labels = tile["component"].to_numpy()
        new_labels = merge_similar_classes(
            tile["shingles"].to_numpy(), old_labels, threshold
        )
        is_merged = (new_labels != old_labels) & np.append(
            True, old_labels[1:] != old_labels[:-1]
        )
        return pa.table(
            {"node": old_labels[is_merged], "parent": new_labels[is_merged]}
        )

    with_shingles = tiles.join(sets.select("node", "shingles"), "node").drop("node")
    return with_shingles.groupBy("cell", "tile").applyInArrow(
        join_tile, "node long, parent long"
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return (
        nodes.join(components, "node", "left")
        .withColumn("component", coalesce("parent", "node"))
        .drop("parent")
    )
