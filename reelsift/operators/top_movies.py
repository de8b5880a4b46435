"""Compute the top-N movies per query without materializing the query-movie cross join.

A *query* (a row of `askers`) is a user, a request or a genre set. Spark partitions the queries, and
each task scores its queries against a shard of movie vectors and emits only their top-N lists.
If the catalogue spans several shards, every query searches the most promising shard first, and then
only the shards whose score upper bound shows they can still improve its list (see `shelves`).
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from reelsift.functions.ratings import RATING_KEY_COLUMNS
from reelsift.kernels.ranking import TopNRecommender, MovieIndex
from reelsift.kernels.scores import Scorer
from reelsift.operators.batches import map_batches
from reelsift.operators.joins import lookup_join
from reelsift.operators.shelves import ScoreBound, Shelves
from reelsift.sources.workspace import materialize

# Maximum size of the movie vectors held by one task. A shard within this limit is broadcast.
MAX_SHARD_BYTES = 16 << 20
ASKERS_PER_BLOCK = 50_000

_LIST_TYPE = ArrayType(
    StructType(
        [StructField("movie_id", LongType()), StructField("score", DoubleType())]
    )
)


@dataclass(frozen=True)
class Scoring:
    """Scoring configuration: query and movie vectors of size `width`, a scorer and its upper bound, `ceiling`.

    `index` builds the search index for one shard; the default uses exact search.
    """

    asker_vector: Column
    movie_vector: Column
    width: int
    score: Scorer
    ceiling: ScoreBound
    index: Callable[..., MovieIndex] = MovieIndex

    @property
    def movie_bytes(self) -> int:
        return 8 * (self.width + 2)


class ListSpec(NamedTuple):
    """Specification of a top-N list: up to `length` movies per query, excluding the user-movie pairs in `rated`."""

    scoring: Scoring
    length: Column
    rated: DataFrame | None = None


def rank_movies(
    askers: DataFrame,
    keep: Sequence[str],
    movies: DataFrame,
    specs: Mapping[str, ListSpec],
) -> DataFrame:
    """Return the `keep` columns of each query, plus one top-N list column per entry in `specs`.

    Each list holds `(movie_id, score)` structs, with ties broken by the lower movie id. Specs that
    reference the same `rated` object share its aggregation. If `rated` is set, `keep` must include `user_id`.
    """
    query_cols = {
        f"{name}_vector": spec.scoring.asker_vector for name, spec in specs.items()
    }
    query_cols |= {
        f"{name}_length": spec.length.cast("bigint") for name, spec in specs.items()
    }
    if (
        movies.count() * sum(spec.scoring.movie_bytes for spec in specs.values())
        <= MAX_SHARD_BYTES
    ):
        vectors = (
            spec.scoring.movie_vector.alias(name) for name, spec in specs.items()
        )
        queries = askers.withColumns(query_cols).select(*keep, *query_cols)
        return _rank_by_broadcast(
            queries, keep, movies.select("movie_id", *vectors), specs
        )

    query_cols |= {
        f"{name}_outline": spec.scoring.ceiling.asker for name, spec in specs.items()
    }
    query_cols["asker_no"] = monotonically_increasing_id()
    ranked = askers.withColumns(query_cols).select(*keep, *query_cols)
    for name, spec in specs.items():
        temp_cols = (f"{name}_{suffix}" for suffix in ("vector", "length", "outline"))
        ranked = _rank_by_shard_pruning(materialize(ranked), movies, name, spec).drop(
            *temp_cols
        )
    return ranked.select(*keep, *specs)


def add_excluded_movies(
    askers: DataFrame, rated: DataFrame | None, key: list[str], output_col: str
) -> DataFrame:
    """Add an array of the movie ids each user rated within one shard. The shard size bounds the array length."""
    if rated is None:
        return askers.withColumn(output_col, lit(None).cast("array<bigint>"))
    excluded = rated.groupBy(key).agg(collect_list("movie_id").alias(output_col))
    return askers.join(excluded.hint("merge"), key, "left")


def filter_rated_to_shard(
    rated: DataFrame | None, shard: DataFrame
) -> DataFrame | None:
    return (
        None
        if rated is None
        else rated.join(broadcast(shard.select("movie_id")), "movie_id", "left_semi")
    )


def _rank_by_broadcast(
    askers: DataFrame,
    keep: Sequence[str],
    movies: DataFrame,
    specs: Mapping[str, ListSpec],
) -> DataFrame:
    shard = askers.sparkSession.sparkContext.broadcast(movies.toArrow())
    recommender, schema = _build_list_maker(askers, keep, specs)
    for excluded_col, rated in {
        recommender.excluded[name]: spec.rated for name, spec in specs.items()
    }.items():
        askers = add_excluded_movies(
            askers, filter_rated_to_shard(rated, movies), ["user_id"], excluded_col
        )
    return map_batches(
        askers, lambda batches: recommender.lists(batches, shard.value), schema
    )


def _rank_by_shard_pruning(
    askers: DataFrame, movies: DataFrame, name: str, spec: ListSpec
) -> DataFrame:
    """Add one top-N list column to `askers`, which must already be materialized."""
    scoring, rated = spec.scoring, spec.rated
    avg_query_norm = askers.agg(avg(f"{name}_outline.norm")).first()[0] or 0.0
    movie_features = movies.select(
        "movie_id",
        scoring.movie_vector.alias("vector"),
        scoring.ceiling.movie.alias("outline"),
    )
    shard_index = Shelves.of(
        movie_features, max(1, MAX_SHARD_BYTES // scoring.movie_bytes), avg_query_norm
    )
    shards = shard_index.movies.select("shard", "movie_id", col("vector").alias(name))
    ranked = _rank_by_broadcast(
        askers, askers.columns, shards.filter("shard = 0"), {name: spec}
    )
    if not shard_index.tiers:
        return ranked

    ranked = materialize(ranked)
    if rated is not None:
        rated = materialize(
            lookup_join(
                rated.select(RATING_KEY_COLUMNS),
                shard_index.movies.drop("vector"),
                "movie_id",
                "inner",
            )
        )
    routed_queries = materialize(
        _route_queries_to_shards(ranked, rated, shard_index, name, scoring.ceiling)
    )
    if routed_queries.isEmpty():
        return ranked
    merged = ranked.join(
        _search_shards(routed_queries, rated, shards, name, spec), "asker_no", "left"
    )
    merged_top_k = _top_k_entries(concat(name, "found"), col(f"{name}_length"))
    return merged.withColumn(name, coalesce(merged_top_k, name)).drop("found")


def _route_queries_to_shards(
    ranked: DataFrame,
    rated: DataFrame | None,
    shard_index: Shelves,
    name: str,
    ceiling: ScoreBound,
) -> DataFrame:
    """Return the queries whose lists can still improve, with the `shards` to search and the cutoff `last_entry`."""
    length = col(f"{name}_length")
    query_cols = ["asker_no", f"{name}_vector", f"{name}_length"]
    search_depth = length
    if rated is not None:
        max_rated_per_tie = (
            rated.groupBy("user_id", "tie")
            .count()
            .groupBy("user_id")
            .agg(F.max("count").alias("crowd"))
        )
        ranked = ranked.join(max_rated_per_tie, "user_id", "left")
        search_depth = length + zeroifnull("crowd")
        query_cols.append("user_id")
    candidate_shards = shard_index.worth_visiting(
        ceiling._replace(asker=col(f"{name}_outline")), search_depth, col("last_entry")
    )
    return (
        ranked.filter((length > 0) & col(f"{name}_vector").isNotNull())
        .withColumn(
            "last_entry", when(size(name) == length, try_element_at(name, lit(-1)))
        )
        .select(*query_cols, "last_entry", candidate_shards.alias("shards"))
        .filter(size("shards") > 0)
    )


def _search_shards(
    routed_queries: DataFrame,
    rated: DataFrame | None,
    shards: DataFrame,
    name: str,
    spec: ListSpec,
) -> DataFrame:
    """Collect each query's candidates from its shards into `found`. Each shard is replicated once per query block."""
    shard_queries = routed_queries.withColumn("shard", explode("shards")).drop("shards")
    block_counts = materialize(
        shard_queries.groupBy("shard").agg(
            ceil(count("*") / ASKERS_PER_BLOCK).alias("n_blocks")
        )
    )
    recommender, schema = _build_list_maker(
        shard_queries, ["asker_no", "last_entry"], {name: spec}
    )
    shard_queries = add_excluded_movies(
        lookup_join(shard_queries, block_counts, "shard"),
        rated,
        ["user_id", "shard"],
        recommender.excluded[name],
    )
    query_blocks = shard_queries.withColumn(
        "block", pmod(xxhash64("asker_no"), "n_blocks")
    )
    shard_replicas = lookup_join(shards, block_counts, "shard", "inner").withColumn(
        "block", expr("explode(sequence(0L, n_blocks - 1))")
    )
    cogrouped = query_blocks.groupBy("shard", "block").cogroup(
        shard_replicas.drop("n_blocks").groupBy("shard", "block")
    )
    per_shard = cogrouped.applyInArrow(
        lambda block, shard: recommender.lists_for_block(block, shard), schema
    )
    candidates = F.filter(
        name,
        lambda entry: isnull("last_entry")
        | (entry["score"] >= col("last_entry.score")),
    )
    return per_shard.groupBy("asker_no").agg(
        flatten(collect_list(candidates)).alias("found")
    )


def _build_list_maker(
    askers: DataFrame, keep: Sequence[str], specs: Mapping[str, ListSpec]
) -> tuple[TopNRecommender, StructType]:
    index_factories = {}
    excluded_cols = {}
    col_by_rated_id = {}
    for name, (scoring, _, rated) in specs.items():
        index_factories[name] = partial(
            scoring.index, width=scoring.width, score=scoring.score
        )
        excluded_cols[name] = col_by_rated_id.setdefault(id(rated), f"{name}_excluded")
    schema = StructType(
        [
            *askers.select(*keep).schema,
            *(StructField(name, _LIST_TYPE) for name in specs),
        ]
    )
    return TopNRecommender(list(keep), index_factories, excluded_cols), schema


def _top_k_entries(entries: Column, length: Column) -> Column:
    sortable = transform(
        entries,
        lambda entry: struct((-entry["score"]).alias("negated"), entry.alias("entry")),
    )
    return F.slice(
        sort_array(sortable)["entry"], 1, least(length, size(entries)).cast("int")
    )
