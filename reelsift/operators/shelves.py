"""A sharded index of a large catalogue that lets a top-N query prune most shards without scoring them.

Two pruning rules apply, both to whole ranges of shards:

- Movies with identical vectors, such as all titles without factors or all with the same genre set, always
  tie, and ties are broken by lowest id. A movie is therefore never recommended if the tied movies `ahead`
  of it outnumber those the query requests plus those it has already rated.
- A score is at most the sum of the two offsets plus the product of the two norms (Teflioudi et al., "LEMP",
  2015). A movie whose upper bound is below the last score of a full top-N list therefore cannot enter it.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    expr,
    flatten,
    floor,
    greatest,
    lit,
    log,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelsift.defaults import MAX_CANDIDATE_POOL_SIZE
from reelsift.functions.scores import clip
from reelsift.operators.ordering import number_rows, number_within_groups
from reelsift.sources.workspace import materialize

# Tier boundaries grow geometrically by this factor, which keeps the number of tiers small.
_TIER_GROWTH_FACTOR = 1.25

# Added to an upper bound to allow for rounding error in the scores and in the bound itself.
_BOUND_TOLERANCE = 1e-8


class ScoreBound(NamedTuple):
    """The `make_bound_terms` structs of the query (`asker`) and the `movie`, and the score clipping range."""

    asker: Column
    movie: Column
    low: float
    high: float


def make_bound_terms(offset: Column | float, norm: Column | float) -> Column:
    return struct(lit(offset).alias("offset"), lit(norm).alias("norm"))


@dataclass(frozen=True)
class Shelves:
    """Materialized `movies` with their `shard` and tie group (`tie`). Shard 0 holds the best candidates.

    A movie's `promise` is its score upper bound for a query with the reference norm `usual_norm`.
    `tiers` holds pruning statistics for the remaining shards.
    """

    movies: DataFrame
    tiers: list[Row]
    usual_norm: float

    @classmethod
    def of(cls, movies: DataFrame, shard_size: int, usual_norm: float) -> "Shelves":
        """Build the index from `movie_id`, `vector` and `outline`. Movies far down their tie group sort last."""
        reference_bound = col("outline.offset") + usual_norm * col("outline.norm")
        with_tie_groups = movies.withColumns(
            {"tie": xxhash64("vector"), "promise": reference_bound}
        )
        ranked = materialize(
            number_within_groups(with_tie_groups, ["tie"], ["movie_id"])
        )
        order = [
            greatest("rank", lit(MAX_CANDIDATE_POOL_SIZE)),
            desc("promise"),
            "rank",
            "movie_id",
        ]
        numbered = number_rows(ranked, order, "place", start=0)
        sharded = materialize(
            numbered.withColumn("shard", expr(f"int(place DIV {shard_size})"))
        )
        tiers = (
            sharded.filter("shard > 0")
            .groupBy(floor(log(_TIER_GROWTH_FACTOR, "shard")))
            .agg(
                F.min("shard").alias("first_shard"),
                F.max("shard").alias("last_shard"),
                F.min(col("rank") - 1).alias("ahead"),
                F.min("movie_id").alias("movie_id"),
                F.max("outline.offset").alias("offset"),
                F.max("outline.norm").alias("norm"),
                F.max("promise").alias("promise"),
            )
        )
        return cls(
            sharded.select("movie_id", "vector", "shard", "tie"),
            tiers.collect(),
            usual_norm,
        )

    def worth_visiting(
        self, bound: ScoreBound, depth: Column, last_entry: Column
    ) -> Column:
        """Return the shards after shard 0 that could improve a query's top-N list.

        `last_entry` is null until the list is full. `depth` is N plus the maximum number of movies
        the query has rated in any one tie group.
        """

        def get_candidate_shards(tier: Row) -> Column:
            max_score = clip(
                self._best_score(tier, bound.asker) + _BOUND_TOLERANCE,
                bound.low,
                bound.high,
            )
            wins_tie = (max_score == last_entry["score"]) & (
                last_entry["movie_id"] > tier["movie_id"]
            )
            is_candidate = (depth > tier["ahead"]) & (
                last_entry.isNull() | (max_score > last_entry["score"]) | wins_tie
            )
            return when(
                is_candidate,
                sequence(lit(tier["first_shard"]), lit(tier["last_shard"])),
            )

        return flatten(array_compact(array(*map(get_candidate_shards, self.tiers))))

    def _best_score(self, tier: Row, query_terms: Column) -> Column:
        """Return an upper bound on a query's score for any movie in `tier`.

        The tier's highest bound is convex in the query norm, so it is limited by the chord below
        `usual_norm` and by the steepest slope above it.
        """
        norm_delta = query_terms["norm"] - self.usual_norm
        chord_slope = (
            (tier["promise"] - tier["offset"]) / self.usual_norm
            if self.usual_norm
            else 0.0
        )
        return (
            query_terms["offset"]
            + tier["promise"]
            + norm_delta * when(norm_delta < 0, chord_slope).otherwise(tier["norm"])
        )
