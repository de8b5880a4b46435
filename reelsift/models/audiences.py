"""Audience targeting: use the factor model to find the best users to promote each movie to.

Users stay partitioned and are scored against a broadcast shard of movies. Each task emits a top-n list
and a count per movie, which are merged by tree aggregation, so the user-movie cross join is never materialised.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from reelsift.defaults import LIKE_THRESHOLD, MAX_RATING, MIN_RATING
from reelsift.functions.scores import clip
from reelsift.kernels.prospects import PROSPECT_SCHEMA, find_top_prospects
from reelsift.models.recommender import Recommender
from reelsift.operators.batches import map_batches
from reelsift.operators.ordering import explode_with_rank
from reelsift.operators.reports import union_tables
from reelsift.operators.sizing import task_count
from reelsift.operators.top_movies import filter_rated_to_shard, add_excluded_movies
from reelsift.sources.workspace import materialize

DEFAULT_AUDIENCE_SIZE = 100

# Per-task memory budget for one shard: the movie vectors and their running top prospects.
MAX_SHARD_BYTES = 32 << 20

# Maximum number of partial lists merged per movie in one aggregation step.
MAX_FAN_IN = 256


def find_audiences(
    recommender: Recommender,
    users: DataFrame,
    n: int = DEFAULT_AUDIENCE_SIZE,
    threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Return the top `n` prospects for each catalogue movie, among the distinct `users` who have not rated it.

    Each row has `movie_id`, `rank`, `user_id`, `predicted_rating` and the movie's `audience_size`, the
    exact number of its prospects scoring at least `threshold`. Scores are compared unclipped, rounded to
    nine decimals, and ties are broken by the lower `user_id`.
    """
    if n < 1:
        raise ValueError(f"an audience lists at least one user, not {n}")
    model = recommender.factors
    scoring = recommender.factors.scoring()
    n_tasks = max(map(task_count, (users, model.users, recommender.rated)))
    width = scoring.width
    user_vectors = users.repartition(n_tasks, "user_id").join(
        model.side("user"), "user_id", "left"
    )
    user_vectors = user_vectors.select("user_id", scoring.asker_vector.alias("vector"))
    movie_vectors = recommender.content.catalogue.join(
        model.side("movie"), "movie_id", "left"
    )
    movie_vectors = movie_vectors.select(
        "movie_id", scoring.movie_vector.alias("vector")
    )
    n_shards = max(
        1,
        math.ceil(
            movie_vectors.count() * (scoring.movie_bytes + 16 * n) / MAX_SHARD_BYTES
        ),
    )

    def search_shard(shard_index: int) -> DataFrame:
        shard = movie_vectors.filter(
            pmod(xxhash64("movie_id"), lit(n_shards)) == shard_index
        )
        broadcast_shard = users.sparkSession.sparkContext.broadcast(shard.toArrow())
        users_with_exclusions = add_excluded_movies(
            user_vectors,
            filter_rated_to_shard(recommender.rated, shard),
            ["user_id"],
            "excluded",
        )
        partial_lists = map_batches(
            users_with_exclusions.sortWithinPartitions("user_id"),
            lambda batches: find_top_prospects(
                batches, broadcast_shard.value, width, n, threshold
            ),
            PROSPECT_SCHEMA,
        )
        return _merge_partial_lists(
            partial_lists,
            n,
            max(
                n_tasks,
                int(users.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            ),
        )

    # Search shards sequentially so that only one is in memory at a time.
    audiences = (
        search_shard(0)
        if n_shards == 1
        else union_tables(
            materialize(search_shard(shard_index)) for shard_index in range(n_shards)
        )
    )
    prediction = clip(col("score"), MIN_RATING, MAX_RATING).alias("predicted_rating")
    return explode_with_rank(audiences, "prospects").select(
        "movie_id", "rank", "user_id", prediction, "audience_size"
    )


def _merge_partial_lists(
    partial_lists: DataFrame, n: int, n_partitions: int
) -> DataFrame:
    """Merge the partial results from `n_partitions` partitions into one row per movie."""
    top_prospects = F.slice(sort_array(flatten(collect_list("prospects"))), 1, n).alias(
        "prospects"
    )
    audience_size = F.sum("audience_size").alias("audience_size")
    while n_partitions > MAX_FAN_IN:
        n_partitions = math.ceil(n_partitions / MAX_FAN_IN)
        salt = pmod(xxhash64("prospects.user_id"), lit(n_partitions))
        partial_lists = partial_lists.groupBy("movie_id", salt).agg(
            top_prospects, audience_size
        )
    return partial_lists.groupBy("movie_id").agg(top_prospects, audience_size)
