"""Column expressions for blending candidate pools stored as `array<struct<movie_id, score>>`.

Both of a user's pools are in the same row, so blending requires no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, least, lit

from reelsift.defaults import MAX_CANDIDATE_POOL_SIZE, CANDIDATE_POOL_FACTOR
from reelsift.kernels.blending import BLEND_TYPE, blend_pools


def candidate_pool_size(list_length: Column) -> Column:
    """Return the number of candidates each model contributes to a blended list."""
    return least(
        list_length.cast("bigint") * CANDIDATE_POOL_FACTOR, lit(MAX_CANDIDATE_POOL_SIZE)
    )


def blend_candidates(
    cf_pool: str | Column,
    cb_pool: str | Column,
    list_length: int | Column,
    cf_weight: float | Column,
    cb_weight: float | Column,
) -> Column:
    """Return the top `list_length` candidates from two pools as `(movie_id, cf_norm, cb_norm, score)`.

    Each pool's scores are min-max scaled to [0, 1], a movie missing from a pool scores 0 there, and
    `score` is the weighted sum. Ties are broken by lower movie ID. This uses a vectorised UDF because
    Spark interprets higher-order array functions element by element, which is over ten times slower.
    """
    weights = (lit(weight).cast("double") for weight in (cf_weight, cb_weight))
    return arrow_udf(blend_pools, BLEND_TYPE)(
        cf_pool, cb_pool, lit(list_length), *weights
    )
