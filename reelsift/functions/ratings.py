"""Expressions over rows with `user_id`, `movie_id` and `rating`."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, conv, expr, lit, md5, substring

from reelsift.defaults import (
    FOLD_SEED,
    NUM_FOLDS,
    LIKE_THRESHOLD,
    MAX_RATING,
    MIN_RATING,
    SPLIT_SEED,
    TEST_FRACTION,
)

RATING_KEY_COLUMNS = ["user_id", "movie_id"]

_SPLIT_BUCKETS = 10_000


def has_ids() -> Column:
    return expr("user_id IS NOT NULL AND movie_id IS NOT NULL")


def is_valid(rating: str = "rating") -> Column:
    """Whether a rating lies on the star scale. It is false, not null, for null and NaN."""
    return expr(
        f"{rating} IS NOT NULL AND {rating} >= {MIN_RATING} AND {rating} <= {MAX_RATING}"
    )


def is_liked(
    rating: str = "rating", threshold: float | Column = LIKE_THRESHOLD
) -> Column:
    return is_valid(rating) & (col(rating) >= threshold)


def seeded_digest(seed: int, *columns: str) -> Column:
    """The hex MD5 of `seed:value:value`: a random draw that any other system can reproduce."""
    return md5(concat_ws(":", lit(seed), *columns))


def is_held_out(test_share: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> Column:
    """Whether a pair is a test pair. It stays on its side however the rest of the data changes."""
    return _hash_rating_key(seed) % _SPLIT_BUCKETS < round(test_share * _SPLIT_BUCKETS)


def assign_fold(folds: int = NUM_FOLDS, seed: int = FOLD_SEED) -> Column:
    """The cross-validation fold of a pair, from 0."""
    return _hash_rating_key(seed) % folds


def _hash_rating_key(seed: int) -> Column:
    return conv(substring(seeded_digest(seed, *RATING_KEY_COLUMNS), 1, 8), 16, 10).cast(
        "bigint"
    )
