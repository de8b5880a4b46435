"""Seeded train/test splits and samples. All hash the ids, so results are independent of row order and partitioning."""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from reelsift.defaults import SAMPLE_SEED, SPLIT_SEED, TEST_FRACTION
from reelsift.functions.ratings import RATING_KEY_COLUMNS, is_held_out, seeded_digest
from reelsift.operators.ordering import explode_with_rank
from reelsift.sources.workspace import materialize

_HISTOGRAM_BITS = 12
MAX_BOUNDARY_ROWS = 50_000


class TrainTestSplit(NamedTuple):
    train: DataFrame
    test: DataFrame


def split_train_test(
    ratings: DataFrame,
    test_share: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
    carried: Sequence[str] = (),
) -> TrainTestSplit:
    """Hold out approximately `test_share` of the ratings, passing through any `carried` columns.

    The train and test sets are read from a single materialized copy.
    """
    is_test = is_held_out(test_share, seed).alias("is_test")
    return split_by_test_flag(
        materialize(ratings.select(*RATING_KEY_COLUMNS, "rating", *carried, is_test))
    )


def split_by_test_flag(df: DataFrame) -> TrainTestSplit:
    """Split ratings into train and test sets on their `is_test` column."""
    return TrainTestSplit(
        df.filter(~col("is_test")).drop("is_test"), df.filter("is_test").drop("is_test")
    )


def mark_exact_split(
    ratings: DataFrame, test_share: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add an `is_test` column that is true for exactly `test_share` of the cleaned ratings, rounded up.

    The test rows are those with the lowest seeded hashes. The cutoff is found with hash histograms
    instead of a global sort. This scans `ratings` several times, so pass a materialized table.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    n_test = math.ceil(Fraction(str(test_share)) * ratings.count())
    if n_test == 0:
        return ratings.withColumn("is_test", lit(False))
    hashed = ratings.withColumn("draw", xxhash64(lit(seed), *RATING_KEY_COLUMNS))
    return hashed.withColumn(
        "is_test",
        struct("draw", *RATING_KEY_COLUMNS) <= _nth_smallest_hash(hashed, n_test),
    ).drop("draw")


def _nth_smallest_hash(hashed: DataFrame, n: int) -> Column:
    """Find the `n`-th smallest `(draw, user_id, movie_id)` by radix selection. `n` is 1-based."""
    for shift in range(64 - _HISTOGRAM_BITS, 0, -_HISTOGRAM_BITS):
        prefix = shiftright("draw", shift)
        for bucket, bucket_size in sorted(hashed.groupBy(prefix).count().collect()):
            if n <= bucket_size:
                hashed = hashed.filter(prefix == bucket)
                break
            n -= bucket_size
        if bucket_size <= MAX_BOUNDARY_ROWS:
            break
    boundary = sorted(hashed.select("draw", *RATING_KEY_COLUMNS).collect())[n - 1]
    return struct(
        *(
            lit(value).cast("bigint").alias(name)
            for name, value in boundary.asDict().items()
        )
    )


def sample_users(users: DataFrame, n: int, seed: int = SAMPLE_SEED) -> DataFrame:
    """Sample `n` users uniformly, or all if there are fewer. `users` must have one row per user."""
    return users.orderBy(seeded_digest(seed, "user_id"), "user_id").limit(n)


def sample_users_with_rank(
    users: DataFrame, n: int, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return the `sample_users` result with each user's 1-based position in the sample as `draw_no`."""
    entry = struct(seeded_digest(seed, "user_id").alias("digest"), *users.columns)
    sorted_sample = sample_users(users, n, seed).agg(
        sort_array(collect_list(entry)).alias("drawn")
    )
    return explode_with_rank(sorted_sample, "drawn").select(
        col("rank").alias("draw_no"), *users.columns
    )
