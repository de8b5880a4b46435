"""Convert a stream of ratings, which may arrive out of order, into a changelog stream.

The latest record for each (user, movie) pair is held in Spark's keyed state. A micro-batch looks up
only the keys that it contains, so its cost does not grow with the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64
from pyspark.sql.types import StructType

from reelsift.functions.ratings import has_ids
from reelsift.kernels.newest import (
    CHANGE_SCHEMA,
    MOVIE_BITS,
    ROW_SCHEMA,
    USER_BITS,
    NewestRatings,
    newest_in_batches,
)
from reelsift.operators.batches import map_batches

# A round trip to Python for a group costs several times as much as merging a key. So state keys that differ only
# in these low-order bits of their user part share a group, and hashing bounds the number of groups for sparse ids.
# State is keyed by group, so a stream cannot resume from its checkpoint if these values change.
_GROUP_BITS = 4
_MAX_GROUPS = 1 << 16


def build_rating_changelog(stream_df: DataFrame) -> DataFrame:
    """Emit the rows with a new highest `seq` for their (user, movie) pair, each with the `old_rating` it retracts."""
    deduplicated_df = map_batches(
        stream_df.where(has_ids()).to(StructType.fromDDL(ROW_SCHEMA)),
        newest_in_batches,
        ROW_SCHEMA,
    )
    id_buckets = shiftright("user_id", USER_BITS + _GROUP_BITS), shiftright(
        "movie_id", MOVIE_BITS
    )
    grouped = deduplicated_df.withColumn(
        "group", pmod(xxhash64(*id_buckets), lit(_MAX_GROUPS))
    ).groupBy("group")
    return grouped.transformWithStateInPandas(
        NewestRatings(), CHANGE_SCHEMA, outputMode="Append", timeMode="None"
    )
