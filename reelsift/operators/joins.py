"""Skew-resistant joins for data where one user or movie accounts for a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from reelsift.operators.sizing import estimate_size_bytes, fits_broadcast
from reelsift.sources.workspace import materialize

ROWS_PER_SALT = 100_000

# Caps the broadcast list of hot keys. Any key beyond the cap accounts for under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000

# Caps the size of the broadcast portion of a lookup table with wide rows.
MAX_COMMON_BYTES = 16 << 20

# Caps the broadcast bitmap of key hashes at about a million 64-bit words.
BITMAP_BITS = 1 << 26


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    list_length: int = 0,
) -> DataFrame:
    """Join `df`, which may be skewed on `key`, to a `lookup_df` with one row per key.

    A small lookup table is broadcast. Otherwise each hot key, including null, is salted in proportion
    to its row count, and its lookup row is replicated for each salt.
    `how` is "left", "inner", "left_semi" or "left_anti". For `list_length`, see `fits_broadcast`.
    """
    if fits_broadcast(lookup_df, list_length):
        return df.join(broadcast(lookup_df), key, how)

    hot_keys = (
        df.groupBy(col(key).alias("hot_key"))
        .agg(ceil(count("*") / ROWS_PER_SALT).alias("n_salts"))
        .filter("n_salts > 1")
        .orderBy(desc("n_salts"), "hot_key")
        .limit(_MAX_HOT_KEYS)
    )
    n_salts = expr("coalesce(n_salts, 1)")

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            broadcast(hot_keys), expr(f"`{key}` <=> hot_key"), "left"
        )
        return with_salt_counts.withColumn("salt", salt).drop("hot_key", "n_salts")

    salted = add_salt(df, salt_column(df, n_salts))
    replicated = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def double_lookup_join(
    df: DataFrame,
    first_df: DataFrame,
    first_key: str,
    second_df: DataFrame,
    second_key: str,
    row_bytes: int,
) -> DataFrame:
    """Left-join `df` to two lookup tables with wide rows. Each row of `second_df` is about `row_bytes` in size.

    Chaining two `lookup_join` calls would shuffle a copy of a `first_df` row with every row of `df`.
    Instead, the most frequently referenced rows of `second_df` are broadcast, and only rows with a
    rarer key carry a `second_df` row through the shuffle.
    """
    if fits_broadcast(second_df):
        return lookup_join(lookup_join(df, first_df, first_key), second_df, second_key)

    top_keys = (
        df.groupBy(second_key)
        .count()
        .orderBy(desc("count"), second_key)
        .limit(MAX_COMMON_BYTES // row_bytes)
    )
    common_lookup = materialize(
        second_df.join(broadcast(top_keys), second_key, "left_semi")
    )
    common_keys = broadcast(common_lookup.select(second_key))
    rare_rows = lookup_join(
        materialize(df.join(common_keys, second_key, "left_anti")),
        second_df,
        second_key,
    )
    all_rows = df.join(common_keys, second_key, "left_semi").unionByName(
        rare_rows, allowMissingColumns=True
    )
    aliases = {
        name: f"common_{name}" for name in second_df.columns if name != second_key
    }
    joined = lookup_join(all_rows, first_df, first_key).join(
        broadcast(common_lookup.withColumnsRenamed(aliases)), second_key, "left"
    )
    return joined.withColumns(
        {name: coalesce(name, alias) for name, alias in aliases.items()}
    ).drop(*aliases.values())


def salt_column(df: DataFrame, n_salts: int | Column) -> Column:
    """Return a deterministic salt in [0, `n_salts`), hashed from each row's integer and string columns.

    Floats are excluded because their low-order bits can change when a lost task is recomputed, and
    a row whose salt changed would be dropped or duplicated.
    """
    hash_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]
    return pmod(xxhash64(lit(0), *hash_cols), lit(n_salts))


def prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most rows not in `keys` without shuffling `df`. This is only an optimization; callers must still join."""
    return split_by_keys(df, keys)[0]


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `keys` and rows that definitely do not.

    A key set too large to broadcast is reduced to a fixed-size bitmap of hashes (a single-hash Bloom filter).
    """
    if fits_broadcast(keys):
        key_filter, join_on = keys, keys.columns
    elif estimate_size_bytes(keys) >= estimate_size_bytes(df):
        return df, df.limit(0)
    else:
        bit_index = f"int(pmod(xxhash64({', '.join(keys.columns)}), {BITMAP_BITS}))"
        word_index = expr(f"{bit_index} DIV 64")
        bit_mask = expr(f"shiftleft(1L, {bit_index} % 64)")
        key_filter = keys.groupBy(word_index.alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        )
        join_on = (key_filter["word"] == word_index) & (
            key_filter["bits"].bitwiseAND(bit_mask) != 0
        )
    return df.join(broadcast(key_filter), join_on, "left_semi"), df.join(
        broadcast(key_filter), join_on, "left_anti"
    )
