"""Merge-on-read of a large base table and a small change set, without shuffling the base table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from reelsift.operators.joins import prefilter, split_by_keys
from reelsift.operators.ordering import latest_per_key
from reelsift.operators.sizing import fits_broadcast

# Change metadata columns: the sequence number and the tombstone flag.
STEP, REMOVED = "_step", "_removed"

# Maximum number of values in an IN filter pushed down to the Parquet reader for page skipping.
MAX_PUSHED_VALUES = 1000


def apply_changes(base: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply the latest upsert or delete for each key to `base`. `changes` must be materialized."""
    changed_keys = changes.select(
        *(col(name).alias(f"_changed_{name}") for name in key)
    )
    join_condition = [col(name).eqNullSafe(col(f"_changed_{name}")) for name in key]
    if fits_broadcast(keys := changes.select(*key)):
        unchanged = base.join(broadcast(changed_keys), join_condition, "left_anti")
    else:
        candidates, unmatched = split_by_keys(base, keys)
        unchanged = unmatched.unionByName(
            candidates.join(changed_keys, join_condition, "left_anti")
        )
    return unchanged.unionByName(
        get_latest_changes(changes, key).filter(~col(REMOVED)).drop(STEP, REMOVED)
    )


def get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    return latest_per_key(changes, key, STEP)


def filter_by_keys(tables: Sequence[DataFrame], keys: DataFrame) -> list[DataFrame]:
    """Semi-join each of the materialized `tables` with `keys`.

    If the files are sorted by key, predicate pushdown lets a small key set read only a few pages.
    """
    if not all(map(fits_broadcast, tables)):
        leading_col = keys.columns[0]
        values = [
            row[0]
            for row in keys.select(leading_col)
            .distinct()
            .limit(MAX_PUSHED_VALUES + 1)
            .collect()
        ]
        if len(values) <= MAX_PUSHED_VALUES:
            tables = [df.filter(col(leading_col).isin(values)) for df in tables]
        elif not fits_broadcast(keys):
            tables = [prefilter(df, keys) for df in tables]
    return [
        df.join(keys, keys.columns, "left_semi").select(df.columns) for df in tables
    ]
