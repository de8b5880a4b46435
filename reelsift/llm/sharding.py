"""Cutting a corpus into shards of near equal size, by a minimax contiguous partition.

Groups of rows that must stay together are laid end to end, so that each covers a range of bytes.
A capacity is *feasible* if filling shard after shard up to it leaves no group over. Bisection finds
the least feasible capacity, and the greedy cuts at that capacity make the largest shard as small as
any cuts of that order can. Only built-in functions are used.

There are too many groups for one task, so the search runs on a few *known* ones and may cut the
stretches between them anywhere, which can only understate the capacity. The groups around such cuts
are then fetched, and the search is repeated. Once every cut falls between two groups, its capacity
is both a lower bound and feasible, and so exact.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from reelsift.llm.corpus import text_hash_key, unique_column_name, text_or_empty
from reelsift.operators.ordering import number_rows, add_prefix_sums
from reelsift.sources.workspace import Materializer, working_tables

# What a row costs in a shard beside its text.
ROW_OVERHEAD_BYTES = 16

# About the most groups that one step of the search fetches, whatever the size of the corpus.
MAX_PROBES = 1 << 17

# A stretch that a cut falls into is probed in this many places.
PROBES_PER_STRETCH = 16

_BITS = 63
_BOUNDARIES_SCHEMA = "array<struct<at: long, place: long, gap: long, guess: long>>"


def row_size() -> Column:
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    group: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `shard`, from 0, and its `slot` there, from 0 without gaps.

    A row's `size` is by default its text's UTF-8 bytes plus 16; a null or lesser size counts as 1.
    Rows with equal `group` values, by default equal texts, get consecutive slots of one shard, by
    `doc_id` with nulls last. Null and empty texts are one group, and repeated rows get a slot each.
    Groups are ordered by a hash of their value and the `seed`, so shards are a repeatable shuffle.

    A group larger than the capacity has a shard to itself, and the others stay as even as they can.
    Shards are empty only if there are fewer groups than shards. The work is done at the call.
    """
    if n_shards < 1:
        raise ValueError(f"there must be a shard at least, not {n_shards}")
    size = row_size() if size is None else size
    group = text_hash_key() if group is None else group
    measured = docs.select(
        struct("*").alias("row"),
        xxhash64(lit(seed), group).alias("draw"),
        group.alias("group"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        monotonically_increasing_id().alias("copy"),
    )
    with working_tables(docs.sparkSession) as keep:
        rows = keep(measured)
        edges = _find_shard_boundaries(
            _compute_group_offsets(rows, keep), n_shards, keep
        )
        # The rows of a huge group differ in `copy`, so the sort deals them over many tasks.
        placed = number_rows(
            rows,
            ["draw", "group", asc_nulls_last("row.doc_id"), "copy"],
            "place",
            start=0,
        )
    place = unique_column_name(docs, "place")
    home = unique_column_name(docs, "home")
    shards = [range(first, end) for first, end in pairwise(edges)]
    seated = _join_ranges(
        placed.select("row.*", col("place").alias(place)), place, shards, home
    )
    seat = {"shard": col(home)["index"], "slot": col(place) - col(home)["start"]}
    return seated.withColumns(seat).drop(place, home)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the rows of `assign_shards` to a new folder, each shard to `shard=<n>` as files in order of slot."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def _compute_group_offsets(rows: DataFrame, keep: Materializer) -> DataFrame:
    """Each group's `number`, bytes from `start` to `end`, and rows from `first_place` to `end_place`, ends excluded."""
    groups = rows.groupBy("draw", "group").agg(
        F.sum("size").alias("size"), count("*").alias("n_rows")
    )
    amounts = {"start": col("size"), "first_place": col("n_rows"), "number": lit(1)}
    placed = add_prefix_sums(groups, ["draw", "group"], amounts, keep=keep)
    return keep(
        placed.selectExpr(
            *amounts, "start + size AS end", "first_place + n_rows AS end_place"
        )
    )


def _find_shard_boundaries(
    groups: DataFrame, n_shards: int, keep: Materializer
) -> list[int]:
    """The place of the first row of each shard that has one, and then the number of rows."""
    last = groups.orderBy(desc("start")).limit(n_shards)
    tail = sorted(last.collect())
    last_edges = (
        [*(row["first_place"] for row in tail), tail[-1]["end_place"]]
        if tail
        else [0, 0]
    )
    if len(tail) < n_shards:
        return last_edges

    # Any group that outgrows a feasible capacity is among the largest, so no stretch hides one.
    largest = groups.orderBy((col("end") - col("start")).desc(), "start").limit(
        n_shards
    )
    known = keep(_collect_known_groups(largest.union(last)))
    while True:
        cuts = _search(known, n_shards)
        if not (loose := [cut for cut in cuts if cut["place"] is None]):
            return _spread_across_all_shards(
                [0, *(cut["place"] for cut in cuts)], last_edges
            )
        probed = _sample_near_boundaries(
            groups, loose, n_shards, n_groups=tail[-1]["number"] + 1
        )
        known = keep(_collect_known_groups(known.select(inline("known")).union(probed)))


def _collect_known_groups(groups: DataFrame) -> DataFrame:
    return groups.agg(sort_array(collect_set(struct(*groups.columns))).alias("known"))


def _search(known: DataFrame, n_shards: int) -> list[Row]:
    """The end of each shard at the least capacity that the `known` groups leave feasible; see `_fill`."""

    def cuts(capacity: Column) -> Column:
        def add_cut(so_far: Column, _: Column) -> Column:
            return array_append(
                so_far,
                _find_shard_end(
                    coalesce(_last_element(so_far)["at"], lit(0)), capacity
                ),
            )

        return aggregate(
            _zeros_array(n_shards), F.array().cast(_BOUNDARIES_SCHEMA), add_cut
        )

    def is_feasible(capacity: Column) -> Column:
        return (
            aggregate(
                _zeros_array(n_shards),
                _long_literal(0),
                lambda at, _: _find_shard_end(at, capacity)["at"],
            )
            == total
        )

    total = _last_element(col("known"))["end"]
    return known.select(
        inline(_bind_once(_binary_search(_long_literal(1), total, is_feasible), cuts))
    ).collect()


def _find_shard_end(start: Column, capacity: Column) -> Column:
    """Where a shard from byte `start` ends: `at` which byte and before the row of which `place`.

    Within a stretch between `known` groups the place is null. The stretch then holds `gap` groups,
    and `guess` is the number of the one that would be cut if they were all of one size.
    """
    known, limit = col("known"), start + capacity

    def cut(
        at: Column,
        place: Column | None = None,
        gap: Column | None = None,
        guess: Column | None = None,
    ) -> Column:
        fields = {"at": at, "place": place, "gap": gap, "guess": guess}
        return struct(
            *(_long_literal(value).alias(name) for name, value in fields.items())
        )

    def end_before(index: Column) -> Column:
        fitting = get(known, index.cast("int") - 1)
        beyond = get(known, index.cast("int"))
        first_group = coalesce(fitting["number"] + 1, lit(0))
        first_byte = coalesce(fitting["end"], lit(0))
        gap = beyond["number"] - first_group
        share = (limit - first_byte) / (beyond["start"] - first_byte)
        return (
            when(
                beyond.isNull() | (fitting["end"] == limit),
                cut(fitting["end"], fitting["end_place"]),
            )
            .when(beyond["start"] == start, cut(beyond["end"], beyond["end_place"]))
            .when(beyond["start"] <= limit, cut(beyond["start"], beyond["first_place"]))
            .otherwise(cut(limit, gap=gap, guess=first_group + gap * share))
        )

    return _bind_once(
        _binary_search(
            _long_literal(0),
            F.size(known),
            lambda index: known[index.cast("int")]["end"] > limit,
        ),
        end_before,
    )


def _sample_near_boundaries(
    groups: DataFrame, cuts: Sequence[Row], n_shards: int, n_groups: int
) -> DataFrame:
    """Evenly spaced groups around each of the `cuts`, and all of them once its stretch is short.

    A cut moves as far as the room that all shards before it turn out to waste, so the probes reach
    over as many stretches as there are shards, or as `MAX_PROBES` allows.
    """
    each_way = max(
        PROBES_PER_STRETCH,
        min(PROBES_PER_STRETCH * n_shards, MAX_PROBES // (2 * len(cuts))),
    )

    def around(cut: Row) -> range:
        step = max(
            1,
            min(
                cut["gap"] // PROBES_PER_STRETCH, n_groups // (2 * n_shards * each_way)
            ),
        )
        return range(
            cut["guess"] - each_way * step, cut["guess"] + each_way * step + 1, step
        )

    return _join_ranges(
        groups, "number", list(map(around, cuts)), "probes", "left_semi"
    )


def _spread_across_all_shards(greedy: list[int], last_edges: list[int]) -> list[int]:
    """Start each shard early enough for all that follow to get a group. This only ever splits shards."""
    return [min(edges) for edges in zip(greedy, last_edges, strict=True)]


def _join_ranges(
    rows: DataFrame, number: str, ranges: Sequence[range], name: str, how: str = "inner"
) -> DataFrame:
    """Join rows to those of the `ranges` that hold their `number`, as a struct `name` with its `index` and `start`.

    There is at most one range per shard. Each is broadcast under the bins that it touches, which
    have the ranges' mean length, so the work per row does not grow with the number of shards.
    """
    width = max(1, sum(own.stop - own.start for own in ranges) // len(ranges))
    values = ", ".join(
        f"({index}, {own.start}L, {own.stop}L, {own.step}L)"
        for index, own in enumerate(ranges)
    )
    listed = rows.sparkSession.sql(
        f"VALUES {values} AS ranges(index, start, stop, step)"
    )
    binned = listed.withColumn(
        "bin", expr(f"explode(sequence(start DIV {width}, stop DIV {width}))")
    )
    holds = f"""{number} DIV {width} = {name}.bin AND {number} >= {name}.start AND {number} < {name}.stop
        AND ({number} - {name}.start) % {name}.step = 0"""
    return rows.join(
        broadcast(binned.select(struct("*").alias(name))), expr(holds), how
    )


def _binary_search(
    low: Column, high: Column, holds: Callable[[Column], Column]
) -> Column:
    """By bisection, the least number from `low` on for which a rising condition holds, or else `high`."""

    def span(low: Column, high: Column) -> Column:
        return struct(
            _long_literal(low).alias("low"), _long_literal(high).alias("high")
        )

    def halve(left: Column, _: Column) -> Column:
        middle = left["low"] + shiftright(left["high"] - left["low"], 1)
        halved = when(holds(middle), span(left["low"], middle)).otherwise(
            span(middle + 1, left["high"])
        )
        return when(left["low"] < left["high"], halved).otherwise(left)

    return aggregate(_zeros_array(_BITS), span(low, high), halve)["low"]


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once however often the body names it."""
    return transform(F.array(value), body)[0]


def _zeros_array(n: int) -> Column:
    return array_repeat(lit(0), n)


def _last_element(array: Column) -> Column:
    return try_element_at(array, lit(-1))


def _long_literal(value: Column | int | None) -> Column:
    return lit(value).cast("long")
