import random
import zlib
from collections import Counter
from itertools import accumulate, groupby
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, Row
from pyspark.sql.functions import col, lit

from reelsift.llm import jobs, sharding
from reelsift.operators.reports import create_local_table
from tests.llm.samples import to_multiset, documents, make_edge_case_docs


def compute_minimax_load(sizes: list[int], n_parts: int) -> int:
    """Compute the smallest maximum load over all contiguous partitionings using dynamic programming."""
    prefix_sums = np.array([0, *accumulate(sizes)])
    best_loads = prefix_sums
    for _ in range(n_parts - 1):
        best_loads = np.array(
            [
                np.maximum(
                    best_loads[: n + 1], prefix_sums[n] - prefix_sums[: n + 1]
                ).min()
                for n in range(len(prefix_sums))
            ]
        )
    return best_loads[-1]


def assert_is_minimax(
    rows: list[Row], n_shards: int, get_size, get_group_key
) -> Counter:
    """Assert contiguous slots, unsplit groups, no avoidable empty shards and an optimal maximum load. Return the loads."""
    rows, loads = sorted(rows, key=lambda row: (row["shard"], row["slot"])), Counter()
    for shard, shard_rows in groupby(rows, lambda row: row["shard"]):
        for slot, row in enumerate(shard_rows):
            assert row["slot"] == slot
            loads[shard] += get_size(row)
    group_sizes = [
        sum(map(get_size, group_rows))
        for _, group_rows in groupby(
            rows, lambda row: (row["shard"], get_group_key(row))
        )
    ]
    assert len(group_sizes) == len(set(map(get_group_key, rows)))
    assert list(loads) == list(range(min(n_shards, len(group_sizes))))
    assert max(loads.values()) == compute_minimax_load(group_sizes, n_shards)
    return loads


def compute_shard_sizes(spark, sizes: list[int], n_shards: int) -> Counter:
    df = create_local_table(spark, list(enumerate(sizes)), "doc_id long, size long")
    sharded_rows = sharding.assign_shards(
        df, n_shards, col("size"), col("doc_id")
    ).collect()
    return assert_is_minimax(
        sharded_rows, n_shards, lambda row: row["size"], lambda row: row["doc_id"]
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: 100,
        lambda rng: rng.randint(1, 1000),
        lambda rng: int(rng.paretovariate(0.9) * 20),
        lambda rng: rng.choice([1] * 30 + [10**12]),
    ],
    ids=["equal", "uniform", "long_tail", "boulders_in_dust"],
)
def test_sharding_is_optimal_with_limited_probes(spark, monkeypatch, draw):
    monkeypatch.setattr(sharding, "PROBES_PER_STRETCH", 4)
    monkeypatch.setattr(sharding, "MAX_PROBES", 100)
    rng = random.Random(1)
    known_group_counts = []
    original_search = sharding._search
    monkeypatch.setattr(
        sharding,
        "_search",
        lambda known_df, n: known_group_counts.append(len(known_df.first()[0]))
        or original_search(known_df, n),
    )
    compute_shard_sizes(spark, [draw(rng) for _ in range(3000)], 7)
    assert max(known_group_counts) < 600


def test_hundreds_of_shards_converge_to_optimum_in_few_searches(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_PROBES", 20_000)
    df = spark.range(60_000).selectExpr(
        "id AS doc_id", "ceil(exp(6 + randn(1))) AS size"
    )
    with mock.patch.object(sharding, "_search", wraps=sharding._search) as search_spy:
        sharded = sharding.assign_shards(df, 400, col("size"), col("doc_id")).toArrow()
    assert search_spy.call_count <= 8

    sharded = sharded.sort_by([("shard", "ascending"), ("slot", "ascending")])
    loads = np.bincount(sharded["shard"], sharded["size"])
    prefix_sums = np.append(0, np.cumsum(sharded["size"]))
    assert len(sharded) == 60_000 and len(loads) == 400 and loads.all()
    packed_size = 0
    for _ in loads:
        packed_size = prefix_sums[
            np.searchsorted(prefix_sums, packed_size + loads.max()) - 1
        ]
    assert packed_size < prefix_sums[-1], "a smaller capacity would hold every group"


def test_oversized_group_is_isolated_and_other_shards_are_balanced(spark):
    loads = sorted(compute_shard_sizes(spark, [50_000] + [100] * 1000, 12).values())
    assert loads[-1] == 50_000 and loads[-2] <= 100_000 / 10


@pytest.mark.parametrize(
    ("n_groups", "n_shards"), [(1, 1), (9, 1), (3, 5), (5, 5), (11, 5)]
)
def test_sharding_is_optimal_with_few_groups(spark, n_groups, n_shards):
    compute_shard_sizes(spark, [7] * n_groups, n_shards)


def test_sharding_edge_cases_preserves_columns_and_avoids_python_udfs(spark, tmp_path):
    def make_checked_writer(df):
        assert not any(
            keyword in df._jdf.queryExecution().executedPlan().toString()
            for keyword in ("Python", "Arrow")
        )
        return DataFrameWriter(df)

    conflicting_columns = dict.fromkeys(
        ["row", "size", "group", "place", "home", "run", "range", "a.b", "shard"],
        lit("own"),
    )
    docs_df = documents(
        spark, make_edge_case_docs() + [(doc_id, "a copy") for doc_id in range(9)]
    ).withColumns(conflicting_columns)
    with mock.patch.object(type(docs_df), "write", property(make_checked_writer)):
        sharded_df = sharding.assign_shards(docs_df, 4)
        sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    rows = sharded_df.collect()
    assert_is_minimax(
        rows,
        4,
        lambda row: len((row["text"] or "").encode()) + 16,
        lambda row: row["text"] or "",
    )
    assert to_multiset(sharded_df.drop("shard", "slot").collect()) == to_multiset(
        docs_df.drop("shard").collect()
    )
    assert to_multiset(
        sharding.assign_shards(docs_df.repartition(5), 4).collect()
    ) == to_multiset(rows)
    for shard, n_rows in Counter(row["shard"] for row in rows).items():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(n_rows))


def test_empty_input_returns_empty_result_with_shard_columns(spark):
    sharded_df = sharding.assign_shards(documents(spark, []), 3)
    assert (
        sharded_df.dtypes[-2:] == [("shard", "int"), ("slot", "bigint")]
        and sharded_df.isEmpty()
    )


def test_shard_plan(spark, medium_data):
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in docs}
    rows = jobs.shard_plan(spark, medium_data).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert to_multiset((*row[:4], row["grown_shard"]) for row in rows) == to_multiset(
        expected
    )
    assert_is_minimax(
        rows, 40, lambda row: row["size"], lambda row: texts[row["doc_id"]]
    )
