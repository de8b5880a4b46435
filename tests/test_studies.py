"""Tests for experiments with custom settings and point-in-time request replay."""

from dataclasses import replace
from datetime import datetime
from unittest import mock

import pytest

from reelsift import cli
from reelsift.functions.ratings import RATING_KEY_COLUMNS
from reelsift.models import hindsight
from reelsift.models.bias import fit_biases
from reelsift.models.recommender import Recommender
from reelsift.models.training import BIASES_ONLY, trainer_for
from reelsift.operators import metrics
from reelsift.plans import studies, studies_sql
from reelsift.plans.inputs import Inputs
from reelsift.sources import workspace
from reelsift.sources.store import Store, create_temp_snapshot
from tests.datasets import NAN, USER_HEADER, movie, make_synthetic_ratings, write_tables
from tests.support import assert_same_table, connect_duckdb, collect_sorted_rows


def test_each_model_excludes_movies_rated_in_its_own_training_data(spark, odd_data):
    inputs = Inputs(spark, odd_data)
    ratings_df = inputs.stored_ratings()
    content_ratings_df = ratings_df.filter("movie_id % 2 = 0")
    recommender = Recommender.train(
        ratings_df,
        inputs.catalogue(),
        create_temp_snapshot(spark),
        BIASES_ONLY,
        content_ratings=content_ratings_df,
    )
    recommendations = (
        recommender.without_fallback()
        .entries(inputs.user_ids(), ["collaborative", "content"])
        .collect()
    )
    recommended_pairs = {method: set() for method in ("collaborative", "content")}
    for row in recommendations:
        recommended_pairs[row.method_name].add((row.user_id, row.movie_id))
    training_pairs = set(collect_sorted_rows(ratings_df, *RATING_KEY_COLUMNS))
    content_pairs = set(collect_sorted_rows(content_ratings_df, *RATING_KEY_COLUMNS))
    assert (
        not recommended_pairs["collaborative"] & training_pairs
        and not recommended_pairs["content"] & content_pairs
        and recommended_pairs["content"] & training_pairs
    )


def test_trainer_supports_bias_only_models(spark, odd_data):
    ratings_df = Inputs(spark, odd_data).stored_ratings()
    with trainer_for(ratings_df) as trainer:
        baseline_model = trainer.fit(BIASES_ONLY)
        joint_model = trainer.fit(replace(BIASES_ONLY, passes=2, bias_damping=1.0))
    assert_same_table(
        baseline_model.parameters().toArrow(),
        fit_biases(ratings_df).parameters().toArrow(),
        tolerance=1e-5,
    )
    assert (
        metrics.compute_error_metrics(joint_model.predict(ratings_df)).first().rmse
        < metrics.compute_error_metrics(baseline_model.predict(ratings_df)).first().rmse
    )


def test_experiments_on_named_files_publish_their_settings(spark, tmp_path):
    files = {
        "log.tsv": [
            f"{user_id}\t{movie_id}\t{rating:.2f}\t0"
            for _, user_id, movie_id, rating, _ in make_synthetic_ratings()[:-3]
        ]
        + ["bad"],
        "titles.txt": [
            f"{-movie_id}|Crème {movie_id}||||0|{movie_id % 2}|1"
            for movie_id in range(200)
        ],
        "old.txt": [f"{user_index << 33}|30" for user_index in range(100)],
        "new.csv": [
            USER_HEADER,
            *(f"{user_index << 33},30" for user_index in range(100, 150)),
        ],
    }
    for filename, lines in files.items():
        (tmp_path / filename).write_text("\n".join(lines), "latin-1")
    experiment_args = [
        "--experiment",
        '{"k": 5}',
        "--experiment",
        '{"k": 5, "training": {"n_factors": 6, "passes": 4}}',
    ]
    options = [
        "--files",
        *files,
        "--user-layout",
        "pipe",
        "comma",
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(["run_experiments", str(tmp_path), *options, *experiment_args])

    snapshot = Store(spark, str(tmp_path / "out")).latest()
    assert collect_sorted_rows(snapshot.read("quarantine"), "line") == [("bad",)]
    bias_run, factor_run = sorted(
        snapshot.read("results").filter("method_name = 'collaborative'").collect()
    )
    assert [
        (run.run_no, run.k, run.n_factors, run.passes) for run in (bias_run, factor_run)
    ] == [(1, 5, 0, 0), (2, 5, 6, 4)]
    assert (
        100 < bias_run.users_evaluated <= 150
        and factor_run.precision_at_k > 1.5 * bias_run.precision_at_k
    )


def test_replayed_request_uses_only_earlier_ratings(spark, tmp_path):
    request_times = [
        datetime(1970, 1, 1, 0, 0, *time_parts)
        for time_parts in [(10, 0), (10, 1), (25, 0), (45, 0)]
    ]
    positive_rating = (5, 1, 2, 5.0, 10, 1)
    stale_update = (4, 1, 2, 1.0, 20, 2)
    retraction = (6, 1, 1, None, 30, 1)
    tables = {
        "movies": [
            movie(1, "A", "Drama"),
            movie(2, "B", "Drama"),
            movie(3, "C", "Comedy"),
        ],
        "ratings": [(1, 1, 1, 4.0, 0)],
        "rating_updates": [
            positive_rating,
            stale_update,
            retraction,
            (7, 1, 99, 4.0, 40, 1),
        ],
        "requests": [
            (request_id, "recommend", 1, None, 1, "content", requested_at)
            for request_id, requested_at in enumerate(request_times)
        ],
    }
    replayed_df = studies.replay_request_log(
        spark, write_tables(tmp_path / "data", tables), str(tmp_path / "out")
    )
    expected = [(0, [2], 2, 1), (1, [3], 1, 0), (2, [3], 1, 0), (3, [1], 0, 0)]
    assert (
        collect_sorted_rows(
            replayed_df, "request_id", "movie_ids", "n_relevant", "n_hits"
        )
        == expected
    )
    report_df = Store(spark, str(tmp_path / "out")).latest().read("report")
    empty_metrics = (0, 0, None, None)
    content_row = ("content", 4, 3, pytest.approx(1 / 3), pytest.approx(1 / 6))
    assert collect_sorted_rows(report_df) == [
        ("collaborative", *empty_metrics),
        content_row,
        ("hybrid", *empty_metrics),
    ]


def test_requests_between_updates_share_one_rating_history(spark, tmp_path):
    request_times = [datetime(1970, 1, 1, 0, 0, second) for second in range(40)]
    tables = {
        "movies": [
            movie(1, "A", "Drama"),
            movie(2, "B", "Drama"),
            movie(3, "C", "Comedy"),
        ],
        "ratings": [(1, 1, 1, 4.0, 0)],
        "rating_updates": [(1, 1, 2, 5.0, 20, 1)],
        "requests": [
            (request_id, "recommend", 1, None, 1, "content", requested_at)
            for request_id, requested_at in enumerate(request_times)
        ],
    }
    with mock.patch.object(
        hindsight, "fit_profiles", wraps=hindsight.fit_profiles
    ) as fit_spy:
        replayed_df = studies.replay_request_log(spark, write_tables(tmp_path, tables))
    expected = [
        (request_id, [2], 1, 1) if request_id <= 20 else (request_id, [3], 0, 0)
        for request_id in range(40)
    ]
    assert (
        collect_sorted_rows(
            replayed_df, "request_id", "movie_ids", "n_relevant", "n_hits"
        )
        == expected
    )
    assert collect_sorted_rows(fit_spy.call_args.args[0], "movie_id") == [
        (1,),
        (1,),
        (2,),
    ]


@pytest.fixture(scope="module")
def many_callers(tmp_path_factory):
    """Write a dataset in which half of 2,000 users send a request. The corrupt and duplicate rows are synthetic."""
    requested_at = datetime(1970, 1, 1, 0, 0, 20)
    user_ids = range(2_000)
    edge_case_rows = [
        (None, 1, 4.0, 5),
        (0, None, 4.0, 5),
        (0, 2, 5.0, None),
        (2, 2, NAN, 5),
        (4, 0, None, 30),
        (6, 99, 5.0, 30),
    ]
    ratings = [
        *((user_id, user_id % 4, 1.0 + user_id % 5, 0) for user_id in user_ids),
        *edge_case_rows,
    ]
    updates = [
        *(
            (user_id, user_id % 3, 5.0 - user_id % 4, user_id % 40)
            for user_id in user_ids[::3]
        ),
        *edge_case_rows,
    ]
    requests = [
        (request_id, "recommend", user_id, None, 2, None, requested_at)
        for request_id, user_id in enumerate([None, *user_ids[::2]])
    ]
    tables = {
        "movies": [
            movie(0, "A", "Drama"),
            movie(1, "B", "Drama"),
            movie(2, "C", "Comedy"),
            movie(3, None, "War"),
        ],
        "ratings": [(seq, *row) for seq, row in enumerate(ratings)],
        "rating_updates": 2 * [(seq, *row, 1) for seq, row in enumerate(updates)],
        "requests": 2 * requests,
    }
    return write_tables(tmp_path_factory.mktemp("callers"), tables)


def test_replay_with_edge_cases_scans_updates_once_and_clean_ratings_three_times(
    spark, many_callers, configure
):
    # At this threshold the catalogue can be broadcast, but a table with one row per requesting user cannot.
    configure("spark.sql.autoBroadcastJoinThreshold", "2k")
    with mock.patch.object(
        workspace, "_write_and_read", wraps=workspace._write_and_read
    ) as write_spy:
        replayed_df = studies.replay_request_log(spark, many_callers)
    # On these tables, DuckDB's optimizer produces incorrect hybrid results for users without a profile.
    unoptimized_connection = connect_duckdb(many_callers).execute(
        "PRAGMA disable_optimizer"
    )
    assert_same_table(
        replayed_df.toArrow(),
        unoptimized_connection.sql(studies_sql.REPLAYED_REQUESTS).to_arrow_table(),
    )

    written_dfs, output_paths = zip(*(call.args for call in write_spy.call_args_list))
    scanned_paths = []
    for df in written_dfs:
        scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
        scanned_paths += [
            scans.apply(i).relation().location().rootPaths().head().toString()
            for i in range(scans.size())
        ]
    updates_path = "rating_updates.parquet"
    clean_ratings_path = output_paths[0]
    assert [
        sum(path.endswith(table_path) for path in scanned_paths)
        for table_path in (updates_path, clean_ratings_path)
    ] == [1, 3]
