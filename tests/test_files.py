"""Tests for delimited file ingestion and the end-to-end batch run. All file content is synthetic."""

from pathlib import Path
from unittest import mock

import pytest

from reelsift import cli
from reelsift.models.factors import FactorModel
from reelsift.models.training import TrainingSettings
from reelsift.plans import batch_run, ingest, ingest_sql, recommend_sql
from reelsift.plans.inputs_sql import pair_hash_expr
from reelsift.sources.line_tables import write_line_files
from reelsift.sources.store import Store
from tests.support import (
    build_model_ctes,
    assert_same_table,
    connect_duckdb,
    collect_sorted_rows,
)

FAST_SETTINGS = TrainingSettings(n_factors=4, passes=1)


@pytest.fixture
def delivered(tmp_path):
    """Create a directory of Latin-1 input files with one malformed line per dataset."""
    pairs = [(user, movie) for user in range(1, 9) for movie in range(user, user + 12)]
    ratings = [f"{user}\t{movie}\t{(user * movie) % 5 + 1}\t0" for user, movie in pairs]
    files = {
        "ratings/a.tsv": [*ratings, "1\t2\tfour\t0"],
        "ratings/b.tsv": ["1\t1\t9\t0"],
        "movies/all.txt": [
            *(f"{m}|Café {m}||||0|{m % 2}|{m % 3}" for m in range(1, 31)),
            "30|",
            "x|Bad",
        ],
        "users/all.txt": [
            *(f"{user}|30|F|cook|00501" for user in range(1, 11)),
            "1|31",
            "|40",
            "2|old",
        ],
    }
    for name, lines in files.items():
        path = tmp_path / "files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines), encoding="latin-1")
    return str(tmp_path / "files")


def test_write_line_files_preserves_lines_in_latin_1(spark, tmp_path):
    lines = [f' "é{i}"|ÿ\t' if i % 7 else "" for i in range(200)]
    lines_df = spark.createDataFrame(
        list(enumerate(lines))[::-1], "line_no bigint, line string"
    )
    write_line_files(
        lines_df.selectExpr("*", "if(line_no % 2 = 0, 'pipe', 'comma') AS layout"),
        str(tmp_path / "out"),
    )
    written_bytes = b"".join(
        file.read_bytes() for file in sorted(tmp_path.glob("out/layout=pipe/part-*"))
    )
    assert written_bytes == "".join(line + "\n" for line in lines[::2]).encode(
        "latin-1"
    )


def test_positions_follow_file_order_across_input_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "3000")
    configure("spark.sql.files.openCostInBytes", "0")
    (tmp_path / "ratings").mkdir()
    for name, user_ids in {
        "a": range(30),
        "b": range(30, 2_000),
        "c": range(2_000, 2_050),
    }.items():
        (tmp_path / "ratings" / name).write_text(
            "".join(f"{i}\t1\t3\t0\n" + "bad\n\n" * (i % 9 == 0) for i in user_ids)
        )
    ratings_df = ingest.read_rating_files(spark, str(tmp_path))
    assert collect_sorted_rows(ratings_df, "position", "user_id") == [
        (i + 1, i) for i in range(2_050)
    ]


def test_load_and_quarantine_are_idempotent(spark, delivered, tmp_path):
    for _ in range(2):
        counts_df = ingest.load_dataset(spark, delivered, str(tmp_path / "out"))
        assert collect_sorted_rows(counts_df) == [
            ("movies", 32, 0, 1, 31),
            ("ratings", 98, 0, 1, 97),
            ("users", 13, 0, 1, 12),
        ]
    snapshot = Store(spark, str(tmp_path / "out")).latest()
    assert [snapshot.read(name).count() for name in ("movies", "ratings", "users")] == [
        31,
        97,
        12,
    ]
    assert collect_sorted_rows(
        snapshot.read("quarantine"), "dataset", "line", "reason"
    ) == [
        ("movies", "x|Bad", "malformed_number"),
        ("ratings", "1\t2\tfour\t0", "malformed_number"),
        ("users", "2|old", "malformed_number"),
    ]


def test_batch_run_publishes_atomically(spark, delivered, tmp_path):
    output_dir = str(tmp_path / "out")
    with mock.patch.object(
        batch_run, "write_report", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        batch_run.train_evaluate_recommend(
            spark, delivered, output_dir, settings=FAST_SETTINGS
        )
    assert Store(spark, output_dir).latest().tables == {}

    recommendations_df = batch_run.train_evaluate_recommend(
        spark, delivered, output_dir, settings=FAST_SETTINGS
    )
    snapshot = Store(spark, output_dir).latest()
    assert collect_sorted_rows(recommendations_df, "user_id", "rank") == [
        (user, rank) for user in range(1, 11) for rank in range(1, 11)
    ]
    train_pairs = set(collect_sorted_rows(snapshot.read("rated")))
    for row in recommendations_df.collect():
        assert row.title == f"Café {row.movie_id}" and row.movie_id != 30
        assert row.hybrid_score == pytest.approx(
            0.7 * row.cf_norm + 0.3 * row.cb_norm, abs=1e-9
        )
        assert row.cf_norm == 0 or (row.user_id, row.movie_id) not in train_pairs

    test_pairs = set(
        collect_sorted_rows(snapshot.read("test_predictions"), "user_id", "movie_id")
    )
    assert test_pairs and not test_pairs & train_pairs
    assert (
        snapshot.read("statistics").first().n_ratings
        == len(test_pairs | train_pairs)
        == 95
    )
    assert [
        snapshot.read(name).count()
        for name in ("report", "similar_movies", "quarantine")
    ] == [5, 29 * 5, 3]


def test_batch_run_respects_users_n_and_method_options(spark, delivered):
    options = {"users": [3, 3, 77], "n": 2, "method": "content"}
    recommendations_df = batch_run.train_evaluate_recommend(
        spark, delivered, settings=FAST_SETTINGS, **options
    )
    expected = [
        (3, 1, "profile"),
        (3, 2, "profile"),
        (77, 1, "popular"),
        (77, 2, "popular"),
    ]
    assert (
        collect_sorted_rows(recommendations_df, "user_id", "rank", "source") == expected
    )


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
def test_batch_run_matches_hybrid_reference_sql(spark, data, request, tmp_path):
    data_dir = request.getfixturevalue(data)
    recommendations_df = batch_run.train_evaluate_recommend(
        spark, data_dir, str(tmp_path), settings=FAST_SETTINGS
    )
    model = FactorModel.load(Store(spark, str(tmp_path)).latest())
    connection = connect_duckdb(data_dir)
    input_ctes = f"""{ingest_sql.PARSED_RATINGS_CTE}, {ingest_sql.PARSED_MOVIES_CTE}, {ingest_sql.PARSED_USERS_CTE},
        ratings AS (SELECT *, line_no AS seq FROM rating_lines_typed WHERE {pair_hash_expr(42)} % 10000 >= 2000),
        movies AS (SELECT * FROM movie_lines_typed WHERE movie_id IS NOT NULL
                   QUALIFY line_no = max(line_no) OVER (PARTITION BY movie_id)),
        users AS (SELECT DISTINCT user_id FROM user_lines_typed WHERE user_id IS NOT NULL),
        {build_model_ctes(connection, model)}"""
    expected = connection.sql(
        f"WITH {input_ctes} SELECT * FROM ({recommend_sql.HYBRID_RECOMMENDATIONS})"
    )
    assert_same_table(recommendations_df.toArrow(), expected.to_arrow_table())


def test_cli_runs_job_with_options(spark, odd_data, tmp_path):
    cli.main(
        ["rank_candidates", odd_data, "-n", "2", "--save", str(tmp_path / "result")]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")).select("rank").distinct()
    ) == [(1,), (2,)]
    assert "train_evaluate_recommend" in cli.build_parser().format_help()


def test_cli_accepts_custom_file_names_and_layout(spark, delivered, tmp_path):
    Path(delivered, "people.csv").write_text(
        "user_id,age,gender,occupation,zip_code\n7,30,F,cook,00501\n"
    )
    file_args = [
        "--files",
        "ratings/b.tsv",
        "movies/all.txt",
        "people.csv",
        "--user-layout",
        "comma",
    ]
    cli.main(
        ["load_dataset", delivered, *file_args, "--save", str(tmp_path / "counts")]
    )
    counts = collect_sorted_rows(spark.read.parquet(str(tmp_path / "counts")))
    assert counts == [
        ("movies", 32, 0, 1, 31),
        ("ratings", 1, 0, 0, 1),
        ("users", 2, 1, 0, 1),
    ]
