import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelsift.models import audiences, content, joint_bias, recommender, training
from reelsift.operators import joins, overlay, spells, splitting, top_movies
from reelsift.session import build_session
from tests import datasets

pytest.register_assert_rewrite("tests.support")

# Tests trigger a lot of code generation and are too short to benefit from the JVM's optimising JIT compiler.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -Xms3g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Start Spark outside the repository so that, as on a cluster, Python workers cannot import the library.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("workers"))
        session = build_session(os.cpu_count(), settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("odd"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(
    configure: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Lower all size thresholds so that small tables exercise the code paths for large and skewed data."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.optimizer.windowGroupLimitThreshold", "2")
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 8)
    monkeypatch.setattr(top_movies, "MAX_SHARD_BYTES", 3_000)
    monkeypatch.setattr(training, "MAX_USER_RATINGS", 20)
    monkeypatch.setattr(joint_bias, "RATINGS_PER_PIECE", 8)
    monkeypatch.setattr(content, "MAX_TOP_K", 2)
    monkeypatch.setattr(recommender, "MAX_BROADCAST_SHELF", 2)
    monkeypatch.setattr(overlay, "MAX_PUSHED_VALUES", 2)
    monkeypatch.setattr(splitting, "MAX_BOUNDARY_ROWS", 1)
    monkeypatch.setattr(audiences, "MAX_SHARD_BYTES", 50_000)
    monkeypatch.setattr(audiences, "MAX_FAN_IN", 2)
    monkeypatch.setattr(spells, "MOMENTS_PER_PIECE", 3)
    monkeypatch.setattr(spells, "ROWS_PER_SALT", 8)
