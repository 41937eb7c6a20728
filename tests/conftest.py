import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from rooftree.operators import joins, medians, numbering, sizes
from tests.odd_tables import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Compilation dominates the runtime of hundreds of tiny queries, so compile quickly and cache the results.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Use four cores and retry a failed task once.
    session = (
        SparkSession.builder.master("local[4, 2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of a sample dataset large enough to train a model."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(
    tmp_path_factory: pytest.TempPathFactory, odd: dict[str, list[dict]]
) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a session setting until the end of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(
    configure: Callable[[str, object], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Lower every size threshold so that small tables exercise the code paths used at cluster scale."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(joins, "LEAST_ROWS_PER_LANE", 2)
    monkeypatch.setattr(joins, "WEIGHED_ONE_IN", 2)
    monkeypatch.setattr(medians, "GROUP_LIMIT", 6)
    monkeypatch.setattr(numbering, "ROWS_PER_RANGE", 1)
    monkeypatch.setattr(sizes, "FEW_BYTES", 1)


@pytest.fixture
def unusual_session(configure: Callable[[str, object], None]) -> None:
    """Apply settings that must not affect results. In this time zone, DST starts on the edge-case tables' main date."""
    configure("spark.sql.ansi.enabled", False)
    configure("spark.sql.session.timeZone", "America/New_York")
    configure("spark.sql.jsonGenerator.ignoreNullFields", False)
    configure("spark.sql.shuffle.partitions", 1)
