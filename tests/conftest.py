"""Shared fixtures."""

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrame, SparkSession

from itemgauge.session import build_session
from itemgauge.sources import filesystem
from tests import banks

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session with a non-UTC time zone to expose time zone dependencies."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The JVM's optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so small shuffles keep multiple partitions, as on a cluster."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def split_bytes(spark: SparkSession) -> Iterator[Callable[[int], None]]:
    """Provide a setter for the input split size, so a small file is split like a large one."""
    config_key = "spark.sql.files.maxPartitionBytes"
    yield lambda num_bytes: spark.conf.set(config_key, str(num_bytes))
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, Sequence[Sequence]], DataFrame]:
    """Return a DataFrame factory that takes a DDL schema (or a bank table name) and rows."""

    def create_df(schema: str, rows: Sequence[Sequence]) -> DataFrame:
        return spark.createDataFrame(
            banks.make_arrow_table(banks.TABLE_SCHEMAS.get(schema, schema), rows)
        )

    return create_df


@pytest.fixture(scope="session")
def values(table: Callable) -> Callable[..., DataFrame]:
    """Return a factory for DataFrames with a value column ``v`` and a sequential ``row_id``."""
    return lambda data, dtype="double": table(
        f"row_id long, v {dtype}", list(enumerate(data))
    )


@pytest.fixture(scope="session")
def sample_bank() -> str:
    """Return the path to the smallest generated question bank."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a question bank with ties, skewed keys, extreme numbers and edge-case strings."""
    return banks.write_bank(
        tmp_path_factory.mktemp("awkward"), **banks.generate_edge_case_tables()
    )


@pytest.fixture
def computed(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Record each DataFrame written, counted or collected during the test, once per action."""
    recorded_dfs, df_class = [], type(spark.range(0))

    def record_calls(action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            recorded_dfs.append(df)
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(record_calls(df_class.write.fget)))
    for name in ("collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(df_class, name, record_calls(getattr(df_class, name)))
    return recorded_dfs


@pytest.fixture
def stop_at_commit(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[int], AbstractContextManager]:
    """Return a context manager that fails a job between writing and committing its n-th batch."""

    @contextmanager
    def inject_failure(commit_number: int) -> Iterator[None]:
        commit_counter = count(1)
        original_write_json = filesystem.write_json

        def write_or_fail(spark: SparkSession, path: str, payload: dict) -> None:
            if "_commits" in path and next(commit_counter) == commit_number:
                raise InterruptedError("stopped by the test")
            original_write_json(spark, path, payload)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(filesystem, "write_json", write_or_fail)
            yield

    return inject_failure
