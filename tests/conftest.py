import itertools
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from saleslake.session import build_session
from saleslake.sources.files import FileSystem
from saleslake.sources.tables import Lake
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_before_commit(monkeypatch) -> Callable[..., None]:
    """Inject a one-time failure after data is written to a table but before it is committed."""
    original_publish = FileSystem.publish_text

    def inject_failure(table: str, after_loads: int = 0) -> None:
        commit_counter = itertools.count()

        def publish_or_fail(files: FileSystem, path: str, text: str) -> None:
            if f"/{table}/" in path and next(commit_counter) == after_loads:
                raise InterruptedError(f"stopped before committing to {table}")
            original_publish(files, path, text)

        monkeypatch.setattr(FileSystem, "publish_text", publish_or_fail)

    return inject_failure


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of realistic sample extracts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("Set TEST_DATA_DIR to the folder that holds sf0.01.", returncode=4)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small synthetic extracts that cover edge cases."""
    return made_up.write_edge_case_extracts(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a directory of empty extracts."""
    return made_up.write_empty_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty extract directories."""
    return request.getfixturevalue(request.param)
