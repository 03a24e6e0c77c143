import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from slotflow.session import get_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a time zone with DST to expose expressions that do not stay in naive local time.
        "spark.sql.session.timeZone": "Europe/Amsterdam",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def sources(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that creates a source directory from the given rows for each table."""
    return lambda **tables: write_sources(tmp_path_factory.mktemp("sources"), **tables)


@pytest.fixture(scope="session")
def awkward_dir(sources) -> str:
    return sources(**generate_edge_case_tables())


@pytest.fixture
def target_dir(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def stopping(monkeypatch) -> Callable[..., AbstractContextManager]:
    """Return a context manager that injects an ``OSError`` and asserts that its block raises it.

    The patched table or directory method fails, before executing, on the ``nth`` call whose target path ends with
    ``path_end``.
    """

    @contextmanager
    def inject_failure(
        cls: type, method: str, path_end: str = "", nth: int = 1
    ) -> Iterator[None]:
        original = getattr(cls, method)
        call_counter = count(1)

        def fail_on_nth_call(target, *args, **kwargs):
            if target.path.endswith(path_end) and next(call_counter) == nth:
                raise OSError("lost the machine")
            return original(target, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="lost the machine"
        ):
            patch.setattr(cls, method, fail_on_nth_call)
            yield

    return inject_failure
