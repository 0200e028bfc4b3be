"""Shared fixtures for the Spark session, data directories and failure injection."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quartermill.session import build_session
from quartermill.sources.tables import Table
from quartermill.sources.warehouse import Warehouse
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.made_up import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["awkward", "sf0.001"])
def data_dir(request, awkward_dir, sample_root) -> str:
    return (
        awkward_dir if request.param == "awkward" else str(sample_root / request.param)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stopped_after(monkeypatch):
    """Return a context manager that fails a job immediately after it writes to the named table."""

    @contextmanager
    def inject_failure(table_name: str) -> Iterator[None]:
        def fail_after_write(write_method):
            def wrapper(table, *args, **kwargs):
                result = write_method(table, *args, **kwargs)
                if table.path.endswith(f"warehouse/{table_name}"):
                    raise InterruptedError("stopped on purpose")
                return result

            return wrapper

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Table, "append", fail_after_write(Table.append))
            patch.setattr(Table, "replace", fail_after_write(Table.replace))
            yield

    return inject_failure
