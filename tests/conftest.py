"""Shared fixtures: a local Spark session and factories for small DataFrames and files."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from oresift.runtime import create_small_df
from oresift.sources.store import Store
from oresift.sources.tables import SCHEMAS
from tests.odd_tables import write_edge_case_tables

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Fail any test whose join degenerates into a cartesian product.
    "spark.sql.crossJoin.enabled": "false",
    # Reduce per-query overhead, since the suite runs many tiny queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # The tables are tiny, so tests run faster with the C1 JIT compiler than with the optimising C2 compiler.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    )
    session = (
        SparkSession.builder.master("local[4]").config(map=SPARK_CONF).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    """Return a directory of the sample tables with edge-case rows and hot keys added."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(sample_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[Iterable[Sequence], str], DataFrame]:
    """Create a DataFrame from rows and either a DDL schema or the name of an input table."""
    return lambda rows, schema: create_small_df(
        spark, rows, SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def write_file(tmp_path: Path) -> Callable[[str, str], str]:
    """Write a text file under the test's temporary directory and return its path."""

    def write(name: str, text: str) -> str:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8", newline="")
        return str(path)

    return write


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings and restore them after the test."""
    original_conf: dict[str, str] = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
