"""Shared fixtures for the Spark session, input directories and warehouses."""

import os
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from shelflift.plans.warehouse import Warehouse
from shelflift.queries import QUERIES
from shelflift.session import get_session
from shelflift.sources.store import TableStore
from tests.awkward import generate_edge_case_tables
from tests.compare import ExpectedResults
from tests.inputs import write_inputs


@dataclass
class BuiltWarehouse:
    """A fully built warehouse, its build report and the expected SQL results for its inputs."""

    warehouse: Warehouse
    report: list[dict]
    expected: ExpectedResults


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to verify that no result depends on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    return get_session()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"))


@pytest.fixture(scope="session")
def queries_on(spark, tmp_path_factory):
    """Provide a factory that writes tables to a new input directory and returns a query runner."""

    def make_query_runner(**tables: list[dict]):
        input_dir = write_inputs(tmp_path_factory.mktemp("inputs"), **tables)
        return lambda name: QUERIES[name](spark, input_dir)

    return make_query_runner


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def built(request):
    return request.getfixturevalue(request.param)
