"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests import made_up
from tests.large_plans import planned_as_if_large
from wardlens.runtime.session import build_session
from wardlens.runtime.small import create_small_dataframe


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic tables covering about 1,300 hospitals."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Directory of small tables of mostly edge cases, skewed so one id has a third of the rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("messy"), **made_up.generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark):
    """Build a DataFrame from a schema string and rows."""
    return lambda schema, *rows: create_small_dataframe(
        spark, rows, StructType.fromDDL(schema)
    )


@pytest.fixture
def raw(spark):
    """Build an input table from dicts that specify only the columns relevant to the test."""
    return lambda name, *rows: spark.createDataFrame(
        made_up.make_arrow_table(name, rows)
    )


@pytest.fixture
def as_if_large(spark):
    """Force large-table query plans on small test tables."""
    with planned_as_if_large(spark):
        yield
