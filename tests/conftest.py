"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests import town
from zonelab.plans.trips import trips_with_period
from zonelab.runtime import create_literal_df
from zonelab.settings import BROADCAST_BYTES, session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        session_builder("zonelab tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with DST to verify that wall-clock results do not depend on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample city dataset, which has about 24,000 point-level trips."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def town_dir(spark, tmp_path_factory) -> str:
    """Write the small synthetic town dataset, which covers edge cases."""
    return town.write_tables(tmp_path_factory.mktemp("town"), town.tables())


@pytest.fixture(scope="session")
def sparse_dir(spark, tmp_path_factory) -> str:
    """Write the town dataset with entire periods, eras and layouts missing."""
    return town.write_tables(tmp_path_factory.mktemp("sparse"), town.sparse_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write a dataset in which every input table is empty."""
    return town.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample_dir", "town_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample city and synthetic town datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def trips_of(spark, tmp_path_factory) -> Callable[[str], str]:
    """Return a function that writes a dataset's labeled trips and returns the output path."""

    def write_trips(data_dir: str) -> str:
        output_dir = tmp_path_factory.mktemp("trips")
        trips_with_period(spark, data_dir, str(output_dir))
        return f"{output_dir}/trips_with_period"

    return write_trips


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path to an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(schema: str, rows) -> DataFrame:
        names = StructType.fromDDL(schema).names
        return create_literal_df(
            spark, (dict(zip(names, row, strict=True)) for row in rows), schema
        )

    return create_df


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, configure) -> None:
    """Run a test with broadcast joins, then with a zero broadcast threshold to force salting."""
    if request.param == "salted":
        configure(BROADCAST_BYTES.setting, 0)
