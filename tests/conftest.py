"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from remitlens.models import DenialModels
from remitlens.session import build_session
from remitlens.sources.inputs import Inputs
from tests.rows import generate_dirty_tables, write_inputs

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with daylight saving time. Results must not depend on the time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables with about 24,000 claims."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy() -> dict[str, list[dict]]:
    """Generate the dirty rows that are written to ``messy_dir``."""
    return generate_dirty_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, messy) -> str:
    """Return a directory of small tables in which nearly every row is an edge case."""
    return write_inputs(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory with lookup tables but no claims, remits or labels."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inputs_of(spark, tmp_path_factory):
    """Return a factory that writes test rows to input files and wraps them in ``Inputs``."""
    return lambda *rows, **tables: Inputs(
        spark, write_inputs(tmp_path_factory.mktemp("inputs"), *rows, **tables)
    )


@pytest.fixture
def models_of(inputs_of):
    """Return a factory that builds lazy ``DenialModels`` from test rows."""
    return lambda *rows, **tables: DenialModels.read(inputs_of(*rows, **tables))


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_values = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_values.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
