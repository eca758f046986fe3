from __future__ import annotations

import pytest

from nephra.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import scale_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Disable coalescing so that even tiny tables are split into several range partitions.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Results must not depend on the time zone, so use one with daylight saving and a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
