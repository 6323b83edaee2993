import os
from contextlib import closing
from pathlib import Path

import pytest

from tests import tables
from tests.outputs import JobOutputCache
from wardhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Map dataset names to input directories: realistic samples, edge-case rows and empty tables."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    metadata_tables = tables.load_metadata_tables(data_root / "sf0.001")
    return {
        "sample": str(data_root / "sf0.001"),
        "larger": str(data_root / "sf0.01"),
        "largest": str(data_root / "sf0.1"),
        "awkward": tables.write(
            tmp_path_factory.mktemp("awkward"), **tables.awkward(), **metadata_tables
        ),
        "empty": tables.write(tmp_path_factory.mktemp("empty"), **metadata_tables),
    }


@pytest.fixture(scope="session")
def outputs(request, spark, folders):
    """Yield a job output cache, precomputed for all selected tests parametrized by ``job`` and ``dataset``."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    prefetch_keys = [
        (case["job"], case["dataset"])
        for case in cases
        if {"job", "dataset"} <= set(case)
    ]
    with closing(JobOutputCache(spark, folders, prefetch_keys)) as cache:
        yield cache


@pytest.fixture(params=["sample", "awkward"])
def dataset(request):
    return request.param


@pytest.fixture
def session_with(spark):
    """Return a factory for sessions with SQL config overrides that do not affect the shared session."""

    def create_session(overrides):
        session = spark.newSession()
        for key, value in overrides.items():
            session.conf.set(key, value)
        return session

    return create_session
