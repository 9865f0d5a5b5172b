"""Shared pytest fixtures."""

import os

import pytest

from lensmood.session import build_session
from lensmood.sources.tables import SCHEMAS
from tests.awkward_tables import write_edge_case_tables
from tests.builders import make_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # This zone has a DST transition within the sample data, which exposes time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
        # Retry a failed task once, to mimic a cluster.
        "spark.master": "local[4,2]",
        # Disable the optimising JIT compiler and limit the young generation to speed up many small jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -Xmn512m -XX:+UseParallelGC "
            "-XX:MetaspaceSize=512m -Djdk.lang.Process.launchMechanism=VFORK"
        ),
        # Skip _SUCCESS markers: without its native library, Hadoop spawns a process for every file it creates.
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # Spark would otherwise render every query plan in full, several times, for listeners.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(spark, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def table(spark):
    """Return a factory that builds an input table from dicts. Omitted columns are null."""
    return lambda name, rows: make_df(spark, SCHEMAS[name], rows)
