"""Shared fixtures for Spark sessions and input tables."""

import os
from itertools import count

import pytest

from furrow.operators.sizing import SMALL_INPUT_SETTING
from furrow.session import build_session
from tests.building import to_struct_type, write_parquet, write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "1000",
        # The tests run thousands of tiny jobs, so tune the JVM for fast startup.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.sql.ui.explainMode": "simple",
        # Without its native library, Hadoop spawns a process for every file and checksum file it writes.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    session = build_session("furrow tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session with small-input optimizations disabled, so jobs use the same plans as on a cluster.

    Its time zone observes DST and has a large UTC offset, neither of which should affect results.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SMALL_INPUT_SETTING, "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_session(request):
    """Run a test with both the small-input and the large-input query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def frame(tmp_path_factory):
    """Return a factory for test DataFrames, backed by Parquet files so that Spark has size statistics."""
    folder = tmp_path_factory.mktemp("frames")
    file_ids = count()

    def create_df(session, schema, rows):
        path = folder / f"{next(file_ids)}.parquet"
        write_parquet(path, to_struct_type(schema), rows)
        return session.read.schema(schema).parquet(str(path))

    return create_df
