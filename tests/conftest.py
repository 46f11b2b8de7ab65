import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.datasets import write_edge_case_dataset
from tillwise.settings import (
    MAX_BROADCAST_ROWS,
    SKEW_THRESHOLD_VISITS,
    MAX_SINGLE_SORT_ROWS,
    ROWS_PER_TASK,
)
from tillwise.sources.scratch import CHECKPOINT_DIR_KEY

# Tests run many short jobs, which finish faster with the C1 JIT compiler than with the optimising C2 compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def scaled_out(spark):
    """Return a session with thresholds low enough to trigger the large-scale query plans on small tables."""
    session = spark.newSession()
    session.conf.set(SKEW_THRESHOLD_VISITS.key, "60")
    session.conf.set(MAX_SINGLE_SORT_ROWS.key, "20")
    session.conf.set(MAX_BROADCAST_ROWS.key, "4")
    session.conf.set(ROWS_PER_TASK.key, "500")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    return write_edge_case_dataset(Path(small_dir), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def pool():
    """Yield a thread pool for precomputing a module's query results, since a single query leaves most cores idle."""
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)
