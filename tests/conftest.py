"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from moodline.session import BROADCAST_LIMIT_KEY, build_session
from moodline.sources.files import Location
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import collect_rows

BACKGROUND_WORK_KEY = pytest.StashKey()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # The optimising JIT compiler is not worth its overhead for thousands of short queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with a half-hour UTC offset to expose any dependence on local time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("moodline-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the sample, edge-case and empty data directories, keyed by dataset name."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(root / "sf0.01"),
        "awkward": write_edge_case_tables(
            root / "sf0.001", tmp_path_factory.mktemp("awkward")
        ),
        "empty": write_empty_tables(root / "sf0.001", tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def sample_dir(folders):
    return folders["sample"]


@pytest.fixture(scope="session")
def awkward_dir(folders):
    return folders["awkward"]


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, folders):
    return folders[request.param]


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a Spark session with broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def pool():
    """Provide a thread pool to run small queries concurrently, since they mostly wait on Spark."""
    thread_pool = ThreadPoolExecutor(5)
    yield thread_pool
    thread_pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def result(request, spark, folders, pool):
    """Run the test module's ``QUERIES`` concurrently. ``result(query, data_dir)`` returns a query's rows."""
    futures = {
        (query, folders[dataset]): pool.submit(
            lambda query, path: collect_rows(query(spark, path)),
            query,
            folders[dataset],
        )
        for query in request.module.QUERIES
        for dataset in ("sample", "awkward")
    }
    return lambda query, data_dir: futures[query, data_dir].result()


@pytest.fixture
def ahead(request, pool):
    """``ahead(func)`` returns ``func(**params)`` for this test case. The first case submits all cases to the pool."""

    def get_result(func):
        if BACKGROUND_WORK_KEY not in request.node.stash:
            for case in request.session.items:
                if case.function is request.function:
                    case.stash[BACKGROUND_WORK_KEY] = pool.submit(
                        func, **case.callspec.params
                    )
        future = request.node.stash[BACKGROUND_WORK_KEY]
        del request.node.stash[BACKGROUND_WORK_KEY]
        return future.result()

    return get_result
