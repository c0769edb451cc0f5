"""Shared fixtures for Spark sessions, warehouses and input directories."""

import os
import uuid
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from tests.odd_exports import write_edge_case_exports
from tests.support import (
    CHECK_WRITES_CONF,
    assert_matches_sql,
    assert_scalable_plan,
    checked_writes,
    session_with_conf,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.directory import all_queries, get_reference_sql
from tillhouse.session import MIN_SLICE_ROWS_KEY, create_local_session

# Each Hypothesis example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_local_session(
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.maxMetadataStringLength": "2000",
            # Reduce parallelism and disable checksum files, since opening small files dominates test runtime.
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        },
        memory="6g",
        # Tests run many small jobs, so the optimizing JIT compiler would cost more time than it saves.
        java_options="-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    )
    session.sparkContext.setLogLevel("ERROR")
    gateway = session.sparkContext._gateway
    yield session
    session.stop()
    # Shutting down the JVM also stops the batch callback threads, which would otherwise outlive the interpreter.
    gateway.proc.stdin.close()
    gateway.proc.wait()
    gateway.shutdown()


@pytest.fixture(scope="session")
def strain() -> dict[str, str]:
    """Spark config that forces large-table code paths on small inputs and sets a time zone that observes DST."""
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_SLICE_ROWS_KEY: "20",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }


@pytest.fixture(scope="session")
def strained(spark: SparkSession, strain: dict[str, str]) -> SparkSession:
    return session_with_conf(spark, strain)


@pytest.fixture(params=["spark", "strained"])
def any_session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path), f"test_{uuid.uuid4().hex}")


def get_exports_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_exports() -> str:
    return get_exports_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_exports() -> str:
    return get_exports_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_exports(tmp_path_factory: pytest.TempPathFactory) -> str:
    exports_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_exports(exports_dir)
    return str(exports_dir)


@pytest.fixture(params=["medium_exports", "odd_exports"])
def any_exports(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", autouse=True)
def comparisons(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    strain: dict[str, str],
    odd_exports: str,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures that compare each selected query against its reference SQL.

    On small inputs, runtime is dominated by single-threaded query planning. The comparisons therefore start
    concurrently with the first test, and each query test waits only for its own future. For the edge-case
    exports, the plan of every table a query writes is checked in addition to the plan of its result.
    """

    def compare(query_name: str, exports: str) -> None:
        query = all_queries()[query_name]
        exports_dir = odd_exports
        query_conf = strain | {CHECK_WRITES_CONF: "true"}
        if exports == "small":
            exports_dir = get_exports_dir("sf0.001")
            query_conf = {}
        result = query(session_with_conf(spark, query_conf), exports_dir)
        assert_scalable_plan(result)
        assert_matches_sql(result, get_reference_sql(query), exports_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "query_name" in item.fixturenames
    ]
    with checked_writes(), ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["query_name"], case["exports"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)
