"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import odd_tables
from tests.support import get_data_dir
from tierwise.operators.busy_users import BUSY_EVENTS_SETTING
from tierwise.runtime import CHECKPOINT_SETTING, build_session, session_settings
from tierwise.sources.buckets import BUCKETS_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset with DST: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Low enough that the test tables have users both above and below the threshold.
        BUSY_EVENTS_SETTING: "100",
        # The tables are tiny, so small pages keep the JVM from zeroing memory it never uses.
        "spark.buffer.pageSize": "1m",
        # Compilation dominates the runtime, so cache generated code and share it across sessions.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Return the directories of the generated, hand-written edge-case and empty datasets."""
    return {
        "generated": get_data_dir("sf0.001"),
        "odd": odd_tables.write(
            tmp_path_factory.mktemp("odd"), odd_tables.build_tables()
        ),
        "empty": odd_tables.write(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to mimic a full-size log, where lookups are too large to broadcast."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def four_buckets(spark):
    """Split new stores into four buckets by user, as on a larger cluster."""
    with session_settings(spark, {BUCKETS_SETTING: "4"}):
        yield


@pytest.fixture(scope="module")
def side_by_side(request, spark):
    """Run `check(session, **parameters)` concurrently for all selected cases of a parametrized test.

    Small queries spend most of their time waiting for the scheduler. The first case submits them all,
    each with its own Spark session, and every case then blocks only on its own result.
    """
    pool, futures = ThreadPoolExecutor(4), {}

    def run_case(case, check):
        if case not in futures:
            for item in request.session.items:
                if item.function is case.function:
                    futures[item] = pool.submit(
                        check, spark.newSession(), **item.callspec.params
                    )
        futures[case].result()

    yield run_case
    pool.shutdown(cancel_futures=True)
