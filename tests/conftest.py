"""Shared fixtures."""

import os

import pytest

from goldpan.plans.limits import (
    MAX_BROADCAST_BYTES,
    MAX_LARGE_GROUP_MEMBERS,
    MAX_GROUP_MEMBERS,
    MAX_TASK_ROWS,
)
from goldpan.session import get_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "3g",
            # The tests run many tiny jobs, so favor fast JIT compilation over full optimization.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Tiny jobs also gain nothing from large memory pages or a shuffle file per partition.
            "spark.buffer.pageSize": "1m",
            "spark.shuffle.sort.bypassMergeThreshold": "4",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def tiny_limits(spark):
    """Lower the limits so that small inputs exercise the code paths for large and skewed tables."""
    with settings(
        spark,
        {
            MAX_BROADCAST_BYTES: 0,
            MAX_TASK_ROWS: 8,
            MAX_GROUP_MEMBERS: 8,
            MAX_LARGE_GROUP_MEMBERS: 8,
        },
    ):
        yield


@pytest.fixture(params=["default_limits", "tiny_limits"])
def any_limits(request):
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")
