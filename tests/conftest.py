from __future__ import annotations

import os

import pytest

from tests import made_up
from wayfold import settings
from wayfold.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone; results must not depend on the time zone."""
    session = build_session(
        local_cores=4,
        settings={
            settings.CHECKPOINT_DIR: str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    """Create a session that treats small inputs as large: no broadcasts, and most keys are hot."""
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES, "-1")
    session.conf.set(settings.HOT_KEY_ROWS, "4")
    session.conf.set(settings.SMALL_GROUP_ROWS, "5")
    session.conf.set(settings.MODEL_CATEGORIES, "5")
    return session


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
