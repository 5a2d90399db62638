"""Shared Spark session and dataset fixtures."""

import os
import re

import pytest

from tests import odd_league
from tests.support import write_tables
from turnstile.session import build_session
from turnstile.sources.sinks import OutputFolder


@pytest.fixture(scope="session")
def spark():
    """Create a session that retries failed tasks. It is not in UTC, since no result may depend on the time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd-league"), **odd_league.make_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty-league"))


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def scratch_reads(spark, monkeypatch):
    """Record a scratch table's label each time a DataFrame action or write reads it."""
    labels, dataframe_cls = [], type(spark.range(0))

    def record_reads(action):
        def wrapper(df):
            labels.extend(
                set(
                    re.findall(
                        r"turnstile-([a-z-]+)-[0-9a-f]{32}/rows",
                        " ".join(df.inputFiles()),
                    )
                )
            )
            return action(df)

        return wrapper

    for name in ("count", "collect", "isEmpty", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, record_reads(getattr(dataframe_cls, name))
        )
    monkeypatch.setattr(
        dataframe_cls, "write", property(record_reads(dataframe_cls.write.fget))
    )
    return labels
