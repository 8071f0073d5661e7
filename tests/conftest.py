"""Shared fixtures: a Spark session and the snapshot directories under ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import build
from tests.odd_snapshot import write_edge_case_snapshot
from zonemarts.operators import (
    friends,
    graph_walks,
    item_sets,
    joins,
    proximity,
    timeline,
)
from zonemarts.session import build_session
from zonemarts.sources.snapshot import Snapshot


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory):
    """Stands for the folder that a cluster names in ``spark.checkpoint.dir``."""
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def local_dir(tmp_path_factory):
    """Directory for shuffle files. ``SPARK_LOCAL_DIRS`` overrides ``spark.local.dir``."""
    env_dirs = os.environ.get("SPARK_LOCAL_DIRS")
    return (
        Path(env_dirs.split(",")[0]) if env_dirs else tmp_path_factory.mktemp("local")
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory, shared_dir, local_dir):
    conf = {
        "spark.local.dir": str(local_dir),
        "spark.checkpoint.dir": str(shared_dir),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with a half-hour offset
        # and a DST transition within the log's date range.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("zonemarts-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    """A snapshot of about 30,000 events."""
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_dir):
    """A snapshot of about 300,000 events, large enough to evaluate models and sketches."""
    return os.path.join(data_dir, "sf0.1")


@pytest.fixture(scope="session")
def dirty_sample_dir(data_dir):
    """The sample with extra nulls, duplicate rows and duplicate keys. Skips the test if missing."""
    if not os.path.isdir(folder := os.path.join(data_dir, "odd")):
        pytest.skip("TEST_DATA_DIR has no snapshot named odd")
    return folder


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A small generated snapshot that consists mostly of edge cases."""
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def snapshot(spark, tmp_path_factory):
    """Return a factory that builds a ``Snapshot`` from test rows."""

    def make_snapshot(log=(), **tables):
        folder = build.write_snapshot(
            tmp_path_factory.mktemp("snapshot"), log, **tables
        )
        return Snapshot(spark, folder)

    return make_snapshot


@pytest.fixture
def everything_is_hot(monkeypatch):
    """Lower all size thresholds so that small inputs exercise the hot-key code paths."""
    monkeypatch.setattr(joins, "TILE_ROWS", 5)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 3)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(item_sets, "PACKED_ITEMS", 3)
    monkeypatch.setattr(proximity, "CROWDED_SITES", 6)
    monkeypatch.setattr(proximity, "PIECE_POINTS", 2)
    monkeypatch.setattr(graph_walks, "HUB_DEGREE", 4)
    monkeypatch.setattr(graph_walks, "RING_WALKS", 25)
    monkeypatch.setattr(graph_walks, "SETTLING_STEPS", 1)
    monkeypatch.setattr(friends, "ORDINARY_SIZE", 15)
    monkeypatch.setattr(timeline, "MIN_BUSY_ROWS", 5)
    monkeypatch.setattr(timeline, "SAMPLE_FRACTION", 1.0)


@pytest.fixture
def no_automatic_broadcasts(spark):
    """Disable automatic broadcast joins so that small inputs are joined like large tables."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.set(conf_key, original_value)
