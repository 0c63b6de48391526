"""Fixtures shared by all tests."""

import os
from contextlib import contextmanager

import pytest

from watchlake.lake import Lake
from watchlake.session import RECOMMENDED_SETTINGS, build_session, default_settings

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST and a large UTC offset, to catch time-zone-dependent results."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.crossJoin.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Test queries are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("watchlake-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return _get_sample_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return _get_sample_dataset_path("sf0.001")


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling auto-broadcast joins and lowering the AQE coalescing and skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    aqe_broadcast_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    spark.conf.set(aqe_broadcast_key, "-1")
    with default_settings(spark, settings):
        yield
    spark.conf.set(aqe_broadcast_key, RECOMMENDED_SETTINGS[aqe_broadcast_key])


@pytest.fixture
def failing(monkeypatch):
    """Return a context manager that patches a callable to raise after an optional `side_effect` and expects the error."""

    @contextmanager
    def inject_failure(target, name, side_effect=lambda *args, **kwargs: None):
        def raise_error(*args, **kwargs):
            side_effect(*args, **kwargs)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(target, name, raise_error)
            yield

    return inject_failure
