import os
from pathlib import Path

import pytest

from spikewatch.operators import joins
from spikewatch.session import override_settings
from tests.samples import make_edge_case_tables, write_archive
from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder of sample archives (sf0.001, sf0.01, sf0.1), or skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("hostile"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_settings(spark, conf):
        yield


@pytest.fixture
def untuned(spark):
    """Return a session with Spark's default file listing and splitting settings."""
    session = spark.newSession()
    session.conf.unset("spark.sql.files.openCostInBytes")
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", 32)
    return session
