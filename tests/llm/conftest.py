import os
from pathlib import Path

import pytest

from spikewatch.llm.packing import DEFAULT_TOKENIZER
from spikewatch.session import override_settings


@pytest.fixture
def unmerged(spark):
    """Simulate large data by keeping multiple shuffle partitions and disabling automatic broadcast joins."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
