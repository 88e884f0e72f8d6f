import random

import pytest

from coverlift.llm import robust
from coverlift.operators import skew


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture
def tiny_batches(spark):
    """Shrink Arrow batches so that groups of rows span batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def too_large_to_broadcast(monkeypatch):
    """Set the broadcast limits to zero to force the salted joins used for large corpora."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(robust, "MAX_BROADCAST_ESTIMATES", 0)
