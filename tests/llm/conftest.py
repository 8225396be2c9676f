import random

import pytest

from cartlens.llm import joins
from tests.llm.corpus import write_corpus
from tests.support import settings


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Force large-table query plans: no broadcast joins, and multiple partitions per shuffle."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, overrides):
        yield
