"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pytest

_CLUSTER_LIKE_CONFIG = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


@pytest.fixture
def scattered(spark) -> Iterator[None]:
    """Simulate large inputs with multiple partitions, small Arrow batches and no auto-broadcast."""
    original_config = {name: spark.conf.get(name) for name in _CLUSTER_LIKE_CONFIG}
    for name, value in _CLUSTER_LIKE_CONFIG.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_config.items():
        spark.conf.set(name, value)
