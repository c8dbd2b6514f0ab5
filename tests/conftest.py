"""Shared fixtures for the Spark session, the hash key and the input datasets."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starhash import build_session
from starhash.functions.privacy import HASH_KEY_ENV_VAR
from tests import odd_input
from tests.support import TEST_HASH_KEY, write_inputs


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def hash_key() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv(HASH_KEY_ENV_VAR, TEST_HASH_KEY.secret)
        yield


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), **odd_input.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))
