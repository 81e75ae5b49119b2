"""Spark session fixture that disables automatic broadcast joins to simulate large inputs."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def at_scale(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
