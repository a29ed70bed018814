"""Shared Spark session and snapshot fixtures."""

import sys
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from eventlake.session import build_session
from tests import awkward
from tests.comparing import assert_scalable, snapshot_path
from tests.lakes import LocalLake


@pytest.fixture(scope="session")
def shared_session() -> SparkSession:
    # Without its native library, Hadoop spawns a process for every file it creates.
    vfork_option = "-Djdk.lang.Process.launchMechanism=vfork"
    return build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                vfork_option if sys.platform == "linux" else ""
            ),
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture
def spark(shared_session: SparkSession) -> SparkSession:
    """Return a non-UTC session to expose code that depends on the session time zone."""
    shared_session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return shared_session


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> LocalLake:
    """Return an empty lake whose path breaks if interpreted as a glob pattern or URI."""
    return LocalLake(spark, str(tmp_path / "lake [1] 100%"))


@pytest.fixture
def only_scalable_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch DataFrame actions and writes to fail on any plan that does not scale."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args: object, **kwargs: object) -> object:
            assert_scalable(df)
            return action(df, *args, **kwargs)

        return wrapper

    for name in (
        "collect",
        "count",
        "isEmpty",
        "toArrow",
        "toPandas",
        "approxQuantile",
    ):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
        )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
    )


@pytest.fixture(scope="session")
def usual_snapshot() -> str:
    return snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def large_snapshot() -> str:
    return snapshot_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_snapshot(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_snapshot(tmp_path_factory.mktemp("empty"), {})
