import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from labtrail.plans.translation import run_translation
from labtrail.session import build_session
from labtrail.sinks.log import read_log
from labtrail.sources.tables import LabData
from tests.lab import generate_messy_tables, write_lab_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "6g",
        # Tests run many short queries, for which the JVM's optimising compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared"),
        "spark.sql.warehouse.dir": tmp_path_factory.mktemp("warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so all tests use one with an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session(
        "local[*]", {name: str(value) for name, value in conf.items()}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory that holds the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_lab(sample_data) -> str:
    """Return the path to the mid-sized sample tables."""
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def messy_lab(tmp_path_factory) -> str:
    return write_lab_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def messy_log(spark, messy_lab, tmp_path_factory) -> DataFrame:
    return read_log(spark, _build_event_log(spark, messy_lab, tmp_path_factory))


@pytest.fixture(params=["sample_lab", "messy_lab"])
def any_lab(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_lab(tmp_path_factory) -> str:
    return write_lab_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def empty_log_path(spark, empty_lab, tmp_path_factory) -> str:
    return _build_event_log(spark, empty_lab, tmp_path_factory)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config until the test ends."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _build_event_log(spark, data_dir: str, tmp_path_factory) -> str:
    data = LabData(spark, data_dir)
    path = tmp_path_factory.mktemp("stored") / "log"
    return run_translation(
        spark, data.path("lab_events"), data.path("case_access"), str(path)
    )
