import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up


def sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession in a daylight saving time zone, which must never affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "6g")
        # Query planning and codegen dominate the runtime on small test data; these settings reduce that overhead.
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def small_data():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """Dataset with about 250 cases, enough to assert on model quality."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    """Dataset with over 2,000 cases, enough for stricter model quality thresholds."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def data_without_cases(tmp_path_factory):
    tables = made_up.generate_edge_case_tables()
    tables["encounter_dx"] = [
        row for row in tables["encounter_dx"] if row["icd9_code"] != "428.0"
    ]
    return made_up.write_tables(tmp_path_factory.mktemp("no-cases"), tables)
