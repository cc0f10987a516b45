"""Shared fixtures for the Spark session and test campaign directories."""

import os

import pytest

from offerlens import Campaign, build_session
from tests import campaigns


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_generated_folder(dataset_name: str) -> str:
    """Return the path to a generated campaign under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="session")
def small_folder() -> str:
    """Return the path to a generated campaign with 250 members."""
    return get_generated_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    """Return the path to a generated campaign with 2,500 members."""
    return get_generated_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    """Return the path to a generated campaign with 25,000 members."""
    return get_generated_folder("sf0.1")


@pytest.fixture(scope="session")
def golden_folder(tmp_path_factory) -> str:
    return campaigns.write(
        tmp_path_factory.mktemp("golden"), **campaigns.GOLDEN_CAMPAIGN
    )


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return campaigns.write(
        tmp_path_factory.mktemp("odd"), **campaigns.EDGE_CASE_CAMPAIGN
    )


@pytest.fixture(scope="session")
def golden(spark, golden_folder) -> Campaign:
    return Campaign.load(spark, golden_folder)
